"""Energy and CO2 reports for metered job runs. Every report takes the output of `parse_runs`."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import exprs
from postlens.functions.times import SECONDS_PER_DAY, parse_log_time, utc_day
from postlens.operators.explorer import AnalyzedPosts
from postlens.operators.ordered import preceding_sum, with_preceding_aggregates
from postlens.placement import skew_join

COMPONENT_COLUMNS = {"CPU": "cpu_energy", "GPU": "gpu_energy", "RAM": "ram_energy"}
_NUMERIC_COLUMNS = (
    "duration",
    "emissions",
    "energy_consumed",
    *COMPONENT_COLUMNS.values(),
)
_DETAIL_COLUMNS = (
    "project_name",
    *_NUMERIC_COLUMNS,
    "cpu_model",
    "gpu_model",
    "country_name",
)

# Maps each job name in the log to its pipeline stage.
JOB_TO_STAGE = {"data_engineering": "clean", "__default__": "clean", "ml": "ml"}

_ENERGY_KWH = "coalesce(sum(energy_consumed), 0) AS energy_kwh"
_CO2_GRAMS = "coalesce(sum(emissions), 0) * 1000 AS co2_g"
_NULL_TIMESTAMP_AGE = 2**62


def parse_runs(raw_log: DataFrame) -> DataFrame:
    """Parse `run_time` and the available detail columns. Invalid timestamps, NaN and empty strings become null."""
    available_columns = set(raw_log.columns)
    column_exprs = [
        (
            f"nanvl(try_cast({name} AS double), NULL) AS {name}"
            if name in _NUMERIC_COLUMNS
            else f"nullif({name}, '') AS {name}"
        )
        for name in _DETAIL_COLUMNS
        if name in available_columns
    ]
    run_time = (
        parse_log_time("timestamp")
        if "timestamp" in available_columns
        else F.lit(None).cast("timestamp")
    )
    return raw_log.withColumn("run_time", run_time).selectExpr(
        "run_time", *column_exprs
    )


def totals_by_job(runs: DataFrame) -> DataFrame:
    """Return energy, CO2, duration and run count per named job, ranked by energy, with a grand total at rank 0."""
    totals = runs.rollup("project_name").agg(
        *exprs(
            "grouping(project_name) = 1 AS is_total",
            _ENERGY_KWH,
            _CO2_GRAMS,
            "coalesce(sum(duration), 0) / 60 AS duration_min",
            "count(*) AS n_runs",
        )
    )
    rank_window = "PARTITION BY is_total ORDER BY energy_kwh DESC, project_name"
    ranked = totals.filter("is_total OR project_name IS NOT NULL").selectExpr(
        "*", f"row_number() OVER ({rank_window}) AS position"
    )
    return ranked.selectExpr(
        "if(is_total, 'total', 'job') AS scope",
        "if(is_total, 'all', project_name) AS project_name",
        "if(is_total, 0, position) AS rank",
        "energy_kwh",
        "co2_g",
        "duration_min",
        "n_runs",
    )


def totals_by_component(runs: DataFrame) -> DataFrame:
    """Return the total energy of each hardware component in the log."""
    component_aggs = [
        f"struct('{label}', coalesce(sum({column}), 0), count({column}))"
        for label, column in COMPONENT_COLUMNS.items()
        if column in runs.columns
    ]
    schema = "array<struct<component string, energy_kwh double, n_measured bigint>>"
    totals = runs.selectExpr(
        "count(*) AS n_runs",
        f"CAST(array({', '.join(component_aggs)}) AS {schema}) AS components",
    )
    return totals.filter("n_runs > 0").selectExpr("inline(components)")


def co2_series(runs: DataFrame) -> DataFrame:
    """Return each timestamped run's CO2 in grams and the cumulative total, including all runs in the same second."""
    timestamped_runs = runs.filter("run_time IS NOT NULL").selectExpr(
        "run_time", "emissions * 1000 AS co2_g", "unix_seconds(run_time) AS second"
    )
    series = _with_preceding_total(timestamped_runs, "coalesce(sum(co2_g), 0)")
    return series.selectExpr(
        "run_time", "co2_g", "earlier_total + own_total AS total_co2_g"
    )


def run_detail(runs: DataFrame) -> DataFrame:
    """Add a `rank` to every run, newest first. Runs in the same second tie, and null timestamps rank last."""
    keyed_runs = runs.selectExpr(
        "*", f"coalesce(-unix_seconds(run_time), {_NULL_TIMESTAMP_AGE}) AS second"
    )
    return _with_preceding_total(keyed_runs, "count(*)").selectExpr(
        "earlier_total + 1 AS rank", *runs.columns
    )


def daily_totals(runs: DataFrame) -> DataFrame:
    """Return run count, energy and CO2 per named job and UTC day. `runs` may be a streaming DataFrame."""
    named_runs = runs.filter("project_name IS NOT NULL")
    grouped_runs = named_runs.groupBy("project_name", utc_day("run_time").alias("day"))
    return grouped_runs.agg(*exprs("count(*) AS n_runs", _ENERGY_KWH, _CO2_GRAMS))


def energy_per_written_row(runs: DataFrame, tables: AnalyzedPosts) -> DataFrame:
    """Return run count, energy, rows written and kWh per 1,000 rows for each stage and UTC day."""
    when_clauses = " ".join(
        f"WHEN '{job}' THEN '{stage}'" for job, stage in JOB_TO_STAGE.items()
    )
    run_events = runs.selectExpr(
        f"CASE project_name {when_clauses} END AS stage",
        "run_time AS at",
        "true AS is_run",
        "energy_consumed",
    )
    outputs = [
        ("clean", tables.clean, "cleaned_at"),
        ("ml", tables.clusters, "assigned_at"),
        ("ml", tables.sentiment, "analyzed_at"),
        ("ml", tables.credibility, "analyzed_at"),
    ]
    write_events = [
        df.selectExpr(f"'{stage}'", time_column, "false", "NULL")
        for stage, df, time_column in outputs
    ]
    events = reduce(DataFrame.union, write_events, run_events).filter(
        "stage IS NOT NULL AND at IS NOT NULL"
    )
    daily_stats = events.groupBy("stage", utc_day("at").alias("day")).agg(
        *exprs(
            "count_if(is_run) AS n_runs", "count_if(NOT is_run) AS n_rows", _ENERGY_KWH
        )
    )
    return daily_stats.selectExpr(
        "*", "try_divide(1000 * energy_kwh, n_rows) AS kwh_per_1000"
    )


def _with_preceding_total(runs: DataFrame, agg_expr: str) -> DataFrame:
    """Add `own_total`, the aggregate for each `second`, and `earlier_total`, its sum over all preceding seconds.

    Windows operate on per-second totals within a day and on per-day totals, never on individual runs.
    """
    per_second = runs.groupBy("second").agg(
        *exprs("count(*) AS n_tied", f"{agg_expr} AS own_total")
    )
    day_index = F.expr(f"second DIV {SECONDS_PER_DAY}")
    running_totals = with_preceding_aggregates(
        per_second,
        [],
        ["second"],
        {"earlier_total": preceding_sum("own_total")},
        day_index,
    )
    return skew_join(runs, running_totals, "second", "n_tied")
