"""DuckDB reference SQL for the energy queries."""

_NUMERIC_COLUMNS = (
    "duration",
    "emissions",
    "energy_consumed",
    "cpu_energy",
    "gpu_energy",
    "ram_energy",
)

# Defines the `runs` CTE: the run log parsed into typed columns.
RUNS_CTE = rf"""
runs AS (
    SELECT CASE WHEN regexp_full_match("timestamp", '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d')
        THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' END AS run_time,
        nullif(project_name, '') AS project_name,
        {", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _NUMERIC_COLUMNS)},
        {", ".join(f"nullif({name}, '') AS {name}" for name in ("cpu_model", "gpu_model", "country_name"))}
    FROM emission_runs
)"""

_TOTALS = """coalesce(sum(energy_consumed), 0) AS energy_kwh, coalesce(sum(emissions), 0) * 1000 AS co2_g,
    coalesce(sum(duration), 0) / 60 AS duration_min, count(*) AS n_runs"""

TOTALS_BY_JOB = f"""
WITH {RUNS_CTE},
jobs AS (SELECT project_name, {_TOTALS} FROM runs WHERE project_name IS NOT NULL GROUP BY project_name)
SELECT 'job' AS scope, project_name, (row_number() OVER (ORDER BY energy_kwh DESC, project_name))::INT AS rank,
    * EXCLUDE (project_name)
FROM jobs
UNION ALL
SELECT 'total', 'all', 0, {_TOTALS} FROM runs HAVING count(*) > 0
"""

RUN_DETAIL = f"WITH {RUNS_CTE} SELECT rank() OVER (ORDER BY run_time DESC NULLS LAST) AS rank, * FROM runs"

CO2_SERIES = f"""
WITH {RUNS_CTE}
SELECT run_time, emissions * 1000 AS co2_g,
    coalesce(sum(emissions * 1000) OVER (ORDER BY run_time), 0) AS total_co2_g
FROM runs WHERE run_time IS NOT NULL
"""

ENERGY_BY_COMPONENT = f"WITH {RUNS_CTE}" + " UNION ALL ".join(f"""
    SELECT '{component.upper()}' AS component, coalesce(sum({component}_energy), 0) AS energy_kwh,
        count({component}_energy) AS n_measured
    FROM runs HAVING count(*) > 0""" for component in ("cpu", "gpu", "ram"))

ENERGY_PER_ROW = f"""
WITH {RUNS_CTE},
metered AS (
    SELECT if(project_name = 'ml', 'ml', 'clean') AS stage, (run_time AT TIME ZONE 'UTC')::DATE AS day,
        count(*) AS n, sum(energy_consumed) AS energy
    FROM runs WHERE project_name IN ('data_engineering', '__default__', 'ml') GROUP BY ALL
),
written AS (
    SELECT stage, (moment AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n
    FROM (
        SELECT 'clean' AS stage, cleaned_at AS moment FROM posts_clean
        UNION ALL SELECT 'ml', assigned_at FROM post_clusters
        UNION ALL SELECT 'ml', analyzed_at FROM post_sentiment
        UNION ALL SELECT 'ml', analyzed_at FROM post_credibility
    )
    GROUP BY ALL
)
SELECT stage, day, coalesce(metered.n, 0) AS n_runs, coalesce(written.n, 0) AS n_rows,
    coalesce(energy, 0) AS energy_kwh, 1000 * energy_kwh / written.n AS kwh_per_1000
FROM metered FULL JOIN written USING (stage, day) WHERE day IS NOT NULL
"""
