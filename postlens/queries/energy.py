"""Queries for the energy consumption and CO2 emissions of tracked job runs."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import energy
from postlens.placement import spread
from postlens.plans import reports
from postlens.queries.inputs import analyzed_posts, read_table
from postlens.sources.run_log import land_run_log
from postlens.sources.scratch import ScratchDirectory
from postlens.sources.tables import EMISSION_RUNS


def energy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate energy, CO2, compute time and run counts from the CSV log, per job and overall."""
    return _build_report_from_csv(spark, folder).totals()


def emissions_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return all runs in the CSV log with typed columns, ranked newest first."""
    return _build_report_from_csv(spark, folder).detail()


def emissions_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CO2 emissions of each run that has a timestamp, with a running total."""
    return energy.co2_series(_runs(spark, folder))


def energy_by_component(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total measured energy for CPU, GPU and RAM."""
    return energy.totals_by_component(_runs(spark, folder))


def energy_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily energy consumption of the cleaning and ML stages relative to rows written."""
    return energy.energy_per_written_row(
        _runs(spark, folder), analyzed_posts(spark, folder)
    )


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return energy.parse_runs(read_table(spark, folder, EMISSION_RUNS))


def _build_report_from_csv(spark: SparkSession, folder: str) -> reports.EnergyReport:
    log_path = ScratchDirectory(spark).path("run_log")
    land_run_log(spread(read_table(spark, folder, EMISSION_RUNS)), log_path)
    return reports.EnergyReport(spark, log_path, multi_line=True)
