"""Helpers for streaming from landing directories and running queries with the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from postlens.sources.tables import Table


def land_rows(rows: DataFrame, folder: str) -> None:
    """Append rows to a Parquet landing directory."""
    rows.write.parquet(folder, mode="append")


def stream_table(
    spark: SparkSession, folder: str, table: Table, **options: str | int
) -> DataFrame:
    """Read the Parquet files in `folder` as a stream. `options` are passed to Spark's file source."""
    return spark.readStream.schema(table.ddl).options(**options).parquet(folder)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from `checkpoint`, process all available data, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def run_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Call `batch_fn` on each micro-batch via `run_available_now`. A batch may be redelivered after a failure."""
    run_available_now(
        stream.writeStream.outputMode(output_mode).foreachBatch(
            lambda batch, _: batch_fn(batch)
        ),
        checkpoint,
    )


def run_to_parquet(stream: DataFrame, checkpoint: str, folder: str) -> None:
    """Append each row exactly once to the Parquet table in `folder` via `run_available_now`."""
    run_available_now(
        stream.writeStream.format("parquet").option("path", folder), checkpoint
    )
