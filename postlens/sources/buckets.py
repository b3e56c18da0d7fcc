"""Parquet directories bucketed by `post_id`, so that joins on that key avoid a shuffle.

Spark tracks bucketing only in its catalog, so the directories are registered as external tables,
which do not own their data files.
"""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(
    df: DataFrame, path: str, n_buckets: int, partition_columns: list[str]
) -> None:
    """Write a new directory partitioned by `partition_columns`, with one sorted file per bucket in each partition."""
    table_name = f"postlens_write_{uuid4().hex}"
    writer = (
        df.repartition(n_buckets, "post_id")
        .write.bucketBy(n_buckets, "post_id")
        .sortBy("post_id")
    )
    writer.saveAsTable(
        table_name, format="parquet", partitionBy=partition_columns, path=path
    )
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    spark: SparkSession,
    folder: str,
    ddl: str,
    n_buckets: int,
    paths: dict[tuple[int, str, int], str],
) -> DataFrame:
    """Read a table's partitions written by `write_bucketed`. `paths` is keyed by `(step, kind, created_day)`."""
    table_name = f"postlens_files_{sha256(f'{folder} {ddl} {n_buckets}'.encode()).hexdigest()[:24]}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({ddl}) USING parquet PARTITIONED BY (step, kind, created_day)
        CLUSTERED BY (post_id) SORTED BY (post_id) INTO {n_buckets:d} BUCKETS {_location(folder)}"""
    )
    partition_specs = " ".join(
        f"PARTITION (step = {step}, kind = '{kind}', created_day = {day}) {_location(path)}"
        for (step, kind, day), path in paths.items()
    )
    spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
    return spark.table(table_name).filter(
        f"step IN ({', '.join(sorted({str(step) for step, _, _ in paths}))})"
    )


def _location(path: str) -> str:
    return "LOCATION '{}'".format(path.replace("\\", "\\\\").replace("'", "\\'"))
