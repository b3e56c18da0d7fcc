"""Snapshots: read-only directories that store each table as a `NAME.parquet` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlens.sources import files
from postlens.sources.tables import Table


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the tables in `folder`."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def read_as_written(self, table: Table) -> DataFrame:
        """Read the table with the schema inferred from its files, which may differ from the declared schema."""
        return self.spark.read.parquet(self.path(table))
