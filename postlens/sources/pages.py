"""Read and write landed feed pages: JSON Lines files with one feed API response per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import FEED_PAGES

_SCHEMA = f"{FEED_PAGES.ddl}, damaged_line string"
_READ_OPTIONS = {
    "timeZone": "UTC",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "damaged_line",
}


def land_pages(pages: DataFrame, folder: str) -> None:
    """Append pages to a landing directory."""
    writer = FEED_PAGES.conform(pages).write.option("timeZone", "UTC")
    writer.json(
        folder, mode="append", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages in a landing directory with the `tables.FEED_PAGES` schema."""
    return _convert_corrupt_records(
        spark.read.schema(_SCHEMA).options(**_READ_OPTIONS).json(folder)
    )


def stream_pages(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """Read the pages as a stream. `options`, such as `maxBytesPerTrigger`, are passed to Spark's file source."""
    reader = spark.readStream.schema(_SCHEMA).options(**_READ_OPTIONS, **options)
    return _convert_corrupt_records(reader.json(folder))


def _convert_corrupt_records(df: DataFrame) -> DataFrame:
    """Convert each corrupt record into a separate unreadable page so that it is quarantined downstream."""
    fallback_exprs = {
        "fetch_id": "concat('damaged-', sha1(damaged_line))",
        "page_no": "0",
        "fetched_at": "_metadata.file_modification_time",
        "body": "concat('damaged line: ', damaged_line)",
    }
    return df.withColumns(
        {
            name: F.expr(f"if(damaged_line IS NULL, {name}, {fallback})")
            for name, fallback in fallback_exprs.items()
        }
    ).drop("damaged_line")
