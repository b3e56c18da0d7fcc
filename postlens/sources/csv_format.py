"""The shared CSV dialect: a header row, quotes escaped by doubling, preserved whitespace and multiline values."""

from pyspark.sql import DataFrame, DataFrameWriter

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {**_DIALECT, "multiLine": True}


def csv_writer(df: DataFrame, max_records_per_file: int) -> DataFrameWriter:
    """Return a CSV writer that caps records per file, because multiline CSV files are not splittable."""
    return df.write.format("csv").options(
        **_DIALECT, maxRecordsPerFile=max_records_per_file
    )
