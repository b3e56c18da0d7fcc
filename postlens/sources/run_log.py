"""Read and write the energy meter's log: CSV files with a header and one record per metered run."""

import csv
import io
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postlens.placement import broadcast_if_small
from postlens.sources import files
from postlens.sources.csv_format import READ_OPTIONS, csv_writer
from postlens.sources.tables import EMISSION_RUNS, SchemaMismatchError

REQUIRED_COLUMNS = ("project_name", "duration", "emissions", "energy_consumed")

_LINES_PER_FILE = 500_000
_MAX_LAYOUTS = 100
_HEADER_BYTES = 64 * 1024


def land_run_log(runs: DataFrame, folder: str) -> None:
    """Append runs to a log directory."""
    csv_writer(runs, _LINES_PER_FILE).save(folder, mode="append")


def read_run_log(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read a log file or directory as string columns. Return an empty DataFrame if the path does not exist.

    The schema varies between meter versions, and Spark would apply one file's header to all files. Tasks therefore
    read each file's header with PyArrow first, and a single scan then resolves each column by its position in that
    file. Set `multi_line` if values contain line breaks; each file is then read by a single task.
    """
    if not files.exists(spark, path):
        return EMISSION_RUNS.empty(spark)
    file_paths = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("_metadata.file_path").alias("file"))
    )
    headers = file_paths.withColumn(
        "header", F.arrow_udf(_read_headers, "array<string>")("file")
    )
    header_counts = headers.groupBy("header").count().limit(_MAX_LAYOUTS + 1).collect()
    layouts = sorted(
        _validate_header(row.header) for row in header_counts if row.header
    )
    if len(header_counts) > _MAX_LAYOUTS:
        raise SchemaMismatchError(
            f"The files of {path} have more than {_MAX_LAYOUTS} different headers."
        )
    if not layouts:
        return EMISSION_RUNS.empty(spark)

    df = (
        spark.read.schema(_build_positional_schema(layouts))
        .options(**READ_OPTIONS | {"multiLine": multi_line})
        .csv(path)
    )
    if len(layouts) > 1:
        headers = broadcast_if_small(
            headers, sum(row["count"] for row in header_counts)
        )
        df = df.withColumn("file", F.col("_metadata.file_path")).join(headers, "file")
    available_columns = [
        name
        for name in EMISSION_RUNS.columns
        if any(name in layout for layout in layouts)
    ]
    return df.select(*[_resolve_column(name, layouts) for name in available_columns])


def stream_run_log(
    spark: SparkSession,
    folder: str,
    header: Sequence[str] = tuple(EMISSION_RUNS.columns),
    **options: str | int,
) -> DataFrame:
    """Read the log as a stream of string columns. The stream fails if a file's header does not match `header`.

    The header may omit optional columns or include extra ones, which are dropped.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in _validate_header(header)]
    )
    df = (
        spark.readStream.schema(schema)
        .options(**READ_OPTIONS | options)
        .csv(folder, enforceSchema=False)
    )
    return df.select(*[name for name in EMISSION_RUNS.columns if name in header])


def _read_headers(uris: pa.Array) -> pa.Array:
    def read_header(uri: str) -> list[str]:
        filesystem, path = files.resolve_arrow_path(uri)
        with filesystem.open_input_stream(path) as stream:
            prefix = stream.read(_HEADER_BYTES).decode("utf-8-sig", "replace")
        return next(
            (
                names
                for names in csv.reader(io.StringIO(prefix, newline=""))
                if "".join(names).strip()
            ),
            [],
        )

    return pa.array(map(read_header, uris.to_pylist()), pa.list_(pa.string()))


def _validate_header(header: Sequence[str]) -> Sequence[str]:
    if missing := [name for name in REQUIRED_COLUMNS if name not in header]:
        raise SchemaMismatchError(
            f"A log with the header {list(header)} lacks the columns {missing}."
        )
    return header


def _build_positional_schema(layouts: list[Sequence[str]]) -> str:
    return ", ".join(
        f"field_{position} string" for position in range(max(map(len, layouts)))
    )


def _resolve_column(name: str, layouts: list[Sequence[str]]) -> Column:
    positions = sorted({layout.index(name) for layout in layouts if name in layout})
    if len(layouts) == 1:
        return F.col(f"field_{positions[0]}").alias(name)
    candidates = [
        F.when(F.get("header", position) == name, F.col(f"field_{position}"))
        for position in positions
    ]
    return F.coalesce(*candidates).alias(name)
