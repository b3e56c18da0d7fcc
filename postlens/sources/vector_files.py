"""Export and import embeddings as CSV files with a `post_id` and a bracketed vector string per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import EMBEDDING_DIM
from postlens.functions.vectors import is_finite, vector_from_text, vector_to_text
from postlens.sources.csv_format import READ_OPTIONS, csv_writer

_SCHEMA = "post_id string, embedding_text string"
_ROWS_PER_FILE = 40_000


def export_vectors(vectors: DataFrame, path: str) -> None:
    """Write the non-null embeddings to a new directory."""
    non_null_vectors = vectors.filter("embedding IS NOT NULL")
    serialized = non_null_vectors.select(
        "post_id", vector_to_text("embedding").alias("embedding_text")
    )
    csv_writer(serialized, _ROWS_PER_FILE).save(path)


def read_vector_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported rows without parsing the embeddings."""
    df = spark.read.schema(_SCHEMA).options(**READ_OPTIONS).csv(path, mode="FAILFAST")
    return df.fillna({"post_id": ""})


def import_vectors(
    spark: SparkSession, path: str, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Read `post_id` and `embedding`. Actions fail on any value that is not a vector of `width` finite numbers."""
    parsed = read_vector_texts(spark, path).select(
        "post_id", vector_from_text("embedding_text").alias("values")
    )
    error_expr = F.raise_error(
        F.concat(F.lit(f"Not a vector of {width} numbers for post "), "post_id")
    )
    is_valid = (F.size("values") == width) & is_finite("values")
    return parsed.select(
        "post_id",
        F.when(is_valid, F.col("values")).otherwise(error_expr).alias("embedding"),
    )
