"""Helpers for reading the input tables of the corpus operators and deduplicating rows by ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.placement import broadcast_if_small, spread


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus table with `doc_id`, `text` and any additional columns."""
    return read_table(spark, data_dir, "documents")


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, with enough partitions to use every core."""
    return spread(
        documents_df.select(F.col("doc_id").cast("long"), text_column().alias("text"))
    )


def text_column(col_name: str = "text") -> Column:
    """Return a string column with invalid UTF-8 replaced by U+FFFD, so that one malformed row cannot fail a job."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Deduplicate on `key_col`, keeping one row with the greatest `order_col`. All rows with a null key are kept.

    Only the keys are shuffled to detect duplicates, and a DataFrame without any is returned unchanged.
    """
    dup_keys_df = (
        df.select(F.col(key_col).alias("key"))
        .dropna()
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    if not (n_dup_keys := dup_keys_df.count()):
        return df
    dup_keys_df = broadcast_if_small(dup_keys_df, n_dup_keys)
    join_cond = df[key_col] == dup_keys_df["key"]
    deduped_df = (
        df.join(dup_keys_df, join_cond, "left_semi")
        .groupBy(key_col)
        .agg(F.max_by(F.struct("*"), F.struct(order_col)))
    )
    return df.join(dup_keys_df, join_cond, "left_anti").union(
        deduped_df.toDF("key", "row").select("row.*")
    )
