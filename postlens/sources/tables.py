"""Schemas, keys and constraints for all tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.defaults import EMBEDDING_DIM


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table's declared schema."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, SQL column types, and the constraints that written rows must satisfy."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    rules: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast and reorder columns to the declared schema. Missing columns become null and extra ones are dropped."""
        input_columns = set(df.columns)
        source_exprs = {
            name: f"`{name}`" if name in input_columns else "NULL"
            for name in self.columns
        }
        return df.selectExpr(
            *[
                f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            ]
        )

    def validated(
        self, df: DataFrame, extra_columns: tuple[str, ...] = ()
    ) -> DataFrame:
        """Validate the schema eagerly, and add lazy checks that fail an action if a row violates a constraint."""
        actual = {
            (name, dtype) for name, dtype in df.dtypes if name not in extra_columns
        }
        expected = set(self.columns.items())
        if actual != expected:
            missing = sorted(expected - actual)
            unexpected = sorted(actual - expected)
            raise SchemaMismatchError(
                f"{self.name}: missing {missing}, unexpected {unexpected}"
            )
        rules = [f"{name} IS NOT NULL" for name in self.required] + list(self.rules)
        if not rules:
            return df
        # Embed the checks in a column expression. A filter could be pushed down to rows that are never written.
        first_column = next(iter(self.columns))
        error_clauses = " ".join(
            f"WHEN NOT ({rule}) THEN raise_error('{self.name} needs {rule}')"
            for rule in rules
        )
        return df.withColumn(
            first_column, F.expr(f"CASE {error_clauses} ELSE {first_column} END")
        )


def _define_post_table(
    name: str, columns: Mapping[str, str], required: tuple[str, ...] = (), **options
) -> Table:
    return Table(
        name,
        {"post_id": "string", **columns},
        ("post_id",),
        ("post_id", *required),
        **options,
    )


COUNTERS = (
    "like_count",
    "repost_count",
    "quote_count",
    "bookmark_count",
    "reply_count",
)

POSTS = _define_post_table(
    "posts",
    {
        "cid": "string",
        "source": "string",
        "fetched_at": "timestamp",
        "profile_id": "string",
        "profile_name": "string",
        "profile_display_name": "string",
        "text_raw": "string",
        "created_at": "timestamp",
        **dict.fromkeys(COUNTERS, "int"),
    },
)
POSTS_CLEAN = _define_post_table(
    "posts_clean",
    {
        **POSTS.columns,
        "cleaned_at": "timestamp",
        "text_clean": "string",
        "lang_detected": "string",
        "nb_urls": "int",
        "nb_exclamations": "int",
        "nb_questions": "int",
        "text_length": "int",
        "word_count": "int",
        "ratio_uppercase": "float",
        "avg_word_length": "float",
    },
)
POST_VECTORS = _define_post_table(
    "post_vectors",
    {"embedding": "array<float>"},
    rules=(f"embedding IS NULL OR size(embedding) = {EMBEDDING_DIM}",),
)
POST_CLUSTERS = _define_post_table(
    "post_clusters",
    {"cluster_id": "bigint", "assigned_at": "timestamp"},
    required=("cluster_id",),
)
POST_SENTIMENT = _define_post_table(
    "post_sentiment",
    {"label": "string", "score": "float", "analyzed_at": "timestamp"},
    required=("label", "score"),
)
POST_CREDIBILITY = replace(POST_SENTIMENT, name="post_credibility")

POST_TABLES = (
    POSTS,
    POSTS_CLEAN,
    POST_VECTORS,
    POST_CLUSTERS,
    POST_SENTIMENT,
    POST_CREDIBILITY,
)

# Models and their settings.

STOP_WORDS = Table("stop_words", {"word": "string", "lang": "string"})
LANGUAGE_PROFILE = Table(
    "language_profile",
    {"lang": "string", "bucket": "int", "n": "bigint"},
    ("lang", "bucket"),
)
VOCABULARY = Table(
    "vocabulary",
    {
        "term": "string",
        "term_index": "int",
        "df": "bigint",
        "total": "bigint",
        "idf": "double",
        "n_fit": "bigint",
    },
)
LSA_TERMS = Table(
    "lsa_terms",
    {"term": "string", "idf": "double", "loadings": "array<float>", "n_fit": "bigint"},
)
NEXT_LSA_TERMS = replace(LSA_TERMS, name="next_lsa_terms")
CLUSTER_CENTROIDS = Table(
    "cluster_centroids",
    {"cluster_id": "bigint", "centroid": "array<float>", "n_fit": "bigint"},
)
SENTIMENT_WEIGHTS = Table(
    "sentiment_weights",
    {
        "token": "string",
        "w_negative": "double",
        "w_neutral": "double",
        "w_positive": "double",
    },
)
CREDIBILITY_WEIGHTS = Table(
    "credibility_weights", {"token": "string", "w_fake": "double", "w_real": "double"}
)
SCORER_WEIGHTS = Table(
    "scorer_weights", {**SENTIMENT_WEIGHTS.columns, **CREDIBILITY_WEIGHTS.columns}
)
SCORER_NETWORKS = Table(
    "scorer_networks",
    {
        "kind": "string",
        "labels": "array<string>",
        "tokenizer": "binary",
        "network": "binary",
    },
)

MODEL_TABLES = (
    STOP_WORDS,
    LANGUAGE_PROFILE,
    LSA_TERMS,
    CLUSTER_CENTROIDS,
    SCORER_WEIGHTS,
    SCORER_NETWORKS,
    SENTIMENT_WEIGHTS,
    CREDIBILITY_WEIGHTS,
)

# Inputs.

FEED_PAGES = Table(
    "feed_pages",
    {
        "fetch_id": "string",
        "endpoint": "string",
        "param": "string",
        "category": "string",
        "page_no": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
EMISSION_RUNS = Table(
    "emission_runs",
    {
        "run_id": "string",
        "timestamp": "string",
        "project_name": "string",
        "duration": "double",
        "emissions": "double",
        "energy_consumed": "double",
        "cpu_energy": "double",
        "gpu_energy": "double",
        "ram_energy": "double",
        "cpu_count": "int",
        "cpu_model": "string",
        "gpu_model": "string",
        "country_name": "string",
    },
)
DOCUMENTS = Table("documents", {"doc_id": "bigint", "text": "string", "lang": "string"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<float>"})

# Job logs and processing state.

QUARANTINE = Table(
    "quarantine",
    {
        "reason": "string",
        "fetch_id": "string",
        "page_no": "int",
        "pos": "int",
        "source": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
INGEST_LOG = Table(
    "ingest_log",
    {
        "run_time": "timestamp",
        "source": "string",
        **dict.fromkeys(
            ("n_read", "n_inserted", "n_updated", "n_unchanged", "n_rejected"), "bigint"
        ),
    },
)
SYNC_LOG = Table(
    "sync_log",
    {
        "last_step": "bigint",
        "direction": "string",
        "table_name": "string",
        "n_rows": "bigint",
    },
)
INGESTED_PAGES = Table("ingested_pages", {"fetch_id": "string", "page_no": "int"})
STREAMED_PAGES = Table(
    "streamed_pages", {"fetch_id": "string", "page_no": "int", "n_items": "int"}
)
STREAMED_ITEMS = Table(
    "streamed_items",
    {
        "shard": "int",
        "fetch_id": "string",
        "page_no": "int",
        "pos": "int",
        **POSTS.columns,
    },
)
FETCH_CUTS = Table(
    "fetch_cuts",
    {"fetch_id": "string", "cut_page_no": "int", "cut_pos": "int"},
    key=("fetch_id",),
)

# Aggregates maintained by streaming jobs.

HOURLY_VOLUME = Table(
    "hourly_volume",
    {
        "source": "string",
        "hour_start": "timestamp",
        "n_posts": "bigint",
        "total_likes": "bigint",
        "total_reposts": "bigint",
    },
    key=("source", "hour_start"),
)
DAILY_ENERGY = Table(
    "daily_energy",
    {
        "project_name": "string",
        "day": "date",
        "n_runs": "bigint",
        "energy_kwh": "double",
        "co2_g": "double",
    },
    key=("project_name", "day"),
)
