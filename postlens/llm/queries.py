"""Corpus operators with production settings, exposed as `query(spark, folder)` over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.decontamination import find_leaks, split_questions_and_answers
from postlens.llm.documents import read_documents, read_table
from postlens.llm.licenses import scan_licenses
from postlens.llm.packing import pack_documents
from postlens.llm.quality import MIN_SCORE, QualityModel, fit_quality_model
from postlens.llm.range_join import group_similar_vectors
from postlens.llm.simhash import group_near_duplicates
from postlens.llm.substring_dedup import remove_repeated_passages
from postlens.llm.token_counts import FlatFormat, count_tokens, list_flat_files
from postlens.llm.token_store import write_token_store
from postlens.llm.tokenizing import MEMO_BYTES, Vocabulary
from postlens.llm.url_filter import apply_url_rules
from postlens.sources.scratch import ScratchDirectory

# Allow and block rules that define the crawl policy.
URL_RULES_SQL = """
    SELECT * FROM (VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')) AS rules (verdict, host, path)
"""

# Hold out a quarter of the labels from training to evaluate the classifier.
HOLDOUT_PREDICATE = (
    "coalesce(crc32(CAST(CAST(doc_id AS string) AS binary)) % 4 = 2, false)"
)


def read_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return split_questions_and_answers(read_table(spark, folder, "benchmark"))


def train_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Train the quality classifier on `documents`, excluding the holdout labels."""
    return fit_quality_model(
        documents,
        read_table(documents.sparkSession, folder, "labels").filter(
            f"NOT {HOLDOUT_PREDICATE}"
        ),
    )


def compute_piece_placements(
    documents: DataFrame, with_ids: bool = False, memo_bytes: int = MEMO_BYTES
) -> DataFrame:
    """Return each piece's placement in sequences of 2,048 word-level tokens, with a checksum of its token ids."""
    packing = pack_documents(
        documents, Vocabulary.load("word_bpe_49k.json", end_id=0, memo_bytes=memo_bytes)
    )
    placements = packing.placed_pieces(F.crc32("ids").alias("ids_crc32"), "ids")
    return (
        placements.selectExpr("* EXCEPT (ids)", "ids")
        if with_ids
        else placements.drop("ids")
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    separator: int,
    id_bytes: int = 2,
    pattern: str = "*.bin",
) -> DataFrame:
    """Return the start offset and token count of each document in the folder's flat token files."""
    return count_tokens(
        list_flat_files(spark, folder, pattern), FlatFormat(separator, id_bytes)
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document is contaminated, and by which benchmark items."""
    return find_leaks(
        read_documents(spark, folder), read_benchmark_items(spark, folder)
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into the fewest training sequences the search can find, to reduce padding."""
    return compute_piece_placements(read_documents(spark, folder))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    scored = train_quality_model(documents, folder).with_scores(documents)
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        F.expr(HOLDOUT_PREDICATE).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document, returning the cleaned text and removed passages."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, folder).select("doc_id", "text")
    )
    has_repeats = (F.col("n_removed_words") > 0).alias("has_repeats")
    return deduplicated.select(
        "document.doc_id", has_repeats, "n_removed_words", "passages", "text"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return scan_licenses(read_documents(spark, folder))


def addressable_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write byte-level token ids to a random-access store and return each document's offset, length and checksum."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    store = write_token_store(
        read_documents(spark, folder),
        vocabulary,
        ScratchDirectory(spark).path("tokens"),
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings into connected components at cosine similarity >= 0.95, and keep the first of each group."""
    return group_similar_vectors(read_table(spark, folder, "embeddings"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within Hamming distance 3, and keep the first of each group."""
    return group_near_duplicates(read_documents(spark, folder))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each page's URL against the crawl policy. Pages that match no rule are allowed."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.sql(URL_RULES_SQL)).drop("url")
