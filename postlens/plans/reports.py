"""User-facing reports: the explorer, the topic report and the energy report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postlens.defaults import N_EXAMPLES, N_TOP_WORDS
from postlens.operators import energy, explorer, topics
from postlens.operators.explorer import AnalyzedPosts, PostFilter
from postlens.sources.run_log import read_run_log
from postlens.sources.scratch import ScratchDirectory
from postlens.sources.store import Store, Tables
from postlens.sources.tables import (
    LSA_TERMS,
    POST_CLUSTERS,
    POST_CREDIBILITY,
    POST_SENTIMENT,
    POSTS_CLEAN,
)

_ANALYSIS_TABLES = (POST_CLUSTERS, POST_SENTIMENT, POST_CREDIBILITY)


def read_analyzed_posts(tables: Tables) -> AnalyzedPosts:
    """Read the clean post, cluster, sentiment and credibility tables used by the reports."""
    return AnalyzedPosts(*map(tables.read, (POSTS_CLEAN, *_ANALYSIS_TABLES)))


def explore(tables: Tables, post_filter: PostFilter, as_of: datetime) -> DataFrame:
    """Return the latest posts matching `post_filter`; see `explorer.explore_posts`."""
    pruning = {"created": post_filter.span(as_of)} if isinstance(tables, Store) else {}
    clean_posts = tables.read(POSTS_CLEAN, **pruning)
    return explorer.explore_posts(
        AnalyzedPosts(clean_posts, *map(tables.read, _ANALYSIS_TABLES)),
        post_filter,
        as_of,
    )


def topic_report(
    tables: Tables,
    post_filter: PostFilter,
    as_of: datetime,
    *,
    n_words: int = N_TOP_WORDS,
    n_examples: int = N_EXAMPLES
) -> DataFrame:
    """Summarize the posts returned by `explore` by topic, using the saved vocabulary."""
    posts = ScratchDirectory(tables.spark).materialize(
        explore(tables, post_filter, as_of)
    )
    return topics.topic_report(posts, tables.read(LSA_TERMS), n_words, n_examples)


class EnergyReport:
    """Four energy usage views over a CSV run log. All are empty if the log is missing or empty."""

    def __init__(self, spark: SparkSession, log_path: str, *, multi_line: bool = False):
        self._runs = energy.parse_runs(
            read_run_log(spark, log_path, multi_line=multi_line)
        )

    def totals(self) -> DataFrame:
        """Return energy, CO2, duration in minutes and run count, per job and overall."""
        return energy.totals_by_job(self._runs)

    def components(self) -> DataFrame:
        """Return energy usage by hardware component."""
        return energy.totals_by_component(self._runs)

    def series(self) -> DataFrame:
        """Return CO2 emissions for each timestamped run, with a running total."""
        return energy.co2_series(self._runs)

    def detail(self) -> DataFrame:
        """Return all runs, ranked newest first."""
        return energy.run_detail(self._runs)
