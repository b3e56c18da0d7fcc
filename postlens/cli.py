"""Command-line interface for running jobs and reports against a post store."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from postlens import defaults
from postlens.models.network import onnx_classifier
from postlens.models.scoring import ASPECTS, Classifier
from postlens.operators import audit, backlog
from postlens.operators.explorer import PostFilter
from postlens.plans import (
    clean,
    cluster,
    daily,
    ingest,
    reports,
    retention,
    score,
    setup,
    sync,
)
from postlens.queries.catalog import all_queries
from postlens.session import get_spark_session
from postlens.sources import tables
from postlens.sources.database import Database
from postlens.sources.pages import read_pages, stream_pages
from postlens.sources.store import Store, open_tables
from postlens.sources.vector_files import export_vectors
from postlens.streaming.ingest import ingest_and_clean_stream, ingest_stream

Command = Callable[[Namespace], DataFrame | None]

_NUM_BUCKETS = 64
_MAX_DISPLAY_ROWS = 50
_DISPLAY_SORT_COLUMNS = ("rank", "cluster_id", "day", "run_time")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and, if it returns a DataFrame, show it or write it as Parquet."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("postlens").setLevel(logging.INFO)
    result = options.command(options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        sort_columns = [
            name for name in _DISPLAY_SORT_COLUMNS if name in result.columns
        ]
        (result.orderBy(sort_columns) if sort_columns else result).show(
            _MAX_DISPLAY_ROWS, truncate=60
        )


def _create(options: Namespace) -> None:
    """Create any missing post tables, and optionally load tables and models from a snapshot."""
    spark = get_spark_session()
    store = Store(spark, options.store)
    n_buckets = (
        _NUM_BUCKETS
        if options.buckets is None and not store.finished_steps()
        else options.buckets
    )
    if n_buckets:
        store = Store.bucketed(spark, options.store, n_buckets)
    setup.create_tables(store)
    if options.load:
        _print_counts(setup.copy_tables(store, options.load))


def _run(options: Namespace) -> None:
    """Run all or selected daily stages. Rerun with the same --run-time to resume after a failure."""
    if "ingest" in (options.stages or ()) and not options.pages:
        raise SystemExit("The ingest stage needs --pages.")
    store = _open_store(options)
    settings = daily.RunSettings(
        category=options.category,
        max_items=options.max_items,
        cleaning=_build_cleaning_rules(options),
        refit_threshold=options.refit_threshold,
        n_clusters=options.clusters,
        classifiers=_load_onnx_classifiers(store, options),
    )
    pages = read_pages(store.spark, options.pages) if options.pages else None
    stages = options.stages or [
        stage for stage in daily.STAGES if stage != "ingest" or options.pages
    ]
    _print_counts(
        daily.run_stages(
            store, options.run_time, stages, pages=pages, settings=settings
        )
    )


def _ingest_categories(options: Namespace) -> None:
    """Ingest feed categories in parallel, one task per category. Failed tasks are retried independently."""
    store = _open_store(options)
    pages = read_pages(store.spark, options.pages)
    for run in ingest.parallel_ingest_job(
        store, pages, options.run_time, retries=options.retries
    ):
        print(
            f"{run.category}: {run.n_read} read, {run.n_inserted} inserted, {run.n_updated} updated"
        )


def _expire(options: Namespace) -> None:
    """Delete posts older than the retention period, and all orphaned rows, from the six post tables."""
    for name, count in retention.retention_job(
        _open_store(options), options.run_time, options.keep_days
    ).items():
        print(f"{name}: {count} rows removed")


def _ingest_incremental(options: Namespace) -> None:
    """Ingest pages that have landed since the last checkpoint, optionally cleaning after each day."""
    store = _open_store(options)
    pages = stream_pages(store.spark, options.pages)
    if options.clean:
        ingest_and_clean_stream(
            store, pages, options.checkpoint, _build_cleaning_rules(options)
        )
    else:
        ingest_stream(store, pages, options.checkpoint)


def _rebuild_topics(options: Namespace) -> None:
    """Refit the text model and the clusters together."""
    if not cluster.rebuild_topics(
        _open_store(options), options.run_time, n_clusters=options.clusters
    ):
        raise SystemExit("The corpus is too small for a text model.")


def _train_language_detector(options: Namespace) -> None:
    """Train the language detector on Parquet files with text and lang columns."""
    store = _open_store(options)
    clean.learn_languages(store, store.spark.read.parquet(options.examples))


def _train(options: Namespace) -> DataFrame:
    """Train a classifier on the stored labels and report its confusion matrix on recent held-out posts."""
    aspect = next(aspect for aspect in ASPECTS if aspect.name == options.aspect)
    holdout_start = options.run_time - timedelta(days=options.held_out_days)
    return (
        score.train_classifier(_open_store(options), aspect, holdout_start)
        .groupBy("actual", "predicted")
        .count()
    )


def _explore(options: Namespace) -> DataFrame:
    """List the latest posts that match the filters."""
    return reports.explore(
        _open_store(options), _build_post_filter(options), options.run_time
    )


def _topics(options: Namespace) -> DataFrame:
    """Summarize each topic among the latest posts that match the filters."""
    filters = _build_post_filter(options)
    as_of = options.run_time
    return reports.topic_report(
        _open_store(options),
        filters,
        as_of,
        n_words=options.words,
        n_examples=options.examples,
    )


def _energy(options: Namespace) -> DataFrame:
    """Report energy usage from a CSV log of metered runs."""
    return getattr(
        reports.EnergyReport(
            get_spark_session(), options.log, multi_line=options.multi_line
        ),
        options.view,
    )()


def _backlog(options: Namespace) -> DataFrame:
    """Count pending posts per stage."""
    return (
        backlog.find_pending_work(*map(_open_store(options).read, tables.POST_TABLES))
        .groupBy("stage")
        .count()
    )


def _audit(options: Namespace) -> DataFrame:
    """Count rows that violate the integrity constraints of the post tables."""
    store = _open_store(options)
    return audit.audit_integrity(
        {table: store.read(table) for table in tables.POST_TABLES}
    )


def _compact(options: Namespace) -> None:
    """Compact each mutable table into a single directory."""
    store = _open_store(options)
    for table in filter(
        store.exists, (*tables.POST_TABLES, tables.HOURLY_VOLUME, tables.DAILY_ENERGY)
    ):
        store.compact(table)


def _export_vectors(options: Namespace) -> None:
    """Export the embeddings as CSV files for loading into a vector database."""
    export_vectors(_open_store(options).read(tables.POST_VECTORS), options.folder)


def _pull(options: Namespace) -> None:
    """Replicate the post tables from a PostgreSQL database into the store."""
    store = _open_store(options)
    _print_counts(sync.pull_tables(store, Database(store.spark, options.url)))


def _push(options: Namespace) -> None:
    """Apply the batches completed since the last pull or push to a PostgreSQL database."""
    store = _open_store(options)
    sync.push_batches(store, Database(store.spark, options.url))


def _list_queries(_: Namespace) -> None:
    """List the built-in reports and dry runs."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _query(options: Namespace) -> DataFrame:
    """Run a built-in report or dry run against a store or snapshot without modifying it."""
    query = all_queries()[options.name]
    kwargs = (
        {"run_time": options.run_time}
        if "run_time" in inspect.signature(query).parameters
        else {}
    )
    return query(get_spark_session(), options.store, **kwargs)


def _open_store(options: Namespace) -> Store:
    store = open_tables(get_spark_session(), options.store)
    if not isinstance(store, Store):
        raise SystemExit(
            f"There is no store in {options.store}; make one with the command 'create'."
        )
    return store


def _print_counts(counts: dict[str, int]) -> None:
    for name, count in counts.items():
        print(f"{name}: {count} rows written")


def _build_cleaning_rules(options: Namespace) -> clean.CleaningRules:
    candidates = sorted({*options.candidate_languages, *options.languages})
    return clean.CleaningRules(
        options.min_length, options.languages, candidates, options.refuse_stored_texts
    )


def _build_post_filter(options: Namespace) -> PostFilter:
    has_date_range = options.start or options.end or options.all_time
    default_days = None if has_date_range else defaults.EXPLORER_DAYS_BACK
    return PostFilter(
        limit=options.limit or None,
        days_back=default_days if options.days_back is None else options.days_back,
        date_start=options.start,
        date_end=options.end,
        cluster_id=options.cluster,
        keyword=options.keyword,
        sentiments=options.sentiments,
        max_credibility=options.max_credibility,
    )


def _load_onnx_classifiers(store: Store, options: Namespace) -> dict[str, Classifier]:
    model_dirs = {
        aspect: getattr(options, f"{aspect.name}_network") for aspect in ASPECTS
    }
    return {
        aspect.name: onnx_classifier(
            store.spark,
            (model_dir / "model.onnx").read_bytes(),
            (model_dir / "tokenizer.json").read_text(encoding="utf-8"),
            aspect.batch_size,
        )
        for aspect, model_dir in model_dirs.items()
        if model_dir
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("postlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Command,
        *,
        uses_store: bool = True,
        returns_df: bool = False,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if uses_store:
            subparser.add_argument("store", help="the folder that holds the tables")
            subparser.add_argument(
                "--run-time", type=datetime.fromisoformat, default=datetime.now(UTC)
            )
        if returns_df:
            subparser.add_argument(
                "--output",
                help="write all rows to this new Parquet folder instead of showing some",
            )
        return subparser

    create_parser = add_command("create", _create)
    create_parser.add_argument("--load", metavar="SNAPSHOT")
    create_parser.add_argument(
        "--buckets",
        type=int,
        help=f"one for each GB of posts to come ({_NUM_BUCKETS}), or 0 for none",
    )
    _add_run_options(add_command("run", _run))
    categories_parser = add_command("ingest-categories", _ingest_categories)
    categories_parser.add_argument(
        "--pages", required=True, help="the landed JSON files to ingest"
    )
    categories_parser.add_argument(
        "--retries", type=int, default=defaults.INGEST_RETRIES
    )
    add_command("expire", _expire).add_argument(
        "--keep-days", type=int, default=defaults.RETENTION_DAYS
    )
    incremental_parser = add_command("catch-up", _ingest_incremental)
    incremental_parser.add_argument("--pages", required=True, help="the landing folder")
    incremental_parser.add_argument(
        "--checkpoint", required=True, help="the folder that keeps the progress"
    )
    incremental_parser.add_argument("--clean", action="store_true")
    _add_cleaning_options(incremental_parser)
    add_command("rebuild-topics", _rebuild_topics).add_argument(
        "--clusters", type=int, default=defaults.N_CLUSTERS
    )
    add_command("learn-languages", _train_language_detector).add_argument("examples")
    train_parser = add_command("train", _train, returns_df=True)
    train_parser.add_argument("aspect", choices=[aspect.name for aspect in ASPECTS])
    train_parser.add_argument("--held-out-days", type=int, default=7)

    _add_filter_options(add_command("explore", _explore, returns_df=True))
    topics_parser = add_command("topics", _topics, returns_df=True)
    _add_filter_options(topics_parser)
    topics_parser.add_argument("--words", type=int, default=defaults.N_TOP_WORDS)
    topics_parser.add_argument("--examples", type=int, default=defaults.N_EXAMPLES)
    energy_parser = add_command("energy", _energy, uses_store=False, returns_df=True)
    energy_parser.add_argument("log", help="a CSV file or a folder of them")
    energy_parser.add_argument(
        "--multi-line",
        action="store_true",
        help="values hold line breaks, so files cannot be split",
    )
    energy_parser.add_argument(
        "--view", choices=["totals", "components", "series", "detail"], default="totals"
    )

    add_command("queries", _list_queries, uses_store=False)
    add_command("query", _query, returns_df=True).add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )

    for name, command in (("pull", _pull), ("push", _push)):
        add_command(name, command).add_argument(
            "url", help="the JDBC URL, with stringtype=unspecified"
        )
    add_command("backlog", _backlog, returns_df=True)
    add_command("audit", _audit, returns_df=True)
    add_command("compact", _compact)
    add_command("export-vectors", _export_vectors).add_argument("folder")
    return parser


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument("--stages", nargs="+", choices=daily.STAGES)
    parser.add_argument("--pages", help="the landed JSON files to ingest")
    parser.add_argument("--category", help="ingest only the feeds of this category")
    parser.add_argument("--max-items", type=int, default=defaults.MAX_ITEMS_PER_FETCH)
    _add_cleaning_options(parser)
    parser.add_argument("--refit-threshold", type=float, default=defaults.REFIT_GROWTH)
    parser.add_argument("--clusters", type=int, default=defaults.N_CLUSTERS)
    for aspect in ASPECTS:
        parser.add_argument(
            f"--{aspect.name}-network",
            type=Path,
            help="folder of model.onnx and tokenizer.json",
        )


def _add_cleaning_options(parser: ArgumentParser) -> None:
    parser.add_argument("--min-length", type=int, default=defaults.MIN_CLEAN_LENGTH)
    parser.add_argument(
        "--languages",
        nargs="+",
        default=defaults.LANGUAGES,
        help="the languages to keep",
    )
    parser.add_argument("--candidate-languages", nargs="+", default=defaults.LANGUAGES)
    parser.add_argument("--refuse-stored-texts", action="store_true")


def _add_filter_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--limit", type=int, default=defaults.EXPLORER_LIMIT, help="0 for no limit"
    )
    parser.add_argument(
        "--days-back",
        type=int,
        help="overrides the dates; a week if no period is given",
    )
    parser.add_argument("--start", type=date.fromisoformat)
    parser.add_argument(
        "--end", type=date.fromisoformat, help="up to the midnight that starts this day"
    )
    parser.add_argument("--all-time", action="store_true")
    parser.add_argument("--cluster", type=int)
    parser.add_argument("--keyword")
    parser.add_argument("--sentiments", nargs="+", default=())
    parser.add_argument("--max-credibility", type=float)
