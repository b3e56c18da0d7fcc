"""Run a corpus query on a folder of Parquet tables or token files, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from postlens.llm import queries
from postlens.session import open_session

QUERIES = (
    queries.url_filter,
    queries.license_scan,
    queries.quality_classifier,
    queries.simhash_near_dedup,
    queries.embedding_near_dedup,
    queries.substring_dedup,
    queries.benchmark_decontamination,
    queries.best_fit_packing,
    queries.addressable_tokens,
    queries.token_counts,
)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m postlens.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument(
            "folder",
            help="the folder that holds the tables as NAME.parquet, or the token files",
        )
        command.add_argument("output", help="the new folder for the result")
        command.set_defaults(query=query)
    counting = commands.choices[queries.token_counts.__name__]
    counting.add_argument(
        "--separator", type=int, required=True, help="the id that ends a document"
    )
    counting.add_argument(
        "--id-bytes", type=int, choices=(2, 4), default=2, help="the size of one id"
    )
    counting.add_argument(
        "--pattern", default="*.bin", help="the names of the token files"
    )
    options = vars(parser.parse_args(arguments))
    query = options.pop("query")
    output = options.pop("output")
    query(open_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
