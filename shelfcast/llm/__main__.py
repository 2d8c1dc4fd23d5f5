"""Run one corpus query on a data folder and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from shelfcast.llm import queries
from shelfcast.runtime.session import build_session

QUERIES = (
    queries.personal_data_spans,
    queries.document_languages,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.archived_pages,
    queries.deduplicated_lines,
    queries.nearest_embeddings,
    queries.token_digests,
    queries.benchmark_leaks,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser("shelfcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"shelfcast {args.query.__name__}")
    args.query(spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
