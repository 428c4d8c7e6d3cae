"""Run a corpus query over a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from gridloom.llm import queries
from gridloom.session import build_session

QUERIES = (
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.document_languages,
    queries.license_mentions,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.benchmark_overlap,
    queries.piece_encodings,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m gridloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        command.add_argument(
            "--data",
            required=True,
            help="a folder with documents.parquet and the other tables",
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        command.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
