"""Run one of the corpus queries on a data folder, and write its whole result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import create_job_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m tillroll.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.add_argument(
                "--data", required=True, help="a folder of <table>.parquet"
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = create_job_session(f"tillroll {args.query.__name__}")
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
