"""Run one corpus operator, with its production parameters, on a folder of tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from weirline.llm.queries import QUERIES
from weirline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="weirline.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of %(choices)s"
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("weirline-corpus")
    queries_by_name[args.name](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
