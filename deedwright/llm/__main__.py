"""Command-line interface: ``python -m deedwright.llm REPORT DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from deedwright.llm import reports
from deedwright.session import session_builder
from deedwright.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus report on a data directory and publish the result under the report's name."""
    parser = argparse.ArgumentParser(prog="deedwright.llm")
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="REPORT")
    for name, report in inspect.getmembers(reports, inspect.isfunction):
        if report.__module__ == reports.__name__:
            subparser = subparsers.add_parser(name, help=inspect.getdoc(report))
            subparser.add_argument("data_dir", help="the folder of the corpus tables")
            subparser.add_argument("output", help="the folder to publish the result in")
    options = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    result = getattr(reports, options.name)(spark, options.data_dir)
    Store(spark, options.output).publish({options.name: result})


if __name__ == "__main__":
    main()
