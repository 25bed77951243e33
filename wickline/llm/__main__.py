"""Run a ready-made corpus query on a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from wickline.errors import WicklineError
from wickline.llm import queries
from wickline.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and show its first rows, or write the full result to Parquet."""
    parser = argparse.ArgumentParser(prog="python -m wickline.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder of tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    args = parser.parse_args(argv)
    try:
        result_df = QUERIES[args.query](build_session(args.master), args.data_dir)
    except WicklineError as error:
        parser.exit(1, f"wickline: {error}\n")
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
