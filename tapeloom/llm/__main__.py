"""Run one ready-made corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tapeloom.llm.queries import QUERIES
from tapeloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tapeloom.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--input", required=True, help="the corpus folder")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(args.master), args.input).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
