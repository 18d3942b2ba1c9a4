"""Run one of the corpus operators over a whole table."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import signature

from rosterlake.llm.queries import QUERIES
from rosterlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and write its result as Parquet."""
    parser = ArgumentParser(prog="python -m rosterlake.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES, metavar="query", help="%(choices)s")
    parser.add_argument("corpus", help="a folder with one Parquet dataset per table")
    parser.add_argument(
        "output", help="a new folder for the rows/, and any archives or shards"
    )
    args = parser.parse_args(argv)
    query = QUERIES[args.query]
    writes_files = "folder" in signature(query).parameters
    query_kwargs = {"folder": f"{args.output}/files"} if writes_files else {}
    query(build_session(), args.corpus, **query_kwargs).write.parquet(
        f"{args.output}/rows"
    )


if __name__ == "__main__":
    main()
