"""Run one of the ready-made corpus jobs, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from curbhouse.catalog import get_module_queries
from curbhouse.llm import queries
from curbhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m curbhouse.llm",
        description=__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=jobs, metavar="NAME", help="one of those below")
    parser.add_argument("--source", required=True, help="the corpus folder")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.name](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
