"""Run a corpus job on a data folder, and save its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from burstwatch.llm.queries import JOBS
from burstwatch.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="burstwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("--data", required=True, help="folder of input tables")
        job_parser.add_argument(
            "--save", required=True, help="new folder for the result"
        )
    arguments = parser.parse_args(argv)
    spark = session_builder(f"burstwatch {arguments.job.__name__}").getOrCreate()
    arguments.job(spark, arguments.data).write.parquet(arguments.save)


if __name__ == "__main__":
    main()
