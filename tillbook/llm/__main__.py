"""Run one corpus job on a folder of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tillbook.llm import jobs
from tillbook.registry import get_public_functions, get_job_summary
from tillbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_public_functions(jobs).items():
        job_parser = subparsers.add_parser(
            name, help=get_job_summary(job), description=get_job_summary(job)
        )
        job_parser.add_argument(
            "data_dir", help="holds documents, labels and pages as NAME.parquet"
        )
        job_parser.add_argument("output", help="a new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
