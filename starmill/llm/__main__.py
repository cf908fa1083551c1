"""Command-line interface for the corpus jobs: ``python -m starmill.llm <job> --input <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from starmill.llm.jobs import JOBS
from starmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and display or save its result."""
    parser = argparse.ArgumentParser(
        prog="starmill.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="folder of the input tables",
        )
        job_parser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        if "output_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                help="new folder for the job's files",
            )
        job_parser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result = job(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()


if __name__ == "__main__":
    main()
