"""Run one operator over a corpus folder and write its result as Parquet to a new folder."""

import argparse
import inspect
from collections.abc import Sequence

from screenline.llm import queries
from screenline.session import open_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="screenline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            job_parser = subparsers.add_parser(
                name, help=job.__doc__.replace("%", "%%")
            )
            job_parser.add_argument(
                "--corpus", required=True, help="folder of the corpus tables"
            )
            job_parser.add_argument(
                "--output", required=True, help="folder to write to"
            )
            job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(open_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
