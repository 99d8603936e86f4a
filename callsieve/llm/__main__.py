"""Command-line interface: ``python -m callsieve.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from callsieve.llm import jobs
from callsieve.session import build_session
from callsieve.sources.formats import PARQUET

JOBS = (
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.stored_token_ids,
    jobs.sampled_pieces,
    jobs.flat_file_token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="callsieve.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("--data", required=True, help="folder of the input")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    PARQUET.write(args.job(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
