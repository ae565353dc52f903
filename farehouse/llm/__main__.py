"""Run a text job: `python -m farehouse.llm JOB --data FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from farehouse.llm import queries
from farehouse.session import build_session

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.license_notices,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.piece_encodings,
    queries.token_length_histogram,
    queries.hilbert_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job with its default settings and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m farehouse.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = job.__doc__.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(job.__name__.replace("_", "-"), help=summary)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new Parquet folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(f"farehouse {args.job.__name__}"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
