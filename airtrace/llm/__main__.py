"""Run one operator on a corpus directory and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from airtrace.llm import queries
from airtrace.session import build_session

JOBS = (
    queries.chat_examples,
    queries.url_verdicts,
    queries.document_tokens,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.source_mix,
    queries.nearest_vectors,
    queries.quality_scores,
    queries.document_fingerprints,
    queries.repeated_passages,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(prog="python -m airtrace.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.replace("%", "%%"))
        command.add_argument(
            "--data", required=True, help="folder of the corpus's tables"
        )
        command.add_argument("--output", required=True, help="new folder to write to")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(args.job.__name__), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
