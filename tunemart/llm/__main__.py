"""Run a corpus job on a folder of Parquet tables and write its result.

python -m tunemart.llm near_duplicates TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tunemart.llm import queries
from tunemart.session import build_session

JOBS = (
    queries.toxicity_scores,
    queries.host_quality,
    queries.license_scan,
    queries.boilerplate_removal,
    queries.near_duplicates,
    queries.source_mix,
    queries.packed_sequences,
    queries.document_shards,
    queries.warc_round_trip,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified on the command line. Fail if the output folder already exists."""
    parser = argparse.ArgumentParser(
        "python -m tunemart.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        subparser.add_argument(
            "tables", help="the folder that holds one NAME.parquet per table"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(spark or build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
