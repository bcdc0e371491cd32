"""Run a corpus job on a directory of tables. Settings and credentials come from the Spark config."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import queries
from forecourt.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS: Sequence[Job] = (
    queries.html_extraction,
    queries.warc_round_trip,
    queries.quality_classifier,
    queries.quality_rules,
    queries.lm_scoring,
    queries.ngram_jaccard_join,
    queries.nearest_neighbours,
    queries.token_counts,
    queries.sentencepiece_dropout,
    queries.best_fit_packing,
)


def build_parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="a new Parquet folder (default: show some rows)"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    options = build_parser(jobs).parse_args(argv)
    result_df = options.job(build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
