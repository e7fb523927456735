"""Compute one of the ready-made corpus reports over a data folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from windrow.llm import plans
from windrow.runtime import build_session

_REPORTS = (
    plans.quality_verdicts,
    plans.quality_scores,
    plans.license_mentions,
    plans.near_duplicate_groups,
    plans.repeated_passages,
    plans.benchmark_contamination,
    plans.language_model_scores,
    plans.token_round_trip,
    plans.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m windrow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in _REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.set_defaults(report=report)
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.report(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
