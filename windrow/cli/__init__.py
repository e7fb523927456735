"""Command-line interface for running streaming jobs, publishing or loading tables, and computing reports."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from windrow.cli.options import build_parser
from windrow.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    parser = build_parser(__doc__)
    args = parser.parse_args(argv)
    if "brokers" in args and not (args.brokers or args.topic_folder):
        parser.error("give --brokers or --topic-folder, or set BOOTSTRAP_SERVERS")
    args.command(SparkSession.getActiveSession() or build_session(), args)
