"""Command-line interface. Each command is one Spark application, run manually or on a schedule."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadbay.cli.arguments import build_parser
from loadbay.operators.conform import ColumnError
from loadbay.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the command, creating a Spark session if none is given."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(f"loadbay {options.command}"), options)
    except (ColumnError, OSError) as error:
        raise SystemExit(f"loadbay {options.command}: {error}") from error
