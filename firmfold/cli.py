"""CLI for the deduplication job: ``python -m firmfold --input ... --output ...``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from firmfold.plans.dedupe import OUTPUT_FORMATS, Run, dedupe_csv
from firmfold.settings import (
    DEFAULT_SETTINGS,
    DEFAULT_THRESHOLD,
    DEFAULT_TRAINING_SAMPLE,
)
from firmfold.sources.documents import load_model, load_settings
from firmfold.storage.scratch import name_local_folder, scratch_scope


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="firmfold",
        description="Group the records of CSV files that name the same company.",
    )
    add_argument = parser.add_argument
    add_argument(
        "--input", required=True, help="a CSV file, a folder of them, or a glob pattern"
    )
    add_argument("--output", required=True, help="a new folder for the result")
    add_argument(
        "--overwrite",
        action="store_true",
        help="replace an earlier result in that folder",
    )
    add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="the lowest match probability that links two records (default %(default)s)",
    )
    add_argument(
        "--training-sample",
        type=int,
        help="how many records to train on; 0 means all "
        f"(default: what the settings say, or else {DEFAULT_TRAINING_SAMPLE})",
    )
    add_argument(
        "--unique-id-col",
        help="the column with your own ids; records are numbered without it",
    )
    add_argument(
        "--settings", help="a JSON document with blocking rules and comparisons"
    )
    add_argument("--model", help="a saved model to score with instead of training one")
    add_argument("--output-format", choices=OUTPUT_FORMATS, default="csv")
    add_argument(
        "--rejects",
        help="where to set unreadable input aside (default <output>_rejects)",
    )
    add_argument(
        "--header-on-first-line",
        action="store_true",
        help="skip no blank line before it",
    )
    add_argument(
        "--strict",
        action="store_true",
        help="fail on any refused file or malformed record",
    )
    add_scratch_option(parser)
    return parser.parse_args(argv)


def add_scratch_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--scratch",
        default="_scratch",
        help="the folder for intermediate tables when running on one machine without "
        "spark.checkpoint.dir (default %(default)s)",
    )


def run(spark: SparkSession, options: argparse.Namespace) -> Run:
    """Run the deduplication job in an existing Spark session using the parsed arguments."""
    return dedupe_csv(
        spark,
        options.input,
        options.output,
        options.threshold,
        options.training_sample,
        options.unique_id_col,
        settings=(
            load_settings(spark, options.settings)
            if options.settings
            else DEFAULT_SETTINGS
        ),
        model=load_model(spark, options.model) if options.model else None,
        output_format=options.output_format,
        overwrite=options.overwrite,
        rejects=options.rejects,
        header_on_first_line=options.header_on_first_line,
        strict=options.strict,
    )


def run_in_new_session(
    job: Callable[[SparkSession, argparse.Namespace], object],
    options: argparse.Namespace,
) -> None:
    """Run a job with progress logging, scratch table cleanup and concise error messages."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("firmfold").setLevel(logging.INFO)
    name_local_folder(options.scratch)
    with SparkSession.builder.appName("firmfold").getOrCreate() as spark, scratch_scope(
        spark
    ):
        try:
            job(spark, options)
        except (
            ValueError,
            FileExistsError,
            FileNotFoundError,
            AnalysisException,
        ) as exc:
            sys.exit(f"firmfold: {exc}")


def main() -> None:
    run_in_new_session(run, parse_arguments())
