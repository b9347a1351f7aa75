"""Run a predefined query: ``python -m firmfold.queries NAME TABLES [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from firmfold.cli import add_scratch_option, run_in_new_session
from firmfold.queries import (
    candidates,
    clusters,
    comparisons,
    estimates,
    jobs,
    preparation,
    scores,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        preparation,
        estimates,
        candidates,
        comparisons,
        training,
        scores,
        clusters,
        jobs,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    descriptions = (
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m firmfold.queries",
        description="Run a job or report on a folder of company tables.",
        epilog="\n".join(["queries:", *descriptions]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument("tables", help="the folder that holds the Parquet tables")
    parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    add_scratch_option(parser)
    return parser.parse_args(argv)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the query selected by ``options`` in an existing Spark session."""
    result = QUERIES[options.query](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    run_in_new_session(run, parse_arguments())
