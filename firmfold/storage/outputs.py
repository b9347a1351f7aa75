"""Write an output directory, optionally replacing an existing one.

Spark's overwrite mode first clears the directory regardless of its contents, so a mistyped path or
a failed run destroys data. This module writes the new output to a sibling staging directory and
then renames it into place. The previous output is kept alongside it as a restorable backup named
``_<name>.replaced-<time>``, which Spark's readers ignore.
"""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from firmfold.storage import files

log = logging.getLogger(__name__)


def require_writable(spark: SparkSession, output_dir: str, overwrite: bool) -> None:
    """Raise if the directory exists, unless ``overwrite`` is set and it holds only Spark output."""
    if not files.exists(spark, output_dir):
        return
    if not overwrite:
        raise FileExistsError(
            f"The output {output_dir} already exists; ask to overwrite it"
        )
    for name in files.children(spark, output_dir):
        if not name.startswith(("part-", "_", ".")):
            raise FileExistsError(
                f"{output_dir} is not an earlier output, since it holds {name}"
            )


def write_output(
    spark: SparkSession, output_dir: str, write: Callable[[str], None], overwrite: bool
) -> None:
    """Call ``write`` with a new directory path and publish the result at ``output_dir``."""
    require_writable(spark, output_dir, overwrite)
    if not files.exists(spark, output_dir):
        write(output_dir)
        return
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    staging_dir = files.sibling_path(spark, output_dir, f"_{{}}.incoming-{timestamp}")
    backup_dir = files.sibling_path(spark, output_dir, f"_{{}}.replaced-{timestamp}")
    write(staging_dir)
    files.rename(spark, output_dir, backup_dir)
    files.rename(spark, staging_dir, output_dir)
    log.info("The earlier content of %s is kept in %s", output_dir, backup_dir)
