import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

from firmfold.limits import KEY_ROWS, TASK_EDGES, TILE_ROWS
from firmfold.queries.inputs import cleaned_records
from firmfold.storage.scratch import CHECKPOINT_SETTING, materialize
from tests.support import made_up_tables
from tests.support.sessions import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.master": "local[4]",
        "spark.app.name": "firmfold-tests",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    sc = SparkContext.getOrCreate(SparkConf().setAll(conf.items()))
    sc.setLogLevel("ERROR")
    if not sc.getConf().contains(CHECKPOINT_SETTING):
        sc.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return SparkSession.builder.getOrCreate()


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Lower the limits so a few hundred rows trigger tiling, salting and graph contraction."""
    limits = {TILE_ROWS.setting: 12, TASK_EDGES.setting: 60, KEY_ROWS.setting: 10}
    with configured(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request) -> None:
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd_records(spark, odd_tables) -> DataFrame:
    """Return the cleaned company records from the edge-case tables."""
    return materialize(cleaned_records(spark, odd_tables))
