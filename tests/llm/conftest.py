from collections.abc import Iterator

import pytest

from firmfold.llm.decontamination import BENCHMARK_BYTES
from firmfold.llm.mixing import BOUNDARY_ROWS
from firmfold.llm.pages.extraction import FAN_IN
from firmfold.llm.search import SHARD_WEIGHTS
from firmfold.llm.similar_texts import CELL_BYTES
from tests.support.sessions import configured


@pytest.fixture
def small_pieces(spark, tight_limits) -> Iterator[None]:
    """Lower the limits so a few hundred rows get salted and split into blocks, shards and cells."""
    limits = {
        BENCHMARK_BYTES: 2_000,
        BOUNDARY_ROWS: 20,
        CELL_BYTES: 40_000,
        FAN_IN: 3,
        SHARD_WEIGHTS: 800,
    }
    with configured(spark, {limit.setting: value for limit, value in limits.items()}):
        yield


@pytest.fixture(params=["whole", "small_pieces"])
def any_pieces(request) -> None:
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "small_pieces":
        request.getfixturevalue("small_pieces")
