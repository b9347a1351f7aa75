"""Each streaming job processes one batch, stops, and restarts from its checkpoint for the next."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from firmfold.columns import ID
from firmfold.functions.rows import create_local_dataframe
from firmfold.model import HAND_SET_MODEL
from firmfold.settings import STRICT_SETTINGS
from firmfold.sources.tables import MENTION_SCHEMA, PAIR_SCORE_SCHEMA
from firmfold.streaming import clusters, mentions
from firmfold.streaming.feeds import read_parquet_stream
from tests.support.results import assert_rows
from tests.support.sessions import configured, make_records_df


def march_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, tzinfo=UTC)


OX = (1, "Ox Ltd.", "us", "web", "D-1", march_timestamp(20), march_timestamp(21))
UNUSABLE_MENTION = (2, "***", "US", None, None, None, march_timestamp(20, 23))
MENTION_BATCHES = [
    [OX, OX, UNUSABLE_MENTION],
    [
        OX,
        UNUSABLE_MENTION,
        (3, "OX LTD", "US", "web", None, march_timestamp(1), march_timestamp(21)),
        (
            4,
            "Brelvane",
            "NA",
            "web",
            "D-1",
            march_timestamp(20, 1),
            march_timestamp(22),
        ),
    ],
]


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path) -> Callable:
    def run_batches(
        start_job: Callable, batches=MENTION_BATCHES, schema: str = MENTION_SCHEMA
    ) -> None:
        source_dir = tmp_path / "feed"
        checkpoint_dir = tmp_path / "checkpoint"
        for batch_id, rows in enumerate(batches):
            delete_last_commits(checkpoint_dir, batch_id - 1)
            create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(
                str(source_dir / str(batch_id))
            )
            queries = start_job(
                read_parquet_stream(spark, str(source_dir), schema), str(checkpoint_dir)
            )
            for query in queries if isinstance(queries, list) else [queries]:
                query.awaitTermination()

    return run_batches


def delete_last_commits(checkpoint_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a crash between writing and committing it."""
    for commit_file in [
        *checkpoint_dir.rglob(f"commits/{batch_id}"),
        *checkpoint_dir.rglob(f"commits/.{batch_id}.*"),
    ]:
        commit_file.unlink()


def test_each_mention_is_appended_or_quarantined_exactly_once(spark, deliver, output):
    deliver(
        lambda stream_df, checkpoint_dir: mentions.start_cleaning(
            stream_df, output, f"{output}-bad", checkpoint_dir
        )
    )
    assert_rows(
        spark.read.parquet(output),
        [
            (1, "ox ltd", "US", "web", "D-1", march_timestamp(20)),
            (3, "ox ltd", "US", "web", None, march_timestamp(1)),
            (4, "brelvane", "NA", "web", "D-1", march_timestamp(20, 1)),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{output}-bad"), [(*UNUSABLE_MENTION, "name_only_symbols")]
    )


def test_name_registry_counts_late_rows_and_ignores_duplicates(spark, deliver, output):
    deliver(
        lambda stream_df, checkpoint_dir: mentions.start_name_registry(
            stream_df, output, checkpoint_dir
        )
    )
    assert_rows(
        mentions.name_registry_table(spark, output).read(),
        [
            ("ox ltd", "US", 2, 1, march_timestamp(1), march_timestamp(20), "OX LTD"),
            (
                "brelvane",
                "NA",
                1,
                4,
                march_timestamp(20, 1),
                march_timestamp(20, 1),
                "Brelvane",
            ),
        ],
    )


def test_daily_quality_uses_utc_dates_regardless_of_session_time_zone(
    spark, deliver, output
):
    with configured(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        deliver(
            lambda stream_df, checkpoint_dir: mentions.start_daily_quality(
                stream_df, output, checkpoint_dir
            )
        )
    assert_rows(
        mentions.daily_quality_table(spark, output).read(),
        [
            (date(2025, 3, 1), "web", 1, 0, 1, 0.0),
            (date(2025, 3, 20), "web", 2, 0, 1, 0.0),
            (date(2025, 3, 20), "", 1, 1, 0, 1.0),
        ],
    )


def test_matching_emits_one_result_per_valid_mention(spark, deliver, output):
    reference_df = make_records_df(
        spark, [(8, "ox ltd", "US"), (7, "ox ltda", "US"), (6, "brelvane", "DE")]
    )
    model_args = HAND_SET_MODEL, STRICT_SETTINGS
    deliver(
        lambda stream_df, checkpoint_dir: mentions.start_matching(
            stream_df, reference_df, *model_args, output, checkpoint_dir
        )
    )
    matches_df = mentions.read_mention_matches(spark, output).select(
        "mention_id", ID, "gamma_name"
    )
    assert_rows(matches_df, [(1, 8, 7), (3, 8, 7), (4, None, None)])


def test_later_matches_merge_existing_clusters_without_retracting_links(
    spark, deliver, output
):
    batches = [
        [
            (5, 6, 0.9, march_timestamp(5)),
            (6, 7, 0.5, march_timestamp(6)),
            (2, 1, 1.0, march_timestamp(5)),
            (8, 9, 0.4, march_timestamp(5)),
        ],
        [
            (7, 2, 0.8, march_timestamp(1)),
            (5, 6, 0.1, march_timestamp(9)),
            (9, 9, 1.0, march_timestamp(9)),
            (9, None, 1.0, march_timestamp(9)),
        ],
    ]
    deliver(
        lambda stream_df, checkpoint_dir: clusters.start_clustering(
            stream_df, output, checkpoint_dir
        ),
        batches,
        PAIR_SCORE_SCHEMA,
    )
    first_match_times = {
        1: march_timestamp(5),
        2: march_timestamp(1),
        5: march_timestamp(5),
        6: march_timestamp(5),
        7: march_timestamp(1),
    }
    expected = [
        (record_id, 1, matched_at)
        for record_id, matched_at in first_match_times.items()
    ]
    assert_rows(clusters.cluster_table(spark, output).read(), expected)
