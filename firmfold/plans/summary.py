"""Summary statistics for a run, returned to the caller as plain Python values."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.columns import CLUSTER
from firmfold.model import Model
from firmfold.settings import Settings

# The size threshold for a giant cluster is this fraction of all records, clamped to these bounds.
_GIANT_SHARE = 0.01
_NEVER_GIANT_BELOW = 50
_ALWAYS_GIANT_FROM = 100_000


@dataclass(frozen=True)
class RunSummary:
    """Summary statistics for a deduplication run.

    passing_levels: for each comparison, the levels (highest first) at which a pair meets the
        threshold, assuming full agreement on all other comparisons.
    """

    threshold: float
    passing_levels: dict[str, list[int]]
    total_records: int
    clusters: int
    largest_cluster: int

    @property
    def avg_cluster_size(self) -> float:
        return self.total_records / max(self.clusters, 1)

    @property
    def has_giant_cluster(self) -> bool:
        """Whether the largest cluster is large enough to suggest a chain of false matches."""
        size_threshold = _GIANT_SHARE * self.total_records
        return self.largest_cluster >= min(
            max(size_threshold, _NEVER_GIANT_BELOW), _ALWAYS_GIANT_FROM
        )

    def __str__(self) -> str:
        return (
            f"{self.total_records} records in {self.clusters} clusters (average size "
            f"{self.avg_cluster_size:.2f}, largest {self.largest_cluster}) at threshold "
            f"{self.threshold}, which these levels pass: {self.passing_levels}"
        )


def summarise_run(
    result: DataFrame, model: Model, settings: Settings, threshold: float
) -> RunSummary:
    passing_patterns = model.passing(settings.comparisons, threshold)
    max_levels = [len(comparison.levels) - 1 for comparison in settings.comparisons]
    passing_levels = {
        comparison.name: [
            gamma
            for gamma in range(max_levels[i], -1, -1)
            if (*max_levels[:i], gamma, *max_levels[i + 1 :]) in passing_patterns
        ]
        for i, comparison in enumerate(settings.comparisons)
    }
    cluster_sizes = result.groupBy(CLUSTER).count()
    stats = cluster_sizes.agg(F.sum("count"), F.count("*"), F.max("count")).first()
    return RunSummary(threshold, passing_levels, *(value or 0 for value in stats))
