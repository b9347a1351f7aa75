"""Size limits that control how work is partitioned or whether it runs. They never alter results."""

import sys
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive size limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be positive, not {value}")
        return value


# Target rows per side of a tile; larger blocks are split into multiple tiles.
TILE_ROWS = Limit("spark.firmfold.tileRows", 2_048)

# Maximum edges a task may traverse in memory; larger graphs are contracted or partitioned first.
TASK_EDGES = Limit("spark.firmfold.taskEdges", 1_000_000)

# Maximum rows a task may receive for one join key; keys with more rows are salted.
KEY_ROWS = Limit("spark.firmfold.keyRows", 20_000)

# Partition count for a new batch-updated table; each batch reads only the affected partitions.
TABLE_BUCKETS = Limit("spark.firmfold.tableBuckets", 8)

# Maximum pairs per blocking rule. A run that would exceed this fails before comparing them.
MAX_PAIRS = Limit("spark.firmfold.maxPairs", sys.maxsize)
