"""Size thresholds above which jobs switch from their simplest plan to a more finely partitioned one.

Each can be overridden through its Spark config key. They affect execution plans, never results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """An integer threshold with a Spark config key and a default value."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of `df`, or the default if unset."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = Limit("spark.scenelake.broadcastRows", 500_000)

# Maximum rows per join key sent to a single task in a salted join.
ROWS_PER_KEY = Limit("spark.scenelake.rowsPerKey", 20_000)

# Maximum scenes per tile processed by a single task in time-series operations.
SCENES_PER_SLICE = Limit("spark.scenelake.scenesPerSlice", 5_000)

# Maximum cells per raster strip in column-wise operations, unless a single raster column exceeds it.
CELLS_PER_STRIP = Limit("spark.scenelake.cellsPerStrip", 250_000)

# Maximum graph edges that a task contracts at a time.
EDGES_PER_TASK = Limit("spark.scenelake.edgesPerTask", 1_000_000)
