"""Spark session settings for the size thresholds at which operators switch execution strategy.

No setting affects which rows are used. Iterative solvers match the direct ones within their convergence tolerance.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    """An integer session setting with its default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of `df`, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum item count for which every task holds an item-item matrix in memory (32 MiB at the default).
MAX_DENSE_ITEMS = Setting("spark.corater.maxDenseItems", 2048)

# Maximum row count for broadcasting a lookup table with a few numeric columns.
MAX_BROADCAST_ROWS = Setting("spark.corater.maxBroadcastRows", 1_000_000)

# Side length of the square tiles used to partition pairwise computations.
TILE_ROWS = Setting("spark.corater.tileRows", 256)

# Maximum total file size for which a parsed copy of verified recommendation lists is kept, to avoid reparsing.
MAX_COPIED_BYTES = Setting("spark.corater.maxCopiedBytes", 1 << 26)
