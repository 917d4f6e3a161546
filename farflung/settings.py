"""Size thresholds for choosing an execution strategy. They never affect exact results."""

from enum import Enum

from pyspark.sql import DataFrame

# Random seed used when the caller does not provide one.
DEFAULT_SEED = 1237784


class Limit(Enum):
    """A Spark session config key and its default value."""

    BROADCAST_BYTES = ("spark.farflung.broadcastBytes", 64 << 20)
    BROADCAST_ROWS = ("spark.farflung.broadcastRows", 400_000)
    BLOCK_ROWS = ("spark.farflung.blockRows", 8192)
    BLOCK_BYTES = ("spark.farflung.blockBytes", 4 << 20)
    DISTRICT_BYTES = ("spark.farflung.districtBytes", 192 << 20)
    TIER_ROWS = ("spark.farflung.tierRows", 8_000_000)

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default if unset."""
        key, default = self.value
        return int(df.sparkSession.conf.get(key, str(default)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def validate_positive(**values: int) -> None:
    """Raise ``ValueError`` if any keyword argument is less than 1."""
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")
