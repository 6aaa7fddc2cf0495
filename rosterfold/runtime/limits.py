"""Size thresholds at which operators switch execution strategy.

Each is a Spark setting, and none affects results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A Spark configuration key and its default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of `df`, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Ordered window partitions with more rows than this are split into chunks.
MAX_WINDOW_ROWS = Limit("spark.rosterfold.maxWindowRows", 250_000)
# In a salted pair-generating join, each side gets one salt bucket per this many rows of a key.
ROWS_PER_SALT = Limit("spark.rosterfold.rowsPerSalt", 200)
# When only pair counts are needed, keys that produce more pairs than this are not enumerated.
MAX_LISTED_PAIRS = Limit("spark.rosterfold.maxListedPairs", 40_000)
# A block switches to more selective signatures when more names than this share a signature.
MAX_NAMES_PER_SIGNATURE = Limit("spark.rosterfold.maxNamesPerSignature", 200)
# Teams with more members and agents than this are matched by key joins instead of in one task.
MAX_GATHERED_TEAM_PEOPLE = Limit("spark.rosterfold.maxGatheredTeamPeople", 2_000)
# The keys of a batch with at most this many rows may be broadcast, at 8 bytes each.
MAX_BROADCAST_BATCH_ROWS = Limit("spark.rosterfold.maxBroadcastBatchRows", 1_000_000)
# Below this size, shuffling a table is faster than pre-filtering it by a batch's keys.
MIN_NARROWED_TABLE_BYTES = Limit("spark.rosterfold.minNarrowedTableBytes", 256 * 2**20)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on file sizes. No job is triggered."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
