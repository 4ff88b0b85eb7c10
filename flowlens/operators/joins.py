"""Joins for skewed data, where one key, such as an exchange's hot wallet, may account for a large share of the rows.

The lookup table's size is measured first. If it fits the broadcast limit, the skewed side isn't shuffled at all.
Otherwise hot keys are salted to spread their rows across tasks, and only those keys' lookup rows are replicated.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.sources.scratch import total_bytes_agg

BROADCAST_LIMIT_CONFIG_KEY = "spark.flowlens.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_ROWS_PER_TASK = 250_000
_SAMPLE_FRACTION = 0.01
_HOT_KEYS_PER_TASK = 4

# A Bloom filter is broadcast as one row per 64-bit word. Too many keys per word saturate the filter.
_FILTER_ROW_BYTES = 48
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def measure_size_bytes(df: DataFrame) -> int:
    """Scan the DataFrame to measure its in-memory size in bytes."""
    return df.agg(total_bytes_agg(df.schema)).first()[0]


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, or -1 if broadcast joins are disabled in the session."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))


def can_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes fit within the broadcast limit."""
    return size <= get_broadcast_limit(spark)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed to use all cores and to sort or aggregate this many narrow rows in memory."""
    return max(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK + 1)


class BloomFilter:
    """A Bloom filter over about ``num_keys`` single-column ``keys``, to rule out rows without shuffling them.

    The filter never exceeds the broadcast limit. An undersized filter has more false positives, or matches every row,
    which only affects how many rows reach the exact join.
    """

    def __init__(self, keys: DataFrame, num_keys: int):
        self._keys = keys
        self._words = min(
            num_keys // _KEYS_PER_WORD + 1,
            get_broadcast_limit(keys.sparkSession) // _FILTER_ROW_BYTES,
        )
        self._is_selective = num_keys < self._words * _MAX_KEYS_PER_WORD

    def _place(self, key_col: str) -> tuple[Column, Column]:
        """Hash a key to its word index and its bitmask within that word."""
        bitmask_expr = " | ".join(
            f"shiftleft(1L, hash({seed}, {key_col}) & 63)"
            for seed in range(_BITS_PER_KEY)
        )
        return F.pmod(F.xxhash64(key_col), F.lit(self._words)).alias("_word"), F.expr(
            bitmask_expr
        )

    def mark(self, rows: DataFrame, key_col: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, true where ``key_col`` might be in the filter. False positives are possible."""
        if not self._is_selective:
            return rows.withColumn(flag_col, F.lit(True))
        word_index, bitmask = self._place(self._keys.columns[0])
        filter_df = F.broadcast(
            self._keys.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
        )
        word_index, bitmask = self._place(key_col)
        joined_df = rows.select("*", word_index).join(filter_df, "_word", "left")
        return joined_df.withColumn(
            flag_col, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        ).drop("_word", "_bits")


class HotKeys:
    """Detects and salts hot keys: values in ``keys`` that would each fill at least a quarter of a shuffle partition.

    Detection runs on a sample, only when salting is needed, and finds at most four keys per shuffle partition.
    Sampling affects partitioning but not results: a missed hot key is joined unsalted.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys

    @cached_property
    def hashes(self) -> list[int]:
        """The ``xxhash64`` of each hot key."""
        sample = self._keys.sample(_SAMPLE_FRACTION, seed=0).select(
            F.xxhash64(*self._keys.columns).alias("key")
        )
        max_hot_keys = _HOT_KEYS_PER_TASK * self._salts
        counts = sample.rollup("key").count().filter("count > 1")
        top_counts = dict(counts.orderBy(F.desc("count"), "key").take(max_hot_keys + 1))
        sample_size = top_counts.pop(None, 0)
        return [
            key
            for key, count in top_counts.items()
            if count * max_hot_keys >= sample_size
        ]

    @cached_property
    def _salts(self) -> int:
        return int(self._keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def is_hot(self, on: Sequence[str]) -> Column:
        """Return a predicate that is true where the ``on`` columns form a hot key."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return (
            F.expr(f"xxhash64({', '.join(on)}) IN ({hash_literals})")
            if hash_literals
            else F.lit(False)
        )

    def deal(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Salt hot keys by source partition ID, which spreads even identical rows and is stable across retries."""
        return rows.withColumn(
            "_salt",
            F.when(self.is_hot(on), F.spark_partition_id() % self._salts).otherwise(0),
        )

    def gather(
        self,
        rows: DataFrame,
        on: Sequence[str],
        salt_columns: Sequence[str],
        num_partitions: int,
    ) -> DataFrame:
        """Repartition by key and salt. Hot keys are salted by hashing ``salt_columns``, co-locating equal values."""
        num_salts = F.when(self.is_hot(on), self._salts).otherwise(1)
        return rows.withColumn(
            "_salt", F.pmod(F.hash(*salt_columns), num_salts)
        ).repartition(num_partitions, *on, "_salt")

    def copy(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Replicate the lookup rows of hot keys once per salt value."""
        max_salt = F.when(self.is_hot(on), self._salts - 1).otherwise(0)
        return lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Perform a salted join of the skewed ``rows`` with a ``lookup_df`` that has few rows per key."""
        return (
            self.deal(rows, on)
            .join(self.copy(lookup_df, on), [*on, "_salt"], how)
            .drop("_salt")
        )


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    size: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup_df`` that has few rows per key, using a broadcast or salted join.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass the lookup table's ``size`` in bytes or the
    ``hot`` keys if they are already known.
    """
    if can_broadcast(
        rows.sparkSession, measure_size_bytes(lookup_df) if size is None else size
    ):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return (hot or HotKeys(rows.select(*on))).join(rows, lookup_df, on, how)


class RepeatedJoin:
    """An inner ``skew_join`` of the same rows with successive lookup tables, as in an iterative graph traversal.

    The rows are salted, shuffled and sorted at most once, the first time a lookup table is too large to broadcast. The
    result is cached until the ``with`` block exits, and Spark recomputes any partitions lost to executor failure.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._rows = rows
        self._on = list(on)
        self._hot = HotKeys(rows.select(*on))
        self._arranged: DataFrame | None = None

    def __call__(self, lookup_df: DataFrame, size: int) -> DataFrame:
        if can_broadcast(lookup_df.sparkSession, size):
            return self._rows.join(F.broadcast(lookup_df), self._on)
        # Omit the salt if there are no hot keys: it is a constant, and Spark doesn't reuse partitioning on a constant.
        join_keys = [*self._on, "_salt"] if self._hot.hashes else self._on
        if self._arranged is None:
            self._arranged = (
                self._hot.deal(self._rows, self._on)
                .repartition(*join_keys)
                .sortWithinPartitions(*join_keys)
                .cache()
            )
        return self._arranged.join(self._hot.copy(lookup_df, self._on), join_keys).drop(
            "_salt"
        )

    def __enter__(self) -> "RepeatedJoin":
        return self

    def __exit__(self, *_: object) -> None:
        if self._arranged is not None:
            self._arranged.unpersist()
