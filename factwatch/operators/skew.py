"""Skew-aware joins and row replication that keep tasks balanced when the data has hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

_BUCKETS = 4096

# Below this row count, processing a key in a single task is cheaper than salting it.
MIN_HOT_ROWS = 100_000

# Lookup tables with a measured size up to this threshold are broadcast.
MAX_BROADCAST_BYTES = 32 * 2**20

COPIES_PER_TASK = 250_000


@dataclass(frozen=True)
class KeySalting:
    """Salt factors that determine how many tasks each hot key is spread across in a join.

    Keys are counted in 4096 hash buckets, which bounds the data collected to the driver and needs
    only a scan of the key columns with minimal shuffle. Hot buckets are split into chunks of twice
    the average bucket size, so replication grows the lookup side by about 50% at worst.
    """

    keys: Sequence[str]
    pieces: Mapping[int, int]

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], min_hot_rows: int
    ) -> KeySalting:
        """Compute salt factors from the row count per hash bucket. Triggers a Spark job."""
        buckets = (
            rows.select(_hash_bucket(keys).alias("bucket")).rollup("bucket").count()
        )
        counts = dict(buckets.filter(col("count") > min_hot_rows).collect())
        target_size = max(min_hot_rows, 2 * counts.pop(None, 0) / _BUCKETS)
        hot_buckets = {bucket: n for bucket, n in counts.items() if n > target_size}
        return cls(
            keys,
            {bucket: math.ceil(n / target_size) for bucket, n in hot_buckets.items()},
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into hot-bucket rows and the rest. With no hot buckets, only one side is read."""
        is_hot = (
            _hash_bucket(self.keys).isin(*self.pieces) if self.pieces else lit(False)
        )
        return rows.filter(is_hot), rows.filter(~is_hot)

    def join(
        self, rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join. `on` must include the measured keys."""
        if not self.pieces:
            return rows.join(lookup, list(on), how)
        # Salting by partition ID also spreads exact duplicates and is stable across task retries.
        salted, replicated = self.salted(rows, lookup, spark_partition_id())
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")

    def salted(
        self, rows: DataFrame, lookup: DataFrame, by: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return both join sides with a `_salt` column that must be added to the join keys.

        Hot-key rows are salted using the integer `by`, and lookup rows are replicated per salt.
        """
        buckets = lit(list(self.pieces))
        factors = lit(list(self.pieces.values()))
        factor_by_bucket = map_from_arrays(
            buckets.cast("array<int>"), factors.cast("array<int>")
        )

        def get_salt_factor(keys: Sequence[Column | str]) -> Column:
            return coalesce(
                try_element_at(factor_by_bucket, _hash_bucket(keys)), lit(1)
            )

        salted = rows.withColumn("_salt", pmod(by, get_salt_factor(self.keys)))
        # Align the key types, because equal values of different types hash differently.
        cast_keys = [col(key).try_cast(rows.schema[key].dataType) for key in self.keys]
        salts = sequence(lit(0), get_salt_factor(cast_keys) - 1)
        return salted, lookup.withColumn("_salt", explode(salts))


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_bytes: float = math.inf,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    If `lookup_bytes` is small enough to broadcast, `rows` is neither counted nor shuffled.
    Otherwise hot keys are salted, and Spark may still broadcast based on its own size estimate.
    """
    if can_broadcast(lookup_bytes):
        return rows.join(broadcast(lookup), list(on), how)
    return KeySalting.measure(rows, on, MIN_HOT_ROWS).join(rows, lookup, on, how)


def can_broadcast(n_bytes: float) -> bool:
    """Return whether a measured size is within the broadcast threshold."""
    return n_bytes <= MAX_BROADCAST_BYTES


def estimate_text_bytes(names: Sequence[str]) -> Column:
    """Return an aggregate giving an upper bound on the size of rows with these string columns."""
    padding_and_offsets = 16 * (len(names) + 2)
    return F.sum(octet_length(concat_ws("", *names)) + padding_and_offsets)


def replicate_rows(rows: DataFrame, count_col: str, total_copies: int) -> DataFrame:
    """Repeat each row `count_col` times. The counts must be positive and sum to `total_copies`.

    Rows with large counts are replicated across multiple tasks.
    """
    remaining = explode(sequence(count_col, lit(1), lit(-COPIES_PER_TASK)))
    batches = rows.withColumn(count_col, remaining).repartition(
        total_copies // COPIES_PER_TASK + 1
    )
    copies = explode(sequence(lit(1), least(count_col, lit(COPIES_PER_TASK))))
    return batches.withColumn(count_col, copies).drop(count_col)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work, only if there are fewer partitions than cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows


def _hash_bucket(keys: Sequence[Column | str]) -> Column:
    return pmod(xxhash64(*keys), lit(_BUCKETS)).cast("int")
