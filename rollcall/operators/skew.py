"""Salted joins for data with skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
Here one side is usually an aggregate, so hot keys are detected first and salted explicitly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.lookups import lookup_number
from rollcall.session import get_shuffle_partitions

# Keys whose row count exceeds this threshold are split across tasks. Configurable per session.
HOT_KEY_THRESHOLD_SETTING = "spark.rollcall.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000
# A key outside the top 1,000 holds under 0.1% of the rows, so it is not treated as hot.
_MAX_HOT_KEYS = 1_000
# Splits are hash-partitioned, so the load is balanced only if each task gets several.
_SPLITS_PER_TASK = 4
_SALT = "__salt"


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. ``parts`` maps each key's hash to its salt bucket count."""

    keys: tuple[str, ...]
    parts: Mapping[int, int]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        limit: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys by counting rows per key, skipping the scan if ``row_count`` rules them out."""
        limit = get_hot_key_threshold(df) if limit is None else limit
        if row_count is not None and row_count <= limit:
            return cls(tuple(keys), {})
        key_counts = df.groupBy(F.xxhash64(*keys).alias("hash")).count()
        top_keys = (
            key_counts.where(F.col("count") > limit)
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        max_splits = get_split_count(df)
        salt_counts = {
            key_hash: min(_SPLITS_PER_TASK * ceil(count / limit), max_splits)
            for key_hash, count in top_keys
        }
        return cls(tuple(keys), salt_counts)

    def __bool__(self) -> bool:
        return bool(self.parts)

    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(*self.parts)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join on the keys, salting hot keys and replicating their lookup rows for each salt value.

        The ``salt_by`` columns should distinguish rows within a hot key. The salt is their hash
        rather than a random value, so retried tasks partition rows identically. Unmatched lookup
        rows can't be preserved: ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        if not self:
            return df.join(lookup, list(self.keys), how)
        num_salts = F.when(
            self.is_hot(), lookup_number(self.parts, F.xxhash64(*self.keys))
        ).otherwise(1)
        salted = df.withColumn(_SALT, F.pmod(F.xxhash64(*salt_by), num_salts))
        # Align the join key types, since equal numbers of different types hash differently.
        aligned_lookup = lookup.withColumns(
            {k: F.col(k).cast(df.schema[k].dataType) for k in self.keys}
        )
        replicated_lookup = aligned_lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated_lookup, [*self.keys, _SALT], how).drop(_SALT)


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count above which a key is considered hot."""
    return int(
        df.sparkSession.conf.get(
            HOT_KEY_THRESHOLD_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD)
        )
    )


def get_split_count(df: DataFrame) -> int:
    """Return the number of splits needed to spread rows across all shuffle partitions."""
    return _SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting any hot keys detected in ``df``. See `HotKeys.join`."""
    return HotKeys.find(df, join_keys, row_count).join(df, lookup, salt_by, how)
