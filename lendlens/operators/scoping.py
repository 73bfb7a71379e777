"""Filter large tables to the keys that a job processes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from lendlens.functions.expressions import quoted

# A broadcast hash table of this many 64-bit keys takes about 100 MB on each executor.
BROADCAST_KEY_LIMIT = 2_000_000

# In a shuffle join, salting spreads the rows of one key across up to this many tasks.
SALT_BUCKETS = 4096

# Requested keys: a short explicit list, or a DataFrame containing the key column.
Keys = Sequence[int] | DataFrame


class KeyScope:
    """A set of join keys, counted once to decide whether it is small enough to broadcast."""

    def __init__(
        self, df: DataFrame, key: str, broadcast_limit: int = BROADCAST_KEY_LIMIT
    ):
        self.key = key
        self.keys = df.select(key)
        self.is_small = self.keys.count() <= broadcast_limit

    def restrict(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        """Filter ``df`` to the keys in scope using a left semi join.

        If ``df`` has skewed keys, pass a unique ID column as ``row_id``. A scope too large to
        broadcast is then joined on the key and a salt derived from that ID.
        """
        if self.is_small:
            filtered = df.join(broadcast(self.keys), self.key, "left_semi")
        elif row_id is None:
            filtered = df.join(self.keys.distinct(), self.key, "left_semi")
        else:
            salted = df.withColumn("_salt", pmod(xxhash64(row_id), lit(SALT_BUCKETS)))
            salted_keys = self.restrict(salted.select(self.key, "_salt").distinct())
            filtered = salted.join(salted_keys, [self.key, "_salt"], "left_semi")
        return filtered.selectExpr(*map(quoted, df.columns))

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Drop out-of-scope rows if that needs no shuffle; otherwise defer to a later join."""
        return self.restrict(df) if self.is_small else df


def filter_by_keys(
    df: DataFrame, key: str, keys: Keys, row_id: str | None = None
) -> DataFrame:
    """Filter to ``keys`` without duplicating rows. A list of keys allows predicate pushdown."""
    if isinstance(keys, DataFrame):
        return KeyScope(keys, key).restrict(df, row_id)
    return df.filter(col(key).isin(list(keys)))
