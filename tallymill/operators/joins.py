"""Skew-aware joins between fact and dimension tables.

Dimensions within ``spark.sql.autoBroadcastJoinThreshold`` are broadcast, so the fact table is not
shuffled. Otherwise both sides are shuffled, and hot keys are salted to spread them across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, pmod, sequence, when

from tallymill.operators.sizes import estimated_bytes, is_small
from tallymill.session import get_shuffle_partitions
from tallymill.sources.scratch import Snapshot

# Minimum fraction of rows for a key to count as hot, which caps the number of hot keys at 1,000.
MIN_HOT_KEY_FRACTION = 0.001
# Salts are hash-partitioned, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 4

_MIN_SAMPLE_BYTES = 2 * 1024**2
_MIN_SAMPLE_FRACTION = 0.001


@dataclass(frozen=True)
class SaltedKey:
    """A join key whose ``hot`` values are each split across ``salts`` buckets.

    The choice of hot values affects only partition balance, never the join result.
    """

    name: str
    hot: tuple[Any, ...] = ()
    salts: int = 1

    @classmethod
    def measure(cls, fact_df: DataFrame, name: str) -> SaltedKey:
        """Detect hot keys, including null, that would each fill half a shuffle partition or more."""
        if is_small(fact_df):
            return cls(name)
        num_partitions = get_shuffle_partitions(fact_df.sparkSession)
        keys_df = fact_df.select(name)
        fraction = min(
            max(
                _MIN_SAMPLE_BYTES / max(estimated_bytes(keys_df), 1),
                _MIN_SAMPLE_FRACTION,
            ),
            1.0,
        )
        counts_df = keys_df.sample(fraction, seed=0).groupBy(name).count()
        threshold = counts_df.agg(F.sum("count")).scalar() * max(
            0.5 / num_partitions, MIN_HOT_KEY_FRACTION
        )
        hot_keys = counts_df.filter(col("count") >= threshold).collect()
        return cls(
            name,
            tuple(row[name] for row in hot_keys),
            num_partitions * SALTS_PER_PARTITION,
        )

    @property
    def columns(self) -> list[str]:
        """The columns to join or partition on."""
        return [self.name, self._salt] if self.hot else [self.name]

    def spread(self, fact_df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Salt the fact table. Hashing ``hash_cols`` keeps the salt deterministic across retries."""
        if not self.hot:
            return fact_df
        return fact_df.withColumn(
            self._salt, pmod(F.hash(*hash_cols), self._salts_of_row())
        )

    def join(
        self, salted_df: DataFrame, dim_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted facts to a dimension, replicating its hot-key rows once per salt."""
        if not self.hot:
            return salted_df.join(dim_df, self.name, how)
        salt_values = explode(sequence(lit(0), self._salts_of_row() - 1))
        replicated_df = dim_df.withColumn(self._salt, salt_values)
        return salted_df.join(replicated_df, self.columns, how).drop(self._salt)

    @property
    def _salt(self) -> str:
        return f"_{self.name}_salt"

    def _salts_of_row(self) -> Column:
        key = col(self.name)
        return when(key.isin(*self.hot) | key.isNull(), self.salts).otherwise(1)


def star_join(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    broadcast: bool = True,
) -> DataFrame:
    """Join the fact table to ``dimensions``, which maps each join key to a table unique on it.

    ``how`` is inner, left, semi or anti. Hot keys are salted with a hash of the whole fact row, so
    pass only the required columns and include an ID column.

    Every broadcast passes through the driver. Disable ``broadcast`` when a job joins many tables
    that grow with its input.
    """
    joined_df = fact_df
    for join_key, dim_df in dimensions.items():
        use_broadcast = broadcast and is_small(dim_df)
        salted_key = (
            SaltedKey(join_key)
            if use_broadcast
            else SaltedKey.measure(fact_df, join_key)
        )
        hinted_df = dim_df if broadcast else dim_df.hint("merge")
        joined_df = salted_key.join(
            salted_key.spread(joined_df, fact_df.columns), hinted_df, how
        )
    return joined_df


def filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return rows whose ID is in ``ids_df``, a single column of distinct integers.

    The ID range is pushed down to the scan as a filter. When IDs increase over time, this skips the
    older files of a wide table.
    """
    (id_column,) = ids_df.columns
    snapshot = Snapshot(
        ids_df, "wanted-ids", first=F.min(id_column), last=F.max(id_column)
    )
    in_range_df = df.filter(
        col(id_column).between(snapshot.figures["first"], snapshot.figures["last"])
    )
    return star_join(in_range_df, {id_column: snapshot.rows}, "semi")


def flag_parent_matches(
    fact_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``has_<key>`` flag per foreign key, true if the value exists in its parent table.

    For a large parent, orphan keys are first computed from the fact table's distinct keys. There
    are usually few enough to broadcast, which avoids shuffling the fact table.
    """
    lookups, flags = {}, {}
    for key, parent_df in parents.items():
        flag_col = f"has_{key}"
        is_matched = isnotnull(f"has_{key}")
        lookup_df = parent_df.select(key)
        if is_small(lookup_df):
            flags[flag_col] = is_matched
        else:
            orphans_df = fact_df.select(key).distinct().join(lookup_df, key, "anti")
            lookup_df = Snapshot(orphans_df, "orphans").rows
            flags[flag_col] = ~is_matched & isnotnull(key)
        lookups[key] = lookup_df.withColumn(flag_col, lit(True))
    return star_join(fact_df, lookups, "left").withColumns(flags)
