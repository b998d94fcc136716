"""Set-based equivalents of a database's upserts and conditional inserts.

``stored`` and ``changes`` must each be unique by key. Validate and deduplicate a raw batch with
``split_by_key_validity`` and ``latest_per_key`` first, which also prevents join skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from tallymill.operators.sizes import is_small


def split_by_key_validity(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with no null key column and rejected rows with a ``reject_reason``."""
    has_key = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    reason = coalesce(*(when(isnull(key), f"missing_{key}") for key in keys))
    return df.filter(has_key), df.filter(~has_key).withColumn("reject_reason", reason)


def get_new_rows(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``changes`` whose key is not in ``stored``."""
    existing_keys = stored.select(*keys)
    if not is_small(existing_keys) and is_small(changes.select(*keys)):
        # An anti join cannot broadcast its left side and would shuffle every stored key.
        existing_keys = existing_keys.join(changes, list(keys), "semi")
    return changes.join(existing_keys, list(keys), "anti")


def split_by_changed_key(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored`` into rows with and without a null-safe key match in ``changes``."""
    changed_keys = changes.selectExpr(*(f"`{key}` AS `_changed_{key}`" for key in keys))
    same_key = expr(" AND ".join(f"`{key}` <=> `_changed_{key}`" for key in keys))
    return stored.join(changed_keys, same_key, "semi"), stored.join(
        changed_keys, same_key, "anti"
    )


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert rows with new keys and overwrite all columns of rows with existing keys."""
    _, unchanged = split_by_changed_key(stored, changes, keys)
    return unchanged.unionByName(changes.select(*stored.columns))


def upsert_columns(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    version: Sequence[str] = (),
) -> DataFrame:
    """Upsert only ``columns``, including nulls. Other columns are preserved, or null on insert.

    With ``version`` columns, a change applies only if its version is at least the stored one, with
    nulls sorting lowest. This makes applying batches idempotent and order-independent.
    """
    update_cols = list(dict.fromkeys([*columns, *version]))
    incoming = changes.select(*keys, struct(*update_cols).alias("_new"))
    use_new = col("_new").isNotNull()
    if version:
        use_new &= struct(*(f"_new.{name}" for name in version)) >= struct(*version)
    merged_cols = {
        name: when(use_new, col(f"_new.{name}")).otherwise(col(name))
        for name in update_cols
    }
    return (
        stored.join(incoming, list(keys), "full")
        .withColumns(merged_cols)
        .select(*stored.columns)
    )


def flag_inserts(
    stored: DataFrame, records: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``is_inserted``, true for records that ``INSERT ... ON CONFLICT DO NOTHING`` would add.

    ``records`` may contain duplicate keys, but must have a ``reject_reason`` column and be unique
    by ``order_by``. The first non-rejected record for each key not in ``stored`` is flagged.
    """
    sort_key = struct(*order_by)
    valid = records.filter(isnull("reject_reason"))
    inserts = get_new_rows(
        stored, valid.groupBy(*keys).agg(F.min(sort_key).alias("_first")), keys
    )
    # Join on the ordering columns instead of the key to avoid skew from hot or null keys.
    insert_flags = inserts.select("_first.*", lit(True).alias("is_inserted"))
    return records.join(insert_flags, list(order_by), "left").fillna(
        {"is_inserted": False}
    )


def get_high_watermark(df: DataFrame, column: str) -> str | None:
    """Return the maximum of ``column``, if any, as a string to avoid time zone conversion."""
    return df.agg(F.max(column).cast("string")).first()[0]


def filter_after_watermark(
    df: DataFrame, column: str, watermark: str | None
) -> DataFrame:
    """Return rows strictly after ``watermark``, or all if it is None. Allows predicate pushdown."""
    if watermark is None:
        return df
    return df.filter(col(column) > lit(watermark).cast(df.schema[column].dataType))
