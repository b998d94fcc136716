"""DataFrame helpers for skew-safe joins and for checkpointing multi-stage jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallymill.functions.parsing import evaluate_once
from tallymill.operators.sizes import is_small
from tallymill.sources.scratch import Snapshot

ROWS_PER_SALT = 200
# Keys beyond this limit each hold less than 1/10,000 of the rows and are joined without salting.
MAX_HOT_KEYS = 10_000

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_scopes: dict[SparkSession, tuple[int, str]] = {}
_active_scopes_lock = Lock()


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as it finishes.

    Contexts may overlap across threads. The last one to exit restores the original setting.
    """
    with _active_scopes_lock:
        ref_count, original = _active_scopes.get(spark) or (
            0,
            spark.conf.get(_CLEANUP_SETTING),
        )
        _active_scopes[spark] = ref_count + 1, original
        spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _active_scopes_lock:
            ref_count, _ = _active_scopes.pop(spark)
            if ref_count > 1:
                _active_scopes[spark] = ref_count - 1, original
            else:
                spark.conf.set(_CLEANUP_SETTING, original)


def checkpoint(rows: DataFrame, label: str, **aggregates: Column) -> Snapshot:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files."""
    with freeing_shuffle_files(rows.sparkSession):
        return Snapshot(rows, label, **aggregates)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_udf_columns(
    rows: DataFrame,
    udf_expr: Column,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns derived from a Python UDF, preventing later filters from re-evaluating it."""
    result_col = unique_column_name(rows, "result")
    result_df = rows.withColumn(result_col, evaluate_once(udf_expr))
    return result_df.withColumns(derive_columns(col(result_col))).drop(result_col)


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Join a table unique on ``key``, broadcasting within Spark's threshold or else salting."""
    if is_small(lookup_df):
        return _join(rows, lookup_df, [key], how)
    return salted_join(rows, lookup_df, key, how, strategy)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    strategy: str = "merge",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join a table unique on ``key``, salting each hot key in proportion to its row count.

    The salt is derived from a row's integer columns and input partition ID, so even duplicate rows
    are distributed and task retries are deterministic. ``strategy`` is a join hint. Keys are
    counted in a separate pass; supply ``counted`` if it has the keys and is cheaper than ``rows``.
    """
    hot_key_col = unique_column_name(rows, "hot_key")
    salt_col = unique_column_name(rows, "salt")
    hot_keys_df = (
        (rows if counted is None else counted)
        .groupBy(col(key).alias(hot_key_col))
        .agg(ceil(count("*") / ROWS_PER_SALT).alias(salt_col))
        .filter(col(salt_col) > 1)
        .orderBy(desc(salt_col), hot_key_col)
        .limit(MAX_HOT_KEYS)
    )
    n_salts = coalesce(salt_col, lit(1))

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.join(
            broadcast(hot_keys_df), col(key).eqNullSafe(col(hot_key_col)), "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(hot_key_col)

    int_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    row_hash = xxhash64(spark_partition_id(), *filter(str.isidentifier, int_cols))
    salted_df = with_salt(rows, pmod(row_hash, n_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return _join(salted_df, replicated_df.hint(strategy), [key, salt_col], how).drop(
        salt_col
    )


def with_group_aggregates(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this lets a group span partitions."""
    agg_df = rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(rows, agg_df, key)


def _join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order of ``rows``."""
    aliases = {key: unique_column_name(rows, f"table_{key}") for key in keys}
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
