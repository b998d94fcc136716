"""Helpers for conforming DataFrames to a declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tallymill.functions.numbers import nan_to_null


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Validate that ``df`` has all required columns and return it unchanged."""
    existing_columns = set(df.columns)
    missing = [name for name in required_columns if name not in existing_columns]
    if missing:
        raise MissingColumnsError(f"Required columns are absent: {', '.join(missing)}")
    return df


def conform(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly ``columns``, in order, and cast each to its SQL type."""
    casts = [
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in columns.items()
    ]
    return require_columns(df, columns).selectExpr(*casts)


def fill_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill nulls with each column's default, adding the column if it is missing."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: coalesce(name, default) if name in existing_columns else default
            for name, default in defaults.items()
        }
    )


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    replacements = {
        name: nan_to_null(name).cast(data_type)
        for name, data_type in df.dtypes
        if data_type in ("double", "float")
    }
    return df.withColumns(replacements) if replacements else df


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
