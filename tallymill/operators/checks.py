"""Data quality checks that query for violations of database-style constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallymill.functions.numbers import sum_or_zero
from tallymill.operators.statistics import count_by


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    return count_by(df.dropna(subset=list(keys)), keys, "row_count").filter(
        "row_count > 1"
    )


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[Any]) -> DataFrame:
    """Return values not in ``accepted`` with their ``row_count``. Nulls are allowed."""
    is_invalid = AcceptedValues(column, tuple(accepted)).concerns()
    return count_by(df.filter(is_invalid), [column], "row_count")


def orphan_keys(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null ``column`` values missing from ``parent_df``, with an ``orphan_rows`` count.

    Child rows are aggregated by key before the join, so a hot key contributes only one row.
    """
    counts_df = count_by(child_df.dropna(subset=[column]), [column], "orphan_rows")
    return counts_df.join(
        parent_df.select(col(parent_key).alias(column)), column, "anti"
    )


@dataclass(frozen=True)
class Unique:
    """Reports one failure for each distinct non-null value that is duplicated."""

    column: str
    name: ClassVar[str] = "unique"

    def concerns(self) -> Column:
        return isnotnull(self.column)

    def failures(self, occurrences: Column) -> Column:
        return (occurrences > 1).cast("bigint")


@dataclass(frozen=True)
class NotNull:
    """Reports one failure for each row where the column is null."""

    column: str
    name: ClassVar[str] = "not_null"

    def concerns(self) -> Column:
        return isnull(self.column)

    def failures(self, occurrences: Column) -> Column:
        return occurrences


@dataclass(frozen=True)
class AcceptedValues:
    """Reports one failure for each distinct non-null value not in ``accepted``."""

    column: str
    accepted: tuple[Any, ...]
    name: ClassVar[str] = "accepted_values"

    def concerns(self) -> Column:
        return isnotnull(self.column) & ~col(self.column).isin(*self.accepted)

    def failures(self, occurrences: Column) -> Column:
        return (occurrences > 0).cast("bigint")


Check = Unique | NotNull | AcceptedValues


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``column_name``, ``test_name``, ``failures`` and ``passed``.

    Each check provides a row predicate and converts per-value counts into failure counts. This
    lets all checks on a table share one scan and one shuffle.
    """
    check_structs = [
        when(
            check.concerns(),
            struct(
                lit(i).alias("check"), col(check.column).cast("string").alias("value")
            ),
        )
        for i, check in enumerate(checks)
    ]
    matched_df = df.select(inline(array(*check_structs))).dropna(subset=["check"])
    result_structs = [
        struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("test_name"),
            sum_or_zero(
                when(col("check") == i, check.failures(col("occurrences")))
            ).alias("failures"),
        )
        for i, check in enumerate(checks)
    ]
    return (
        count_by(matched_df, ["check", "value"], "occurrences")
        .agg(array(*result_structs).alias("results"))
        .select(inline("results"))
        .withColumn("passed", col("failures") == 0)
    )


def failing_ids(df: DataFrame, checks: Sequence[Check], id_column: str) -> DataFrame:
    """Return one row per failed check and ID.

    The columns are ``column_name``, ``test_name``, ``row_id`` and ``failing_rows``. Uniqueness can
    only be checked on ``id_column``, and every row with a duplicated ID counts as failing.
    """
    if any(isinstance(check, Unique) and check.column != id_column for check in checks):
        raise ValueError(f"Failures by id can show the uniqueness of {id_column} only")

    def build_result(check: Check) -> Column:
        match_count = count_if(check.concerns())
        return struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("test_name"),
            col(id_column).alias("row_id"),
            when(check.failures(match_count) > 0, match_count).alias("failing_rows"),
        )

    results_df = df.groupBy(id_column).agg(
        array(*map(build_result, checks)).alias("results")
    )
    return results_df.select(inline("results")).dropna(subset="failing_rows")
