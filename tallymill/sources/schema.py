"""Table specs: columns, key and partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, zeroifnull

from tallymill.operators.conform import require_columns

# An inclusive (start, end) date range.
Period = tuple[date, date]


@dataclass(frozen=True)
class Partitioning:
    """A table's on-disk partitioning scheme.

    ``levels`` maps each partition column name to an integer SQL expression, where ``{0}`` is a
    placeholder for the value of ``column``.
    """

    column: str
    levels: Mapping[str, str]

    def folder_values(self, day: date | None = None) -> dict[str, Column]:
        """Return the partition values for the current row, or for ``day``. Nulls map to 0."""
        value = f"DATE '{day}'" if day else f"`{self.column}`"
        return {
            name: zeroifnull(expr(sql.format(value)))
            for name, sql in self.levels.items()
        }

    def is_layout_of(self, df: DataFrame) -> bool:
        """Return whether ``df`` has all partition columns, as it does if read from this layout."""
        return set(self.levels) <= set(df.columns)

    def within(self, df: DataFrame, period: Period) -> DataFrame:
        """Filter ``df`` to ``period``, pruning partitions if it uses this layout."""
        start, end = (expr(f"DATE '{day}'") for day in period)
        require_columns(df, [self.column])
        if self.is_layout_of(df):
            lower_bound, upper_bound = (
                array(*self.folder_values(day).values()) for day in period
            )
            df = df.filter(array(*self.levels).between(lower_bound, upper_bound))
        day = col(self.column).cast("date")
        return df.filter(
            day == start if period[0] == period[1] else day.between(start, end)
        )


def by_month(column: str) -> Partitioning:
    """Partition by month, e.g. ``sale_date_month=202511``."""
    return Partitioning(column, {f"{column}_month": "year({0}) * 100 + month({0})"})


def by_day(column: str) -> Partitioning:
    """Partition by day, e.g. ``year=2025/month=11/day=3``."""
    return Partitioning(
        column, {"year": "year({0})", "month": "month({0})", "day": "day({0})"}
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and their SQL types, key and storage options.

    ``defers_merges`` enables merge-on-read: changes are stored separately until compaction, which
    suits tables whose updates touch every partition. ``optional`` columns default to null when a
    writer omits them.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partitioning: Partitioning | None = None
    file_format: str = "parquet"
    defers_merges: bool = False
    optional: tuple[str, ...] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.partitioning and set(self.partitioning.levels) & set(self.columns):
            raise ValueError(
                f"A folder level of {self.name} would hide the column of its name"
            )

    @property
    def ddl(self) -> str:
        """Return the schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def with_optional(self, columns: Mapping[str, str]) -> TableSpec:
        """Return a copy of this spec with ``columns`` added as its optional columns."""
        return replace(
            self, columns={**self.columns, **columns}, optional=tuple(columns)
        )

    def pick(self, *names: str) -> dict[str, str]:
        """Return the named column definitions, for reuse in another spec."""
        return {name: self.columns[name] for name in names}

    def without(self, *names: str) -> dict[str, str]:
        """Return all column definitions except ``names``, for reuse in another spec."""
        return {
            name: dtype for name, dtype in self.columns.items() if name not in names
        }
