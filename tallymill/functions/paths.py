"""Column expressions for object store keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, substring_index

from tallymill.functions.dates import date_folder, weekday_folder


def file_name(key: Column | str) -> Column:
    """Return the text after the last slash, or the whole key if it has no slash."""
    return substring_index(key, "/", -1)


def landing_key(key: Column, landed_at: Column) -> Column:
    """Where a raw file is kept: ``raw/2025/12/08_월/bars/a.csv``."""
    return concat(lit("raw/"), weekday_folder(landed_at), lit("/"), key)


def manifest_key(key: Column, processed_at: Column) -> Column:
    """The name of a file's manifest: ``processed/2025/12/08/a.csv.json``."""
    return format_string(
        "processed/%s/%s.json", date_folder(processed_at), file_name(key)
    )
