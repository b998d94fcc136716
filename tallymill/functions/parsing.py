"""Strict conversion of text to typed values.

Spark's casts are lenient: they trim padding and accept ``+7``, ``NaN`` or ``2025-1-5``. Loaders
must reject such values, so text is validated against a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, when

INTEGER = r"\A-?[0-9]+\z"
NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Allow scientific notation, since small floats are often serialized like 5e-05.
FLOAT = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_PATTERN_BY_TYPE = {
    "int": INTEGER,
    "bigint": INTEGER,
    "double": FLOAT,
    "date": ISO_DATE,
}


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``; return null if malformed, out of range or an invalid date."""
    if data_type == "string":
        return text
    return when(text.rlike(_PATTERN_BY_TYPE[data_type]), text.try_cast(data_type))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark cannot inline it into later filters."""
    return explode(array(expr))
