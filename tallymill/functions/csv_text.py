"""CSV parsing for columns in which each value holds an entire file.

Spark's CSV source requires files to share a header, and ``from_csv`` parses a single record with a
known field count. Landed files fit neither case, so records and fields are split with two regexes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\n|\r|\z)"
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+,)*+"{_QUOTED_TEXT}\z'


def has_bom(text: Column) -> Column:
    """Return whether ``text`` starts with a byte-order mark."""
    return text.startswith(BYTE_ORDER_MARK)


def strip_bom(text: Column) -> Column:
    """Remove one leading byte-order mark from ``text``, if present."""
    return when(has_bom(text), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split CSV text into records without line endings. Empty lines are kept as empty strings."""
    return regexp_extract_all(strip_bom(text), lit(_RECORD), 1)


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a record's first line has an unclosed quote and continues on the next line."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, preserving whitespace."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    quoted_text = regexp_extract(field, rf'\A"({_QUOTED_TEXT})', 1)
    suffix = regexp_replace(field, rf'\A"{_QUOTED_TEXT}"?', "")
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
