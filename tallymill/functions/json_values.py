"""Typed access to JSON values stored as ``variant``.

A variant preserves what a typed ``from_json`` loses: a missing key (SQL null) differs from an
explicit ``null``, ``"7"`` differs from ``7``, and decimals keep their original precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, is_variant_null, schema_of_variant, when

from tallymill.functions.parsing import parse_strict

# Matches up to and including the next bracket outside a string literal.
_NEXT_BRACKET = r'\G(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+[\[\]{}]'


def json_text(value: Column) -> Column:
    """Cast any JSON value to a string, returning null if it is missing or null."""
    return value.try_cast("string")


def json_typed(value: Column, data_type: str) -> Column:
    """Cast ``value`` to ``data_type``, returning null on a JSON type mismatch or overflow.

    Dates must be ``yyyy-MM-dd`` strings. Decimals accept any number and round half away from zero.
    """
    json_type = schema_of_variant(value)
    if data_type == "date":
        return parse_strict(json_text(value), "date")
    if data_type.startswith("decimal"):
        matches = json_type.isin("BIGINT", "DOUBLE") | json_type.startswith("DECIMAL")
    else:
        matches = (
            json_type
            == {"string": "STRING", "boolean": "BOOLEAN", "bigint": "BIGINT"}[data_type]
        )
    return when(matches, value.try_cast(data_type))


def json_quoted_integer(value: Column, data_type: str) -> Column:
    """Parse an integer from a JSON number or string, returning null for anything else."""
    is_candidate = schema_of_variant(value).isin("BIGINT", "STRING")
    return when(is_candidate, parse_strict(json_text(value), data_type))


def is_absent(value: Column) -> Column:
    """Return whether the key is missing, as opposed to explicitly set to ``null``."""
    return value.isNull()


def has_value(value: Column) -> Column:
    """Return whether the key is present and not ``null``."""
    return value.isNotNull() & ~is_variant_null(value)


def truncate_json_depth(column: str, max_depth: int) -> Column:
    """Truncate well-formed JSON by emptying the arrays and objects at ``max_depth``.

    Spark builds variants recursively, so deeper nesting would overflow the executor's stack.
    """
    encoded = f"binary(`{column}`)"
    is_opening = "right(piece, 1) IN ('[', '{')"
    end_offset = "state.upto + octet_length(piece)"
    return expr(f"""
        aggregate(
            regexp_extract_all(`{column}`, r'{_NEXT_BRACKET}', 0),
            struct(0 AS depth, 0 AS upto, 1 AS start, X'' AS kept),
            (state, piece) -> struct(
                state.depth + if({is_opening}, 1, -1) AS depth,
                {end_offset} AS upto,
                if(NOT {is_opening} AND state.depth = {max_depth}, {end_offset}, state.start) AS start,
                if(
                    {is_opening} AND state.depth + 1 = {max_depth},
                    state.kept || substr({encoded}, state.start, {end_offset} - state.start + 1),
                    state.kept
                ) AS kept
            ),
            state -> string(state.kept || substr({encoded}, state.start))
        )
    """)
