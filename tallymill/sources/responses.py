"""Parse saved API responses against each endpoint's declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    from_json,
    get,
    isnotnull,
    posexplode,
    raise_error,
    when,
)

from tallymill.functions.json_values import truncate_json_depth
from tallymill.functions.parsing import evaluate_once

RESPONSE_ORDER = ("fetched_at", "response_id")
ENTRY_ORDER = (*RESPONSE_ORDER, "entry_no")

HTTP_OK = 200

_STARTS_AS_OBJECT = r"\A\s*\{"
_END_MARK = "end_of_body"
# Use the body's own hash as the sentinel so the body cannot spoof it.
_SENTINEL_EXPR = "xxhash64(body)"
_MAX_NESTING_DEPTH = 1_000
# Accept only standard JSON, with no length limit on strings or numbers.
_NO_LIMIT = str(2**31 - 1)
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}


@dataclass(frozen=True)
class Feed:
    """An endpoint that returns a JSON object with an array of flat objects under ``list_key``."""

    endpoint: str
    list_key: str
    keys: tuple[str, ...]

    @property
    def field(self) -> str:
        """Return the array field's DDL. Values stay ``variant`` so a bad one affects no others."""
        entry_ddl = ", ".join(f"`{key}`: variant" for key in self.keys)
        return f"`{self.list_key}`: array<struct<{entry_ddl}>>"


def with_document(responses_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Replace ``body`` with a ``document`` struct of the given fields, or null if it is invalid.

    A response is valid if the request succeeded and its body is a single well-formed JSON object.
    Valid bodies are never skipped, however deeply nested: fields are truncated to 1,000 levels.
    If Spark cannot represent a field's value at all, the job fails and reports the response ID.
    """
    is_candidate = (col("http_status") == HTTP_OK) & col("body").rlike(
        _STARTS_AS_OBJECT
    )
    has_sentinel = expr(
        f"try_variant_get(get(parsed, 1), '$.{_END_MARK}', 'bigint') = {_SENTINEL_EXPR}"
    )
    # Variants are limited to 128 MB and, in most sessions, reject duplicate keys. Parsing directly
    # into a struct handles both cases.
    fallback = from_json(
        truncate_json_depth("body", _MAX_NESTING_DEPTH),
        f"struct<{fields_ddl}>",
        JSON_OPTIONS,
    )
    error_msg = format_string(
        "Response %d is well-formed but cannot be parsed", "response_id"
    )
    document = (
        when(~is_candidate.eqNullSafe(True), None)
        .when(has_sentinel, get("parsed", 0).try_cast(f"struct<{fields_ddl}>"))
        .when(is_json_object(), coalesce(fallback, raise_error(error_msg)))
    )
    return (
        responses_df.withColumn(
            "parsed", when(is_candidate, _parse_with_sentinel("variant"))
        )
        .withColumn("document", evaluate_once(document))
        .drop("body", "parsed")
    )


def is_json_object() -> Column:
    """Check that ``body`` is a single well-formed JSON object without materializing its values."""
    parsed = _parse_with_sentinel(
        f"struct<{_END_MARK}: bigint>", maxNestingDepth=_NO_LIMIT
    )
    has_sentinel = get(parsed, 1)[_END_MARK].eqNullSafe(expr(_SENTINEL_EXPR))
    return col("body").rlike(_STARTS_AS_OBJECT) & has_sentinel


def parse_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's valid responses, replacing ``body`` with a nullable ``entries`` array."""
    is_candidate = (col("endpoint") == feed.endpoint) & (col("http_status") == HTTP_OK)
    return (
        with_document(responses_df.filter(is_candidate), feed.field)
        .filter(isnotnull("document"))
        .withColumn("entries", col("document")[feed.list_key])
        .drop("document")
    )


def explode_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode ``entries`` into ``entry`` and a 1-based ``entry_no``, keeping the other columns."""
    exploded_df = parsed_df.select(
        "*", posexplode("entries").alias("position", "entry")
    )
    return exploded_df.withColumn("entry_no", col("position") + 1).drop(
        "entries", "position"
    )


def read_entries(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per entry in the feed's valid responses."""
    return explode_entries(parse_responses(responses_df, feed))


def _parse_with_sentinel(element_type: str, **options: str) -> Column:
    """Parse ``body`` with an appended sentinel to detect trailing data that Spark would ignore."""
    wrapped_json = expr(
        f"""concat('[', body, ',{{"{_END_MARK}":', {_SENTINEL_EXPR}, '}}]')"""
    )
    return from_json(wrapped_json, f"array<{element_type}>", JSON_OPTIONS | options)
