"""URL filtering with a small set of host/path rules and an arbitrarily large blocklist.

A blocked Bloom filter over the blocklist's canonical URLs rules out most pages without a shuffle.
Only candidate matches go through an exact hash join, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    translate,
    when,
)

from tallymill.llm.bloom import BlockedBloomFilter
from tallymill.llm.frames import checkpoint, skew_safe_join

ALLOW, BLOCK = "allow", "block"

# Query parameters used only for referral tracking.
TRACKING_PARAMETER = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"

_HOST, _PATH, _QUERY = 1, 2, 3
_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the host (first ``://`` to the next ``/``, ``?`` or ``#``) in ASCII lowercase."""
    return translate(_extract_part(url, _HOST), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path (end of the host to the next ``?`` or ``#``)."""
    return _extract_part(url, _PATH)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL for blocklist matching, returning null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing dot and slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", "")
    path = rtrim(extract_path(url), lit("/"))
    params = split(_extract_part(url, _QUERY), "&")
    filtered_params = F.filter(
        params, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
    )
    query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def filter_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Mapping[str, str] | None = None,
    bits_per_key: float = 12,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to the pages.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``.
    Rules also match subdomains. The longest matching rule takes precedence, with ties broken by
    the longer host. If no rule matches, a page is blocked when its ``url`` has the same canonical
    form as an entry in ``blocklist_df``.

    Existing columns with those six names are overwritten, and all others are preserved. A URL that
    is null or lacks ``://`` has an empty host and path, never matches the blocklist, and is
    allowed. URLs are compared without truncation. Each input row produces one output row, even if
    the page or its blocklist entry is duplicated. Empty input returns no rows, and an empty
    blocklist blocks nothing.
    """
    rules = rules or {}
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(f"Rules map 'host/path' to '{ALLOW}' or '{BLOCK}'")

    urls_df = (
        blocklist_df.select(canonical_url("url").alias("canonical_url"))
        .dropna()
        .distinct()
    )
    blocklist = checkpoint(urls_df.withColumn("listed", lit(True)), "listed-urls")
    bloom = BlockedBloomFilter(
        blocklist.rows, "canonical_url", blocklist.count, bits_per_key
    )

    df = pages_df.drop("listed").withColumn("canonical_url", canonical_url("url"))
    candidates_df = bloom.possible_hits(df)
    joined_df = skew_safe_join(
        candidates_df, blocklist.rows, "canonical_url", "left", strategy="shuffle_hash"
    )
    flagged_df = joined_df.union(
        bloom.certain_misses(df).withColumn("listed", lit(False))
    )

    is_listed = coalesce("listed", lit(False))
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = when(isnull("rule"), is_listed).otherwise(
        col("rule").isin(block_rules)
    )
    return (
        flagged_df.withColumns(
            {
                "host": extract_host("url"),
                "path": extract_path("url"),
                "listed": is_listed,
            }
        )
        .withColumn("rule", _best_matching_rule(rules))
        .withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
    )


def _best_matching_rule(rules: Mapping[str, str]) -> Column:
    def matches(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        return host_matches & col("path").startswith(slash + path)

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    )
    return coalesce(
        *(when(matches(rule), rule) for rule in sorted_rules), lit(None).cast("string")
    )


def _extract_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _PARTS, group), lit(""))
