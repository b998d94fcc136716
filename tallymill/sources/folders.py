"""File discovery and path helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode

from tallymill.sources import filesystem

CSV_GLOB = "*.[cC][sS][vV]"

_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"


def recursive_lookup_options(pattern: str) -> dict[str, str | bool]:
    """Return reader options to recursively load files matching a glob pattern."""
    return {"recursiveFileLookup": True, "pathGlobFilter": pattern}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def relative_file_path(spark: SparkSession, base_dir: str, uri: Column | str) -> Column:
    """Return a file's path relative to ``base_dir``, handling Spark's different URI formats."""
    root = re.sub(
        _SCHEME_AND_HOST, "", filesystem.qualify_path(spark, str(base_dir))
    ).rstrip("/")
    encoded = replace(regexp_replace(uri, _SCHEME_AND_HOST, ""), lit("+"), lit("%2B"))
    return substr(url_decode(encoded), lit(len(root) + 2))
