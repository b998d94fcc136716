"""Profile the paths and value types of JSON documents with an unknown schema.

Spark's built-in functions expand one nesting level per step and support at most 1,000 levels.
Traversing each document in the task that reads it handles any depth in one pass and emits only one
row per distinct path and type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

_VALUE_COUNTS_SCHEMA = "json_path string, json_type string, value_count bigint"
_PATH_BYTES_PER_BATCH = 4 * 1024**2


def with_value_counts(df: DataFrame, json_col: str) -> DataFrame:
    """Expand ``json_col`` to one row per ``json_path`` and ``json_type``, with its ``value_count``.

    Input that is not a single well-formed JSON object produces no rows. Unpaired surrogates in keys
    are replaced with question marks.
    """
    schema = StructType(
        [*df.drop(json_col).schema, *StructType.fromDDL(_VALUE_COUNTS_SCHEMA)]
    )

    # Nested and self-contained so executors do not need this package installed.
    def count_values(batches):
        import json
        import sys
        from collections import Counter

        import pyarrow as pa

        def reject_constant(constant):
            raise ValueError(f"{constant} is not JSON")

        type_names = {
            dict: "object",
            list: "array",
            str: "string",
            int: "number",
            bool: "boolean",
        }
        # Only the type matters, so parse each number as its length to avoid numeric size limits.
        hooks = {
            "parse_int": len,
            "parse_float": len,
            "parse_constant": reject_constant,
        }
        fast_decoder = json.JSONDecoder(**hooks)
        fallback_decoder = json.JSONDecoder(**hooks)
        # The C scanner is limited by the native stack; the pure-Python one recurses on the heap.
        fallback_decoder.scan_once = json.scanner.py_make_scanner(fallback_decoder)

        def parse(body):
            try:
                return fast_decoder.decode(body)
            except RecursionError:
                original_limit = sys.getrecursionlimit()
                sys.setrecursionlimit(
                    original_limit + 2 * (body.count("[") + body.count("{"))
                )
                try:
                    return fallback_decoder.decode(body)
                finally:
                    sys.setrecursionlimit(original_limit)

        def count_path_types(body):
            """Count values by path and type, handling all values under a path in one step."""
            try:
                document = parse(body)
            except ValueError:
                return {}
            counts = Counter()
            stack = [(b"$", [document])] * isinstance(document, dict)
            while stack:
                path, values = stack.pop()
                for value_type, count in (
                    type_counts := Counter(map(type, values))
                ).items():
                    counts[path, type_names.get(value_type, "null")] += count
                if list in type_counts:
                    elements = [
                        item
                        for value in values
                        if type(value) is list
                        for item in value
                    ]
                    stack.append((path + b"[]", elements))
                if dict in type_counts:
                    values_by_key = {}
                    for value in values:
                        for key, child in value.items() if type(value) is dict else ():
                            values_by_key.setdefault(key, []).append(child)
                    for key, children in values_by_key.items():
                        stack.append(
                            (path + b"." + key.encode(errors="replace"), children)
                        )
            return counts

        def build_output_batch(batch, buffer):
            row_indices, paths, types, counts = zip(*buffer)
            return (
                batch.drop_columns([json_col])
                .take(pa.array(row_indices))
                .append_column("json_path", pa.array(paths, pa.string()))
                .append_column("json_type", pa.array(types, pa.string()))
                .append_column("value_count", pa.array(counts, pa.int64()))
            )

        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row_index, body in enumerate(batch[json_col]):
                for (path, json_type), count in count_path_types(body.as_py()).items():
                    buffer.append((row_index, path, json_type, count))
                    if (
                        buffered_bytes := buffered_bytes + len(path)
                    ) >= _PATH_BYTES_PER_BATCH:
                        yield build_output_batch(batch, buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield build_output_batch(batch, buffer)

    json_df = df.dropna(subset=json_col).withColumn(json_col, make_valid_utf8(json_col))
    return json_df.mapInArrow(count_values, schema)
