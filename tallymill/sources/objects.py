"""Read and write whole files at explicit paths, which Spark's part-file writers cannot produce."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_count,
    sequence,
    substr,
    transform,
    xxhash64,
)

from tallymill.functions.dates import to_wall_clock
from tallymill.session import limit_arrow_batches
from tallymill.sources import filesystem
from tallymill.sources.scratch import Snapshot

_MAX_NAME_BYTES = 255
# Path length limits for mounted file systems and object stores, respectively.
_LONGEST_LOCAL_PATH_BYTES = 4_095
_LONGEST_REMOTE_PATH_BYTES = 1_024


def write_objects(
    df: DataFrame, root: str, key_col: str, content_col: str
) -> DataFrame:
    """Write each row's ``content_col`` to the UTF-8 file ``<root>/<key>`` from the executors.

    Returns a manifest with one row per file: the input row without its content, plus
    ``stored_path`` (relative to the root) and the ``stored_bytes`` and ``stored_first_line`` read
    back from storage. Files are written when the manifest is evaluated, so materialize it once.
    Files whose content already matches are skipped, so task retries and reruns write only what is
    missing. ``root`` must be a URI that both Spark and Arrow support.

    The stored path is the key from ``key_col``, unless it is not a valid file system path. A
    segment that is empty, ``.`` or ``..``, contains a NUL, is too long, or would be both a file and
    a folder is sanitized to a prefix, a tilde and a hash. The tail of an overlong path is sanitized
    the same way. The folders before a sanitized segment are always preserved.

    Each task holds a few megabytes of content in memory at a time, or one file if that is larger.
    """
    limit_arrow_batches(df.sparkSession)
    root_uri = filesystem.to_uri(df.sparkSession, root).replace("s3a://", "s3://", 1)
    is_mounted = root_uri.startswith("file:")
    max_path_bytes = (
        _LONGEST_LOCAL_PATH_BYTES if is_mounted else _LONGEST_REMOTE_PATH_BYTES
    )
    metadata_df = df.drop(content_col)

    # Nested and self-contained so executors do not need this package installed.
    def write_batches(batches):
        import posixpath
        import re
        from functools import cache
        from hashlib import sha256

        import pyarrow as pa
        from pyarrow import fs

        arrow_fs, base_path = fs.FileSystem.from_uri(root_uri)
        make_folder = cache(arrow_fs.create_dir)

        def sanitize_name(name, kind="file"):
            prefix = re.sub(r"[/\0.]", "_", name[:20])
            return f"{prefix}~{sha256(f'{kind} {name}'.encode()).hexdigest()[:32]}"

        def is_valid_name(name):
            is_reserved = name in ("", ".", "..") or re.search(
                r"\0|~[0-9a-f]{32}\Z", name
            )
            return not is_reserved and len(name.encode()) <= _MAX_NAME_BYTES

        @cache
        def resolve_folder(parent, name):
            is_available = (
                is_valid_name(name)
                and not arrow_fs.get_file_info(f"{parent}/{name}").is_file
            )
            return f"{parent}/{name if is_available else sanitize_name(name, 'folder')}"

        def resolve_path(object_key, is_also_folder):
            parts = object_key.split("/")
            folders = [base_path]
            while len(folders) < len(parts) and fits_path_limit(
                f"{folders[-1]}/{parts[len(folders) - 1]}"
            ):
                folders.append(resolve_folder(folders[-1], parts[len(folders) - 1]))
            path = f"{folders[-1]}/{parts[-1]}"
            if (
                len(folders) == len(parts)
                and is_valid_name(parts[-1])
                and fits_path_limit(path)
            ):
                file_type = arrow_fs.get_file_info(path).type
                is_available = file_type == fs.FileType.NotFound and not is_also_folder
                if is_available or file_type == fs.FileType.File:
                    return path
            suffixes = ("/".join(parts[depth:]) for depth in range(len(folders)))
            return list(
                filter(
                    fits_path_limit,
                    map(posixpath.join, folders, map(sanitize_name, suffixes)),
                )
            )[-1]

        def fits_path_limit(path):
            return len(path.encode()) <= max_path_bytes

        def read_file(path):
            with arrow_fs.open_input_file(path) as source:
                return source.read()

        def write_file(object_key, is_also_folder, content):
            path = resolve_path(object_key.as_py(), is_also_folder.as_py())
            data = content.as_py()
            stored_data = (
                read_file(path)
                if arrow_fs.get_file_info(path).size == len(data)
                else None
            )
            if stored_data != data:
                make_folder(posixpath.dirname(path))
                with arrow_fs.open_output_stream(path, compression=None) as sink:
                    sink.write(data)
                stored_data = read_file(path)
            return (
                path[len(base_path) + 1 :],
                len(stored_data),
                re.match(rb"[^\r\n]*", stored_data)[0].decode(),
            )

        for batch in filter(len, batches):
            results = map(
                write_file, batch[key_col], batch["_is_folder"], batch["_content"]
            )
            paths, sizes, first_lines = zip(*results)
            yield (
                batch.append_column("stored_path", pa.array(paths, pa.string()))
                .append_column("stored_bytes", pa.array(sizes, pa.int64()))
                .append_column("stored_first_line", pa.array(first_lines, pa.string()))
                .drop_columns(["_is_folder", "_content"])
            )

    metadata_fields = [f"`{name}` {dtype}" for name, dtype in metadata_df.dtypes]
    manifest_fields = [
        *metadata_fields,
        "stored_path string",
        "stored_bytes bigint",
        "stored_first_line string",
    ]
    # Materialize the few conflicting keys so Spark knows their size and can broadcast them instead
    # of shuffling the file contents.
    conflicts_df = Snapshot(
        _get_parent_folders(df, key_col).join(df, key_col, "semi"), "clashing-keys"
    ).rows
    return (
        df.join(conflicts_df, key_col, "left")
        .select(
            *metadata_df.columns,
            "_is_folder",
            col(content_col).cast("binary").alias("_content"),
        )
        .mapInArrow(write_batches, ", ".join(manifest_fields))
    )


def _get_parent_folders(df: DataFrame, key_col: str) -> DataFrame:
    """Return the keys' parent folders, computed up front so no task writes a file at their paths."""
    depths = sequence(lit(0), regexp_count(key_col, lit("/")))
    folders = transform(
        depths,
        lambda depth: call_function("substring_index", col(key_col), lit("/"), depth),
    )
    return df.select(
        explode(folders).alias(key_col), lit(True).alias("_is_folder")
    ).distinct()


def read_objects(
    spark: SparkSession, root: str, since: datetime | None = None
) -> DataFrame:
    """Read the files under ``root`` as ``landed_files`` rows. A modified file is a new arrival.

    Files last modified before ``since`` are not opened. Spark does not list files that are
    empty or whose name starts with a dot or an underscore.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    if since:
        df = df.filter(
            col("modificationTime") >= to_wall_clock(since).cast("timestamp")
        )
    object_key = substr(
        "path", lit(len(filesystem.qualify_path(spark, root).rstrip("/")) + 2)
    )
    return df.select(
        xxhash64(object_key, "modificationTime").alias("arrival_id"),
        object_key.alias("object_key"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )
