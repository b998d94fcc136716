"""Spark catalog tables and views that any session can query by name in SQL."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from hashlib import sha256
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.actions import cached
from tallymill.operators.conform import conform, empty_table
from tallymill.operators.sizes import estimated_bytes
from tallymill.sources import filesystem
from tallymill.sources.schema import TableSpec

# A merge runs one task per bucket. MOST_BUCKETS is Spark's limit on the bucket count.
BYTES_PER_BUCKET = 2 * 1024**3
FEWEST_BUCKETS, MOST_BUCKETS = 4, 100_000


class Catalog:
    """A Spark catalog database stored in ``folder``, with a default name derived from that path.

    All tables are external and stored outside the database location, so dropping a table or the
    database does not delete their files. An existing database with the same name but a different
    location is rejected, since its tables belong to another warehouse.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.database = (
            database or f"warehouse_{sha256(self.folder.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(
                f"A database's name takes letters, digits and _, unlike {database}"
            )
        self._home = f"{self.folder}/database"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION ?", [self._home]
        )
        location = unquote(spark.catalog.getDatabase(f"`{self.database}`").locationUri)
        if filesystem.qualify_path(spark, location) != self._home:
            raise ValueError(
                f"Database {self.database} lies in {location}, not in {self.folder}"
            )

    def name_of(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.database}`.`{table}`"

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table or view, picking up changes from other sessions."""
        self.spark.catalog.refreshTable(self.name_of(table))
        return self.spark.table(self.name_of(table))

    def replace_table(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite a table with ``df``. It is absent during the write to prevent partial reads."""
        writer = conform(df, spec.columns).write.option(
            "path", f"{self.folder}/{spec.name}"
        )
        writer.saveAsTable(self.name_of(spec.name), spec.file_format, "overwrite")

    def define_view(self, view: str, sql_template: str) -> None:
        """Atomically create or replace a view, substituting this database for ``{database}``."""
        name = self.name_of(view)
        query = sql_template.format(database=f"`{self.database}`")
        command = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {name} AS {query}")

    def write_definitions(self, names: Iterable[str]) -> None:
        """Write ``definitions.sql`` with the DDL to recreate these objects in another catalog."""
        location = re.sub(r"['\\]", r"\\\g<0>", self._home)
        statements = [f"CREATE DATABASE `{self.database}` LOCATION '{location}'"]
        for name in map(self.name_of, names):
            statements.append(
                self.spark.sql(f"SHOW CREATE TABLE {name}").first()[0].strip()
            )
            if "\nPARTITIONED BY" in statements[-1]:
                statements.append(f"ALTER TABLE {name} RECOVER PARTITIONS")
        script = "".join(f"{statement};\n" for statement in statements)
        filesystem.write_text(self.spark, f"{self.folder}/definitions.sql", script)


class BucketedTable:
    """A catalog table with one partition column, bucketed and sorted by a single-column key.

    The table is copy-on-write, so readers can query it directly by name. A merge shuffles the
    changes to match the buckets and rewrites the affected partitions, so existing rows are never
    shuffled, regardless of batch size.

    Spark overwrites partitions one at a time, so the new data is staged and recorded as pending
    before any partition is replaced. All state is stored in the table directory, so a catalog that
    has lost the table (e.g. one without a metastore) can re-register it and resume.
    """

    def __init__(self, catalog: Catalog, spec: TableSpec) -> None:
        self.spec = spec
        self.name = catalog.name_of(spec.name)
        self.path = f"{catalog.folder}/{spec.name}"
        self._catalog = catalog
        self._spark = catalog.spark
        (self._key,), (self._level,) = spec.key, spec.partitioning.levels
        self._buckets_note, self._pending_note = (
            f"{self.path}/_buckets",
            f"{self.path}/_pending",
        )

    def exists(self) -> bool:
        """Return whether the table's initial write has completed."""
        return self._bucket_count() > 0

    def create(self, df: DataFrame, buckets: int | None = None) -> None:
        """Create the table with a fixed bucket count, by default based on the size of ``df``."""
        estimated_buckets = ceil(estimated_bytes(df) / BYTES_PER_BUCKET)
        buckets = buckets or min(max(estimated_buckets, FEWEST_BUCKETS), MOST_BUCKETS)
        self._save(self._in_buckets(df, buckets), buckets, self.name, self.path)
        filesystem.write_text(self._spark, self._buckets_note, str(buckets))

    def read(self) -> DataFrame:
        """Read the table's declared columns, excluding the partition column."""
        return self._catalog.read(self.spec.name).drop(self._level)

    def upsert(self, changes: DataFrame) -> None:
        """Insert or fully replace rows by key. Keys in ``changes`` must be unique and non-null."""
        self.recover()
        target = self._catalog.read(self.spec.name)
        buckets = self._bucket_count()
        # Spark only supports bucketed writes to tables, so register a staging table temporarily.
        staging_table = self._catalog.name_of(f"{self.spec.name}_staged")
        staging_dir = filesystem.TempFolder(self._spark, self._catalog.folder, "_merge")
        with cached(conform(changes, self.spec.columns), eager=True) as conformed:
            updates = self._in_buckets(conformed, buckets)
            keys = conformed.select(self._key)
            affected = target.join(keys, self._key, "semi").unionByName(updates)
            # Safe to collect: the partition count is bounded by the date range.
            partitions = [
                value for (value,) in affected.select(self._level).distinct().collect()
            ]
            if not partitions:
                return
            unchanged = target.filter(col(self._level).isin(partitions)).join(
                keys, self._key, "anti"
            )
            self._save(
                unchanged.unionByName(updates), buckets, staging_table, staging_dir.path
            )
        self._spark.sql(f"DROP TABLE {staging_table}")

        staged_names = filesystem.list_names(self._spark, staging_dir.path)
        emptied = [
            value
            for value in partitions
            if f"{self._level}={value}" not in staged_names
        ]
        manifest = {"staged": staging_dir.name, "emptied": emptied}
        filesystem.write_text(self._spark, self._pending_note, json.dumps(manifest))
        self.recover()
        staging_dir.remove()

    def recover(self) -> None:
        """Register the table if missing and commit any pending merge. For use by the writer."""
        if not self._spark.catalog.tableExists(self.name):
            self._attach()
        manifest = json.loads(
            filesystem.read_text(self._spark, self._pending_note) or "null"
        )
        if not manifest:
            return
        dynamic_overwrite = "SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')"
        self._spark.sql(f"ALTER TABLE {self.name} SET {dynamic_overwrite}")
        reader = self._spark.read.schema(self.spec.ddl)
        staged = reader.load(
            f"{self._catalog.folder}/{manifest['staged']}", self.spec.file_format
        )
        staged.write.insertInto(self.name, overwrite=True)
        for value in manifest["emptied"]:
            self._spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({self._level} = {value}) TABLE {{none}}",
                none=empty_table(self._spark, self.spec.columns),
            )
        filesystem.write_text(self._spark, self._pending_note, "")

    def _attach(self) -> None:
        """Recover partitions under a temporary name, then rename so the table never looks empty."""
        temp_name = self._catalog.name_of(f"{self.spec.name}_attached")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {temp_name} ({self.spec.ddl}, {self._level} int)"
            f" USING {self.spec.file_format} PARTITIONED BY ({self._level})"
            f" CLUSTERED BY ({self._key}) SORTED BY ({self._key})"
            f" INTO {self._bucket_count()} BUCKETS LOCATION ?",
            [self.path],
        )
        self._spark.catalog.recoverPartitions(temp_name)
        self._spark.sql(f"ALTER TABLE {temp_name} RENAME TO {self.name}")

    def _bucket_count(self) -> int:
        return int(filesystem.read_text(self._spark, self._buckets_note) or 0)

    def _in_buckets(self, df: DataFrame, buckets: int) -> DataFrame:
        """Repartition to one task per bucket, so each writes one file per table partition."""
        partition_cols = self.spec.partitioning.folder_values()
        return (
            conform(df, self.spec.columns)
            .withColumns(partition_cols)
            .repartition(buckets, self._key)
        )

    def _save(self, df: DataFrame, buckets: int, name: str, path: str) -> None:
        writer = (
            df.write.partitionBy(self._level)
            .bucketBy(buckets, self._key)
            .sortBy(self._key)
        )
        options = {"path": path, "partitionOverwriteMode": "static"}
        writer.saveAsTable(name, self.spec.file_format, "overwrite", **options)
