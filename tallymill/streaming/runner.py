"""Read an input table as a stream and write its micro-batches to a workspace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallymill.session import (
    SHUFFLE_PARTITIONS_KEY,
    briefly,
    holding,
    get_shuffle_partitions,
)
from tallymill.sources import filesystem
from tallymill.sources.inputs import has_table
from tallymill.sources.schema import TableSpec
from tallymill.sources.stored_table import get_table_version
from tallymill.sources.workspace import Workspace

# Cap the micro-batch size so that a restart never has to reprocess an entire backlog.
BYTES_PER_BATCH = 256 * 1024**3
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class TableStream:
    """A file stream over an input table. ``rows`` has the table's declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        spec: TableSpec,
        files_per_batch: int | None = None,
    ) -> None:
        if not has_table(spark, data_dir, spec):
            raise FileNotFoundError(f"There is no table {spec.name} in {data_dir}")
        self._spark = spark
        self._path = f"{data_dir}/{spec.name}.parquet"
        # A plain path must be a directory, whereas a glob also matches a single file.
        glob_pattern = f"{data_dir}/{{{spec.name}.parquet}}"
        stream_df = file_stream_reader(spark, spec.ddl, files_per_batch).parquet(
            glob_pattern
        )
        self.rows = stream_df.select(*spec.columns)

    def run(
        self,
        rows: DataFrame,
        workspace: Workspace,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Pass each micro-batch of ``rows`` to ``write_batch``, resuming from checkpoint ``name``.

        A stateful stream commits every state partition in every batch, and its partition count is
        fixed on the first run. Use ``state_partitions`` to cap that count when the state is small.

        The stream fails if a job has replaced input files, as their rows would be double-counted.
        """
        checkpoint_dir = workspace.path("checkpoints", name)
        marker_path = f"{checkpoint_dir}/input_edition"
        if not filesystem.exists(self._spark, marker_path):
            filesystem.write_text(
                self._spark, marker_path, get_table_version(self._spark, self._path)
            )
        initial_version = filesystem.read_text(self._spark, marker_path)

        def check_version_and_write(batch_df: DataFrame, batch_id: int) -> None:
            if get_table_version(self._spark, self._path) != initial_version:
                raise RuntimeError(
                    f"{self._path} has been replaced: start anew in another out_dir"
                )
            write_batch(batch_df, batch_id)

        run_batches(
            rows, checkpoint_dir, check_version_and_write, every, state_partitions
        )


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that reads a directory recursively, in bounded micro-batches."""
    # By default, Spark would skip a new file whose modification time is over a week old.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def run_batches(
    rows: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run a stream until all available data is processed or, with ``every``, until stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    # Cap listing parallelism, or the file source launches one listing task per file in a batch. It
    # reads the limit from this session on every batch, not from the stream's cloned session.
    with holding(
        spark,
        LISTING_PARALLELISM_KEY,
        min(num_partitions, int(spark.conf.get(LISTING_PARALLELISM_KEY))),
    ):
        with briefly(
            spark,
            {
                SHUFFLE_PARTITIONS_KEY: min(
                    num_partitions, state_partitions or num_partitions
                )
            },
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
