"""Export files as a stream: one all-or-nothing append run per arriving file.

Two kinds of landing folder are supported:

* a folder of Parquet files holding export-file rows
  (``file_id, file_name, exported_at, body``), as an upstream job writes them;
* a folder of raw CSV export files, read whole with the text source; the
  file name, its modification time and a 64-bit hash of its path stand in for
  ``file_name``, ``exported_at`` and ``file_id``.

Each micro-batch is handed to the append load, which judges every file in
export order against the table as it stands. The stream checkpoint records
which files were processed; the last batch is marked in the same step that
publishes its rows, so a batch replayed after a crash is not applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.sources import loads
from blotter.sources.tables import Changes, TableStore

EXPORT_FILE_SCHEMA = "file_id bigint, file_name string, exported_at timestamp_ntz, body string"


def export_row_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export-file rows from Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(EXPORT_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def csv_file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw CSV export files arriving under ``source``, one row per file."""
    reader = spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(source)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
        F.col("value").alias("body"),
    )


class ExportAppender:
    """``foreachBatch`` function: append the batch's files, each all or nothing."""

    def __init__(self, store: TableStore, table: str, stream_name: str):
        self.store, self.table, self.mark = store, table, f"stream {stream_name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def append(changes: Changes) -> None:
            if changes.marks.get(self.mark, -1) < batch_id:
                loads.append_files(changes, self.table, batch, f"stream-{batch_id}")
                changes.marks[self.mark] = batch_id

        self.store.change(append)


def run_exports(
    spark: SparkSession,
    stream: DataFrame,
    store: TableStore,
    table: str,
    stream_name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending the export files of ``stream`` to ``table``."""
    writer = (
        stream.writeStream.foreachBatch(ExportAppender(store, table, stream_name))
        .option("checkpointLocation", f"{store.root}/_streams/{stream_name}")
        .queryName(stream_name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
