"""Loading the whole report history from raw CSV files of any size.

Spark's CSV reader streams each file, so a file need not fit in memory. Its
records are spread over the cluster before they are typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources import exports, loads
from blotter.sources.landing import EXPORT_WIDTH, LANDING_NAMES, LANDING_SCHEMA
from blotter.sources.tables import Changes, TableStore


class LoadRefused(ValueError):
    """The files cannot replace the landing table; its rows are as before."""


def header_widths(spark: SparkSession, path: str) -> dict[str, int]:
    """The number of header fields of each CSV file in the folder ``path``; only first lines are read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).select("path").collect()
    return {f["path"]: len(spark.read.csv(f["path"], header=True).columns) for f in files}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files in ``path`` as text by position, numbered; empty text is null."""
    names = [*LANDING_NAMES, "location"]
    rows = spark.read.csv(
        path, schema=", ".join(f"{n} string" for n in names), header=True, multiLine=True, quote='"', escape='"',
        pathGlobFilter="*.csv")
    return rows.select(
        F.xxhash64("_metadata.file_path").alias("file_id"), F.monotonically_increasing_id().alias("record_no"),
        *[F.nullif(F.col(n), F.lit("")).alias(n) for n in LANDING_NAMES])


def load_raw_csv(store: TableStore, table: str, path: str) -> dict[str, int]:
    """Replace the landing table with the records of all CSV files in ``path``, or change nothing.

    Raises ``LoadRefused`` for a header of another width, a value that does
    not convert, or an id that is missing or repeated. Returns the rows
    loaded and the rows now in the table. Blank lines are skipped.
    """
    loads.create_landing(store, table)
    widths = header_widths(store.spark, path)
    wrong = [f for f, width in widths.items() if width != EXPORT_WIDTH]
    if wrong or not widths:
        raise LoadRefused(f"{len(wrong)} of {len(widths)} files lack a header of {EXPORT_WIDTH} fields: {wrong[:5]}")
    typed = exports.typed_fields(exports.spread_records(read_records(store.spark, path)))

    def load(changes: Changes) -> int:
        written = changes.write(typed.withColumn("error_fields", F.size("__errors")), table)
        rows, ok = loads.judge(store.spark.read.parquet(*written))
        if not ok:
            raise LoadRefused("values do not convert, or ids are missing or repeated")
        changes.put(table, written, LANDING_SCHEMA)
        return rows

    return {"rows_loaded": store.change(load), "rows_in_table": store.read(table).count()}
