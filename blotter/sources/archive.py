"""Rebuilding a lost landing table from archived raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources import exports as E
from blotter.sources.landing import LANDING_NAMES, LANDING_SCHEMA
from blotter.sources.tables import Changes, TableStore

QUARANTINE, REPORT = "archive_quarantine", "archive_report"


def rebuild(store: TableStore, table: str, files: DataFrame) -> None:
    """Let ``table`` hold the newest version of every report in ``files``, and nothing else.

    A record is quarantined with its raw fields and every reason if its file's
    header has another width, a value does not convert, or its id is missing;
    all other records count. Versions of one report are ordered by
    ``updated_on`` (null first), then by export time, file and position. The
    table, the quarantine and a report per file are published together.
    """

    def load(changes: Changes) -> None:
        records = E.csv_records(files, keep=("exported_at",)).withColumn("raw", F.struct(*LANDING_NAMES))
        typed = E.typed_fields(records, keep=("exported_at", "raw"))
        heads = E.header_check(files)
        reasons = F.array_compact(F.concat(
            F.array(F.when(~F.col("header_ok"), F.lit("header width")), F.when(F.col("raw.id").isNull(), F.lit("null id"))),
            F.transform("__errors", lambda e: F.concat(F.lit("value of "), e["column_name"]))))
        judged = typed.join(heads.select("file_id", "header_ok"), "file_id").withColumn("reasons", reasons).drop("__errors")
        judged = store.spark.read.schema(judged.schema).parquet(*changes.write(judged, f"{table}-judged"))

        usable = judged.where(F.size("reasons") == 0)
        order = ["updated_on", "exported_at", "file_id", "record_no"]
        rest = [c for c in LANDING_NAMES if c not in ("id", *order)]
        newest = usable.groupBy("id").agg(F.max(F.struct(*order, *rest)).alias("row")).select(
            *[F.col(c if c == "id" else f"row.{c}").alias(c) for c in LANDING_NAMES])
        changes.put(table, changes.write(newest, table), LANDING_SCHEMA)
        changes.replace(QUARANTINE, judged.where(F.size("reasons") > 0).select("file_id", "record_no", "raw", "reasons"))
        counts = judged.groupBy("file_id").agg(
            F.count("*").alias("records"), F.count_if(F.size("reasons") == 0).alias("counted"),
            F.count_if(F.size("reasons") > 0).alias("quarantined"))
        changes.replace(REPORT, heads.select("file_id", "file_name", "header_width").join(counts, "file_id", "left").na.fill(
            0, ["records", "counted", "quarantined"]))

    store.change(load)
