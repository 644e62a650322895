"""Loading export files into the landing table, all or nothing.

Two modes, both validating before they publish:

* ``load_replace`` -- the default: the whole batch of files replaces the
  landing table if every header, value and key is valid; otherwise the old
  rows stay and the offenders are reported.
* ``load_append`` -- each file is its own all-or-nothing append, taken in
  export order; a file is rejected for a bad header, a value error, a null or
  repeated id, or an id already in the table (including ids of files
  accepted earlier in the same run). Not an upsert.

The records of all files are parsed and typed once and staged to storage;
every check then reads the staged rows with distributed aggregates. Only
file-level facts (one row per file) come back to the driver. A load publishes
its rows, verdicts and summary in one step, so a stopped load leaves nothing.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.versions import keys_present
from blotter.sources import exports as E
from blotter.sources.landing import LANDING_NAMES, LANDING_SCHEMA
from blotter.sources.tables import Changes, TableStore

VERDICT_SCHEMA = (
    "file_id bigint, file_name string, exported_at timestamp_ntz, header_width int, "
    "status string, reason string, rows bigint"
)
SUMMARY_SCHEMA = (
    "files_total bigint, files_loaded bigint, rows_loaded bigint, rows_in_table bigint, "
    "elapsed_seconds double, rows_per_second double"
)


@dataclass
class LoadOutcome:
    """What a load did: the verdict per file and the one-row summary."""

    verdicts: DataFrame
    summary: DataFrame
    offenders: DataFrame | None = None


def create_landing(store: TableStore, table: str, existing: str | None = None) -> bool:
    """Declare the landing table if absent; take in ``existing`` Parquet rows without copying them.

    Returns True when the table was created. An existing table is left alone.
    """

    def create(changes: Changes) -> bool:
        if changes.exists(table):
            return False
        changes.put(table, [existing] if existing else [], LANDING_SCHEMA)
        return True

    return store.change(create)


def stage(changes: Changes, table: str, files: DataFrame) -> tuple[DataFrame, list[str]]:
    """Parse and type every record of every file once, write it, and read it back; also the folders written."""
    records = E.csv_records(files, keep=("file_name", "exported_at"))
    typed = E.typed_fields(records, keep=("file_name", "exported_at"))
    staged = typed.select(
        "file_id", "file_name", "exported_at", "record_no", *LANDING_NAMES,
        F.size("__errors").alias("error_fields"), "__errors",
    )
    folders = changes.write(staged, f"{table}-staged")
    return changes.store.spark.read.schema(staged.schema).parquet(*folders), folders


def _summary(spark: SparkSession, files_total: int, files_loaded: int, rows_loaded: int, rows_in_table: int,
             started: float) -> DataFrame:
    elapsed = max(time.time() - started, 0.0)
    rate = rows_loaded / elapsed if elapsed > 0 else 0.0
    return spark.createDataFrame(
        [(files_total, files_loaded, rows_loaded, rows_in_table, float(elapsed), float(rate))], SUMMARY_SCHEMA
    )


def judge(staged: DataFrame) -> tuple[int, bool]:
    """The number of staged records, and whether all values convert and all ids are present and differ."""
    stats = staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("error_fields") > 0) | F.col("id").isNull()).alias("bad"),
    ).first()
    repeated = staged.where("id is not null").groupBy("id").count().where("count > 1")
    return stats["rows"], stats["bad"] == 0 and repeated.isEmpty()


def offending_records(staged: DataFrame) -> DataFrame:
    """Value errors and key violations of the staged records, in one frame."""
    errors = staged.select("file_id", "record_no", F.explode("__errors").alias("e")).select(
        "file_id", "record_no", F.lit("value").alias("kind"), F.col("e.column_name").alias("detail"),
        F.col("e.raw_value").alias("value"),
    )
    ids = staged.where("error_fields = 0 or id is null").select("file_id", "record_no", "id")
    nulls = ids.where("id is null").select("file_id", "record_no", F.lit("key").alias("kind"),
                                           F.lit("null").alias("detail"), F.lit(None).cast("string").alias("value"))
    counts = ids.where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = ids.join(counts.select("id"), "id", "left_semi").select(
        "file_id", "record_no", F.lit("key").alias("kind"), F.lit("repeated").alias("detail"),
        F.col("id").cast("string").alias("value"))
    return errors.unionByName(nulls).unionByName(repeated)


def load_replace(store: TableStore, table: str, files: DataFrame) -> LoadOutcome:
    """Replace the landing table with all export files, or change nothing but the load's report.

    Order: every header is checked before anything is written; then the
    records are staged; values and keys are validated on the staged rows;
    only then do the staged rows become the table.
    """

    def load(changes: Changes) -> LoadOutcome:
        started = time.time()
        heads = E.header_check(files).join(files.select("file_id", "exported_at"), "file_id")
        files_total, bad_headers = heads.agg(F.count("*"), F.count_if(~F.col("header_ok"))).first()
        counts, offenders, ok, rows = None, None, False, 0
        if not bad_headers:
            staged, folders = stage(changes, table, files)
            rows, ok = judge(staged)
            counts = staged.groupBy("file_id").agg(F.count("*").alias("rows"))
            if ok:
                changes.put(table, folders, LANDING_SCHEMA)
            else:
                offenders = offending_records(staged)
        verdicts = (heads.join(counts, "file_id", "left") if counts is not None else heads.withColumn("rows", F.lit(0))).select(
            "file_id", "file_name", "exported_at", "header_width", F.lit("loaded" if ok else "rejected").alias("status"),
            F.lit(None if ok else "batch has value or key errors").cast("string").alias("reason") if not bad_headers else
            F.when(~F.col("header_ok"), F.lit("header width")).otherwise(F.lit("batch rejected")).alias("reason"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
        rows_now = changes.read(table).count()
        summary = _summary(store.spark, files_total, files_total if ok else 0, rows if ok else 0, rows_now, started)
        return _keep_outcome(changes, LoadOutcome(verdicts, summary, offenders), None)

    return store.change(load)


def _file_facts(staged: DataFrame, heads: DataFrame, files: DataFrame, existing: DataFrame) -> DataFrame:
    """One row per file: header width, record count and the count of each defect."""
    per_file = staged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("error_fields") > 0).alias("error_records"),
        F.count_if(F.col("id").isNull() & (F.col("error_fields") == 0)).alias("null_ids"),
    )
    ids = staged.where("id is not null").select("file_id", "id")
    repeats = (
        ids.groupBy("file_id", "id").count().where("count > 1").groupBy("file_id").agg(F.count(F.lit(1)).alias("repeated_ids"))
    )
    present = keys_present(ids, "id", existing)
    known = ids.join(present, "id", "left_semi").groupBy("file_id").agg(F.count(F.lit(1)).alias("known_ids"))
    return (
        heads.join(files.select("file_id", "exported_at"), "file_id")
        .join(per_file, "file_id", "left")
        .join(repeats, "file_id", "left")
        .join(known, "file_id", "left")
        .select(
            "file_id", "file_name", "exported_at", "header_width", "header_ok",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "error_records", "null_ids", "repeated_ids", "known_ids")],
        )
    )


def load_append(store: TableStore, table: str, files: DataFrame, run: str | None = None) -> LoadOutcome:
    """Append each export file, in export order, as one all-or-nothing run.

    A rerun on the same files appends nothing more: their ids are then known.
    Every run stores its verdicts and summary, under the name ``run`` or one of its own.
    """
    return store.change(lambda changes: append_files(changes, table, files, run))


def append_files(changes: Changes, table: str, files: DataFrame, run: str | None = None) -> LoadOutcome:
    """``load_append`` as a part of larger changes."""
    spark = changes.store.spark
    started = time.time()
    staged, _ = stage(changes, table, files)
    facts = _file_facts(staged, E.header_check(files), files, changes.read(table, older_versions=True)).orderBy("exported_at", "file_id").collect()
    defects = [("error_records", "value errors"), ("null_ids", "null id"), ("repeated_ids", "id repeated in file"),
               ("known_ids", "id already in table")]
    reasons = {f["file_id"]: "header width" if not f["header_ok"] else next((why for name, why in defects if f[name]), None)
               for f in facts}
    sound = [file_id for file_id, why in reasons.items() if why is None]
    reasons |= dict.fromkeys(_overtaken(changes, staged, sound), "id already in table")

    verdicts = [(f["file_id"], f["file_name"], f["exported_at"], f["header_width"],
                 "rejected" if reasons[f["file_id"]] else "loaded", reasons[f["file_id"]],
                 0 if reasons[f["file_id"]] else f["rows"]) for f in facts]
    rows_loaded = sum(v[6] for v in verdicts)
    if rows_loaded:
        accepted = spark.createDataFrame([(v[0],) for v in verdicts if v[6]], "file_id bigint")
        changes.append(table, staged.join(accepted, "file_id", "left_semi").select(*LANDING_NAMES))
        changes.put(table, changes.folders(table), LANDING_SCHEMA)
    summary = _summary(spark, len(facts), len(facts) - sum(1 for v in verdicts if v[5]), rows_loaded, changes.read(table).count(), started)
    return _keep_outcome(changes, LoadOutcome(spark.createDataFrame(verdicts, VERDICT_SCHEMA), summary), run)


def _overtaken(changes: Changes, staged: DataFrame, in_order: list[int]) -> set[int]:
    """The files of ``in_order`` that hold an id of an earlier file which is loaded.

    Settled in rounds: a file that comes first for each of its ids is loaded,
    and the others with such an id are rejected. Ids stay in Spark.
    """
    spark, rejected = changes.store.spark, set()
    places = spark.createDataFrame([(f, i) for i, f in enumerate(in_order)], "file_id bigint, place int")
    held = staged.where("id is not null").select("id", "file_id").join(places, "file_id")
    shared = held.groupBy("id").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a < b").select("id")
    found = held.join(shared, "id").select("id", "place")
    waiting = spark.read.schema(found.schema).parquet(*changes.write(found, "shared-ids"))
    while not waiting.isEmpty():
        first = waiting.join(waiting.groupBy("id").agg(F.min("place").alias("first")), "id")
        loaded = first.groupBy("place").agg(F.max("first").alias("first"), F.max(F.col("place") > F.col("first")).alias("waits")).where(
            "not waits").select(F.col("place").alias("loaded"))
        lost = {r[0] for r in first.where("place > first").join(loaded, F.col("first") == F.col("loaded"), "left_semi")
                .select("place").distinct().collect()}
        rejected |= lost
        settled = lost | {r[0] for r in loaded.collect()}
        waiting = waiting.join(spark.createDataFrame([(p,) for p in settled], "place int"), "place", "left_anti").select("id", "place")
        waiting = spark.read.schema(found.schema).parquet(*changes.write(waiting, "shared-ids"))
    return {in_order[place] for place in rejected}


def _keep_outcome(changes: Changes, outcome: LoadOutcome, run: str | None) -> LoadOutcome:
    """Add a load's verdicts, summary and offenders to the tables of that name beside the landing table."""
    run = run or f"load-{changes.version + 1}"
    for name, df in (("load_verdicts", outcome.verdicts), ("load_summary", outcome.summary), ("load_offenders", outcome.offenders)):
        if df is not None:
            changes.append(name, df.withColumn("load_run", F.lit(run)))
    return outcome
