"""The report feed as a stream: merge versions and keep snapshots current.

Feed files arrive in a folder (any Parquet files with the feed schema).
Structured Streaming tracks which files were processed in its checkpoint;
each micro-batch is applied by ``FeedApplier`` in ``foreachBatch``:

1. the batch is reduced to the newest version per report id;
2. the snapshot cells and offence codes that it can change are found;
3. the landing table is merged (newer versions replace, new ids insert,
   older versions are ignored);
4. the monthly snapshot is recomputed for the touched cells only -- a
   revised report leaves its old cell and joins its new one, and distinct
   blocks stay exact -- and, when asked, the label sets of the touched codes
   and the cumulative snapshot are refreshed;
5. all of this and the batch's number are published in one step.

A batch that is replayed after a crash is either not published at all or
marked as done, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import columns as C
from blotter.operators import versions as V
from blotter.plans import revisions as R
from blotter.plans import warehouse as W
from blotter.session import stored
from blotter.sources.landing import LANDING_SCHEMA, to_landing
from blotter.sources.merge import merge_versions
from blotter.sources.tables import Changes, TableStore

FEED_SCHEMA = T.StructType([*LANDING_SCHEMA.fields, T.StructField("received_at", T.TimestampNTZType(), True)])
MONTHLY = "fct_monthly_crime_types"
LABEL_SETS = "crime_type_label_sets"
CUMULATIVE = "fct_crime_types_cumulative"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame of feed deliveries from the Parquet files under ``source``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _month(date_key: str = "date_key"):
    return C.rollup_key(date_key)


def touched(landing: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Snapshot cells and offence codes that merging ``latest`` can change."""
    changed = V.changed_keys(landing, latest, R.KEY, R.VERSION)
    rows = landing.join(changed, R.KEY, "left_semi").unionByName(latest.join(changed, R.KEY, "left_semi"))
    staged = W.stg_crimes(rows)
    fact = W.fct_crimes(staged)
    cells = fact.select(_month().alias("month_key"), "crime_type_key").distinct()
    codes = staged.where(F.col("iucr").isNotNull()).select("iucr").distinct()
    return cells, codes


def _replace_keyed(changes: Changes, name: str, fresh: DataFrame, touched_keys: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``name`` whose ``keys`` are in ``touched_keys`` by ``fresh``."""
    current = changes.read(name)
    t = touched_keys.select(*[F.col(k).alias(f"__{k}") for k in keys])
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(t[f"__{k}"])
        cond = c if cond is None else cond & c
    changes.replace(name, current.join(t, cond, "left_anti").unionByName(fresh.select(*current.columns)))


def refresh_monthly(changes: Changes, landing: DataFrame, cells: DataFrame) -> None:
    """Recompute the monthly snapshot for ``cells`` from the landing rows of their months.

    The touched months (at most one per month of history) are read first, so
    the scan of the landing table is limited to those months' dates.
    """
    months = [r[0] for r in cells.select("month_key").distinct().collect()]
    fresh = R.snapshot_at(landing.where(C.within_months(months)), cells)
    _replace_keyed(changes, MONTHLY, fresh, cells, ["month_key", "crime_type_key"])


def refresh_label_sets(changes: Changes, landing: DataFrame, codes: DataFrame) -> None:
    """Recompute the label sets of the offence codes in ``codes``."""
    staged = W.stg_crimes(landing).join(codes, "iucr", "left_semi")
    _replace_keyed(changes, LABEL_SETS, W.crime_type_label_sets(staged), codes, ["iucr"])


def rebuild_cumulative(changes: Changes) -> None:
    """Running totals over the dense grid of the current monthly snapshot.

    The grid is months times codes, so this costs the size of the
    dimensions, not of the events.
    """
    monthly = changes.read(MONTHLY)
    months = monthly.select("month_key").distinct().select(
        "month_key", C.rollup_key("month_key").alias("year")
    )
    types = changes.read(LABEL_SETS).where("is_current").select(C.hash_key("iucr").alias("crime_type_key"))
    changes.replace(CUMULATIVE, W.fct_crime_types_cumulative(W.crime_type_month_grid(monthly, months, types)))


def initialize_snapshots(changes: Changes, table: str, with_cumulative: bool) -> None:
    """Build the snapshots once from the landing table if they are absent."""
    wh = W.Warehouse(changes.read(table))
    if not changes.exists(MONTHLY):
        changes.replace(MONTHLY, wh.fct_monthly_crime_types)
    if with_cumulative and not changes.exists(LABEL_SETS):
        changes.replace(LABEL_SETS, wh.label_sets())
    if with_cumulative and not changes.exists(CUMULATIVE):
        rebuild_cumulative(changes)


class FeedApplier:
    """``foreachBatch`` function that applies feed batches to the landing table."""

    def __init__(self, store: TableStore, table: str, stream_name: str, monthly: bool = False, cumulative: bool = False):
        self.store, self.table, self.mark = store, table, f"stream {stream_name}"
        self.monthly, self.cumulative = monthly or cumulative, cumulative

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store.change(lambda changes: self.apply(changes, batch, batch_id))

    def apply(self, changes: Changes, batch: DataFrame, batch_id: int) -> None:
        if changes.marks.get(self.mark, -1) >= batch_id:
            return
        latest = to_landing(R.feed_latest_versions(batch))
        if self.monthly:
            cells, codes = (stored(df, "touched") for df in touched(changes.read(self.table), latest))
        merge_versions(changes, self.table, latest, R.KEY, R.VERSION)
        if self.monthly:
            refresh_monthly(changes, changes.read(self.table), cells)
        if self.cumulative:
            refresh_label_sets(changes, changes.read(self.table), codes)
            rebuild_cumulative(changes)
        changes.marks[self.mark] = batch_id


def run_feed(
    spark: SparkSession,
    source: str,
    store: TableStore,
    table: str,
    stream_name: str,
    monthly: bool = False,
    cumulative: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying the feed under ``source`` to ``table``; checkpoints live in the store.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    if monthly or cumulative:
        store.change(lambda changes: initialize_snapshots(changes, table, cumulative))
    applier = FeedApplier(store, table, stream_name, monthly, cumulative)
    writer = (
        feed_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(applier)
        .option("checkpointLocation", f"{store.root}/_streams/{stream_name}")
        .queryName(stream_name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
