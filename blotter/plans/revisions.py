"""Applying the report feed to the landing table, and what it changes.

The feed carries versions of reports (the landing columns plus
``received_at``); ``updated_on`` identifies a version. The merge keeps, per
report id, the newest version, and never lets an older version overwrite a
newer one, so replaying the feed is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import within_months
from blotter.operators import versions as V
from blotter.plans import build
from blotter.plans.warehouse import fct_crimes, fct_monthly_crime_types, stg_crimes
from blotter.sources.landing import LANDING_NAMES, to_landing
from blotter.sources.merge import merge_versions
from blotter.session import stored
from blotter.sources.tables import TableStore

KEY, VERSION, ARRIVAL = "id", "updated_on", "received_at"
FEED_COLUMNS = [*LANDING_NAMES, ARRIVAL]
SNAPSHOT_MEASURES = ["crime_count", "arrest_count", "domestic_count", "distinct_blocks"]


def feed_distinct_versions(feed: DataFrame) -> DataFrame:
    """Repeated deliveries collapsed to one row per (id, updated_on)."""
    return V.distinct_versions(feed, KEY, VERSION, ARRIVAL, LANDING_NAMES)


def feed_latest_versions(feed: DataFrame) -> DataFrame:
    """The current version of every report in the feed."""
    return V.latest_versions(feed, KEY, VERSION, ARRIVAL, FEED_COLUMNS)


def revisions_upsert(landing: DataFrame, feed: DataFrame) -> DataFrame:
    """The landing table with the feed merged in: newer versions replace, new ids insert."""
    latest = to_landing(feed_latest_versions(feed))
    return V.upsert(to_landing(landing), latest, KEY, VERSION, LANDING_NAMES)


def feed_stale_arrivals(feed: DataFrame) -> DataFrame:
    """Deliveries that arrived after a newer version of the same report."""
    return V.stale_arrivals(feed, KEY, VERSION, ARRIVAL)


def _cells_of(rows: DataFrame) -> DataFrame:
    fact = fct_crimes(stg_crimes(rows))
    return fact.select(F.expr("cast((date_key - pmod(date_key, 100)) / 100 as int)").alias("month_key"), "crime_type_key")


def snapshot_at(landing: DataFrame, cells: DataFrame) -> DataFrame:
    """The monthly type snapshot of ``landing``, restricted to ``cells``."""
    fact = fct_crimes(stg_crimes(landing)).withColumn(
        "month_key", F.expr("cast((date_key - pmod(date_key, 100)) / 100 as int)")
    )
    c = cells.select(F.col("month_key").alias("__m"), F.col("crime_type_key").alias("__t"))
    cond = (fact["month_key"] == c["__m"]) & fact["crime_type_key"].eqNullSafe(c["__t"])
    return fct_monthly_crime_types(fact.join(c, cond, "left_semi").drop("month_key"))


def feed_changed_cells(landing: DataFrame, feed: DataFrame) -> DataFrame:
    """Snapshot cells whose counts differ before and after the merge.

    Only cells touched by a changed report can change: the old cells of
    replaced rows and the cells of their new versions. Those cells are found
    first (a small set), and the snapshot is recomputed for them alone on
    both sides, reading only the touched months and shuffling only the rows
    of touched cells. The new versions, the changed keys and the cells are
    written once, since every later step reads them.
    """
    landing = to_landing(landing)
    latest = stored(to_landing(feed_latest_versions(feed)), "latest-versions")
    changed = stored(V.changed_keys(landing, latest, KEY, VERSION), "changed-keys")
    old_rows = landing.join(changed, KEY, "left_semi")
    new_rows = latest.join(changed, KEY, "left_semi")
    cells = stored(_cells_of(old_rows).unionByName(_cells_of(new_rows)).distinct(), "changed-cells")
    merged = landing.join(changed, KEY, "left_anti").unionByName(new_rows).select(*LANDING_NAMES)
    # The touched months (one per month of history at most) become date
    # ranges, so both recomputations scan only those months of the table.
    months = within_months([r[0] for r in cells.select("month_key").distinct().collect()])
    before = snapshot_at(landing.where(months), cells)
    after = snapshot_at(merged.where(months), cells)
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in before.columns])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in after.columns])
    cond = (b["b_month_key"] == a["a_month_key"]) & b["b_crime_type_key"].eqNullSafe(a["a_crime_type_key"])
    joined = b.join(a, cond, "full_outer")
    out = [F.coalesce("b_month_key", "a_month_key").alias("month_key"),
           F.when(F.col("b_month_key").isNotNull(), F.col("b_crime_type_key")).otherwise(F.col("a_crime_type_key"))
           .alias("crime_type_key")]
    differs = F.lit(False)
    for m in SNAPSHOT_MEASURES:
        before_m = F.coalesce(F.col(f"b_{m}"), F.lit(0)).cast("bigint")
        after_m = F.coalesce(F.col(f"a_{m}"), F.lit(0)).cast("bigint")
        out += [before_m.alias(f"{m}_before"), after_m.alias(f"{m}_after")]
        differs = differs | (before_m != after_m)
    return joined.where(differs).select(*out)


def merge_into(store: TableStore, table: str, feed: DataFrame) -> DataFrame:
    """Merge the feed into the stored landing table and return the new rows.

    Only the folders that hold replaced reports are rewritten.
    """
    latest = to_landing(feed_latest_versions(feed))
    store.change(lambda changes: merge_versions(changes, table, latest, KEY, VERSION))
    return store.read(table)


def warehouse_after_revisions(store: TableStore, table: str, feed: DataFrame) -> DataFrame:
    """Merge the feed into the landing table, then rebuild and test every relation."""
    merged = merge_into(store, table, feed)
    result, _ = build.build_warehouse(store, merged)
    return result
