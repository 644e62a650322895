"""Month-end closings: each month's exports and revisions, then the totals as known.

The landing table lasts from one closing to the next. A closing's loads, merge
and totals are published in one step, so a rerun after a stop does the open
closing from its start and skips those that are done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.plans.revisions import KEY, VERSION, feed_latest_versions
from blotter.sources import loads
from blotter.sources.landing import to_landing
from blotter.sources.merge import merge_versions
from blotter.sources.tables import Changes, TableStore

CLOSINGS = "month_end_closings"
COUNTS = ["crime_count", "arrest_count", "domestic_count"]


def _month(stamp: str) -> Column:
    return (F.year(stamp) * 100 + F.month(stamp)).cast("int")


def close_months(store: TableStore, table: str, files: DataFrame, feed: DataFrame) -> DataFrame:
    """Close every month in which files were exported or versions received, in order."""
    months = files.select(_month("exported_at").alias("m")).union(feed.select(_month("received_at"))).distinct()
    for month in sorted(r["m"] for r in months.where("m is not null").collect()):
        store.change(lambda changes: _close(changes, table, files, feed, month))
    return store.read(CLOSINGS)


def _close(changes: Changes, table: str, files: DataFrame, feed: DataFrame, month: int) -> None:
    if changes.marks.get(CLOSINGS, 0) >= month:
        return
    before = _totals(changes.read(table))
    loads.append_files(changes, table, files.where(_month("exported_at") == month), f"closing-{month}")
    latest = to_landing(feed_latest_versions(feed.where(_month("received_at") == month)))
    merge_versions(changes, table, latest, KEY, VERSION, rewrite=False)
    after = _totals(changes.read(table))
    both = before.select("month_key", F.col("crime_count").alias("crime_count_before")).join(after, "month_key", "full")
    changes.append(CLOSINGS, both.select(
        F.lit(month).alias("closing_month"), "month_key",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("crime_count_before", *COUNTS)]).coalesce(1))
    changes.marks[CLOSINGS] = month


def _totals(landing: DataFrame) -> DataFrame:
    return landing.where("crime_date is not null").groupBy(_month("crime_date").alias("month_key")).agg(
        F.count("*").alias("crime_count"), F.count_if("arrest").alias("arrest_count"),
        F.count_if("domestic").alias("domestic_count"))
