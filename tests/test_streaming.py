"""Streams end where the batch jobs end, across many batches, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.functions import columns as C
from blotter.plans import revisions
from blotter.plans.warehouse import Warehouse
from blotter.sources.landing import LANDING_NAMES
from compare import rows_of_spark
from inputs import data_dir

SCALE = "odd"


def split_feed(spark, folder: str, parts: int) -> list:
    """The feed cut into ``parts`` frames in received_at order."""
    feed = spark.read.parquet(f"{folder}/report_feed.parquet")
    bounds = feed.select(F.percentile_approx("received_at", [i / parts for i in range(1, parts)]).alias("q")).first().q
    pieces, low = [], None
    for high in [*bounds, None]:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("received_at") > F.lit(low))
        if high is not None:
            cond = cond & (F.col("received_at") <= F.lit(high))
        pieces.append(feed.where(cond))
        low = high
    return pieces


def write_arrival(df, source: str, n: int) -> None:
    df.coalesce(1).write.parquet(os.path.join(source, f"arrival-{n:03d}"))


@pytest.fixture(scope="module")
def expected(spark):
    folder = data_dir(SCALE)
    landing = spark.read.parquet(f"{folder}/crime_reports.parquet")
    feed = spark.read.parquet(f"{folder}/report_feed.parquet")
    wh = Warehouse(revisions.revisions_upsert(landing, feed))
    return {
        "landing": rows_of_spark(wh.landing.select(*LANDING_NAMES)),
        "monthly": rows_of_spark(wh.fct_monthly_crime_types),
        "cumulative": rows_of_spark(wh.fct_crime_types_cumulative),
    }


def test_month_ranges_merge_consecutive_months():
    assert C.month_ranges([202001, 202003, 202002, 202012, 202101, 200305]) == [
        (200305, 200305), (202001, 202003), (202012, 202101)]


def test_month_filter_reaches_the_scan(spark):
    folder = data_dir("sf0.001")
    df = spark.read.parquet(f"{folder}/crime_reports.parquet").where(C.within_months([202001, 202002]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "crime_date" in plan.split("PushedFilters")[1][:300]
    months = {(r.crime_date.year, r.crime_date.month) for r in df.select("crime_date").collect()}
    assert months <= {(2020, 1), (2020, 2)}
