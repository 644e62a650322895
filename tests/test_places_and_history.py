"""Report histories and block mixes on made-up rows, held against plain walks."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import pytest

from blotter.plans import history, places, revisions
from blotter.plans.warehouse import Warehouse
from blotter.sources.landing import LANDING_NAMES, LANDING_SCHEMA
from blotter.streaming.feed import FEED_SCHEMA
from compare import rows_of_spark
from inputs import data_dir


def report(i, day=None, **values):
    stamp = dt.datetime(2026, 1, day) if day else None
    return tuple({"id": i, "updated_on": stamp, **values}.get(c) for c in LANDING_NAMES)


def test_versions_of_a_report(spark):
    landing = [report(1, 5, iucr="0110", block="A "), report(2, None, ward=4), report(3, 1)]
    feed = [report(1, 5, iucr="9999"), report(1, 9, iucr="0110", block="A"), report(1, 2), report(2, 7, ward=4),
            report(2, 7, ward=4), report(4, 3, arrest=True)]
    arrived = dt.datetime(2026, 2, 1)
    feed = spark.createDataFrame([(*r, arrived) for r in feed], FEED_SCHEMA)
    got = sorted((r.id, r.version_no, r.updated_on and r.updated_on.day, r.valid_to and r.valid_to.day, r.is_current, r.changed_columns)
                 for r in history.report_history(spark.createDataFrame(landing, LANDING_SCHEMA), feed).collect())
    assert got == [
        (1, 1, 2, 5, False, []), (1, 2, 5, 9, False, ["block", "iucr"]), (1, 3, 9, None, True, ["block"]),
        (2, 1, None, 7, False, []), (2, 2, 7, None, True, []), (3, 1, 1, None, True, []), (4, 1, 3, None, True, [])]


def test_current_versions_are_those_of_the_merge(spark):
    folder = data_dir("sf0.001")
    landing, feed = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("crime_reports", "report_feed"))
    current = history.report_history(landing, feed).where("is_current")
    key = ["id", "updated_on"]
    assert rows_of_spark(current.select(*key)) == rows_of_spark(revisions.revisions_upsert(landing, feed).select(*key))


@pytest.mark.parametrize("n, share", [(1, 0.3), (12, 0.5), (200, 0.07), (900, 0.31)])
def test_chance_of_at_least_so_many(n, share):
    exact = Fraction(share)
    chances = [math.comb(n, i) * exact ** i * (1 - exact) ** (n - i) for i in range(n + 1)]
    for k in {0, 1, n // 10, n // 3, n // 2, n}:
        assert places.at_least(n, k, share) == pytest.approx(float(sum(chances[k:])), rel=1e-9, abs=1e-200)
    assert places.at_least(n, 1, 0.0) == 0 and places.at_least(n, n, 1.0) == 1


@pytest.mark.parametrize("categories", [["ROBBERY", "BATTERY"], ["NO SUCH"]])
def test_flagged_blocks(spark, categories):
    # Made up: most blocks have one robbery in ten events, two have mostly robberies.
    events = [(f"B{b}", 9 if b in (3, 4) else 1 if b % 2 else 0) for b in range(30)]
    rows = [report(b * 100 + i, 1, crime_date=dt.datetime(2020, 1, 1), block=block, iucr="0310" if i < robberies else "0820",
                   primary_type="ROBBERY" if i < robberies else "THEFT")
            for b, (block, robberies) in enumerate(events) for i in range(10)]
    got = places.unusual_block_mix(Warehouse(spark.createDataFrame(rows, LANDING_SCHEMA)), categories).collect()
    assert len(got) == 30
    limits = [r.p_value for r in got if r.p_value <= 0.05 * sum(o.p_value <= r.p_value for o in got) / len(got)]
    assert {r.block for r in got if r.is_unusual} == {r.block for r in got if limits and r.p_value <= max(limits)}
    assert {r.block for r in got if r.is_unusual} == ({"B3", "B4"} if "ROBBERY" in categories else set())


def test_histories_deal_the_landing_table_once(spark, small):
    landing, feed = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("crime_reports", "report_feed"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = history.report_history(landing, feed)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One shuffle finds the feed's versions, one puts them beside the landing rows.
    assert plan.count("Exchange hashpartitioning") == 2
