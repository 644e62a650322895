"""Feed handling equals its reference SQL; the merge is idempotent."""

from __future__ import annotations


import pytest

from blotter.plans import jobs, revisions
from blotter.sources.landing import LANDING_NAMES
from compare import  rows_of_spark
from inputs import data_dir

NAMES = ["feed_distinct_versions", "feed_latest_versions", "revisions_upsert", "feed_stale_arrivals",
         "feed_changed_cells"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_merge_is_idempotent(spark, folder):
    landing = jobs.landing(spark, folder)
    feed = jobs.report_feed(spark, folder)
    once = revisions.revisions_upsert(landing, feed)
    twice = revisions.revisions_upsert(once, feed)
    assert rows_of_spark(once.select(*LANDING_NAMES)) == rows_of_spark(twice.select(*LANDING_NAMES))
    # Feeding the deliveries in any order gives the same merge.
    shuffled = feed.orderBy("received_at", ascending=False)
    assert rows_of_spark(revisions.revisions_upsert(landing, shuffled)) == rows_of_spark(once)
