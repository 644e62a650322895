"""The estimated distinct-block snapshot keeps exact counts and a bounded error."""

from __future__ import annotations

import pytest

from blotter.plans import jobs
from inputs import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimate_is_close_and_exact_when_tiny(spark, scale):
    folder = data_dir(scale)
    exact = {(r.month_key, r.crime_type_key): r for r in jobs.fct_monthly_crime_types(spark, folder).collect()}
    approx = {(r.month_key, r.crime_type_key): r for r in jobs.approx_monthly_distinct_blocks(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    close = 0
    for key, e in exact.items():
        a = approx[key]
        assert (a.crime_count, a.arrest_count, a.domestic_count) == (e.crime_count, e.arrest_count, e.domestic_count)
        assert a.approx_distinct_blocks >= 0
        if e.distinct_blocks <= 1:
            assert a.approx_distinct_blocks == e.distinct_blocks
        if abs(a.approx_distinct_blocks - e.distinct_blocks) <= 0.05 * max(e.distinct_blocks, 1):
            close += 1
    assert close >= 0.95 * len(exact)


def test_estimate_on_a_large_group(spark):
    # 50,000 distinct made-up blocks in one cell: the sketch stays within 5%.
    from pyspark.sql import functions as F

    from blotter.plans.warehouse import approx_monthly_crime_types

    fact = spark.range(200_000).select(
        F.lit(20200101).alias("date_key"), F.lit("k").alias("crime_type_key"),
        F.md5((F.col("id") % 50_000).cast("string")).alias("block_key"),
        F.lit(True).alias("arrest"), F.lit(False).alias("domestic"),
    )
    row = approx_monthly_crime_types(fact).first()
    assert abs(row.approx_distinct_blocks - 50_000) <= 2_500
    assert row.crime_count == 200_000
