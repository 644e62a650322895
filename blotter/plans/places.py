"""Crime by place in context: per resident, with lost areas recovered, and beyond chance."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import columns as C
from blotter.operators import facts as X
from blotter.plans.reports import VIOLENT_CATEGORIES, block_mix
from blotter.plans.warehouse import FLAG_COUNTS, Warehouse
from blotter.session import stored


def area_crime_rates(wh: Warehouse, census: DataFrame) -> DataFrame:
    """Yearly crimes per 1,000 residents by area and category.

    Residents are those of the last census taken by that year, the same one
    for all areas. Events without an area stay, without a rate.
    """
    yearly = wh.fct_monthly_area_crimes.groupBy(
        F.expr("cast(month_key div 100 as int)").alias("year"), "community_area_key", "crime_category_key").agg(
        F.sum("crime_count").alias("crime_count"))
    residents = (
        census.where("census_year is not null and community_area is not null and population is not null")
        .groupBy(F.col("census_year").alias("taken"), F.col("community_area").cast("int").alias("area"))
        .agg(F.sum("population").alias("population"))
    )
    # One row per year and census: both are few whatever the number of events.
    last = yearly.select("year").distinct().join(
        residents.select("taken").distinct(), F.col("taken") <= F.col("year")).groupBy("year").agg(F.max("taken").alias("taken"))
    by_year = last.join(residents, "taken").where("area > 0").select(
        "year", F.col("area").alias("community_area_key"), "population")
    rate = F.when(F.col("population") > 0, 1000.0 * F.col("crime_count") / F.col("population"))
    return (
        yearly.join(by_year, ["year", "community_area_key"], "left").join(wh.dim_crime_category, "crime_category_key", "left")
        .select("year", "community_area_key", "crime_category_key", "primary_type", "crime_count", "population",
                rate.alias("rate_per_1000"))
    )


def area_trend_recovered(wh: Warehouse) -> DataFrame:
    """Monthly counts per area and category, where events without an area take their block's.

    A block's area is the one that most of its events have, the smallest of
    equals. ``recovered_count`` is how many of a row's events took it.
    """
    staged = wh.stg_crimes
    per_area = staged.where("block is not null and community_area <> 0").groupBy("block", "community_area").agg(F.count("*").alias("n"))
    homes = per_area.groupBy("block").agg(
        F.max(F.struct("n", (-F.col("community_area")).alias("minus_area"), "community_area"))["community_area"].alias("home"))
    # Added up per block first: a busy block then joins as few rows.
    counted = X.rollup_counts(
        staged.withColumn("crime_type_key", C.hash_key("iucr")),
        [C.rollup_key("date_key").alias("month_key"), "crime_type_key", "block", "community_area"], FLAG_COUNTS)
    lost = (F.coalesce("community_area", F.lit(0)) == 0) & F.col("home").isNotNull()
    area = F.when(lost, F.col("home")).otherwise(C.unknown_member_key("community_area")).cast("int")
    placed = counted.join(homes, "block", "left").join(wh.dim_crime_type.select("crime_type_key", "primary_type"), "crime_type_key")
    return placed.groupBy("month_key", area.alias("community_area_key"), C.hash_key("primary_type").alias("crime_category_key")).agg(
        *[F.sum(c).alias(c) for c in ("crime_count", "arrest_count", "domestic_count")],
        F.sum(F.when(lost, F.col("crime_count")).otherwise(0)).alias("recovered_count"))


def unusual_block_mix(wh: Warehouse, categories: Sequence[str] = VIOLENT_CATEGORIES, false_alarms: float = 0.05) -> DataFrame:
    """Blocks whose share of events in ``categories`` is higher than chance explains.

    ``p_value`` is the chance that as many of the block's events fall in the
    categories at the city's share. Blocks are flagged so that no more than
    ``false_alarms`` of the flagged ones are expected to be chance.
    """
    mix = stored(block_mix(wh, categories), "block-mix")
    events, in_set, blocks = mix.agg(F.sum("crime_count"), F.sum("set_count"), F.count("*")).first()
    share = in_set / events if events else None

    @F.pandas_udf("double")
    def chance(n: pd.Series, k: pd.Series) -> pd.Series:
        return pd.Series([at_least(a, b, share) for a, b in zip(n.tolist(), k.tolist())], dtype="float64")

    counts = mix.groupBy("crime_count", "set_count").agg(F.count("*").alias("blocks")).withColumn(
        "p_value", chance("crime_count", "set_count"))
    counts = stored(counts, "block-mix-chances")
    # The greatest number of blocks within their own limit, found from above.
    flagged, before = blocks, None
    while flagged != before:
        before = flagged
        flagged = counts.where(F.col("p_value") <= false_alarms * before / max(blocks, 1)).agg(F.sum("blocks")).first()[0] or 0
    unusual = (F.col("p_value") <= false_alarms * flagged / max(blocks, 1)) & F.lit(flagged > 0)
    return mix.join(counts.drop("blocks"), ["crime_count", "set_count"]).select(
        "block_key", "block", "crime_count", "set_count", "set_share", F.lit(share).cast("double").alias("city_share"),
        "p_value", unusual.alias("is_unusual"))


def at_least(n: int, k: int, share: float) -> float:
    """The chance that at least ``k`` of ``n`` independent events happen, each with chance ``share``.
    """
    if k <= 0 or share >= 1:
        return 1.0
    if share <= 0:
        return 0.0
    if k <= n * share:  # Fewer than k happen if at least n - k + 1 do not.
        return 1.0 - _upper_tail(n, n - k + 1, 1 - share)
    return _upper_tail(n, k, share)


def _upper_tail(n: int, k: int, share: float) -> float:
    """Chances of ``k``, ``k + 1`` and so on added up; they only fall from there."""
    chance = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                      + k * math.log(share) + (n - k) * math.log1p(-share))
    total = 0.0
    while k <= n and chance > total * 1e-17:
        total += chance
        chance *= (n - k) / (k + 1) * share / (1 - share)
        k += 1
    return min(total, 1.0)
