"""Analyses over the crime star: profiles, rates, trends, mixes and drills.

Each report reads the warehouse relations, never the landing table directly
(except the source profile, which describes the landing rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import columns as C
from blotter.operators import analysis as A
from blotter.plans.warehouse import COUNT_COLUMNS, Warehouse, staged_columns

# The categories a caller asks about when it wants the violent-crime mix.
VIOLENT_CATEGORIES = ("HOMICIDE", "SEXUAL ASSAULT", "ROBBERY", "BATTERY", "ASSAULT")


def hour_profile_without_midnight(wh: Warehouse) -> DataFrame:
    """Events per hour over all types and weekdays, the default-midnight hour removed."""
    hours = wh.dim_hour.where(~F.col("is_midnight_default")).select("hour_key", "hour_label", "day_part")
    joined = wh.fct_hourly_crime_profile.join(F.broadcast(hours), "hour_key", "inner")
    return joined.groupBy("hour_key", "hour_label", "day_part").agg(*A.summed(COUNT_COLUMNS))


def day_part_profile(wh: Warehouse) -> DataFrame:
    """Events per part of the day, the default-midnight hour removed."""
    by_hour = hour_profile_without_midnight(wh)
    return by_hour.groupBy("day_part").agg(
        F.countDistinct("hour_key").cast("bigint").alias("hours"), *A.summed(COUNT_COLUMNS)
    )


def cumulative_by_month(wh: Warehouse) -> DataFrame:
    """Running and year-to-date totals summed across types within each month."""
    return wh.fct_crime_types_cumulative.groupBy("month_key").agg(
        *A.summed(["cumulative_crime_count", "cumulative_arrest_count", "ytd_crime_count", "ytd_arrest_count"])
    )


def drill_across_by_type(wh: Warehouse) -> DataFrame:
    """Per crime type: events in the monthly snapshot, the hourly profile and the atomic fact."""
    return A.align_on_key(
        wh.dim_crime_type.select("crime_type_key", "iucr"),
        "crime_type_key",
        [
            (wh.fct_monthly_crime_types, F.sum("crime_count"), "monthly_crimes"),
            (wh.fct_hourly_crime_profile, F.sum("crime_count"), "hourly_crimes"),
            (wh.fct_crimes, F.count(F.lit(1)), "atomic_crimes"),
        ],
    )


def drill_down_events(wh: Warehouse) -> DataFrame:
    """The events behind the largest monthly type cell.

    The cell is one row, so it is read first and becomes literal filters:
    a ``date_key`` range and a type key that the Parquet scan of the stored
    fact can use to skip row groups, instead of a join over every event.
    """
    cell = A.top_row(
        wh.fct_monthly_crime_types.where(F.col("crime_type_key").isNotNull()).select(
            "month_key", "crime_type_key", "crime_count"
        ),
        [F.desc("crime_count"), F.asc("month_key"), F.asc("crime_type_key")],
    ).first()
    events = wh.fct_crimes
    if cell is None:
        events = events.where(F.lit(False))
        month, key = None, None
    else:
        month, key = cell["month_key"], cell["crime_type_key"]
        events = events.where(
            F.col("date_key").between(month * 100, month * 100 + 99) & (F.col("crime_type_key") == key)
        )
    return events.select(
        F.lit(month).cast("int").alias("month_key"), F.lit(key).cast("string").alias("crime_type_key"),
        "crime_id", "case_number", "crime_date", "block_key", "location_type_key", "arrest", "domestic",
    )


def label_drift(wh: Warehouse) -> DataFrame:
    """Codes that have carried more than one label set, one row per set."""
    return wh.label_sets().where(F.col("label_sets") > 1).select(
        "iucr", "primary_type", "description", "fbi_code", F.col("events").cast("bigint"), "last_seen",
        F.col("label_sets").cast("bigint"), "is_current",
    )


def source_profile(wh: Warehouse) -> DataFrame:
    """One-row profile of gaps and placeholders in the source.

    One aggregate pass over the landing rows: staged counts are taken over
    the staging projection of the dated rows.
    """
    rows = staged_columns(wh.landing)
    dated = F.col("crime_date").isNotNull()

    def staged(cond):
        return F.count_if(dated & cond)

    def when_dated(c):
        return F.when(dated, F.col(c))

    x, y, lat, lon = (F.col(c) for c in ("x_coordinate", "y_coordinate", "latitude", "longitude"))
    profile = rows.agg(
        F.count(F.lit(1)).alias("landing_rows"),
        F.count_if(~dated).alias("undated_rows"),
        staged(F.col("iucr").isNull()).alias("null_iucr"),
        staged(F.col("block").isNull()).alias("null_block"),
        staged(F.col("location_description").isNull()).alias("null_location"),
        staged(F.col("location_description") == "OTHER").alias("other_location"),
        staged(F.col("community_area").isNull()).alias("null_area"),
        staged(F.col("community_area") == 0).alias("area_zero"),
        staged(F.col("ward").isNull()).alias("null_ward"),
        staged(x.isNull() | y.isNull()).alias("no_xy"),
        staged(lat.isNull() | lon.isNull()).alias("no_latlon"),
        staged(x.isNull() & y.isNull() & lat.isNull() & lon.isNull()).alias("no_coordinates"),
        F.countDistinct(when_dated("x_coordinate"), when_dated("y_coordinate")).alias("distinct_xy"),
        F.countDistinct(when_dated("latitude"), when_dated("longitude")).alias("distinct_latlon"),
    )
    return profile.select(*[F.col(c).cast("bigint").alias(c) for c in profile.columns])


def case_number_repeats(wh: Warehouse) -> DataFrame:
    """Case numbers held by more than one staged event."""
    return (
        wh.stg_crimes.where(F.col("case_number").isNotNull())
        .groupBy("case_number")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.countDistinct("crime_id").cast("bigint").alias("distinct_ids"),
            F.min("crime_date").alias("first_seen"),
            F.max("crime_date").alias("last_seen"),
        )
        .where(F.col("events") > 1)
    )


def arrest_rate_by_category_year(wh: Warehouse) -> DataFrame:
    """Arrest and domestic rates per year and current category, from summed counts."""
    joined = wh.fct_monthly_area_crimes.join(wh.dim_crime_category, "crime_category_key", "inner")
    return A.rates(
        joined,
        [C.rollup_key("month_key").alias("year"), "primary_type"],
        "crime_count",
        ["arrest_count", "domestic_count"],
        "{}_rate",
    )


def arrest_rate_by_area(wh: Warehouse) -> DataFrame:
    """Arrest and domestic rates per community area over the whole history."""
    return A.rates(
        wh.fct_monthly_area_crimes, ["community_area_key"], "crime_count", ["arrest_count", "domestic_count"], "{}_rate"
    )


def monthly_trend_by_type(wh: Warehouse) -> DataFrame:
    """Monthly events and arrests per current category on a date axis."""
    joined = wh.fct_monthly_crime_types.join(
        wh.dim_crime_type.select("crime_type_key", "primary_type"), "crime_type_key", "inner"
    ).join(wh.dim_month.select("month_key", "first_day_of_month"), "month_key", "inner")
    return joined.groupBy("month_key", "first_day_of_month", "primary_type").agg(
        *A.summed(["crime_count", "arrest_count"])
    )


def monthly_trend_by_area(wh: Warehouse) -> DataFrame:
    """Monthly events and arrests per community area on a date axis."""
    joined = wh.fct_monthly_area_crimes.join(
        wh.dim_month.select("month_key", "first_day_of_month"), "month_key", "inner"
    )
    return joined.groupBy("month_key", "first_day_of_month", "community_area_key").agg(
        *A.summed(["crime_count", "arrest_count"])
    )


def year_to_date_change(wh: Warehouse) -> DataFrame:
    """Events per community area and category from January to the latest month, against the year before.

    Cells with events in either period are listed, a null category as a group
    of its own; the rate of change is null where the year before had none.
    """
    cells = wh.fct_monthly_area_crimes
    latest = F.broadcast(cells.agg(F.max("month_key").alias("latest")))
    to_date = cells.join(latest).where(F.col("month_key") % 100 <= F.col("latest") % 100).withColumn(
        "years_ago", F.expr("latest div 100 - month_key div 100")).where("years_ago <= 1")

    def total(years_ago: int) -> Column:
        return F.sum(F.when(F.col("years_ago") == years_ago, F.col("crime_count")).otherwise(0))

    counts = to_date.groupBy("community_area_key", "crime_category_key").agg(
        total(0).alias("current_count"), total(1).alias("previous_count"))
    change = F.col("current_count") - F.col("previous_count")
    return counts.join(wh.dim_crime_category, "crime_category_key", "left").select(
        "community_area_key", "crime_category_key", "primary_type", "current_count", "previous_count",
        change.alias("change"), F.try_divide(change, F.col("previous_count")).alias("change_rate"))


def area_mix(wh: Warehouse, categories: Sequence[str] = VIOLENT_CATEGORIES) -> DataFrame:
    """Share of each area's events whose current category is in ``categories``."""
    joined = wh.fct_monthly_area_crimes.join(wh.dim_crime_category, "crime_category_key", "left")
    return A.set_share(joined, ["community_area_key"], "primary_type", categories, weight="crime_count")


def block_mix(wh: Warehouse, categories: Sequence[str] = VIOLENT_CATEGORIES) -> DataFrame:
    """Share of each block's events whose current category is in ``categories``."""
    labelled = wh.fct_crimes.where(F.col("block_key").isNotNull()).join(
        wh.dim_crime_type.select("crime_type_key", "primary_type"), "crime_type_key", "left"
    )
    shares = A.set_share(labelled, ["block_key"], "primary_type", categories)
    return shares.join(wh.dim_block, "block_key", "left").select(
        "block_key", "block", "crime_count", "set_count", "set_share"
    )


def modal_share(wh: Warehouse, min_counts: Sequence[int] = (1, 100)) -> DataFrame:
    """Mean share of each block's most common location type, for two size floors."""
    return A.modal_share(wh.fct_block_location_profile, "block_key", "share_of_block", "block_crime_count", min_counts)


def busiest_block_breakdown(wh: Warehouse, k: int = 5) -> DataFrame:
    """The busiest block and its ``k`` leading location types by share."""
    profile = wh.fct_block_location_profile.where(F.col("block_key").isNotNull())
    busiest = A.top_row(
        profile.select("block_key", "block_crime_count").distinct(),
        [F.desc("block_crime_count"), F.asc("block_key")],
    ).select("block_key")
    # The busiest block is one row, so it is broadcast.
    rows = profile.join(F.broadcast(busiest), "block_key", "inner")
    top = A.top_k_per_group(
        rows, ["block_key"], [F.desc("share_of_block"), F.asc("location_type_key")], k, "type_rank"
    )
    named = top.join(wh.dim_block, "block_key", "left").join(
        wh.dim_location_type.select("location_type_key", "location_type"), "location_type_key", "left"
    )
    return named.select(
        "type_rank", "block_key", "block", "block_crime_count", "location_type_key", "location_type",
        "crime_count", "share_of_block",
    )


def year_mismatches(wh: Warehouse) -> DataFrame:
    """Staged events whose recorded year disagrees with the year of their date, per pair of years.

    Staging passes ``year`` through unchecked, so this shows how far the two
    can be trusted to agree.
    """
    staged = wh.stg_crimes.where(F.col("year").isNotNull() & (F.col("year") != F.year("crime_date")))
    return staged.groupBy(F.year("crime_date").alias("event_year"), F.col("year").cast("int").alias("recorded_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.min("crime_id").alias("first_id"),
        F.max("crime_id").alias("last_id"),
    )


def staging_changes(wh: Warehouse) -> DataFrame:
    """Per text column, how many dated landing values the staging rules change.

    ``trimmed`` counts values that lose leading or trailing spaces,
    ``blanked`` values that become null, and ``recased`` label values whose
    case changes. One aggregate pass over the landing rows.
    """
    from blotter.plans.warehouse import CODE_COLUMNS, LABEL_COLUMNS

    rows = wh.landing.where(F.col("crime_date").isNotNull())
    aggs, names = [], []
    for c in CODE_COLUMNS + LABEL_COLUMNS:
        raw = F.col(c)
        trimmed = F.trim(raw)
        aggs += [
            F.count_if(raw.isNotNull() & (trimmed != raw) & (trimmed != "")).alias(f"t_{c}"),
            F.count_if(raw.isNotNull() & (trimmed == "")).alias(f"b_{c}"),
            F.count_if(F.lit(c in LABEL_COLUMNS) & (trimmed != "") & (F.upper(trimmed) != trimmed)).alias(f"u_{c}"),
        ]
        names.append(c)
    one = rows.agg(*aggs)
    stacked = ", ".join(f"'{c}', t_{c}, b_{c}, u_{c}" for c in names)
    return one.select(F.expr(f"stack({len(names)}, {stacked})").alias("column_name", "trimmed", "blanked", "recased")).select(
        "column_name", *[F.col(c).cast("bigint").alias(c) for c in ("trimmed", "blanked", "recased")]
    )
