"""Dimension builders: observed members, latest label, calendar and clock.

Each builder takes column names, so it serves any event table. Dimensions are
small (distinct values of low-cardinality attributes), but they are built with
distributed ``distinct``/``groupBy`` so their cost grows with the events only
through one partial-aggregated shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import columns as C


def observed_members(
    df: DataFrame,
    cols: Sequence[str],
    key: Column,
    key_name: str,
    drop_null: bool = False,
) -> DataFrame:
    """Distinct observed combinations of ``cols`` keyed by a computed ``key``.

    With ``drop_null`` the rows whose single attribute is null are removed;
    otherwise a null is a value of its own.
    """
    members = df.select(*cols)
    if drop_null:
        for c in cols:
            members = members.where(F.col(c).isNotNull())
    members = members.distinct()
    return members.select(key.alias(key_name), *cols)


def with_unknown_member(dim: DataFrame, values: dict[str, object]) -> DataFrame:
    """Append one always-present sentinel row to a dimension.

    ``values`` maps every dimension column to its literal; the literals are
    cast to the dimension's column types.
    """
    types = dict(dim.dtypes)
    sentinel = dim.sparkSession.range(1).select(
        *[F.lit(values[name]).cast(types[name]).alias(name) for name in dim.columns]
    )
    return dim.unionByName(sentinel)


def latest_label(
    df: DataFrame,
    code: str,
    labels: Sequence[str],
    ts: str,
    tie_labels: Sequence[str],
) -> DataFrame:
    """Label-set use per code with a flag on the most recently used set.

    Groups non-null ``code`` rows by the code and its labels (nulls are
    values), with each group's latest ``ts`` and row count. Per code the
    current set has the latest ``ts``, then the larger count, then the smaller
    ``tie_labels`` in order, nulls after every value. The aggregate runs before
    the window, so a hot code reaches the window as a handful of rows.

    Returns ``code, *labels, events, last_seen, label_sets, is_current``.
    """
    groups = (
        df.where(F.col(code).isNotNull())
        .groupBy(code, *labels)
        .agg(F.count(F.lit(1)).alias("events"), F.max(ts).alias("last_seen"))
    )
    order = [F.desc_nulls_last("last_seen"), F.desc("events")]
    order += [F.asc_nulls_last(c) for c in tie_labels]
    order += [F.asc_nulls_last(c) for c in labels if c not in tie_labels]
    w = Window.partitionBy(code).orderBy(*order)
    per_code = Window.partitionBy(code)
    return groups.select(
        code,
        *labels,
        "events",
        "last_seen",
        F.count(F.lit(1)).over(per_code).alias("label_sets"),
        (F.row_number().over(w) == 1).alias("is_current"),
    )


def calendar_days(df: DataFrame, ts: str, key_name: str = "date_key") -> DataFrame:
    """One calendar row per observed wall-clock date of ``ts``; gaps stay gaps."""
    days = df.where(F.col(ts).isNotNull()).select(F.to_date(F.col(ts)).alias("full_date")).distinct()
    d = F.col("full_date")
    dow = C.iso_weekday(d)
    return days.select(
        C.date_key(d).alias(key_name),
        d,
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        C.month_name(d).alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        dow.alias("day_of_week"),
        C.day_name(d).alias("day_name"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def calendar_months(days: DataFrame) -> DataFrame:
    """Roll a day dimension up to one row per observed month."""
    months = days.select("year", "quarter", "month", "month_name").distinct()
    return months.select(
        (F.col("year") * 100 + F.col("month")).cast("int").alias("month_key"),
        F.make_date("year", "month", F.lit(1)).alias("first_day_of_month"),
        "year",
        "quarter",
        "month",
        "month_name",
    )


def day_part(hour: Column) -> Column:
    """Part of the day for an hour 0-23."""
    return (
        F.when(hour.between(0, 5), F.lit("LATE NIGHT"))
        .when(hour.between(6, 11), F.lit("MORNING"))
        .when(hour.between(12, 17), F.lit("AFTERNOON"))
        .otherwise(F.lit("EVENING"))
    )


def clock_minutes(spark: SparkSession) -> DataFrame:
    """Generated spine of the 1,440 minutes of a day.

    The default-midnight flag marks 00:00 only: events with an unknown time
    are recorded at exactly midnight.
    """
    m = spark.range(0, 1440).select(F.col("id").cast("int").alias("m"))
    hour = (F.col("m") - F.pmod(F.col("m"), F.lit(60))) / 60
    hour = hour.cast("int")
    minute = F.pmod(F.col("m"), F.lit(60)).cast("int")
    h12 = F.when(hour == 0, F.lit(12)).when(hour > 12, hour - 12).otherwise(hour)
    return m.select(
        (hour * 100 + minute).cast("int").alias("time_key"),
        hour.alias("hour_24"),
        minute.alias("minute"),
        F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0")).alias(
            "time_label"
        ),
        h12.cast("int").alias("hour_12"),
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")).alias("am_pm"),
        day_part(hour).alias("day_part"),
        ((hour == 0) & (minute == 0)).alias("is_midnight_default"),
    )


def clock_hours(minutes: DataFrame) -> DataFrame:
    """24 hour rows taken from the minute spine; the midnight flag covers hour 0."""
    return (
        minutes.where(F.col("minute") == 0)
        .select(
            F.col("hour_24").alias("hour_key"),
            "hour_24",
            "day_part",
            (F.col("hour_24") == 0).alias("is_midnight_default"),
            F.concat(F.lpad(F.col("hour_24").cast("string"), 2, "0"), F.lit(":00")).alias("hour_label"),
        )
        .distinct()
    )
