"""The crime warehouse: one staging view, ten dimensions and six facts.

Every model is a function of the DataFrames it reads, composed from the
generic operators. Only this module knows the crime schema. ``Warehouse``
wires the models together over one landing DataFrame; each relation is built
once per ``Warehouse`` and shared by everything that reads it.

Join strategy: facts join dimensions on hash keys. Dimensions are small but
derived from the data, so no broadcast is forced; Spark's size estimate and
adaptive execution broadcast them when they are below the broadcast threshold
and fall back to a shuffled join when they are not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import columns as C
from blotter.operators import dimensions as D
from blotter.operators import facts as X
from blotter.sources.landing import LANDING_NAMES

# Text columns that are trimmed and blanked; labels are also upper-cased.
CODE_COLUMNS = ["case_number", "block", "iucr", "beat", "district", "fbi_code"]
LABEL_COLUMNS = ["primary_type", "description", "location_description"]
# Flag columns counted by every snapshot, with the names of their counts.
FLAG_COUNTS = [("arrest", "arrest_count"), ("domestic", "domestic_count")]
COUNT_COLUMNS = ["crime_count", "arrest_count", "domestic_count"]
LOCATION_PARTS = ["beat", "district", "ward", "community_area"]


# ---------------------------------------------------------------- staging


def staged_columns(landing: DataFrame) -> DataFrame:
    """The staging projection of every landing row, before undated rows are dropped."""
    out = []
    for name in LANDING_NAMES:
        if name == "id":
            out.append(F.col("id").alias("crime_id"))
        elif name in CODE_COLUMNS:
            out.append(C.blank_to_null(name).alias(name))
        elif name in LABEL_COLUMNS:
            out.append(C.normalize_label(name).alias(name))
        else:
            out.append(F.col(name))
    return landing.select(*out, C.date_key("crime_date").alias("date_key"))


def stg_crimes(landing: DataFrame) -> DataFrame:
    """Clean landing reports into staged events.

    Rows without ``crime_date`` are dropped; nothing else is filtered and
    repeats are kept. Codes are trimmed and blanked, labels also upper-cased,
    and ``date_key`` is appended. ``year`` passes through unchecked.
    """
    return staged_columns(landing.where(F.col("crime_date").isNotNull()))


# -------------------------------------------------------------- dimensions


def dim_date(stg: DataFrame) -> DataFrame:
    """One calendar row per observed day."""
    return D.calendar_days(stg, "crime_date")


def dim_month(dates: DataFrame) -> DataFrame:
    """One row per observed month, rolled up from ``dim_date``."""
    return D.calendar_months(dates)


def dim_time_of_day(spark: SparkSession) -> DataFrame:
    """Generated 1,440-minute clock."""
    return D.clock_minutes(spark)


def dim_hour(minutes: DataFrame) -> DataFrame:
    """24 hours taken from the minute clock."""
    return D.clock_hours(minutes)


def crime_type_label_sets(stg: DataFrame) -> DataFrame:
    """Label sets per offence code with the current one flagged."""
    return D.latest_label(
        stg,
        code="iucr",
        labels=["primary_type", "description", "fbi_code"],
        ts="crime_date",
        tie_labels=["primary_type", "description"],
    )


def dim_crime_type(stg: DataFrame) -> DataFrame:
    """Type 1 offence-code dimension with the most recently used labels."""
    sets = crime_type_label_sets(stg)
    return sets.where("is_current").select(
        C.hash_key("iucr").alias("crime_type_key"), "iucr", "primary_type", "description", "fbi_code"
    )


def dim_crime_category(types: DataFrame) -> DataFrame:
    """Distinct current primary labels of the crime-type dimension."""
    return D.observed_members(
        types, ["primary_type"], C.hash_key("primary_type"), "crime_category_key", drop_null=True
    )


def dim_location(stg: DataFrame) -> DataFrame:
    """Observed geography combinations, a null being a value of its own."""
    return D.observed_members(stg, LOCATION_PARTS, C.location_key(*LOCATION_PARTS), "location_key")


def dim_location_type(stg: DataFrame) -> DataFrame:
    """Distinct non-null place labels plus the always-present unknown member."""
    known = D.observed_members(
        stg, ["location_description"], C.location_type_key("location_description"), "location_type_key",
        drop_null=True,
    ).select("location_type_key", F.col("location_description").alias("location_type"), F.lit(False).alias("is_unknown"))
    return D.with_unknown_member(
        known,
        {"location_type_key": _md5_unknown(), "location_type": None, "is_unknown": True},
    )


def _md5_unknown() -> str:
    import hashlib

    return hashlib.md5(C.UNKNOWN_LABEL.encode("utf-8")).hexdigest()


def dim_block(stg: DataFrame) -> DataFrame:
    """Distinct non-null block names; there is no unknown member."""
    return D.observed_members(stg, ["block"], C.hash_key("block"), "block_key", drop_null=True)


def dim_community_area(stg: DataFrame) -> DataFrame:
    """Community areas keyed by number; 0 is flagged unknown, -1 is the unknown member."""
    areas = (
        stg.where(F.col("community_area").isNotNull())
        .select(F.col("community_area").cast("int").alias("community_area"))
        .distinct()
        .select(
            F.col("community_area").alias("community_area_key"),
            "community_area",
            (F.col("community_area") == 0).alias("is_unknown"),
        )
    )
    return D.with_unknown_member(
        areas, {"community_area_key": C.UNKNOWN_AREA_KEY, "community_area": None, "is_unknown": True}
    )


# ------------------------------------------------------------------- facts


def fct_crimes(stg: DataFrame) -> DataFrame:
    """Atomic fact: one narrow row per staged event with computed keys.

    A pure projection: no join, no shuffle, no global sequence.
    """
    return stg.select(
        "crime_id",
        "case_number",
        "crime_date",
        "date_key",
        C.time_key("crime_date").alias("time_key"),
        C.hash_key("iucr").alias("crime_type_key"),
        C.location_key(*LOCATION_PARTS).alias("location_key"),
        C.location_type_key("location_description").alias("location_type_key"),
        C.hash_key("block").alias("block_key"),
        "arrest",
        "domestic",
        "latitude",
        "longitude",
        F.lit(1).cast("int").alias("is_crime"),
    )


def _month_key() -> Column:
    return C.rollup_key("date_key").alias("month_key")


def fct_monthly_crime_types(fact: DataFrame) -> DataFrame:
    """Sparse month x type snapshot with an exact distinct count of blocks."""
    return X.rollup_counts(
        fact,
        [_month_key(), "crime_type_key"],
        FLAG_COUNTS,
        extra=[F.countDistinct("block_key").cast("bigint").alias("distinct_blocks")],
    )


def approx_monthly_crime_types(fact: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Month x type snapshot whose distinct block count is an HLL estimate.

    Counts stay exact. The sketch is mergeable, so it avoids the second
    shuffle that an exact distinct count needs.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("block_key", lg_config_k)).cast("bigint")
    return X.rollup_counts(
        fact, [_month_key(), "crime_type_key"], FLAG_COUNTS, extra=[sketch.alias("approx_distinct_blocks")]
    )


def crime_type_month_grid(monthly: DataFrame, months: DataFrame, types: DataFrame) -> DataFrame:
    """Dense observed-month x current-type grid with zero-filled counts.

    The grid is the product of two dimensions, so its size is bounded by
    the dimensions (months observed times current codes), not by events.
    """
    grid = X.densify(
        monthly,
        months.select("month_key", F.col("year").cast("int").alias("year")),
        types.select("crime_type_key"),
        ["month_key", "crime_type_key"],
        COUNT_COLUMNS,
    )
    return grid.select("month_key", "year", "crime_type_key", *COUNT_COLUMNS)


def fct_crime_types_cumulative(grid: DataFrame) -> DataFrame:
    """Running and year-to-date totals per type over the dense grid."""
    totals = X.running_totals(grid, "crime_type_key", "month_key", "year", COUNT_COLUMNS)
    return totals.select(
        "month_key",
        "crime_type_key",
        *COUNT_COLUMNS,
        *[f"cumulative_{c}" for c in COUNT_COLUMNS],
        *[f"ytd_{c}" for c in COUNT_COLUMNS],
    )


def fct_monthly_area_crimes(fact: DataFrame, locations: DataFrame, types: DataFrame) -> DataFrame:
    """Sparse month x community area x current category snapshot.

    Past events carry today's category label; a missing area becomes -1.
    Events with a null code drop out in the inner join.
    """
    joined = fact.join(locations.select("location_key", "community_area"), "location_key", "inner").join(
        types.select("crime_type_key", "primary_type"), "crime_type_key", "inner"
    )
    return X.rollup_counts(
        joined,
        [
            _month_key(),
            C.unknown_member_key("community_area").alias("community_area_key"),
            C.hash_key("primary_type").alias("crime_category_key"),
        ],
        FLAG_COUNTS,
    )


def fct_hourly_crime_profile(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Sparse hour x weekday profile per type, pooled over all years."""
    joined = fact.join(dates.select("date_key", "day_of_week", "day_name"), "date_key", "inner")
    return X.rollup_counts(
        joined,
        [C.rollup_key("time_key").alias("hour_key"), "crime_type_key", "day_of_week", "day_name"],
        FLAG_COUNTS,
    )


def fct_block_location_profile(fact: DataFrame) -> DataFrame:
    """Count, block total and rounded share per block and location type."""
    return X.share_of_parent(fact, "block_key", "location_type_key")


# --------------------------------------------------------------- the star


class Warehouse:
    """All relations of the warehouse over one landing DataFrame.

    Relations are built lazily and memoised per instance, so every consumer
    of, say, ``fct_crimes`` shares one plan. ``materialize`` lets a caller
    replace a relation with its stored copy (see ``plans.build``), which cuts
    the lineage at the atomic fact and the dimensions.
    """

    # Relation name -> (builder, names of the relations it reads). The
    # landing table is named "landing".
    MODELS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
        "stg_crimes": (stg_crimes, ("landing",)),
        "dim_date": (dim_date, ("stg_crimes",)),
        "dim_month": (dim_month, ("dim_date",)),
        "dim_time_of_day": (dim_time_of_day, ()),
        "dim_hour": (dim_hour, ("dim_time_of_day",)),
        "dim_crime_type": (dim_crime_type, ("stg_crimes",)),
        "dim_crime_category": (dim_crime_category, ("dim_crime_type",)),
        "dim_location": (dim_location, ("stg_crimes",)),
        "dim_location_type": (dim_location_type, ("stg_crimes",)),
        "dim_block": (dim_block, ("stg_crimes",)),
        "dim_community_area": (dim_community_area, ("stg_crimes",)),
        "fct_crimes": (fct_crimes, ("stg_crimes",)),
        "fct_monthly_crime_types": (fct_monthly_crime_types, ("fct_crimes",)),
        "fct_crime_types_cumulative": (
            lambda monthly, months, types: fct_crime_types_cumulative(crime_type_month_grid(monthly, months, types)),
            ("fct_monthly_crime_types", "dim_month", "dim_crime_type"),
        ),
        "fct_monthly_area_crimes": (fct_monthly_area_crimes, ("fct_crimes", "dim_location", "dim_crime_type")),
        "fct_hourly_crime_profile": (fct_hourly_crime_profile, ("fct_crimes", "dim_date")),
        "fct_block_location_profile": (fct_block_location_profile, ("fct_crimes",)),
    }

    def __init__(self, landing: DataFrame):
        self.spark = landing.sparkSession
        self._built: dict[str, DataFrame] = {"landing": landing}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            builder, inputs = self.MODELS[name]
            if name == "dim_time_of_day":
                self._built[name] = builder(self.spark)
            else:
                self._built[name] = builder(*[self[i] for i in inputs])
        return self._built[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in Warehouse.MODELS or name == "landing":
            return self[name]
        raise AttributeError(name)

    def materialize(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (typically the stored copy) for relation ``name`` from now on."""
        self._built[name] = df

    def crime_type_month_grid(self) -> DataFrame:
        return crime_type_month_grid(self.fct_monthly_crime_types, self.dim_month, self.dim_crime_type)

    def approx_monthly_crime_types(self) -> DataFrame:
        return approx_monthly_crime_types(self.fct_crimes)

    def label_sets(self) -> DataFrame:
        return crime_type_label_sets(self.stg_crimes)
