"""The 74 data tests of the warehouse and the report that runs them all.

Tests: 16 uniqueness, 34 not-null and 17 foreign-key tests declared on the
relations, plus seven singular tests (grain, four reconciliations, shares and
the cumulative end total). Each test belongs to one relation, which the build
uses to decide what to skip downstream of a failure.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import checks as Q
from blotter.plans.warehouse import Warehouse

# Uniqueness tests, as (relation, column). "crime_reports" is the landing table.
UNIQUE_TESTS: list[tuple[str, str]] = [
    ("crime_reports", "id"),
    ("stg_crimes", "crime_id"),
    ("fct_crimes", "crime_id"),
    ("dim_date", "date_key"),
    ("dim_month", "month_key"),
    ("dim_time_of_day", "time_key"),
    ("dim_hour", "hour_key"),
    ("dim_crime_type", "crime_type_key"),
    ("dim_crime_category", "crime_category_key"),
    ("dim_location", "location_key"),
    ("dim_location_type", "location_type_key"),
    ("dim_block", "block_key"),
    ("dim_community_area", "community_area_key"),
    ("dim_crime_type", "iucr"),
    ("dim_crime_category", "primary_type"),
    ("dim_block", "block"),
]

# Not-null tests, as (relation, column).
NOT_NULL_TESTS: list[tuple[str, str]] = [
    ("crime_reports", "id"),
    ("stg_crimes", "crime_id"),
    ("stg_crimes", "crime_date"),
    ("stg_crimes", "date_key"),
    ("dim_date", "date_key"),
    ("dim_month", "month_key"),
    ("dim_time_of_day", "time_key"),
    ("dim_hour", "hour_key"),
    ("dim_crime_type", "crime_type_key"),
    ("dim_crime_category", "crime_category_key"),
    ("dim_location", "location_key"),
    ("dim_location_type", "location_type_key"),
    ("dim_block", "block_key"),
    ("dim_community_area", "community_area_key"),
    ("dim_crime_type", "iucr"),
    ("dim_crime_category", "primary_type"),
    ("dim_block", "block"),
    ("fct_crimes", "crime_id"),
    ("fct_crimes", "date_key"),
    ("fct_crimes", "time_key"),
    ("fct_crimes", "location_key"),
    ("fct_crimes", "location_type_key"),
    ("fct_crimes", "block_key"),
    ("fct_monthly_crime_types", "month_key"),
    ("fct_monthly_crime_types", "crime_type_key"),
    ("fct_crime_types_cumulative", "month_key"),
    ("fct_crime_types_cumulative", "crime_type_key"),
    ("fct_monthly_area_crimes", "month_key"),
    ("fct_monthly_area_crimes", "community_area_key"),
    ("fct_monthly_area_crimes", "crime_category_key"),
    ("fct_hourly_crime_profile", "hour_key"),
    ("fct_hourly_crime_profile", "crime_type_key"),
    ("fct_block_location_profile", "block_key"),
    ("fct_block_location_profile", "location_type_key"),
]

# Foreign-key tests, as (child relation, column, parent dimension).
RELATIONSHIP_TESTS: list[tuple[str, str, str]] = [
    ("fct_crimes", "date_key", "dim_date"),
    ("fct_crimes", "time_key", "dim_time_of_day"),
    ("fct_crimes", "crime_type_key", "dim_crime_type"),
    ("fct_crimes", "location_key", "dim_location"),
    ("fct_crimes", "location_type_key", "dim_location_type"),
    ("fct_crimes", "block_key", "dim_block"),
    ("fct_monthly_crime_types", "month_key", "dim_month"),
    ("fct_monthly_crime_types", "crime_type_key", "dim_crime_type"),
    ("fct_crime_types_cumulative", "month_key", "dim_month"),
    ("fct_crime_types_cumulative", "crime_type_key", "dim_crime_type"),
    ("fct_monthly_area_crimes", "month_key", "dim_month"),
    ("fct_monthly_area_crimes", "community_area_key", "dim_community_area"),
    ("fct_monthly_area_crimes", "crime_category_key", "dim_crime_category"),
    ("fct_hourly_crime_profile", "hour_key", "dim_hour"),
    ("fct_hourly_crime_profile", "crime_type_key", "dim_crime_type"),
    ("fct_block_location_profile", "block_key", "dim_block"),
    ("fct_block_location_profile", "location_type_key", "dim_location_type"),
]

# Singular tests and the relation each belongs to.
SINGULAR_TESTS: list[tuple[str, str]] = [
    ("check_monthly_grain", "fct_monthly_crime_types"),
    ("check_monthly_reconciles", "fct_monthly_crime_types"),
    ("check_area_reconciles", "fct_monthly_area_crimes"),
    ("check_hourly_reconciles", "fct_hourly_crime_profile"),
    ("check_block_reconciles", "fct_block_location_profile"),
    ("check_shares_sum_to_one", "fct_block_location_profile"),
    ("check_cumulative_total", "fct_crime_types_cumulative"),
]

REPORT_SCHEMA = "check_kind string, table_name string, column_name string, failures bigint, passed boolean"


def _relation(wh: Warehouse, name: str) -> DataFrame:
    return wh["landing"] if name == "crime_reports" else wh[name]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------ the tests


def _by_table(tests) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for t, c in tests:
        out.setdefault(t, []).append(c)
    return out


def unique_violations(wh: Warehouse, tests=UNIQUE_TESTS) -> DataFrame:
    """Repeated values of every uniqueness test, each column grouped in its own type."""
    return _union([Q.repeated_values(_relation(wh, t), t, c) for t, c in tests])


def not_null_counts(wh: Warehouse, tests=NOT_NULL_TESTS) -> DataFrame:
    """Null counts of every not-null test: one aggregate pass per table."""
    return _union([Q.null_counts(_relation(wh, t), t, cols) for t, cols in _by_table(tests).items()])


def relationship_orphans(wh: Warehouse, tests=RELATIONSHIP_TESTS) -> DataFrame:
    """Orphan keys of every foreign-key test: one pre-aggregated anti join per test."""
    return _union([Q.orphan_keys(wh[child], child, col, wh[parent], col) for child, col, parent in tests])


def monthly_grain(wh: Warehouse) -> DataFrame:
    return Q.repeated_grain(wh.fct_monthly_crime_types, ["month_key", "crime_type_key"])


def monthly_reconciles(wh: Warehouse) -> DataFrame:
    return Q.reconcile_total(wh.fct_monthly_crime_types, "crime_count", wh.fct_crimes, "snapshot_crimes", "atomic_crimes")


def area_reconciles(wh: Warehouse) -> DataFrame:
    return Q.reconcile_total(wh.fct_monthly_area_crimes, "crime_count", wh.fct_crimes, "snapshot_crimes", "atomic_crimes")


def hourly_reconciles(wh: Warehouse) -> DataFrame:
    return Q.reconcile_total(wh.fct_hourly_crime_profile, "crime_count", wh.fct_crimes, "profile_crimes", "atomic_crimes")


def block_reconciles(wh: Warehouse) -> DataFrame:
    return Q.reconcile_total(
        wh.fct_block_location_profile, "crime_count", wh.fct_crimes, "profile_crimes", "atomic_crimes"
    )


def shares_sum_to_one(wh: Warehouse) -> DataFrame:
    return Q.shares_off_one(wh.fct_block_location_profile, "block_key", "share_of_block")


def cumulative_total(wh: Warehouse) -> DataFrame:
    return Q.final_total_mismatch(
        wh.fct_crime_types_cumulative, wh.fct_crimes, "crime_type_key", "month_key", "cumulative_crime_count", "crime_count"
    )


SINGULAR_BUILDERS = {
    "check_monthly_grain": monthly_grain,
    "check_monthly_reconciles": monthly_reconciles,
    "check_area_reconciles": area_reconciles,
    "check_hourly_reconciles": hourly_reconciles,
    "check_block_reconciles": block_reconciles,
    "check_shares_sum_to_one": shares_sum_to_one,
    "check_cumulative_total": cumulative_total,
}


# ------------------------------------------------------------ the report


@dataclass(frozen=True)
class Test:
    """One declared test: its kind, the relation it belongs to and its column."""

    kind: str
    table: str
    column: str | None

    @property
    def relation(self) -> str:
        return self.table


def all_tests() -> list[Test]:
    tests = [Test("unique", t, c) for t, c in UNIQUE_TESTS]
    tests += [Test("not_null", t, c) for t, c in NOT_NULL_TESTS]
    tests += [Test("relationships", t, c) for t, c, _ in RELATIONSHIP_TESTS]
    tests += [Test(name, table, None) for name, table in SINGULAR_TESTS]
    return tests


def tests_of(relation: str) -> list[Test]:
    """The tests that belong to ``relation`` (landing tests belong to crime_reports)."""
    return [t for t in all_tests() if t.relation == relation]


# ------------------------------------------------------ concurrent runs


def _failure_jobs(wh: Warehouse, tests: list[Test]) -> list:
    """One small job per test (not-null tests: one per table), each returning report rows."""
    jobs = []
    rel_index = {(c, col): p for c, col, p in RELATIONSHIP_TESTS}

    def unique(t: Test):
        n = Q.repeated_values(_relation(wh, t.table), t.table, t.column).count()
        return [("unique", t.table, t.column, n)]

    def relationship(t: Test):
        parent = rel_index[(t.table, t.column)]
        found = Q.orphan_keys(wh[t.table], t.table, t.column, wh[parent], t.column)
        n = found.agg(F.coalesce(F.sum("child_rows"), F.lit(0))).first()[0]
        return [("relationships", t.table, t.column, n)]

    def not_null(table: str, cols: list[str]):
        counts = Q.null_counts(_relation(wh, table), table, cols).collect()
        return [("not_null", r["table_name"], r["column_name"], r["null_rows"]) for r in counts]

    def singular(t: Test):
        return [(t.kind, t.table, None, SINGULAR_BUILDERS[t.kind](wh).count())]

    for t in tests:
        if t.kind == "unique":
            jobs.append(lambda t=t: unique(t))
        elif t.kind == "relationships":
            jobs.append(lambda t=t: relationship(t))
        elif t.kind in SINGULAR_BUILDERS:
            jobs.append(lambda t=t: singular(t))
    for table, cols in _by_table([(t.table, t.column) for t in tests if t.kind == "not_null"]).items():
        jobs.append(lambda table=table, cols=cols: not_null(table, cols))
    return jobs


def run_tests(wh: Warehouse, tests: list[Test], workers: int = 8) -> DataFrame:
    """Run ``tests`` as concurrent small Spark jobs; one report row per test.

    Each test is its own job with its own plan, so a failure count never
    drags the plans of other tests along; only the counts come back.
    """
    from blotter.plans.concurrency import run_all

    rows = [r for batch in run_all(_failure_jobs(wh, tests), workers) for r in batch]
    order = {(t.kind, t.table, t.column): i for i, t in enumerate(tests)}
    rows.sort(key=lambda r: order.get((r[0], r[1], r[2]), len(order)))
    report = wh.spark.createDataFrame(
        [(k, t, c, int(n or 0), int(n or 0) == 0) for k, t, c, n in rows], REPORT_SCHEMA
    )
    return report
