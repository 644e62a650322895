"""Build and test the warehouse in dependency order, as one batch job.

Each relation is built from its inputs, written (tables) or declared (the
staging view), read back from storage, and tested with the tests that belong
to it. A relation whose inputs, directly or transitively, carry a failed test
is skipped. Writing each table and reading it back cuts the lineage: the
atomic fact is hashed once, and every derived fact scans the stored copy.

The result has one row per relation: kind ('view' or 'table'), status
('built' or 'skipped'), row count and failed-test count (both null when
skipped). The executed tests are kept as the check report.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame

from blotter.plans import quality
from blotter.plans.concurrency import run_all
from blotter.plans.warehouse import Warehouse
from blotter.sources.tables import Changes, TableStore

BUILD_SCHEMA = "relation_name string, kind string, status string, row_count bigint, failed_tests bigint"

# Dependency order: staging, dimensions, the atomic fact, the derived facts.
BUILD_ORDER = [
    "stg_crimes",
    "dim_date",
    "dim_month",
    "dim_time_of_day",
    "dim_hour",
    "dim_crime_type",
    "dim_crime_category",
    "dim_location",
    "dim_location_type",
    "dim_block",
    "dim_community_area",
    "fct_crimes",
    "fct_monthly_crime_types",
    "fct_crime_types_cumulative",
    "fct_monthly_area_crimes",
    "fct_hourly_crime_profile",
    "fct_block_location_profile",
]
VIEWS = {"stg_crimes"}
# Stored order within each output file. Sorting the atomic fact by date key
# inside each task (a local sort, no shuffle) gives every Parquet row group a
# narrow date range, so month filters (drill-downs, refreshes) skip the rest.
SORTED_WITHIN_FILES = {"fct_crimes": ["date_key"]}


@cache
def upstream(name: str) -> frozenset[str]:
    """Every relation ``name`` reads, directly or transitively (landing excluded)."""
    inputs = Warehouse.MODELS[name][1] if name in Warehouse.MODELS else ()
    out: set[str] = set()
    for i in inputs:
        if i == "landing":
            out.add("crime_reports")
            continue
        out.add(i)
        out |= upstream(i)
    return frozenset(out)


def waves() -> list[list[str]]:
    """The relations grouped by depth: every relation's inputs lie in earlier waves."""
    level: dict[str, int] = {}
    for name in BUILD_ORDER:
        inputs = [i for i in Warehouse.MODELS[name][1] if i != "landing"]
        level[name] = 1 + max((level[i] for i in inputs), default=0)
    return [[n for n in BUILD_ORDER if level[n] == d] for d in sorted(set(level.values()))]


def _store_relation(changes: Changes, wh: Warehouse, name: str) -> int:
    """Write (or, for the view, declare) one relation and return its row count."""
    df = wh[name]
    if name in VIEWS:
        df.createOrReplaceTempView(name)
        return df.count()
    if name in SORTED_WITHIN_FILES:
        df = df.sortWithinPartitions(*SORTED_WITHIN_FILES[name])
    stored = changes.replace(name, df)
    wh.materialize(name, stored)
    return stored.count()


def materialize_all(store: TableStore, landing: DataFrame, workers: int = 8) -> Warehouse:
    """Write every relation once, wave by wave, and return the warehouse over the stored copies."""
    def write(changes: Changes) -> Warehouse:
        wh = Warehouse(landing)
        for wave in waves():
            run_all([lambda n=n: _store_relation(changes, wh, n) for n in wave], workers)
        return wh

    return store.change(write)


def build_warehouse(store: TableStore, landing: DataFrame, workers: int = 8) -> tuple[DataFrame, DataFrame]:
    """Build and test all relations over ``landing``; return (build rows, check report).

    Relations of one wave are independent and are built together, then
    tested together; a relation is skipped when any relation it reads,
    directly or transitively, failed a test. All tables of a build are
    published together, so nobody reads parts of two builds.
    """
    store.change(lambda changes: _build(changes, landing, workers))
    return store.read("build_report"), store.read("check_report")


def _build(changes: Changes, landing: DataFrame, workers: int) -> None:
    wh = Warehouse(landing)
    results: dict[str, tuple] = {}
    reports: list[DataFrame] = []

    landing_report = quality.run_tests(wh, quality.tests_of("crime_reports"), workers)
    reports.append(landing_report)
    failed = {"crime_reports"} if landing_report.where("not passed").count() else set()

    for wave in waves():
        todo = []
        for name in wave:
            kind = "view" if name in VIEWS else "table"
            if upstream(name) & failed:
                failed.add(name)
                results[name] = (name, kind, "skipped", None, None)
            else:
                todo.append(name)
        counts = run_all([lambda n=n: _store_relation(changes, wh, n) for n in todo], workers)
        tests = [t for n in todo for t in quality.tests_of(n)]
        report = quality.run_tests(wh, tests, workers) if tests else None
        per_relation: dict[str, int] = {}
        if report is not None:
            reports.append(report)
            for r in report.where("not passed").collect():
                per_relation[r["table_name"]] = per_relation.get(r["table_name"], 0) + 1
        for name, rows in zip(todo, counts):
            n_failed = per_relation.get(name, 0)
            if n_failed:
                failed.add(name)
            results[name] = (name, "view" if name in VIEWS else "table", "built", rows, n_failed)

    check_report = reports[0]
    for r in reports[1:]:
        check_report = check_report.unionByName(r)
    changes.replace("check_report", check_report)
    changes.replace("build_report", changes.store.spark.createDataFrame([results[n] for n in BUILD_ORDER], BUILD_SCHEMA))
