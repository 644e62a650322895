"""Named jobs over a folder of input tables.

Each job takes ``(spark, folder)``, reads the Parquet tables it needs from the
folder (``crime_reports``, ``export_files``, ``report_feed``) and returns a
DataFrame. Jobs that only read return lazy plans; jobs that load, merge or
build write under the session's checkpoint folder and return the result read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import build, closings, history, marts, places, quality, reports, revisions
from blotter.plans.warehouse import Warehouse
from blotter.session import lasting_workspace, new_workspace, read_table
from blotter.sources import archive, exports, loads
from blotter.sources.tables import TableStore
from blotter.streaming import exports as export_stream
from blotter.streaming import feed as feed_stream


def landing(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table of reports."""
    return read_table(spark, folder, "crime_reports")


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse over the landing table in ``folder``."""
    return Warehouse(landing(spark, folder))


# ------------------------------------------------------------ relations


def stg_crimes(spark: SparkSession, folder: str) -> DataFrame:
    """Staged events: cleaned landing rows with a date key, undated rows dropped."""
    return warehouse(spark, folder).stg_crimes


def fct_crimes(spark: SparkSession, folder: str) -> DataFrame:
    """Atomic fact with computed dimension keys."""
    return warehouse(spark, folder).fct_crimes


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar of observed days."""
    return warehouse(spark, folder).dim_date


def dim_month(spark: SparkSession, folder: str) -> DataFrame:
    """Observed months."""
    return warehouse(spark, folder).dim_month


def dim_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """The 1,440-minute clock (reads no table)."""
    return warehouse(spark, folder).dim_time_of_day


def dim_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The 24-hour clock (reads no table)."""
    return warehouse(spark, folder).dim_hour


def dim_crime_type(spark: SparkSession, folder: str) -> DataFrame:
    """Offence codes with their most recent labels."""
    return warehouse(spark, folder).dim_crime_type


def dim_crime_category(spark: SparkSession, folder: str) -> DataFrame:
    """Current crime categories."""
    return warehouse(spark, folder).dim_crime_category


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Observed geography combinations."""
    return warehouse(spark, folder).dim_location


def dim_location_type(spark: SparkSession, folder: str) -> DataFrame:
    """Place labels plus the unknown member."""
    return warehouse(spark, folder).dim_location_type


def dim_block(spark: SparkSession, folder: str) -> DataFrame:
    """Observed blocks."""
    return warehouse(spark, folder).dim_block


def dim_community_area(spark: SparkSession, folder: str) -> DataFrame:
    """Community areas plus the unknown member."""
    return warehouse(spark, folder).dim_community_area


def fct_monthly_crime_types(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse month x type snapshot with exact distinct blocks."""
    return warehouse(spark, folder).fct_monthly_crime_types


def approx_monthly_distinct_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Month x type snapshot with estimated distinct blocks."""
    return warehouse(spark, folder).approx_monthly_crime_types()


def crime_type_month_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Dense month x type grid with zero-filled counts."""
    return warehouse(spark, folder).crime_type_month_grid()


def fct_crime_types_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Running and year-to-date totals per type."""
    return warehouse(spark, folder).fct_crime_types_cumulative


def fct_monthly_area_crimes(spark: SparkSession, folder: str) -> DataFrame:
    """Month x area x current category snapshot."""
    return warehouse(spark, folder).fct_monthly_area_crimes


def fct_hourly_crime_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hour x weekday profile per type."""
    return warehouse(spark, folder).fct_hourly_crime_profile


def fct_block_location_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Block x location type composition with shares."""
    return warehouse(spark, folder).fct_block_location_profile


# ---------------------------------------------------------------- checks


def _stored_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse with every relation written once, for jobs that read many of them."""
    return build.materialize_all(_store(spark, "checks"), landing(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Values repeated in any of the 16 columns declared unique."""
    return quality.unique_violations(_stored_warehouse(spark, folder))


def check_not_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of each of the 34 columns declared not null."""
    return quality.not_null_counts(_stored_warehouse(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan keys of the 17 foreign-key tests."""
    return quality.relationship_orphans(_stored_warehouse(spark, folder))


def check_monthly_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated composite keys in the monthly type snapshot."""
    return quality.monthly_grain(warehouse(spark, folder))


def check_monthly_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly snapshot total against the atomic fact."""
    return quality.monthly_reconciles(warehouse(spark, folder))


def check_area_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    """Area snapshot total against the atomic fact."""
    return quality.area_reconciles(warehouse(spark, folder))


def check_hourly_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly profile total against the atomic fact."""
    return quality.hourly_reconciles(warehouse(spark, folder))


def check_block_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    """Block profile total against the atomic fact."""
    return quality.block_reconciles(warehouse(spark, folder))


def check_shares_sum_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks whose shares do not add up to 1."""
    return quality.shares_sum_to_one(warehouse(spark, folder))


def check_cumulative_total(spark: SparkSession, folder: str) -> DataFrame:
    """Last-month running totals against atomic counts per type."""
    return quality.cumulative_total(warehouse(spark, folder))


def check_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 74 tests with one verdict each, none skipped.

    Every relation is written once, then each test runs as its own small
    job over the stored relations, all submitted together.
    """
    return quality.run_tests(_stored_warehouse(spark, folder), quality.all_tests())


# --------------------------------------------------------------- reports


def hour_profile_without_midnight(spark: SparkSession, folder: str) -> DataFrame:
    """Events per hour without the default-midnight hour."""
    return reports.hour_profile_without_midnight(warehouse(spark, folder))


def day_part_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events per part of the day without the default-midnight hour."""
    return reports.day_part_profile(warehouse(spark, folder))


def cumulative_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals summed across types within each month."""
    return reports.cumulative_by_month(warehouse(spark, folder))


def drill_across_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per type counts from the three facts that share the type dimension."""
    return reports.drill_across_by_type(warehouse(spark, folder))


def drill_down_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events behind the largest monthly type cell."""
    return reports.drill_down_events(warehouse(spark, folder))


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Offence codes with more than one label set."""
    return reports.label_drift(warehouse(spark, folder))


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of source gaps and placeholders."""
    return reports.source_profile(warehouse(spark, folder))


def case_number_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Case numbers shared by several staged events."""
    return reports.case_number_repeats(warehouse(spark, folder))


def arrest_rate_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest and domestic rates per year and current category."""
    return reports.arrest_rate_by_category_year(warehouse(spark, folder))


def arrest_rate_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest and domestic rates per community area."""
    return reports.arrest_rate_by_area(warehouse(spark, folder))


def monthly_trend_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts per current category."""
    return reports.monthly_trend_by_type(warehouse(spark, folder))


def monthly_trend_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts per community area."""
    return reports.monthly_trend_by_area(warehouse(spark, folder))


def year_to_date_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date events per area and category against the same months of the year before."""
    return reports.year_to_date_change(warehouse(spark, folder))


def area_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Violent-category share per community area."""
    return reports.area_mix(warehouse(spark, folder))


def block_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Violent-category share per block."""
    return reports.block_mix(warehouse(spark, folder))


def modal_share(spark: SparkSession, folder: str) -> DataFrame:
    """Mean modal location-type share over blocks."""
    return reports.modal_share(warehouse(spark, folder))


def busiest_block_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Leading location types of the busiest block."""
    return reports.busiest_block_breakdown(warehouse(spark, folder))


def area_crime_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly crimes per 1,000 residents by community area and category."""
    return places.area_crime_rates(warehouse(spark, folder), read_table(spark, folder, "census_blocks"))


def area_trend_recovered(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts per community area, where events without an area take their block's."""
    return places.area_trend_recovered(warehouse(spark, folder))


def unusual_block_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks with a more violent mix than chance explains."""
    return places.unusual_block_mix(warehouse(spark, folder))


# ---------------------------------------------------------------- exports


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The export files waiting to be loaded."""
    return read_table(spark, folder, "export_files")


def export_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header width and verdict per export file."""
    return exports.header_check(export_files(spark, folder))


def export_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every export record as 21 positional text fields."""
    return exports.csv_records(export_files(spark, folder))


def export_typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export records whose every field converts to its landing type."""
    return exports.typed_records(exports.typed_fields(exports.csv_records(export_files(spark, folder))))


def export_value_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every export field that does not convert to its landing type."""
    return exports.value_errors(exports.typed_fields(exports.csv_records(export_files(spark, folder))))


def export_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null, repeated and already present ids in the export batch."""
    return exports.key_violations(exports.csv_records(export_files(spark, folder)), landing(spark, folder))


# ------------------------------------------------------- loads and builds

LANDING_TABLE = "crime_reports"


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_workspace(spark, purpose))


def _lasting_store(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    """The store that all runs of a job over this folder's landing table share."""
    return TableStore(spark, lasting_workspace(spark, purpose, _landing_path(folder)))


def _landing_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/crime_reports.parquet"


def _declared_landing(spark: SparkSession, folder: str, purpose: str, lasting: bool = False) -> TableStore:
    """A store whose landing table starts as the folder's crime_reports (not copied).

    A lasting store is found again by the next run, which goes on from there.
    """
    store = _lasting_store(spark, folder, purpose) if lasting else _store(spark, purpose)
    loads.create_landing(store, LANDING_TABLE, _landing_path(folder))
    return store


def load_exports_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the landing table with all export files, all or nothing."""
    store = _declared_landing(spark, folder, "load-replace")
    loads.load_replace(store, LANDING_TABLE, export_files(spark, folder))
    return store.read(LANDING_TABLE)


def _append_exports(spark: SparkSession, folder: str, purpose: str, lasting: bool = False) -> TableStore:
    store = _declared_landing(spark, folder, purpose, lasting)
    loads.load_append(store, LANDING_TABLE, export_files(spark, folder))
    return store


def load_exports_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each export file, in export order, as one all-or-nothing run."""
    store = _append_exports(spark, folder, "load-append")
    return store.read(LANDING_TABLE)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row report of an append load over the export files."""
    store = _append_exports(spark, folder, "load-append")
    return store.read("load_summary").drop("load_run")


def rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table rebuilt from all archived exports; unusable records are quarantined."""
    store = _declared_landing(spark, folder, "rebuild")
    archive.rebuild(store, LANDING_TABLE, read_table(spark, folder, "export_archive"))
    return store.read(LANDING_TABLE)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test all 17 relations over the landing table, reporting each."""
    store = _lasting_store(spark, folder, "build")
    result, _ = build.build_warehouse(store, landing(spark, folder))
    return result


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the landing table, append the export files, then build and test."""
    store = _append_exports(spark, folder, "refresh", lasting=True)
    result, _ = build.build_warehouse(store, store.read(LANDING_TABLE))
    return result


# ------------------------------------------------------------ the feed


def report_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of report versions."""
    return read_table(spark, folder, "report_feed")


def feed_distinct_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per report version, repeats collapsed."""
    return revisions.feed_distinct_versions(report_feed(spark, folder))


def feed_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every report in the feed."""
    return revisions.feed_latest_versions(report_feed(spark, folder))


def revisions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table with the feed merged in, written as a new version."""
    store = _declared_landing(spark, folder, "upsert")
    return revisions.merge_into(store, LANDING_TABLE, report_feed(spark, folder))


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every report with its period of validity and what changed."""
    return history.report_history(landing(spark, folder), report_feed(spark, folder))


def feed_stale_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that arrived after a newer version had arrived."""
    return revisions.feed_stale_arrivals(report_feed(spark, folder))


def feed_changed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly type cells whose counts the feed changes."""
    return revisions.feed_changed_cells(landing(spark, folder), report_feed(spark, folder))


def warehouse_after_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed, then rebuild and test the whole warehouse."""
    store = _declared_landing(spark, folder, "after-revisions", lasting=True)
    return revisions.warehouse_after_revisions(store, LANDING_TABLE, report_feed(spark, folder))


def month_end_closings(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals as known at each month's end, after that month's exports and revisions."""
    store = _declared_landing(spark, folder, "closings", lasting=True)
    return closings.close_months(store, LANDING_TABLE, export_files(spark, folder), report_feed(spark, folder))


def event_detail_from_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its dimensions' labels, read by name from the published marts."""
    store = _lasting_store(spark, folder, "build")
    result, _ = build.build_warehouse(store, landing(spark, folder))
    built = [r["relation_name"] for r in result.where("status = 'built' and kind = 'table'").collect()]
    marts.publish(store, built, _landing_path(folder))
    return marts.event_detail(spark)


# ------------------------------------------------------------- streams


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_exports_append(spark: SparkSession, folder: str) -> DataFrame:
    """Export files streamed into the landing table, one all-or-nothing append per file."""
    store = _declared_landing(spark, folder, "stream-exports", lasting=True)
    source = export_stream.export_row_stream(spark, f"{folder.rstrip('/')}/export_files*.parquet")
    _run_to_end(export_stream.run_exports(spark, source, store, LANDING_TABLE, "exports"))
    return store.read(LANDING_TABLE)


def _stream_feed(spark: SparkSession, folder: str, purpose: str, monthly: bool, cumulative: bool) -> TableStore:
    store = _declared_landing(spark, folder, purpose, lasting=True)
    source = f"{folder.rstrip('/')}/report_feed*.parquet"
    _run_to_end(feed_stream.run_feed(spark, source, store, LANDING_TABLE, "feed", monthly, cumulative))
    return store


def stream_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The report feed streamed onto the landing table with the upsert rule."""
    return _stream_feed(spark, folder, "stream-feed", False, False).read(LANDING_TABLE)


def stream_monthly_crime_types(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly type snapshot kept current while the feed streams in."""
    return _stream_feed(spark, folder, "stream-monthly", True, False).read(feed_stream.MONTHLY)


def stream_crime_types_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Running and year-to-date totals kept current while the feed streams in."""
    return _stream_feed(spark, folder, "stream-cumulative", True, True).read(feed_stream.CUMULATIVE)


def load_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict, reason and row count per export file of an append load."""
    store = _append_exports(spark, folder, "load-append")
    return store.read("load_verdicts").drop("load_run")


def replace_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Why a replace load was refused: every value error and key violation, one row each.

    Empty when the batch would load. Files with a bad header are named with
    their width as well.
    """
    files = export_files(spark, folder)
    heads = exports.header_check(files).where("not header_ok").select(
        "file_id", F.lit(None).cast("bigint").alias("record_no"), F.lit("header").alias("kind"),
        F.lit("header_width").alias("detail"), F.col("header_width").cast("string").alias("value"),
    )
    staged, _ = loads.stage(_store(spark, "replace-offenders").begin(), LANDING_TABLE, files)
    return heads.unionByName(loads.offending_records(staged))


def year_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose recorded year disagrees with their date, per pair of years."""
    return reports.year_mismatches(warehouse(spark, folder))


def staging_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How many landing values each staging rule changes, per text column."""
    return reports.staging_changes(warehouse(spark, folder))


def stream_exports_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file verdicts of the export stream, with the micro-batch that judged each file."""
    store = _declared_landing(spark, folder, "stream-exports", lasting=True)
    source = export_stream.export_row_stream(spark, f"{folder.rstrip('/')}/export_files*.parquet")
    _run_to_end(export_stream.run_exports(spark, source, store, LANDING_TABLE, "exports"))
    return store.read("load_verdicts")
