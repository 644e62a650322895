"""An eight-report fixture run through the whole path: CSV text, load, star.

The rows are made up for the test. They cover a renamed label, midnight
against hour 0, a daylight-saving gap, a year boundary, an empty month, null
flags, a null area against area 0, OTHER against a missing place, the
('12', '3') / ('1', '23') location-key collision, short rows and a null date.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

import pytest
from pyspark.sql import functions as F

from blotter.operators.checks import final_total_mismatch
from blotter.plans import quality, reports
from blotter.plans.warehouse import Warehouse
from blotter.sources import exports as E
from blotter.sources.landing import LANDING_NAMES

CSV = "\n".join([
    "id,case_number,crime_date,block,iucr,primary_type,description,location_description,arrest,domestic,beat,"
    "district,ward,community_area,fbi_code,x_coordinate,y_coordinate,year,updated_on,latitude,longitude,Location",
    '1,C1,11/03/2019 12:00:00 AM,001XX A ST,0281,CRIM SEXUAL ASSAULT,NON-AGGRAVATED,APARTMENT,true,true,0111,001,42,32,02,'
    '1176000,1901000,2019,11/10/2019 03:40:00 PM,41.8781135,-87.6297985,"(41.878, -87.630)"',
    "2,C2,11/03/2019 12:30:00 AM,002XX B ST,0281,CRIM SEXUAL ASSAULT,NON-AGGRAVATED,STREET,false,false,0111,001,42,32,02,,,2019,,,,",
    "3,C3,01/15/2020 12:00:00 PM,001XX A ST,0281,CRIMINAL SEXUAL ASSAULT,NON-AGGRAVATED,APARTMENT,,false,0111,001,42,32,02,,,2020,,,,",
    "4,C4,11/30/2019 11:59:59 PM, 001XX A ST ,0820, theft ,$500 and under,street,true,false,12,3,,,06,,,2019,,,,",
    "5,C5,12/31/2019 06:00:00 PM,001XX A ST,0820,THEFT,$500 AND UNDER,,false,false,1,23,,,06,,,2019,,,,",
    "6,C6,03/08/2020 02:30:00 AM,002XX B ST,0820,THEFT,$500 AND UNDER,OTHER,true,,0111,001,42,0,06,,,2020,,,,",
    '7,C7,03/08/2020 06:00:00 AM,001XX A ST,0820,THEFT,$500 AND UNDER,"   ",false,true,,,,,06',
    '8,C8,,003XX C ST,0486,BATTERY,"SIMPLE, ""DOMESTIC""",ALLEY,false,true',
]) + "\n"


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module")
def wh(spark):
    files = spark.createDataFrame([(1, "fixture.csv", dt.datetime(2020, 4, 1), CSV)],
                                  "file_id bigint, file_name string, exported_at timestamp_ntz, body string")
    typed = E.typed_fields(E.csv_records(files))
    assert E.value_errors(typed).count() == 0
    return Warehouse(E.typed_records(typed).select(*LANDING_NAMES))


def test_landing_and_staging(wh):
    rows = {r.id: r for r in wh.landing.collect()}
    assert rows[1].latitude == decimal.Decimal("41.878114")
    assert rows[8].description == 'SIMPLE, "DOMESTIC"'
    assert rows[6].crime_date == dt.datetime(2020, 3, 8, 2, 30)  # wall clock, inside the DST gap
    times = {r.crime_id: r.time_key for r in wh.fct_crimes.collect()}
    assert times == {1: 0, 2: 30, 3: 1200, 4: 2359, 5: 1800, 6: 230, 7: 600}


def test_dimensions(wh):
    days = {r.date_key: r.day_of_week for r in wh.dim_date.collect()}
    assert days == {20191103: 7, 20191130: 6, 20191231: 2, 20200115: 3, 20200308: 7}
    assert sorted(r.month_key for r in wh.dim_month.collect()) == [201911, 201912, 202001, 202003]
    clock = {r.time_key: tuple(r)[1:] for r in wh.dim_time_of_day.collect()}
    assert len(clock) == 1440
    assert clock[0] == (0, 0, "00:00", 12, "AM", "LATE NIGHT", True)
    assert clock[559] == (5, 59, "05:59", 5, "AM", "LATE NIGHT", False)
    assert clock[600] == (6, 0, "06:00", 6, "AM", "MORNING", False)
    assert clock[1205] == (12, 5, "12:05", 12, "PM", "AFTERNOON", False)
    assert clock[1800] == (18, 0, "18:00", 6, "PM", "EVENING", False)
    assert clock[2359] == (23, 59, "23:59", 11, "PM", "EVENING", False)
    assert wh.dim_hour.where("is_midnight_default").count() == 1
    types = {r.iucr: r.primary_type for r in wh.dim_crime_type.collect()}
    assert types == {"0281": "CRIMINAL SEXUAL ASSAULT", "0820": "THEFT"}
    assert wh.dim_crime_category.count() == 2
    keys = {r.location_key for r in wh.dim_location.collect()}
    assert len(keys) == 5 and md5("0111|001|42|32") in keys and md5("|||") in keys
    assert md5("12|3||") != md5("1|23||") and {md5("12|3||"), md5("1|23||")} <= keys
    place = {r.location_type for r in wh.dim_location_type.collect()}
    assert place == {"APARTMENT", "STREET", "OTHER", None}
    assert {r.block for r in wh.dim_block.collect()} == {"001XX A ST", "002XX B ST"}
    areas = {r.community_area_key: r.is_unknown for r in wh.dim_community_area.collect()}
    assert areas == {32: False, 0: True, -1: True}


def test_facts(wh):
    code = {"0281": md5("0281"), "0820": md5("0820")}
    cum = {(r.month_key, r.crime_type_key): r for r in wh.fct_crime_types_cumulative.collect()}
    expected = {
        (201911, "0281"): (2, 1, 1, 2, 1, 1, 2, 1, 1), (201912, "0281"): (0, 0, 0, 2, 1, 1, 2, 1, 1),
        (202001, "0281"): (1, 0, 0, 3, 1, 1, 1, 0, 0), (202003, "0281"): (0, 0, 0, 3, 1, 1, 1, 0, 0),
        (201911, "0820"): (1, 1, 0, 1, 1, 0, 1, 1, 0), (201912, "0820"): (1, 0, 0, 2, 1, 0, 2, 1, 0),
        (202001, "0820"): (0, 0, 0, 2, 1, 0, 0, 0, 0), (202003, "0820"): (2, 1, 1, 4, 2, 1, 2, 1, 1),
    }
    assert len(cum) == 8
    for (m, iucr), want in expected.items():
        r = cum[(m, code[iucr])]
        assert (r.crime_count, r.arrest_count, r.domestic_count, r.cumulative_crime_count,
                r.cumulative_arrest_count, r.cumulative_domestic_count, r.ytd_crime_count,
                r.ytd_arrest_count, r.ytd_domestic_count) == want, (m, iucr)
    blocks = {(r.month_key, r.crime_type_key): r.distinct_blocks for r in wh.fct_monthly_crime_types.collect()}
    assert blocks == {(201911, code["0281"]): 2, (202001, code["0281"]): 1, (201911, code["0820"]): 1,
                      (201912, code["0820"]): 1, (202003, code["0820"]): 2}
    area = {(r.month_key, r.community_area_key, r.crime_category_key): r.crime_count
            for r in wh.fct_monthly_area_crimes.collect()}
    assert len(area) == 6 and area[(201911, 32, md5("CRIMINAL SEXUAL ASSAULT"))] == 2
    assert (202003, 0, md5("THEFT")) in area and (202003, -1, md5("THEFT")) in area
    hourly = {(r.hour_key, r.crime_type_key, r.day_name): r.crime_count for r in wh.fct_hourly_crime_profile.collect()}
    assert len(hourly) == 6 and hourly[(0, code["0281"], "Sunday")] == 2
    shares = {(r.block_key, r.location_type_key): (r.block_crime_count, r.share_of_block)
              for r in wh.fct_block_location_profile.collect()}
    a, b, unknown = md5("001XX A ST"), md5("002XX B ST"), md5("__UNKNOWN__")
    assert shares == {
        (a, md5("APARTMENT")): (5, decimal.Decimal("0.400000")), (a, unknown): (5, decimal.Decimal("0.400000")),
        (a, md5("STREET")): (5, decimal.Decimal("0.200000")),
        (b, md5("STREET")): (2, decimal.Decimal("0.500000")), (b, md5("OTHER")): (2, decimal.Decimal("0.500000")),
    }


def test_checks_pass_and_fire(spark, wh):
    report = {(r.check_kind, r.table_name, r.column_name): r.failures for r in quality.run_tests(wh, quality.all_tests()).collect()}
    assert len(report) == 74
    assert all(n == 0 for n in report.values())
    # One corruption per kind of check: each must make its test fail.
    broken = Warehouse(wh.landing)
    broken.materialize("fct_monthly_crime_types", wh.fct_monthly_crime_types.unionByName(wh.fct_monthly_crime_types.limit(1)))
    broken.materialize("dim_block", wh.dim_block.where("block <> '002XX B ST'"))
    broken.materialize("fct_hourly_crime_profile", wh.fct_hourly_crime_profile.where("hour_key <> 0"))
    failing = {(r.check_kind, r.table_name, r.column_name) for r in quality.run_tests(broken, quality.all_tests()).collect()
               if not r.passed}
    assert ("check_monthly_grain", "fct_monthly_crime_types", None) in failing
    assert ("check_monthly_reconciles", "fct_monthly_crime_types", None) in failing
    assert ("relationships", "fct_crimes", "block_key") in failing
    assert ("check_hourly_reconciles", "fct_hourly_crime_profile", None) in failing


def test_share_rounds_half_away_from_zero(spark):
    # 41 events of one place among 640 in a block: 0.0640625 rounds up to 0.064063.
    from blotter.operators.facts import share_of_parent
    rows = [("b", "x")] * 41 + [("b", "y")] * 599
    df = spark.createDataFrame(rows, "block_key string, location_type_key string")
    got = {r.location_type_key: r.share_of_block for r in share_of_parent(df, "block_key", "location_type_key").collect()}
    assert got["x"] == decimal.Decimal("0.064063")


def test_latest_label_prefers_non_null_on_ties(spark):
    # Two label sets of one code tied on time and count; the non-null label wins.
    rows = [(1, dt.datetime(2020, 1, 1), "0100", None, "D", "01"),
            (2, dt.datetime(2020, 1, 1), "0100", "ROBBERY", "D", "01")]
    landing = spark.createDataFrame(rows, "id bigint, crime_date timestamp_ntz, iucr string, primary_type string, "
                                          "description string, fbi_code string")
    for c in LANDING_NAMES:
        if c not in landing.columns:
            landing = landing.withColumn(c, F.lit(None).cast("string"))
    got = Warehouse(landing.select(*LANDING_NAMES)).dim_crime_type.first()
    assert got.primary_type == "ROBBERY"


def test_reports_on_fixture(wh):
    hours = {r.hour_key: r.crime_count for r in reports.hour_profile_without_midnight(wh).collect()}
    assert 0 not in hours and sum(hours.values()) == 5
    parts = {r.day_part: r.hours for r in reports.day_part_profile(wh).collect()}
    assert parts["LATE NIGHT"] == 1
    running = {tuple(r) for r in reports.cumulative_by_month(wh).collect()}
    assert running == {(201911, 3, 2, 3, 2), (201912, 4, 2, 4, 2), (202001, 5, 2, 1, 0), (202003, 7, 3, 3, 1)}
    rates = {(r.year, r.primary_type): (r.crime_count, r.arrest_count, r.domestic_count, r.arrest_rate)
             for r in reports.arrest_rate_by_category_year(wh).collect()}
    assert rates == {(2019, "CRIMINAL SEXUAL ASSAULT"): (2, 1, 1, 0.5), (2020, "CRIMINAL SEXUAL ASSAULT"): (1, 0, 0, 0.0),
                     (2019, "THEFT"): (2, 1, 0, 0.5), (2020, "THEFT"): (2, 1, 1, 0.5)}
    mix = {r.block: (r.crime_count, r.set_count) for r in reports.block_mix(wh, ["THEFT"]).collect()}
    assert mix == {"001XX A ST": (5, 3), "002XX B ST": (2, 1)}
    top = [(r.location_type, r.crime_count) for r in reports.busiest_block_breakdown(wh).collect()]
    assert sorted(top, key=str) == [("APARTMENT", 2), ("STREET", 1), (None, 2)]


def test_last_running_total_against_events(spark):
    running = spark.createDataFrame(
        [(202001, "a", 1), (202002, "a", 3), (202001, "b", 2), (202002, "b", 2), (202002, "c", 4), (202002, "d", 0)],
        "month_key int, crime_type_key string, cumulative_crime_count long")
    events = spark.createDataFrame([(k,) for k in ["a"] * 3 + ["b"] + ["e"] * 2 + [None]], "crime_type_key string")
    got = final_total_mismatch(running, events, "crime_type_key", "month_key", "cumulative_crime_count", "crime_count")
    assert {tuple(r) for r in got.collect()} == {("b", 2, 1), ("c", 4, None), ("e", None, 2), (None, None, 1)}
