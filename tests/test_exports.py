"""Export ingest: header verdicts, records, typing and key guard.

Checked against an independent csv-module reading of the same bodies, on the
sample tables and on a hand-made file full of awkward rows.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from blotter.sources import exports as E
from compare import rows_of_spark, _norm
from inputs import data_dir
from export_reference import NAMES, convert, header_width, records

HEADER = ("ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,"
          "Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,"
          "Longitude,Location")

# Made-up export rows for the test, each with a known defect or quirk.
AWKWARD = "\r\n".join([
    "﻿" + HEADER,
    '1,HX1, 6/3/2026 01:05:00 pm ,001XX A ST,0281,THEFT,"SIMPLE, ""QUOTED""",STREET,TRUE,false,0111,001,'
    '42,32,06,1176000,1901000,2026,06/04/2026 08:00:00 AM,41.8781135,-87.6297985,"(41.878, -87.630)"',
    '2,HX2,02/30/2026 01:00:00 AM,002XX B ST,0820,THEFT,X,"RESIDENCE\nREAR UNIT",yes,no',
    "3,HX3,06/03/2026 13:00:00 PM,003XX C ST,0820,THEFT,X,ALLEY,true,false,1,2,12.0,40000",
    "",
    ",HX4,06/03/2026 01:00:00 AM,,,,,,,,,,,,,,,,,1234.5,",
    "5,HX5-TOO-LONG-CASE-NUMBER,06/03/2026 12:00:00 AM,B,0820,THEFT,X,STREET,on,off,1,2,3,4,06,,,2026,,,,extra,more",
    "5,HX6,  ,B,0820,THEFT,X,STREET,maybe,0",
]) + "\r\n"
NARROW = "ID,Case Number\n7,HX7\n"


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(
        [(1, "a.csv", dt.datetime(2026, 7, 1), AWKWARD), (2, "b.csv", dt.datetime(2026, 7, 2), NARROW)],
        "file_id bigint, file_name string, exported_at timestamp_ntz, body string",
    )


def _python_rows(files_df):
    return [(r.file_id, r.body) for r in files_df.select("file_id", "body").collect()]


def _reference_records(pairs):
    out = []
    for fid, body in pairs:
        out += records(fid, body)
    return out


def _check_against_reference(files_df):
    pairs = _python_rows(files_df)
    heads = {(fid, header_width(b)) for fid, b in pairs}
    got = {(r.file_id, r.header_width) for r in E.header_check(files_df).collect()}
    assert got == heads
    want_records = _reference_records(pairs)
    recs = E.csv_records(files_df)
    assert sorted(rows_of_spark(recs).elements(), key=repr) == sorted(
        (tuple(_norm(v) for v in r) for r in want_records), key=repr
    )
    typed = E.typed_fields(recs)
    want_errors, want_typed = set(), set()
    for r in want_records:
        fid, no, texts = r[0], r[1], r[2:]
        bad = []
        vals = []
        for name, text in zip(NAMES, texts):
            ok, value = convert(name, text)
            if not ok:
                bad.append((fid, no, name, text))
            vals.append(value)
        want_errors |= set(bad)
        if not bad:
            want_typed.add((fid, no, *[_norm(v) for v in vals]))
    got_errors = {tuple(r) for r in E.value_errors(typed).collect()}
    assert got_errors == want_errors
    got_typed = set(rows_of_spark(E.typed_records(typed)))
    assert got_typed == want_typed


def test_awkward_file_matches_reference(files):
    _check_against_reference(files)


def test_awkward_file_details(spark, files):
    heads = {r.file_id: (r.header_width, r.header_ok) for r in E.header_check(files).collect()}
    assert heads == {1: (22, True), 2: (2, False)}
    recs = {(r.file_id, r.record_no): r for r in E.csv_records(files).collect()}
    assert recs[(1, 1)].description == 'SIMPLE, "QUOTED"'
    assert recs[(1, 1)].crime_date == " 6/3/2026 01:05:00 pm "
    assert recs[(1, 2)].location_description == "RESIDENCE\nREAR UNIT"
    assert recs[(1, 2)].beat is None
    assert all(getattr(recs[(1, 4)], n) is None for n in NAMES)  # the blank line
    typed = {(r.file_id, r.record_no): r for r in E.typed_records(E.typed_fields(E.csv_records(files))).collect()}
    first = typed[(1, 1)]
    assert first.crime_date == dt.datetime(2026, 6, 3, 13, 5)
    assert first.latitude == decimal.Decimal("41.878114") and first.longitude == decimal.Decimal("-87.629799")
    assert first.arrest is True
    errors = {(r.record_no, r.column_name) for r in E.value_errors(E.typed_fields(E.csv_records(files))).collect()}
    assert {(2, "crime_date"), (3, "crime_date"), (3, "ward"), (3, "community_area"), (5, "latitude"),
            (6, "case_number"), (7, "arrest")} <= errors
    keys = {(r.file_id, r.record_no, r.reason) for r in E.key_violations(E.csv_records(files), spark.range(2, 3)).collect()}
    assert keys == {(1, 4, "null"), (1, 5, "null"), (1, 6, "repeated"), (1, 7, "repeated"), (1, 2, "existing")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sample_exports_match_reference(spark, scale):
    files = spark.read.parquet(f"{data_dir(scale)}/export_files.parquet")
    _check_against_reference(files)


def test_folder_of_csv_files_reads_like_the_table(spark, files, tmp_path):
    for r in files.collect():
        (tmp_path / r.file_name).write_text(r.body, encoding="utf-8", newline="")
    (tmp_path / "notes.txt").write_text("not an export")
    from_folder = E.read_csv_files(spark, str(tmp_path))
    by_name = {r.file_name: r.file_id for r in from_folder.collect()}
    assert set(by_name) == {"a.csv", "b.csv"}
    got = E.csv_records(from_folder).drop("file_id")
    want = E.csv_records(files).drop("file_id")
    assert rows_of_spark(got) == rows_of_spark(want)


# Made-up CSV shapes for the test: CRLF inside quotes, a space before an
# opening quote, trailing commas, no final line break, header only.
SHAPES = {
    "blank last line": "a,b\n1,2\n\n",
    "blank last line, CRLF": "a,b\r\n1,2\r\n\r\n",
    "lone quote in a field": 'a,b\n1,5" KNIFE\n2,x\n3,"y"\n',
    "text after a closing quote": 'a,b\n"1"x,"a""b"c"d\n2,\n',
    "crlf_in_quotes": HEADER + '\r\n1,"x\r\ny",z\r\n2,w\r\n',
    "space_before_quote": HEADER + '\n1, "abc",d\n2,"e""f",g\n',
    "trailing_commas": HEADER + "\n1,,,\n2,a,\n",
    "no_final_newline": HEADER + '\n1,"q,r"',
    "only_header": HEADER + "\n",
    "quoted_empty": HEADER + '\n1,"",x\n',
}


@pytest.mark.parametrize("shape", sorted(SHAPES))
def test_csv_shapes_match_reference(spark, shape):
    body = SHAPES[shape]
    df = spark.createDataFrame([(1, f"{shape}.csv", dt.datetime(2026, 1, 1), body)],
                               "file_id bigint, file_name string, exported_at timestamp_ntz, body string")
    want = sorted((tuple(_norm(v) for v in r) for r in records(1, body)), key=repr)
    assert sorted(rows_of_spark(E.csv_records(df)).elements(), key=repr) == want
    assert E.header_check(df).first().header_width == header_width(body)
