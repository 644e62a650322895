"""Replace and append loads: all-or-nothing per batch or per file, idempotent reruns."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from blotter.sources import loads
from export_reference import NAMES, convert, header_width, records

HEADER = ("ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,"
          "Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,"
          "Longitude,Location")


def row(i: int, case: str = "HX") -> str:
    # A made-up export record for the test.
    return (f"{i},{case}{i},06/0{1 + i % 9}/2026 0{1 + i % 9}:15:00 PM,00{i % 7}XX N TEST ST,0820,THEFT,X,STREET,"
            f"false,true,0111,001,4,32,06,1176000,1901000,2026,06/30/2026 08:00:00 AM,41.878114,-87.629799,\"(x, y)\"")


def body(*ids: int) -> str:
    return "\n".join([HEADER, *[row(i) for i in ids]]) + "\n"


def files_frame(spark, specs):
    data = [(fid, f"f{fid}.csv", dt.datetime(2026, 7, 1) + dt.timedelta(days=day), text) for fid, day, text in specs]
    return spark.createDataFrame(data, "file_id bigint, file_name string, exported_at timestamp_ntz, body string")


def _expected_append(spark, folder):
    """Brute force: walk the files in export order with the csv-module reading."""
    ids = {r.id for r in spark.read.parquet(f"{folder}/crime_reports.parquet").select("id").collect()}
    start = len(ids)
    files = spark.read.parquet(f"{folder}/export_files.parquet").orderBy("exported_at", "file_id").collect()
    added = []
    for f in files:
        if header_width(f.body) != 22:
            continue
        recs = records(f.file_id, f.body)
        typed, ok = [], True
        for r in recs:
            conv = [convert(n, t) for n, t in zip(NAMES, r[2:])]
            if not all(c[0] for c in conv):
                ok = False
                break
            typed.append(tuple(c[1] for c in conv))
        file_ids = [t[0] for t in typed] if ok else []
        if not ok or any(i is None for i in file_ids) or len(set(file_ids)) != len(file_ids) or set(file_ids) & ids:
            continue
        ids |= set(file_ids)
        added += typed
    return start, added


def test_catalog_landing_table_is_declared_once(spark, tmp_path):
    from blotter.sources.landing import LANDING_SCHEMA, create_landing_table

    location = str(tmp_path / "crime_reports")
    assert create_landing_table(spark, "blotter_landing_test.crime_reports", location) is True
    spark.createDataFrame([(1,) + (None,) * 20], LANDING_SCHEMA).write.insertInto("blotter_landing_test.crime_reports")
    assert create_landing_table(spark, "blotter_landing_test.crime_reports", location) is False
    table = spark.table("blotter_landing_test.crime_reports")
    assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in LANDING_SCHEMA]
    assert table.count() == 1
