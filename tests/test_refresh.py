"""The whole run and the replace-load offender list, against brute-force expectations."""

from __future__ import annotations

import pytest

from blotter.plans import jobs
from inputs import data_dir
from export_reference import NAMES, convert, header_width, records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replace_offenders_match_brute_force(spark, scale):
    folder = data_dir(scale)
    files = spark.read.parquet(f"{folder}/export_files.parquet").collect()
    want = set()
    ids = []
    for f in files:
        if header_width(f.body) != 22:
            want.add((f.file_id, None, "header", "header_width", str(header_width(f.body))))
        for r in records(f.file_id, f.body):
            bad = False
            for name, text in zip(NAMES, r[2:]):
                ok, _ = convert(name, text)
                if not ok:
                    bad = True
                    want.add((f.file_id, r[1], "value", name, text))
            id_ok, id_value = convert("id", r[2])
            if not bad or r[2] is None:
                if r[2] is None:
                    want.add((f.file_id, r[1], "key", "null", None))
                elif id_ok:
                    ids.append((f.file_id, r[1], id_value))
    counts = {}
    for _, _, i in ids:
        counts[i] = counts.get(i, 0) + 1
    want |= {(fid, no, "key", "repeated", str(i)) for fid, no, i in ids if counts[i] > 1}
    got = {tuple(r) for r in jobs.replace_offenders(spark, folder).collect()}
    assert got == want


def test_stream_verdicts_match_batch_verdicts(spark):
    folder = data_dir("sf0.01")
    streamed = {(r.file_id, r.status, r.reason, r.rows) for r in jobs.stream_exports_verdicts(spark, folder).collect()}
    batch = {(r.file_id, r.status, r.reason, r.rows) for r in jobs.load_verdicts(spark, folder).collect()}
    assert streamed == batch
    assert {r.load_run for r in jobs.stream_exports_verdicts(spark, folder).collect()} == {"stream-0"}
