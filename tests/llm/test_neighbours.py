"""Nearest vectors against brute force, on made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np

from blotter.llm import neighbours
from blotter.llm.neighbours import nearest


def test_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 24)).astype(np.float32)
    vectors[200:500] = vectors[0]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0], []]
    rows += [(2000 + i, v, "x", 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell string, rank int")
    got: dict[int, list] = {}
    for r in sorted(nearest(table, table.where("vec_id % 40 = 0")).collect()):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 1200, 40)) and all(len(g) == 10 for g in got.values())
    exact = vectors.astype(np.float64)
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(1200), distance)) if i != query][:10]
        hits += len(set(want) & {i for i, _ in found})
        assert np.allclose([distance[i] for i, _ in found], [s for _, s in found])
        assert found == sorted(found, key=lambda x: (x[1], x[0]))
    assert hits / (10 * len(got)) >= 0.9
    assert [i for i, _ in got[0]] == list(range(200, 210))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.5]), (1, [1.0, 2.5])], "vec_id long, embedding array<double>")
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in nearest(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 0.5)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_each_length_is_a_space_of_its_own(spark):
    rng = np.random.default_rng(2)
    lengths = {i: 24 if i < 300 else 300 for i in range(500)} | {500: 25}
    rows = [(i, rng.normal(size=n).tolist()) for i, n in lengths.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 50 = 0")).collect()
    assert {r["query_id"] for r in found} == set(range(0, 500, 50)) and len(found) == 100
    assert all(lengths[r["query_id"]] == lengths[r["vec_id"]] for r in found)


def test_few_vectors_are_all_found(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=64 if i < 11 else 400).tolist()) for i in range(18)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, table).collect()
    assert sorted((r["query_id"], r["rank"]) for r in found) == [
        (i, rank) for i in range(18) for rank in range(1, 11 if i < 11 else 7)]
    for query in range(18):
        distance = {i: float(np.linalg.norm(np.subtract(v, rows[query][1])))
                    for i, v in rows if i != query and len(v) == len(rows[query][1])}
        assert [r["vec_id"] for r in sorted(found) if r["query_id"] == query] == sorted(distance, key=distance.get)


def test_queries_are_not_sent_to_every_task(spark):
    asking = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 50)], "id long, vector array<double>")
    parts = spark.createDataFrame([(2, group, 2) for group in range(16)], "length int, group long, parts int")
    probing = neighbours._probing(asking, parts, tables=2, axes=256, probes=64, seed=7)
    rows = probing.collect()
    # A query has one row for each part of a group, however many of the group's buckets it looks into.
    assert len({(r["id"], r["group"], r["part"]) for r in rows}) == len(rows)
    assert sum(len(r["cells"]) for r in rows) == 49 * 2 * 64 * 2
    plan = probing._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
