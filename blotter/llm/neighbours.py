"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times)
spreads a unit vector over ``axes`` coordinates; its bucket is the nearest
signed axis. Every vector is indexed once in each table, and a query looks
into the buckets of its nearest signed axes. Candidates are compared by their
exact distance where they lie, and only each bucket's nearest few travel on.
A query that finds too few there looks into every bucket of one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.common import stored

#: Buckets of one table that are compared together, and the most vectors of them in one group.
BUCKETS = 64
CHUNK = 16_384


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = 8, axes: int = 256, probes: int = 64, seed: int = 7) -> DataFrame:
    """Each query's ``k`` nearest vectors by Euclidean distance, the query itself left out.

    ``queries`` are rows of the same columns as ``vectors``. Returns
    ``query_id``, ``rank`` (from 1), the id and ``score``, the distance in
    double precision; ties go to the smaller id. A vector that is null, zero,
    or holds a null or non-finite component takes no part. Vectors are
    compared with those of their own length; each length has buckets of its
    own, over at least ``axes`` coordinates. A query has fewer than ``k`` rows
    only if there are no more such vectors.

    Equal vectors are indexed once, with their ``k + 1`` smallest ids: no
    query can return more of them. Groups of buckets are cut into chunks,
    so one common direction does not fill a task. More ``tables`` or ``probes`` find
    more of the true neighbours at more comparisons.
    """
    usable = stored(_usable(vectors, id_col, vector_col), "vectors")
    asked = stored(_usable(queries, id_col, vector_col), "query-vectors")

    alike = Window.partitionBy("vector").orderBy("id")
    vector_type = usable.schema["vector"].dataType.simpleString()
    distinct = (
        usable.distinct().withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    indexed = distinct.select("ids", "vector").mapInArrow(
        _hasher(tables, axes, seed), f"ids array<long>, vector {vector_type}, cells array<int>")
    # Stored with all its cells, so that a vector takes its space once and not once for each table.
    indexed = stored(indexed, "vector-index").select("ids", "vector", F.explode("cells").alias("cell")).select(
        "ids", "vector", "cell", F.size("vector").alias("length"), F.expr(f"cell div {BUCKETS}").alias("group"))
    group = ["length", "group"]
    parts = stored(indexed.groupBy(*group).agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("parts")), "groups")
    # A few rows for each length: they go to the vectors, never the vectors to them.
    indexed = indexed.join(F.broadcast(parts), group).select(
        "ids", "vector", "cell", *group, F.pmod(F.xxhash64("ids"), F.col("parts")).cast("int").alias("part"))

    def compare(key: tuple, asking: pa.Table, held: pa.Table) -> pa.Table:
        return _compare(asking, held, k)

    def found(asking: DataFrame, tables: int, probes: int | None) -> DataFrame:
        probing = _probing(asking, parts, tables, axes, probes, seed)
        near = probing.groupBy(*group, "part").cogroup(indexed.groupBy(*group, "part")).applyInArrow(
            compare, "query_id long, id long, score double")
        order = Window.partitionBy("query_id").orderBy("score", "id")
        return (
            near.groupBy("query_id", "id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score")
        )

    asked = asked.distinct()
    probed = stored(found(asked, tables, probes), "neighbours")
    served = probed.where(F.col("rank") == k).select(F.col("query_id").alias("served"))
    short = stored(asked.join(served, F.col("id") == F.col("served"), "left_anti"), "short-queries")
    if short.isEmpty():
        return probed
    return probed.join(served, F.col("query_id") == F.col("served"), "left_semi").union(found(short, 1, None))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors that have a direction."""
    single = vectors.schema[vector_col].dataType == T.ArrayType(T.FloatType())
    vector = F.col(vector_col).cast("array<float>" if single else "array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def _probing(asking: DataFrame, parts: DataFrame, tables: int, axes: int, probes: int | None, seed: int) -> DataFrame:
    """Queries with the cells that they look into, a row for each part of each group of buckets."""
    vector_type = asking.schema["vector"].dataType.simpleString()
    return (
        asking.mapInArrow(_prober(tables, axes, probes, seed), f"id long, vector {vector_type}, cells array<int>")
        .withColumns({"length": F.size("vector"), "group": F.expr(f"cells[0] div {BUCKETS}")})
        .join(F.broadcast(parts), ["length", "group"])
        .select("id", "vector", "cells", "length", "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    )


def _hasher(tables: int, axes: int, seed: int):
    """A mapper that adds each vector's cell in every table."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cells in _with_cells(batches, tables, axes, 1, seed):
            yield rows.append_column("cells", _lists(cells.ravel(), np.arange(len(rows)) * tables))

    return hashed


def _prober(tables: int, axes: int, probes: int | None, seed: int):
    """A mapper that repeats each row for every group of buckets that it looks into, with its cells there."""

    def probing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cells in _with_cells(batches, tables, axes, probes, seed):
            cells = np.sort(cells, axis=1)
            groups = cells // BUCKETS
            begins = np.ones(cells.shape, bool)
            begins[:, 1:] = groups[:, 1:] != groups[:, :-1]
            starts = np.flatnonzero(begins)
            yield rows.take(starts // cells.shape[1]).append_column("cells", _lists(cells.ravel(), starts))

    return probing


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([*starts, len(values)], pa.int32()), pa.array(values, pa.int32()))


def _with_cells(batches: Iterator[pa.RecordBatch], tables: int, axes: int, probes: int | None,
                seed: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with the cells of their vectors' nearest ``probes`` signed axes in every table.

    Vectors longer than ``axes`` get as many axes as the next power of two.
    Without ``probes``, all signed axes count.
    """
    for batch in batches:
        for rows in _of_one_length(batch, 1_000):
            unit = _matrix(rows["vector"])
            own_axes = max(axes, 1 << (unit.shape[1] - 1).bit_length())
            signs = _signs(seed, tables, own_axes)
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit = (unit / np.linalg.norm(unit, axis=1, keepdims=True)).astype(np.float32)
            yield rows, np.hstack([t * 2 * own_axes + nearest_axes(unit, signs[t], probes) for t in range(tables)])


@cache
def _signs(seed: int, tables: int, axes: int) -> np.ndarray:
    """The random signs of every table's three turns."""
    return np.random.default_rng(seed).choice(np.float32([-1, 1]), (tables, 3, axes))


def _of_one_length(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, up to ``most`` at a time, whose vectors have one length."""
    lengths = pc.list_value_length(batch["vector"])
    for length in pc.unique(lengths):
        rows = batch.filter(pc.equal(lengths, length))
        for start in range(0, len(rows), most):
            yield rows.slice(start, most)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in double precision."""
    whole = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def nearest_axes(unit: np.ndarray, signs: np.ndarray, probes: int | None) -> np.ndarray:
    """The signed axes nearest to each rotated vector, the nearest first; all without ``probes``."""
    axes = signs.shape[1]
    turned = np.zeros((len(unit), axes), dtype=np.float32)
    turned[:, :unit.shape[1]] = unit
    for sign in signs:
        turned = _hadamard(turned * sign)
    both = np.concatenate([turned, -turned], axis=1)
    if probes == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row, scaled to keep lengths."""
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), n)
        half *= 2
    return rows / np.float32(np.sqrt(n))


def _compare(asking: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest to each query among the vectors in the buckets that it looks into."""
    out: list[tuple[int, int, float]] = []
    if len(asking) and len(held):
        held = held.sort_by("cell")
        vectors, ids, cells = _matrix(held["vector"]), held["ids"].to_pylist(), held["cell"].to_numpy()
        for query, vector, wanted in zip(asking["id"].to_pylist(), _matrix(asking["vector"]), asking["cells"]):
            starts, ends = (np.searchsorted(cells, wanted.values.to_numpy(), side=side) for side in ("left", "right"))
            at = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)])
            score = np.sqrt(((vectors[at] - vector) ** 2).sum(axis=1))
            # One of the nearest may be the query itself; vectors as near as the last one stay in.
            last = np.partition(score, k)[k] if len(score) > k else np.inf
            near = [(float(score[i]), other) for i in np.flatnonzero(score <= last) for other in ids[at[i]] if other != query]
            out += [(query, other, distance) for distance, other in sorted(near)[:k]]
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    ["query_id", "id", "score"])
