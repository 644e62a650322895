"""Near-duplicate documents: SimHash fingerprints joined along a binary trie.

Every document gets a 64-bit fingerprint whose bits follow the majority of its
shingles' hashes. Fingerprints that differ in a few bits are found by walking
pairs of trie nodes down together: each step adds the bits in which the two
branches differ, and a pair is given up once it has used its error budget.

Spark deals out pairs of subtrees. Only distinct fingerprints are compared,
and each task returns a spanning forest of the links it found, so a large
group of copies costs no more than its distinct fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import broadcast_if_small, stored
from blotter.llm.components import connected_components

#: Distinct fingerprints that a subtree should hold.
SUBTREE = 2_000
#: Most distinct fingerprints of a subtree that a task takes.
CROWDED = 20_000
#: Node pairs that a task opens at once.
FRONTIER = 1 << 19
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over such links, the
    document's own included. A null or empty text has the fingerprint 0 and is
    linked like any other. Repeated rows and ids each keep their row.
    """
    prints = stored(docs.select(
        F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    members = roots.union(roots.select("root", "root").distinct())
    named = members.join(distinct, members["node"] == distinct["fingerprint"]).select("node", "root", "first_id")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component"))
    linked = stored(named.join(smallest, "root").select("node", "component"), "components")
    labels = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(labels, prints["fingerprint"] == labels["print"]).select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased. Repeated shingles count each time; a text of fewer
    words is one shingle, one without words has fingerprint 0.
    """
    ones, total = np.zeros(64, dtype=np.int64), 0
    for shingles in _shingles(text or "", shingle_words):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int(bits.view("<i8")[0])


def _shingles(text: str, size: int, block: int = 1 << 20) -> Iterator[Iterator[bytes]]:
    """The shingles of a text, block by block, so that a very long text needs little memory."""
    data, start, words, found = text.encode().lower(), 0, [], False
    while start < len(data):
        space = _SPACE.search(data, start + block)
        end = space.start() if space else len(data)
        words = words[len(words) - size + 1:] if len(words) >= size else words
        words = words + data[start:end].split()
        if len(words) >= size:
            found = True
            yield map(b" ".join, zip(*(words[i:] for i in range(size))))
        start = end
    if words and not found:
        yield iter([b" ".join(words)])


def linked_fingerprints(distinct: DataFrame, max_distance: int, subtree: int = SUBTREE, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``max_distance`` bits.

    The trie is cut at a depth that leaves about ``subtree`` fingerprints in a
    subtree. A fingerprint goes to every pair of subtrees that its own belongs
    to and whose prefixes differ in at most ``max_distance`` bits. Near copies
    crowd under few prefixes: pairs with a subtree of more than ``crowded``
    fingerprints are cut deeper, with what is left of their error budget.
    """
    pairs, depth, links = distinct.select("fingerprint", F.lit(0).cast("long").alias("other")), 0, []
    bits = min(24, max(0, int(distinct.count() / subtree).bit_length()))
    while True:
        pairs, depth = _deeper(pairs, depth + bits, bits, max_distance), depth + bits
        full = stored(
            distinct.groupBy(_prefix(depth).alias("full")).count().where(F.col("count") > crowded).select("full"), "crowded")
        if full.isEmpty():
            return reduce(DataFrame.union, links, _joined_subtrees(pairs, depth, max_distance))
        full = broadcast_if_small(full)
        marked = stored(
            pairs.withColumn("own", _prefix(depth))
            .join(full.withColumnRenamed("full", "full_own"), F.col("own") == F.col("full_own"), "left")
            .join(full.withColumnRenamed("full", "full_other"), F.col("other") == F.col("full_other"), "left")
            .select("fingerprint", "other", F.coalesce("full_own", "full_other").isNotNull().alias("cut")), "subtree-pairs")
        links.append(_joined_subtrees(marked.where("not cut"), depth, max_distance))
        pairs, bits = marked.where("cut").drop("cut"), 6


def _prefix(depth: int) -> Column:
    """The first ``depth`` bits of a fingerprint."""
    return F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")


def _deeper(pairs: DataFrame, depth: int, bits: int, budget: int) -> DataFrame:
    """Fingerprints with the ``other`` subtrees to compare them with, ``bits`` further down, at ``depth``."""
    masks = [sum(1 << bit for bit in chosen) for n in range(min(budget, bits) + 1) for chosen in combinations(range(bits), n)]
    last = _prefix(depth).bitwiseAND(F.lit((1 << bits) - 1)).bitwiseXOR(F.col("mask"))
    return (
        pairs.select("fingerprint", "other", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
        .select("fingerprint", F.shiftleft("other", bits).bitwiseOR(last).alias("other"))
        .where(F.bit_count(_prefix(depth).bitwiseXOR(F.col("other"))) <= budget)
    )


def _joined_subtrees(pairs: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """A spanning forest of the links within each pair of subtrees."""

    def join_subtrees(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(rows["fingerprint"].to_numpy().view(np.uint64))
        low = values if key[0] == key[1] else values[values >> np.uint64(64 - depth) == np.uint64(key[0])]
        high = values[len(low):] if key[0] != key[1] else values
        a, b = spanning_forest(values, 0 if key[0] == key[1] else len(low), trie_join(low, high, max_distance))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    own = _prefix(depth)
    return (
        pairs.select("fingerprint", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"))
        .groupBy("low", "high").applyInPandas(join_subtrees, "a long, b long")
    )


def trie_join(left: np.ndarray, right: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two sorted arrays of fingerprints that differ in at most ``budget`` bits.

    A node is a range of a sorted array that shares a prefix. If both sides
    are the same array, each pair is found once, the smaller index first.
    """
    same = left is right
    if not len(left) or not len(right):
        return
    whole = [np.array([x]) for x in (0, len(left), 0, len(right), 0)]
    stack = [(63, whole)]
    while stack:
        bit, nodes = stack.pop()
        if len(nodes[0]) > FRONTIER:
            half = len(nodes[0]) // 2
            stack += [(bit, [x[:half] for x in nodes]), (bit, [x[half:] for x in nodes])]
            continue
        a0, a2, b0, b2, errors = nodes
        small = (a2 - a0) * (b2 - b0) <= 8
        if small.any() or bit < 0:
            small |= bit < 0
            i, j = _all_pairs(a0[small], a2[small], b0[small], b2[small])
            near = np.bitwise_count(left[i] ^ right[j]) <= budget
            near &= (i < j) if same else True
            yield i[near], j[near]
            a0, a2, b0, b2, errors = (x[~small] for x in nodes)
        if not len(a0):
            continue
        a1, b1 = _split(left, a0, a2, bit), _split(right, b0, b2, bit)
        twice = same & (a0 == b0)
        children = [(a0, a1, b0, b1, errors), (a1, a2, b1, b2, errors), (a0, a1, b1, b2, errors + 1),
                    (a1, a2, b0, b1, np.where(twice, budget, errors) + 1)]
        joined = [np.concatenate(x) for x in zip(*children)]
        alive = (joined[0] < joined[1]) & (joined[2] < joined[3]) & (joined[4] <= budget)
        stack.append((bit - 1, [x[alive] for x in joined]))


def _split(values: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """Where the branch with the given bit set begins in each node."""
    first_set = (values[start] >> np.uint64(bit) | np.uint64(1)) << np.uint64(bit)
    return np.clip(np.searchsorted(values, first_set), start, end)


def _all_pairs(a0: np.ndarray, a2: np.ndarray, b0: np.ndarray, b2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs of each pair of ranges."""
    width, counts = b2 - b0, (a2 - a0) * (b2 - b0)
    at = np.repeat(np.arange(len(a0)), counts)
    within = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    return a0[at] + within // width[at], b0[at] + within % width[at]


def spanning_forest(values: np.ndarray, offset: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Links from each linked value to one root; ``offset`` is where the right side begins in ``values``."""
    root = np.arange(len(values))
    for i, j in pairs:
        j = j + offset
        while len(i):
            a, b = root[i], root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]
