"""Mixing sources to target weights by a low-discrepancy schedule.

Slot ``i`` of the mix takes the fractional part of ``i`` times the golden
ratio; where that point falls among the cumulative target shares decides the
slot's source. So every stretch of the mix holds the sources in nearly their
target proportions. The slots of a source are ranked, and the rank picks the
next of its blocks: equal runs of words from its shuffled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import SPACE, WORD, broadcast_if_small, running_total, stored, word_count

GOLDEN = (5 ** 0.5 - 1) / 2
#: Documents and slots are ordered by cells, so that a large source spreads over many tasks.
CELLS = 256
SLOTS_IN_CELL = 4_096
#: Positions of the shuffle.
POSITIONS = 1 << 40


@dataclass(frozen=True)
class Targets:
    """Per source: its number, its size and the size that the mix takes."""

    table: DataFrame
    rows: list[tuple[int, str | None, int, float]]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   max_repeats: float = 2) -> Targets:
    """Targets from rows of ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times the size of everything. No target goes above
    ``max_repeats`` times its source's size; what is cut is shared again among
    the others by weight. One row per source reaches the driver.
    """
    totals = {r["source"]: r["size"] or 0 for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted((s for s in totals if s is not None), key=str) + [None] * (None in totals)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_sources, target = share * sum(totals.values()), list(names), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * unit > max_repeats * totals[s]]
        if not full:
            target |= {s: weight[s] * unit for s in open_sources}
            break
        for s in full:
            target[s] = float(max_repeats * totals[s])
            left -= target[s]
            open_sources.remove(s)
    rows = [(i, s, totals[s], target[s]) for i, s in enumerate(names)]
    table = sizes.sparkSession.createDataFrame(rows, "source_number int, source string, source_size long, target double")
    return Targets(table, rows)


def _position(row: list[str], repeat: Column) -> Column:
    """Where a document comes in its source's shuffle of one pass."""
    return F.pmod(F.xxhash64(*row, repeat), F.lit(POSITIONS))


def _passes(sizes: DataFrame, targets: Targets, row: list[str]) -> DataFrame:
    """Each document once for every pass over its source, with its first word's place in the source's stream."""
    passes = (
        sizes.join(F.broadcast(targets.table), sizes["source"].eqNullSafe(targets.table["source"]))
        .drop(targets.table["source"])
        .withColumn("words", F.round("target").cast("long")).where("size > 0 AND words > 0")
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.expr("cast((words - 1) div source_size as int)"))))
        .withColumn("position", _position(row, F.col("repeat")))
        .withColumn("cell", (F.col("position") / (POSITIONS // CELLS)).cast("int"))
    )
    placed = running_total(passes, ["source_number", "repeat"], "cell", ["position", *row, "size"], F.col("size"), "start")
    return placed.withColumn("start", F.col("start") + F.col("repeat") * F.col("source_size"))


def mix(sizes: DataFrame, targets: Targets, row: list[str], block_words: int = 4_096) -> DataFrame:
    """The mix as spans: ``slot``, ``source_number``, the ``row`` columns, ``repeat``, ``first_word`` and ``n_words``.

    ``sizes`` has the ``row`` columns that name a document, its ``source`` and
    its ``size`` in words. Read in the order of slots, the spans give each
    source's target to the word. Documents without words give no span. Reruns
    give the same mix.
    """
    n_slots = int(sum(r[3] for r in targets.rows) / block_words) + 1
    goal = sum(r[3] for r in targets.rows) or 1.0
    bounds, total = [], 0.0
    for *_, target in targets.rows:
        total += target / goal
        bounds.append(total)
    limits = F.array(*[F.lit(b) for b in bounds[:-1]]) if len(bounds) > 1 else F.array().cast("array<double>")
    point = F.col("id") * GOLDEN - F.floor(F.col("id") * GOLDEN)
    # After the scheduled slots each source has one more, so that none is left out.
    slots = sizes.sparkSession.range(n_slots + len(targets.rows)).select(
        F.col("id").alias("slot"), F.expr(f"cast(id div {SLOTS_IN_CELL} as int)").alias("cell"),
        F.when(F.col("id") >= n_slots, F.col("id") - n_slots)
        .otherwise(F.size(F.filter(limits, lambda b: b <= point))).cast("int").alias("source_number"))
    slots = stored(running_total(slots, ["source_number"], "cell", ["slot"], F.lit(1), "block"), "slots")
    counts = slots.groupBy("source_number").agg(F.count("*").alias("blocks"))

    spans = (
        _passes(sizes, targets, row).where("start < words").join(F.broadcast(counts), "source_number")
        .withColumn("block_size", F.expr("(words + blocks - 1) div blocks"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), F.col("words")))
        .withColumn("block", F.explode(F.expr("sequence(start div block_size, (end - 1) div block_size)")))
        .withColumn("from", F.greatest("start", F.col("block") * F.col("block_size")))
        .withColumn("n_words", F.least("end", (F.col("block") + 1) * F.col("block_size")) - F.col("from"))
    )
    return spans.join(slots, ["source_number", "block"]).select(
        "slot", "source_number", *row, "repeat", (F.col("from") - F.col("start")).alias("first_word"), "n_words")


def mixed_documents(docs: DataFrame, sizes: DataFrame, targets: Targets, row: list[str], source_col: str) -> DataFrame:
    """The documents of the mix, whole, each as often as the mix begins it.

    ``sizes`` has a row for every row of ``docs``. A pass over a source ends
    at one position of its shuffle, so each document tells from its own
    position whether it is in: no text is shuffled. Documents without words
    stay, once.
    """
    ends = _passes(sizes, targets, row).where("start >= words").groupBy("source_number", "repeat").agg(
        F.min("position").alias("end"))
    plan = (
        targets.table.withColumn("repeat", F.explode(F.expr(
            "sequence(0, cast(greatest(cast(round(target) as bigint) - 1, 0) div greatest(source_size, 1) as int))")))
        .join(ends, ["source_number", "repeat"], "left")
        .groupBy("source").agg(F.collect_list(F.struct("repeat", "end")).alias("_passes"))
        .withColumnRenamed("source", "_source")
    )
    size = F.col("_size")
    taken = F.filter("_passes", lambda p: p["end"].isNull() | (_position(row, p["repeat"]) < p["end"]))
    copies = F.when(size == 0, 1).otherwise(F.size(taken))
    joined = docs.join(F.broadcast(plan), F.col(source_col).eqNullSafe(F.col("_source")))
    return joined.withColumn("_copies", copies).where("_copies > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns).drop("_size")


def mixed_texts(docs: DataFrame, sizes: DataFrame, spans: DataFrame, row: str, text_col: str = "text") -> DataFrame:
    """The texts of the mix: each span of ``mix`` as a row of ``docs`` that has the span's words, with its ``mix_slot``.

    Read in the order of ``mix_slot``, every stretch holds the sources in
    nearly their target proportions. A document that goes on in another slot
    is cut between two words; its parts put together are its text, and their
    other columns are those of the whole document. Documents without words
    have no slot and stay as they are. ``row`` names a document by
    all that it holds, so rows of the same name are equal and only one of them is needed.
    """
    wordless = sizes.where("size = 0").select(
        row, F.lit(None).cast("long").alias("slot"), F.lit(0).cast("long").alias("first_word"), F.lit(0).cast("long").alias("n_words"))
    places = stored(
        spans.select(*wordless.columns).union(wordless)
        .groupBy(F.col(row).alias("_placed")).agg(F.collect_list(F.struct("slot", "first_word", "n_words")).alias("_places")), "places")

    # The text is split once for all its places, and only if one of them has a part of it.
    words = F.regexp_extract_all(text_col, F.lit(rf"{SPACE}*{WORD}(?:{SPACE}+\z)?"), F.lit(0))
    size = word_count(F.col(text_col))
    cut = F.exists("_places", lambda p: p["n_words"] < size)
    held = F.array(F.when(cut, words))
    parts = F.flatten(F.transform(held, lambda w: F.transform("_places", lambda p: F.struct(
        p["slot"].alias("mix_slot"),
        F.when(w.isNull() | (p["n_words"] == F.size(w)), F.col(text_col))
        .otherwise(F.array_join(F.slice(w, p["first_word"].cast("int") + 1, p["n_words"].cast("int")), "")).alias("text")))))
    return (
        docs.dropDuplicates([row]).join(broadcast_if_small(places), F.col(row) == F.col("_placed"))
        .withColumn("_part", F.explode(parts))
        .select(*[F.col("_part.text").alias(c) if c == text_col else c for c in docs.columns], "_part.mix_slot")
    )
