"""The corpus pipeline over the small tables, stage by stage."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline
from blotter.llm import decontamination, queries
from blotter.llm.common import stored
from blotter.session import read_table


def test_stages_take_effect(spark, small):
    docs = read_table(spark, small, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small), "stage")
        assert set(columns) <= set(docs.columns)
        counts.append(docs.count())
    assert counts[1] < counts[0] and counts[2] < counts[1] and counts[3] <= counts[2]
    assert counts[3] > 0.5 * counts[0] and counts[5] == counts[4]


def test_stages_take_empty_and_repeated_rows(spark, small):
    rows = [(1, "a b c", "en", None, 5), (1, "a b c", "en", None, 5), (2, None, None, "s", None), (3, "", "en", "s", 0)]
    schema = read_table(spark, small, "documents").schema
    for made_up in (rows, []):
        docs = spark.createDataFrame(made_up, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, small), "stage")
        assert docs.select("doc_id").distinct().count() == (2 if made_up else 0)


def test_near_duplicates_with_null_and_repeated_ids(spark, small):
    def text(topic: str) -> str:
        return " ".join(f"{topic}{i}" for i in range(60))

    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("d")), (3, text("c")), (None, text("d"))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], read_table(spark, small, "documents").schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small)
    assert kept.columns == docs.columns
    assert sorted((r["text"][0], r["doc_id"]) for r in kept.collect()) == [("a", None), ("b", None), ("c", 3), ("d", 7)]


def test_mix_takes_part_of_a_source_without_ids(spark, small):
    rows = [(None, f"w{i} " * 50, "en", source, 5) for source, n in (("a", 20), ("b", 20), ("c", 400)) for i in range(n)]
    docs = spark.createDataFrame(rows, read_table(spark, small, "documents").schema)
    mixed = corpus_pipeline.mix_sources(spark, docs, small)
    assert mixed.columns == [*docs.columns, "mix_slot"]
    # Sources a and b are taken twice; c fills up the rest of 1.5 times the whole. Documents have 50 words each.
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len(r["text"].split())
    assert words == {"a": 40 * 50, "b": 40 * 50, "c": 580 * 50}


def test_the_mix_interleaves_blocks_of_its_sources(spark, small):
    """Made-up texts with white space of all kinds, one longer than a block."""
    texts = [(source, "".join(f"{source}{i}.{w}{' \t\n'[w % 3] * (1 + w % 2)}" for w in range(n)))
             for source, docs, n in (("a", 90, 301), ("b", 90, 299), ("c", 1, 20_000)) for i in range(docs)]
    rows = [(i, text, "en", source, 5) for i, (source, text) in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[0]], read_table(spark, small, "documents").schema)
    mixed = corpus_pipeline.mix_sources(spark, docs, small).collect()
    sizes, slots, parts = Counter(), defaultdict(set), defaultdict(list)
    for r in mixed:
        sizes[r["mix_slot"]] += len(r["text"].split())
        slots[r["mix_slot"]].add(r["source"])
        parts[r["doc_id"]].append((r["mix_slot"], r["text"]))
    # A slot is a block of one source, of about 4,096 words, and neighbours differ.
    assert all(len(s) == 1 for s in slots.values()) and all(2_000 < n <= 4_600 for n in sizes.values())
    order = ["".join(slots[i]) for i in sorted(slots)]
    assert all(len(set(order[i:i + 4])) > 1 for i in range(len(order) - 4))
    # The long text goes on from slot to slot, up to its source's target.
    joined = "".join(text for _, text in sorted(parts[180]))
    # Source a is taken twice; b has two thirds of the rest and c one.
    target = round((1.5 * (92 * 301 + 90 * 299 + 20_000) - 2 * 92 * 301) / 3)
    assert len(parts[180]) > 3 and texts[-1][1].startswith(joined) and len(joined.split()) == target


def test_benchmark_items_in_documents_with_null_and_repeated_ids(spark, small):
    item = read_table(spark, small, "benchmark").where("size(split(text, ' ')) > 9").first()["text"]
    rows = [(None, f"before {item} after"), (None, "clean a"), (5, f"{item} again"), (5, "clean b")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], read_table(spark, small, "documents").schema)
    found = decontamination.contained_items(docs, read_table(spark, small, "benchmark"))
    assert {r["doc_id"] for r in found.collect()} == {None, 5}
    kept = corpus_pipeline.drop_contaminated(spark, docs, small)
    assert sorted(r["text"] for r in kept.collect()) == ["clean a", "clean b"]


def test_shared_lines_of_documents_without_ids_go(spark, small, tmp_path):
    rows = [(None, f"own {i}\nshared", "en", "s", 5) for i in range(12)]
    docs = spark.createDataFrame(rows, read_table(spark, small, "documents").schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert [r["n_dropped"] for r in queries.repeated_lines(spark, str(tmp_path)).collect()] == [1] * 12
