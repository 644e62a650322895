"""Operators on document texts, held against plain walks over small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import decontamination, language, licenses, lines, mixing, quality, queries, sharding, simhash, toxicity
from blotter.llm.common import stored, word_count
from blotter.llm.components import connected_components
from blotter.llm.labelled import feature_counts

SPACES = r"[\x20\x09-\x0D]"
#: Made up: no words, white space only, control and no-break characters, one long word, non-ASCII capitals.
ODD = [None, "", " \t\n", "\x1c\xa0 a", "x" * 5000, "ÉCOLE Straße İ", "a", "a b", "\n\nA b C\n a B c \n", "a b c " * 30_000]


def made_up_docs(spark, texts, ids=None):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(i, t, "s", 1, 2, "k", 3.0) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, line int, key string, score double")


def prose(rng, n):
    return " ".join(rng.choice(["tor", "Mel", "ap,", "sin", "ona", "ver.", "quil"]) + str(rng.randrange(40)) for _ in range(n))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    base = [prose(rng, rng.choice([3, 40, 400])) for _ in range(60)]
    near = [t.rsplit(" ", 1)[0] + " end" for t in base[:40] for _ in range(3)]
    texts = base + near + ODD + [None, "", base[0]]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(made_up_docs(spark, texts)).collect()}
    assert len(got) == len(texts)

    def expected(text):
        words = [w for w in re.split(SPACES + "+", lower(text or "")) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [simhash.xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [expected(t) for t in texts]
    assert [got[i]["fingerprint"] % 2 ** 64 for i in range(len(texts))] == prints
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed, root[i] = changed or low != root[i], low
    assert [got[i]["component_id"] for i in range(len(texts))] == root


@pytest.mark.parametrize("budget", [0, 1, 2, 4])
def test_trie_join_finds_every_near_pair_once(budget):
    rng = np.random.default_rng(budget)
    centres = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30, 3)).astype(np.uint64)
    values = np.unique(np.concatenate([centres, (centres[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel()]))
    near = np.bitwise_count(values[:, None] ^ values) <= budget
    pairs = [(i, j) for a, b in simhash.trie_join(values, values, budget) for i, j in zip(a.tolist(), b.tolist())]
    assert Counter(pairs) == Counter((i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near))) if i < j)
    left, right = values[::2].copy(), values[1::2].copy()
    pairs = [(i, j) for a, b in simhash.trie_join(left, right, budget) for i, j in zip(a.tolist(), b.tolist())]
    assert Counter(pairs) == Counter(zip(*map(np.ndarray.tolist, np.nonzero(near[::2, 1::2]))))


def test_subtrees_lose_no_link(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(-2 ** 63, 2 ** 63, 100)
    values = np.unique(np.concatenate([values, values ^ (np.int64(3) << 61), values ^ 1, values ^ (1 << 62)]))
    links = simhash.linked_fingerprints(
        spark.createDataFrame([(int(v),) for v in values], "fingerprint long"), 2, subtree=8)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    groups = defaultdict(set)
    for v in values.tolist():
        groups[roots.get(v, v)].add(v)
    assert len(groups) == 100 and all(len(g) == 4 for g in groups.values())


def test_crowded_subtrees_are_cut_deeper_and_lose_no_link(spark):
    rng = np.random.default_rng(6)
    bits = np.uint64(1) << rng.integers(0, 64, (250, 4)).astype(np.uint64)
    near_copies = np.uint64(0x9E3779B97F4A7C15) ^ np.bitwise_xor.reduce(bits, axis=1)
    values = np.unique(np.concatenate([near_copies, rng.integers(0, 2 ** 63, 100, dtype=np.uint64)]))
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = simhash.linked_fingerprints(rows, 2, subtree=40, crowded=60)
    got = {r["node"]: r["root"] for r in connected_components(found).collect()}
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    root = np.arange(len(values))
    while (root != (lower := np.where(near, root, len(values)).min(axis=1))).any():
        root = lower
    by_root = defaultdict(set)
    for value, of in zip(values.view(np.int64).tolist(), root):
        by_root[of].add(got.get(value, value))
    assert len(set().union(*by_root.values())) == len(by_root) and all(len(g) == 1 for g in by_root.values())
    assert len(by_root) < len(values) - 20


def test_components_of_a_path_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 200)] + [(7, 7), (None, 3), (5, 4), (5, 4)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 200)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def dropped_lines(texts, min_docs, keep_first=False):
    keys = [[lower(re.sub(f"^{SPACES}+|{SPACES}+$", "", x)) for x in (t or "").split("\n")] for t in texts]
    found = Counter(k for ks in keys for k in set(ks) if k)
    seen, out = set(), []
    for text, ks in zip(texts, keys):
        kept = []
        for line, key in zip((text or "").split("\n"), ks):
            first = key not in seen
            seen.add(key)
            if found[key] < min_docs or keep_first and first:
                kept.append(line)
        out.append("\n".join(kept))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_lines_shared_by_documents_go(spark, keep_first):
    rng = random.Random(2)
    texts = ["\n".join(rng.choice(["Menu ", "\tmenu", "HOME", "", f"own {i} {k}", "Ende."]) for k in range(rng.choice([1, 5, 150])))
             for i in range(60)] + ODD
    docs = made_up_docs(spark, texts)
    bitmaps = lines.keep_bitmaps(docs, ["doc_id"], min_docs=5, keep_first=keep_first).withColumnRenamed("doc_id", "id")
    joined = docs.join(bitmaps, docs["doc_id"] == bitmaps["id"], "left")
    got = {r["doc_id"]: r["kept"] for r in joined.select(
        "doc_id", lines.kept_text(F.col("text"), F.col("keep")).alias("kept")).collect()}
    assert [got[i] for i in range(len(texts))] == dropped_lines(texts, 5, keep_first)


def test_contained_items_match_brute_force(spark):
    rng = random.Random(3)
    items = [prose(rng, n) for n in (5, 6, 9, 14, 30, 64, 65)] + [None, "", "only four words here", "Tor7 mel3", "straße"]
    items.append(items[3])
    texts = list(ODD)
    for item in items[:7]:
        words = item.split()
        for changed in (0, 1, len(words) // 4):
            for k in rng.sample(range(len(words)), changed):
                words[k] = "changed"
            texts.append(f"{prose(rng, 300)}\n{' '.join(words).upper()}! {prose(rng, 50)}")
    texts += ["here are only four words here", "only four", "x tor7, MEL3 y", " / ".join(filter(None, items))]
    held = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["shared"] for r in decontamination.contained_items(made_up_docs(spark, texts), held).collect()}

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return lambda n: {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()

    def shared(text, item):
        n = min(5, len(re.findall(r"[^\W_]+", item or "")))
        return len(shingles(text)(n) & shingles(item)(n)), len(shingles(item)(n))

    want = {(d, i): shared(t, x)[0] for d, t in enumerate(texts) for i, x in enumerate(items)
            if shared(t, x)[1] and shared(t, x)[0] >= 0.8 * shared(t, x)[1]}
    assert got == want and len(want) > 10


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["big"] * 6 + ["mid", "small", None]), None if i % 50 == 0 else prose(rng, rng.randrange(300))) for i in range(900)]
    rows += [(900, "tiny", "one two"), (901, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = mixing.source_targets(sizes)
    spans = mixing.mix(sizes, targets, ["doc_id"], block_words=500).collect()
    assert sorted(spans) == sorted(mixing.mix(sizes, targets, ["doc_id"], block_words=500).collect())
    size = {r["doc_id"]: r["size"] for r in sizes.collect()}
    source = {i: s for i, s, _ in rows}
    total, taken, by_doc, copies = sum(size.values()), Counter(), Counter(), defaultdict(set)
    for s in spans:
        taken[source[s["doc_id"]]] += s["n_words"]
        by_doc[s["doc_id"]] += s["n_words"]
        words = {(s["repeat"], w) for w in range(s["first_word"], s["first_word"] + s["n_words"])}
        assert not words & copies[s["doc_id"]] and s["first_word"] + s["n_words"] <= size[s["doc_id"]]
        copies[s["doc_id"]] |= words
    assert sum(r[3] for r in targets.rows) == pytest.approx(1.5 * total)
    assert all(abs(taken[name] - target) <= 1 for _, name, _, target in targets.rows)
    assert all(by_doc[d] <= 2 * size[d] for d in size)
    # Every stretch of the mix has the sources in nearly their target shares.
    first_half = Counter()
    for s in spans:
        first_half[source[s["doc_id"]]] += s["n_words"] * (s["slot"] < len({x["slot"] for x in spans}) / 2)
    assert abs(first_half["big"] / sum(first_half.values()) - taken["big"] / sum(taken.values())) < 0.05
    sized = docs.withColumn("_size", word_count(F.col("text")))
    whole = Counter(r["doc_id"] for r in mixing.mixed_documents(sized, sizes, targets, ["doc_id"], "source").collect())
    assert all(whole[d] == (len({s["repeat"] for s in spans if s["doc_id"] == d}) if size[d] else 1) for d in size)


def test_shards_are_even_and_keep_groups_whole(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.randrange(200)) for _ in range(800)] + ["copy of one text"] * 2500 + [None, "", ""]
    docs = made_up_docs(spark, texts, [i // 2 for i in range(len(texts))])
    got = sharding.assign_shards(docs, 7, F.coalesce("text", F.lit("")), F.coalesce(F.octet_length("text"), F.lit(0)) + 16).collect()
    assert len(got) == len(texts)
    shards, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        shards[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        groups[r["text"] or ""].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(g) == 1 for g in groups.values()) and set(shards) == set(range(7))
    assert max(shards.values()) < 1.2 * sum(shards.values()) / 7
    assert sharding.assign_shards(docs.limit(0), 7, F.col("text"), F.lit(1)).count() == 0


def test_units_grow_with_the_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "UNITS", 64)
    docs = spark.range(40_000).withColumnRenamed("id", "doc_id")
    got = sharding.assign_shards(docs, 100, F.col("doc_id"), F.lit(10)).groupBy("shard").count().collect()
    assert len(got) == 100 and max(r["count"] for r in got) < 1.1 * 400


def test_cuts_have_the_smallest_capacity():
    rng = np.random.default_rng(8)
    for _ in range(60):
        sizes, shards = rng.integers(1, rng.choice([3, 50, 1000]), rng.integers(1, 9)), int(rng.integers(1, 6))
        cuts = sharding.minimax_cuts(sizes, shards)
        best = np.full((shards + 1, len(sizes) + 1), np.inf)
        best[0, 0] = 0
        for s in range(1, shards + 1):
            for end in range(len(sizes) + 1):
                best[s, end] = min(max(best[s - 1, start], sizes[start:end].sum()) for start in range(end + 1))
        assert max(part.sum() for part in np.split(sizes, cuts)) == best[shards, -1]


def test_licences_by_phrase_and_notice(spark):
    texts = ["Released under the MIT License.", "mit lizenz unter der", "Apache License, Version 2.0 apache-license version 2",
             "This is licensed under the GNU General Public License, version 3.", "Licensed under CC BY 4.0",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of the software"] + ODD
    got = {r["doc_id"]: r for r in licenses.find_licenses(made_up_docs(spark, texts)).collect()}
    assert [(p["label"], p["word"]) for p in got[0]["places"]] == [("mit", 1)]
    assert [(p["label"], p["word"]) for p in got[2]["places"]] == [("apache-2", 0), ("apache-2", 5)]
    labels = [{n["label"] for n in got[i]["notices"]} for i in range(len(texts))]
    assert labels[0] == {"mit"} and labels[3] == {"gpl"} and labels[5] == {"mit"}
    assert not any(labels[i] for i in (1, 4, *range(6, len(texts))))
    assert [got[i]["n_words"] for i in (6, 7, 8, 12, 15)] == [0, 0, 0, 1, 90_000]


def test_notice_blocks_match_a_walk_over_all_blocks(spark):
    rng = random.Random(9)
    # Made up: a plain notice, two that repeat words, one of a single word, an empty one, and one label twice.
    notices = [("n", "tor mel ap sin ona ver quil und das ist"), ("rep", "x a a a a a y"), ("rep", "tor tor y"), ("one", "z"), ("no", "")]
    texts = [" ".join(rng.choice("tor mel ap sin ona ver quil und das ist x y a a a b c".split()) for _ in range(rng.choice([2, 5, 12, 40])))
             for _ in range(150)] + ["x a a a a a y", "b x a a a a a b y", "z", *ODD]
    docs = made_up_docs(spark, texts)
    got = {r["doc_id"]: r["notices"] for r in licenses.find_licenses(
        docs, phrases={"p": "tor mel"}, notices=notices, threshold=0.8).collect()}
    known = docs.select(F.array_distinct(licenses.license_words(F.col("text"))).alias("_known"))
    blocks = licenses.notice_blocks(docs.select(F.col("doc_id").alias("_text"), "text"), licenses.notice_table(known, notices, 0.8))
    found = Counter((r["_text"], r["label"], r["word"], r["containment"]) for r in blocks.collect())

    def walk(i, text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        for label, notice in notices:
            wanted, length = set(notice.split()), len(notice.split())
            for k in range(max(1, len(words) - length + 1)):
                shared = len(wanted & set(words[k:k + length]))
                if shared and shared >= 0.8 * len(wanted):
                    yield i, label, k, shared / len(wanted)

    want = Counter(block for i, text in enumerate(texts) for block in walk(i, text))
    assert found == want and {label for _, label, *_ in want} == {"n", "rep", "one"}
    for i in range(len(texts)):
        best = {}
        for _, label, k, share in sorted((b for b in want if b[0] == i), key=lambda b: (b[3], -b[2])):
            best[label] = (label, k, share)
        assert [tuple(n) for n in got[i]] == sorted(best.values())


def test_licence_phrases_of_every_document(spark, tmp_path):
    rng = random.Random(15)
    parts = ["Under the MIT-license", "apache License, version 2", "CC by/nc", "cc by", "É", "under", "the", "\n", "2.0"]
    texts = ["  ".join(rng.choices(parts, k=rng.choice([1, 4, 30]))) for _ in range(60)] + ODD
    made_up_docs(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.document_licenses(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        at = [(k, label) for label, phrase in licenses.PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
        first, last = (min(at)[0], max(at)[0]) if at else (None, None)
        labels = ",".join(sorted({label for _, label in at}))
        row = got[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(words), len(at), first, last, labels)
        assert set(labels.split(",")) - {""} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_quality_is_learned(spark):
    rng = random.Random(10)
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join(w + "&&&" for w in t.split()), lambda t: " ".join([t.split()[0]] * 60)]
    rows = [(prose(rng, 80), 1) if i % 3 else (rng.choice(junk)(prose(rng, 80)), 0) for i in range(600)]
    train = spark.createDataFrame(rows[:400] + [(t, None) for t in ODD] + [(None, 1), ("", 1)], "text string, label int")
    model = quality.fit_quality(train)
    assert np.mean([(model.score(t) >= 0.5) == label for t, label in rows[400:]]) > 0.97
    scores = made_up_docs(spark, ODD).select(quality.quality_score(model, F.col("text")).alias("s")).collect()
    assert len(scores) == len(ODD) and all(0 <= r["s"] <= 1 for r in scores)
    assert quality.fit_quality(train.limit(0)).score("a") == 0.5
    assert quality.fit_quality(train.where("label = 1")).score("a") > 0.99


def test_severity_is_ordered(spark):
    rng = random.Random(11)

    def text(insults):
        # Made-up insults with changing endings.
        words = prose(rng, 60).split() + [rng.choice(["grobian", "lumpazi"]) + rng.choice(["", "e", "en", "schaft"]) for _ in range(insults)]
        return " ".join(rng.sample(words, len(words)))

    rows = [(text(n), int(n > 0)) for n in [0] * 300 + [1] * 60 + [6] * 60 + [25] * 60]
    model = toxicity.fit_severity(spark.createDataFrame(rows + [(t, None) for t in ODD], "text string, label int"))
    assert list(model.thresholds) == sorted(model.thresholds)
    above = [np.mean([model.above(text(n))[0] >= 0.5 for _ in range(40)]) for n in (0, 3)]
    assert above[0] < 0.05 and above[1] > 0.95
    found = made_up_docs(spark, ODD).select(toxicity.severity(model, F.col("text")).alias("f")).select("f.*").collect()
    assert len(found) == len(ODD) and all(r["toxic"] < 0.5 and r["severity"] <= toxicity.GRADES for r in found)
    assert toxicity.fit_severity(spark.createDataFrame([], "text string, label int")).above("a")[0] < 0.01


@pytest.mark.parametrize("module, fit, solver", [
    (quality, quality.fit_quality, "hinge_descent"), (toxicity, toxicity.fit_severity, "cumulative_link")])
def test_null_texts_are_sampled_like_others(spark, monkeypatch, module, fit, solver):
    rows = spark.range(4_000).select(F.col("id").alias("doc_id"), F.expr("if(id % 4 = 0, concat('word ', id), null)").alias("text"),
                                     (F.col("id") % 2).cast("int").alias("label"))
    fitted, solve = [], getattr(module, solver)
    monkeypatch.setattr(module, solver, lambda found, *rest: fitted.append(len(found)) or solve(found, *rest))
    fit(rows, fit_rows=400)
    assert 300 < fitted[0] < 500


def test_ordinal_model_separates_grades():
    rng = np.random.default_rng(12)
    grades = rng.integers(0, 4, 600)
    rows = [np.array(sorted({g, *rng.integers(4, 30, 5)})) for g in grades]
    weights, thresholds = toxicity.cumulative_link(rows, grades, 30)
    line = np.array([weights[r].sum() for r in rows])
    assert np.mean(np.searchsorted(thresholds, line) == grades) > 0.95
    assert (np.diff(weights[:4]) > 0).all()


def test_languages_by_profile(spark):
    rng = random.Random(13)
    stems = {"aa": ["tor", "mel", "app"], "bb": ["schu", "weg", "zeit"], "cc": ["ção", "não", "lhe"]}
    text = lambda lang, n: " ".join("".join(rng.choices(stems[lang], k=2)) for _ in range(n))
    rows = [(lang, text(lang, 100)) for lang in stems for _ in range(30)] + [(None, "tor mel"), ("aa", None), ("aa", "")]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    assert profiles.languages == list(stems)
    assert all(profiles.closest(text(lang, 8))[0] == lang for lang in stems for _ in range(20))
    found = made_up_docs(spark, [*ODD, "12 34 _"]).select("doc_id", language.language(profiles, F.col("text")).alias("f")).collect()
    assert {r["doc_id"] for r in found if r["f"]["lang"] == "und"} == {0, 1, 2, len(ODD)}
    empty = language.learn_profiles(spark.createDataFrame([], "lang string, text string"))
    assert empty.closest("a") == ("und", 0.0)


def test_ngram_counts_are_exact():
    codes, counts = language.count_ngrams("Ab, ab")
    decoded = {"".join(chr(c >> s & 0x1FFFFF) for s in (42, 21, 0) if c >> s & 0x1FFFFF): n for c, n in zip(codes.tolist(), counts.tolist())}
    assert decoded == {"a": 2, "b": 2, " a": 2, "ab": 2, "b ": 2, " ab": 2, "ab ": 2, "b a": 1}


def test_counts_of_tasks_without_rows(spark):
    rows = spark.createDataFrame([("good text", 1), ("Bad!", 0)], "text string, label int").repartition(6)
    found = feature_counts(rows, str.split).collect()
    assert sorted(tuple(r) for r in found) == [("Bad!", 0, 1), ("good", 1, 0), ("text", 1, 0)]
    assert quality.fit_quality(rows).score("good text") >= 0 and toxicity.fit_severity(rows).above("x")[0] < 0.5


def test_mix_does_not_depend_on_how_files_are_read(spark, tmp_path):
    rng = random.Random(12)
    rows = [(i if i % 9 else None, rng.choice("abc"), prose(rng, rng.randrange(1, 90))) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:20] * 2, "doc_id long, source string, text string")
    found = []
    for parts in (1, 16):
        folder = str(tmp_path / str(parts))
        docs.repartition(parts).write.parquet(f"{folder}/documents.parquet")
        found.append(Counter(tuple(r) for r in queries.source_mix(spark, folder).collect()))
    assert found[0] == found[1] and sum(found[0].values()) == 340


def test_number_signs_are_no_letters():
    assert all(len(language.count_ngrams(text)[0]) == 0 for text in ("² ½ 12", "Ⅳ ①", "_", "٣", None))
    assert len(language.count_ngrams("x²")[0]) == len(language.count_ngrams("x")[0]) == 4


def test_letters_are_not_held_against_every_number_sign():
    assert len(language._NOT_LETTERS.pattern) < 20
    some = [language.count_ngrams(text) for text in ("é½è", "é è", "é\U00010107è")]
    assert all(np.array_equal(some[0][i], other[i]) for other in some[1:] for i in (0, 1))
