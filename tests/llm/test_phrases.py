"""Collocations, held against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from blotter.llm import phrases
from blotter.llm.phrases import collocations


def expected(rows, min_count, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        kept = [p for p, a in f.items() if len(p) > 1 and a >= min_count]
        rows = []
        for p in kept:
            if any(len(q) > len(p) and 100 * f[q] >= 80 * f[p] and any(q[i:i + len(p)] == p for i in range(len(q))) for q in kept):
                continue
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def test_phrases_match_a_plain_count(spark, monkeypatch):
    rng = random.Random(8)
    words = ["Tor", "mel", "É", "a", "b\x1c", "\xa0", "no\x85", "-", "\U0001F600"]
    fixed = ["new york city", "tor mel", "x y z w v", "a a a a a", "The end"]

    def text():
        return "".join(rng.choice([*words, *fixed]) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "]) for _ in range(rng.choice([1, 30, 300])))

    rows = [(text(), rng.choice(["en", "en", None, "und", "de"])) for _ in range(90)]
    rows += [(None, "en"), ("", "fr"), ("\n.", None), ("a b", None), *rows[:5] * 3]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "text string, lang string, n int, prefix string")
    got = sorted(tuple(r) for r in collocations(docs, min_count=6, top=40).collect())
    assert got == expected(rows, 6, 40) and len(got) > 60


def test_tasks_that_pass_stripes_on_early(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 16)
    import pandas as pd

    texts = pd.Series(["One two, three four five. " * 4, "", "six"])
    words = [w for block in phrases._blocks(texts) for w in block if w != b"\xff"]
    assert words == b"one two three four five ".split() * 4 + [b"six"]


def test_stripes_of_many_tasks_and_buckets(spark, monkeypatch):
    """Every task has the same stripes, and common prefixes are spread over buckets."""
    rows = [(f"the w{i % 7} of x{i % 3} the w{i % 7} end", "en") for i in range(120)]
    texts = spark.createDataFrame(rows, "text string, lang string").repartition(6)
    everything = phrases._common(texts, 4, 1, 1)
    got = phrases._merged(texts, 4, 1, everything, 5 * phrases.BUCKETS).collect()
    counted = Counter()
    for text, _ in rows:
        words = text.split()
        counted.update((" ".join(words[i:i + n - 1]), words[i + n - 1]) for n in range(1, 5) for i in range(len(words) - n + 1))
        counted["", ""] += len(words)
    assert {(r["prefix"], r["word"]): r["n"] for r in got} == counted and len(got) == len(counted)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
