"""Source divergence, held against a plain evaluation of every term for every pair of sources."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from blotter.llm.divergence import source_divergence


def expected(rows, top, min_docs=3):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = Counter()
        for (of, _), terms in counts.items():
            whole.update(terms if of == lang else {})

        def chances(terms):
            total = sum(terms[t] for t in kept)
            return {t: 1 + 10 ** 9 * (terms[t] + 1) // (total + len(kept)) for t in kept}

        q, own = chances(whole), {s: chances(c) for (of, s), c in counts.items() if of == lang}
        for s, p in own.items():
            pairs = [(sum((p[t] - o[t]) ** 2 // o[t] for t in kept), other) for other, o in own.items() if other != s]
            marks = [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", marks, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                found |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)}
    return found


def test_every_pair_and_term(spark):
    rng = random.Random(4)
    words = ["tor", "Mel", "sin1ona", "É", "é", "quil-ver", "\U0001F600", "ｚ", *[f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]]
    text = lambda: " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.choice([1, 20, 200])))
    rows = [(text(), rng.choice(["en", "de"]), rng.choice(["a", "a", "b", "c"])) for _ in range(80)]
    rows += rows[:10] * 3 + [(rows[0][0], rows[0][1], "copies")] * 40 + [(None, "en", "empty"), ("", None, None), ("12", "", "x"),
                                                                      ("once only", "fr", "a"), ("same", None, "x"), ("same", "", "x"), ("same", None, None)]
    docs = spark.createDataFrame([(*r, 1, 2, "k") for r in rows], "text string, lang string, source string, n int, terms int, digest string")
    got = [tuple(r) for r in source_divergence(docs, top=15).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 15)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
