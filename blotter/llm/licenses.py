"""Licence notices in texts, by exact phrases and by a set-similarity join.

A notice is found where a block of as many words as the notice has holds at
least the wanted share of the notice's distinct words. Words are ordered by
how many documents of the whole corpus have them, the rarest first. A block
that reaches the share must hold one of the first few of a notice's words (its
prefix), so texts and notices are joined on prefix words alone, and no such
block is missed. Notices are rows of a table: more of them cost no more
passes over the texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import ascii_lower, broadcast_if_small, stored

#: Phrases that name a licence, by label.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Usual wordings of licence notices, with their labels.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "licensed under the gnu general public license version"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
]


def license_words(text: Column) -> Column:
    """Runs of digits, letters a-z and non-ASCII characters, A-Z lower-cased; a null text has none."""
    return F.coalesce(F.regexp_extract_all(
        ascii_lower(text), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0), F.array().cast("array<string>"))


def find_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.9) -> DataFrame:
    """Every row without its text, but with ``n_words``, ``places`` and ``notices``.

    ``places`` lists each place of a phrase as a struct of ``label`` and
    ``word``, its first word's number from 0. ``notices`` has a struct of
    ``label``, ``word`` and ``containment`` for each label of which
    ``notice_blocks`` finds a block: the best one, the first of equals. Null
    and empty texts have empty lists. Columns of these names are replaced.
    """
    words, vocabulary = F.col("_words"), sorted({w for _, notice in notices for w in notice.split()})
    places = [labelled_places(words, label, phrase.split()) for label, phrase in phrases.items()]
    found = stored(
        docs.withColumns({"_text": F.xxhash64(text_col), "_words": license_words(F.col(text_col))}).drop(text_col).withColumns({
            "n_words": F.size(words).cast("long"), "places": F.concat(*places),
            "_known": F.array_intersect(words, F.array(*map(F.lit, vocabulary)).cast("array<string>"))}).drop("_words", "notices"),
        "license-words")
    table = notice_table(found, notices, threshold)
    # Texts that hold enough of a notice's words anywhere; only these are read again.
    likely = stored(
        found.select("_text", "_known", F.explode("_known").alias("rare")).join(F.broadcast(table), "rare")
        .where(F.size(F.array_intersect("notice", "_known")) >= F.col("needed")).select("_text").distinct(), "license-texts")
    texts = docs.select(F.xxhash64(text_col).alias("_text"), F.col(text_col).alias("text")).join(
        broadcast_if_small(likely), "_text", "left_semi")
    best = notice_blocks(texts, table).groupBy("_text", "label").agg(
        F.max(F.struct("containment", (-F.col("word")).alias("place"))).alias("best"))
    by_text = stored(best.groupBy("_text").agg(F.sort_array(F.collect_list(F.struct(
        "label", (-F.col("best.place")).alias("word"), "best.containment"))).alias("notices")), "license-notices")
    none = F.array().cast(by_text.schema["notices"].dataType)
    return found.join(broadcast_if_small(by_text), "_text", "left").withColumn(
        "notices", F.coalesce("notices", none)).drop("_text", "_known")


def notice_table(found: DataFrame, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """One row per notice and prefix word (``rare``), by the document counts of the words in ``_known``."""
    counts = {r["word"]: r["count"] for r in found.select(F.explode("_known").alias("word")).groupBy("word").count().collect()}
    rows = []
    for label, notice in notices:
        words = sorted(set(notice.split()), key=lambda w: (counts.get(w, 0), w))
        needed = max(1, math.ceil(threshold * len(words) - 1e-9))
        # From rank r on, a notice has only size - r words left, so a block that reaches the share begins before that.
        prefix = words[:len(words) - needed + 1]
        rows += [(word, label, words, prefix, needed, len(notice.split())) for word in prefix]
    return found.sparkSession.createDataFrame(
        rows, "rare string, label string, notice array<string>, prefix array<string>, needed int, length int")


def notice_blocks(texts: DataFrame, table: DataFrame) -> DataFrame:
    """Every block of a text that holds enough of a notice's words.

    ``texts`` has a ``text`` and a key ``_text``; ``table`` comes from
    ``notice_table``. Returns ``_text``, ``label``, ``word`` (the number of the
    block's first word) and ``containment``. A shorter text is one block.
    """
    bounds = table.agg(F.coalesce(F.max("length"), F.lit(0)), F.collect_set("rare")).first()
    reach, rare = bounds[0], sorted(bounds[1])
    words = F.col("_words")

    def around(word: Column, i: Column) -> Column:
        start = F.greatest(i - reach + 1, F.lit(0))
        return F.when(word.isin(rare), F.struct(
            word.alias("rare"), i.alias("at"), start.alias("start"), F.size(words).alias("n_words"),
            F.slice(words, start + 1, F.lit(2 * reach)).alias("near")))

    hits = texts.select("_text", license_words(F.col("text")).alias("_words")).select(
        "_text", F.explode(F.filter(F.transform(words, around), lambda hit: hit.isNotNull())).alias("hit")).select("_text", "hit.*")
    pairs = hits.join(F.broadcast(table), "rare").where(F.size(F.array_intersect("notice", "near")) >= F.col("needed"))

    first = F.greatest(F.col("at") - F.col("length") + 1, F.lit(0))
    last = F.least(F.col("at"), F.greatest(F.col("n_words") - F.col("length"), F.lit(0)))

    def block(word: Column) -> Column:
        begin = word - F.col("start") + 1
        # A block with several prefix words is found by the first of them alone.
        earlier = F.arrays_overlap("prefix", F.slice("near", begin, F.col("at") - word))
        shared = F.size(F.array_intersect("notice", F.slice("near", begin, F.col("length"))))
        return F.struct(word.alias("word"), F.when(~earlier, shared).otherwise(0).alias("shared"))

    return pairs.select("_text", "label", "notice", "needed", F.inline(F.transform(F.sequence(first, last), block))).where(
        "shared >= needed").select("_text", "label", "word", (F.col("shared") / F.size("notice")).alias("containment"))


def labelled_places(words: Column, label: str, phrase: list[str]) -> Column:
    """Places of a phrase as structs of ``label`` and ``word``."""
    return F.transform(phrase_places(words, phrase), lambda i: F.struct(F.lit(label).alias("label"), i.alias("word")))


def phrase_places(words: Column, phrase: list[str]) -> Column:
    """Numbers of the words at which the phrase begins."""
    def begins(i: Column) -> Column:
        all_there = F.get(words, i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            all_there &= F.get(words, i + k) == word
        return all_there

    has_all = F.size(words) >= len(phrase)
    for word in phrase:
        has_all &= F.array_contains(words, word)
    return F.when(has_all, F.filter(F.sequence(F.lit(0), F.size(words) - len(phrase)), begins)).otherwise(
        F.array().cast("array<int>"))
