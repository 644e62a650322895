"""Language of a text by rank-order n-gram profiles.

A profile is the most frequent runs of one to three letters, in order. A text
takes the language whose profile has the smallest out-of-place distance: the
sum, over the text's own profile, of how far apart the two ranks are.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.labelled import blocks

#: Signs such as fractions and raised digits count as word characters in patterns, but are no letters.
#: They are looked up in a set: as part of the pattern, every letter would be held against each of them.
_NUMBER_SIGNS = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha())
_NOT_LETTERS = re.compile(r"[\W\d_]+")
PROFILE = 400


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter n-grams of a text as numbers, and their counts.

    Words are lower-cased and begin and end with a space. An n-gram's number
    holds up to three code points of 21 bits.
    """
    codes, counts = [], []
    for block in blocks(text):
        letters = f" {block.lower()} "
        if not letters.isascii() and (signs := _NUMBER_SIGNS.intersection(letters)):
            letters = letters.translate({ord(sign): " " for sign in signs})
        letters = _NOT_LETTERS.sub(" ", letters)
        if letters == " ":
            continue
        c = np.frombuffer(letters.encode("utf-32-le"), dtype="<u4").astype(np.int64)
        pairs = c[:-1] << 21 | c[1:]
        grams = np.concatenate([c[c != 32], pairs, pairs[:-1] << 21 | c[2:]])
        found = np.unique(grams, return_counts=True)
        codes.append(found[0])
        counts.append(found[1])
    return _added(codes, counts)


def _added(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of several blocks as one."""
    if len(codes) == 1:
        return codes[0], counts[0]
    distinct, at = np.unique(np.concatenate([np.array([], dtype=np.int64), *codes]), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate([[], *counts]), len(distinct)).astype(np.int64)


@dataclass(frozen=True)
class Profiles:
    """Languages, the n-grams of all their profiles in order, and each language's rank of each n-gram."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language of a text, and how near its profile is, from 0 to 1; ``und`` and 0 if it has no letter."""
        codes, counts = count_ngrams(text)
        if not len(codes) or not self.languages:
            return "und", 0.0
        own = codes[np.lexsort((codes, -counts))[:PROFILE]]
        at = np.minimum(np.searchsorted(self.ngrams, own), len(self.ngrams) - 1)
        ranks = np.where(self.ngrams[at] == own, self.ranks[:, at], PROFILE)
        # An n-gram that a profile lacks is as far out of place as can be.
        apart = np.where(ranks == PROFILE, PROFILE, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (PROFILE * len(own)))


def learn_profiles(texts: DataFrame) -> Profiles:
    """Profiles from all rows of ``text`` and ``lang``; rows without a language are ignored.

    N-grams are counted in each task first, so a common language costs no
    more to gather than a rare one. Ties in a profile go to the smaller
    code points. ``PROFILE`` n-grams of each language reach the driver.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                batch: list[str] = []
                for i, text in enumerate(rows["text"]):
                    batch.append(text or "")
                    if i == len(rows) - 1 or sum(map(len, batch[-50:])) > 1 << 20 or len(batch) == 500:
                        new = count_ngrams("\n".join(batch))
                        old = held.get(lang)
                        held[lang] = _added([old[0], new[0]], [old[1], new[1]]) if old else new
                        batch = []
        for lang, (codes, counts) in held.items():
            yield pd.DataFrame({"lang": lang, "ngram": codes, "n": counts})

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    found = (
        texts.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
        .mapInPandas(count, "lang string, ngram long, n long")
        .groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE).toPandas()
    )
    languages, ngrams = sorted(found["lang"].unique()), np.unique(found["ngram"].to_numpy(dtype=np.int64))
    ranks = np.full((len(languages), len(ngrams)), PROFILE)
    ranks[np.searchsorted(languages, found["lang"]) if languages else [], np.searchsorted(ngrams, found["ngram"])] = found["rank"]
    return Profiles(languages, ngrams, ranks)


def language(profiles: Profiles, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for each text."""

    @F.pandas_udf("lang string, score double")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.closest(t) for t in texts], columns=["lang", "score"])

    return of_texts(text)
