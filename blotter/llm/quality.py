"""Text quality by naive Bayes support vectors.

The n-grams are of word shapes: case, digits and punctuation of each word, and
whether it repeats the word before it. Their indicators are scaled by the log
ratio of their class counts over all labelled texts, and a linear hinge-loss
model of the scaled indicators is fitted by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.labelled import blocks, feature_counts, sample_rows

_CLASSES = bytes(
    ord("a") if 97 <= b <= 122 or b >= 128 else ord("A") if 65 <= b <= 90 else ord("9") if 48 <= b <= 57 else b
    for b in range(256))


class _Shapes(dict):
    """Each run of one character class as a single character."""

    def __missing__(self, word: bytes) -> str:
        shape = "".join(chr(b) for i, b in enumerate(word) if not i or word[i - 1] != b)
        if len(self) < 100_000:
            self[word] = shape
        return shape


_SHAPES = _Shapes()


def shape_ngrams(text: str | None) -> set[str]:
    """The distinct runs of one to three word shapes; ``=`` stands for a repeated word."""
    found: set[tuple[str, ...]] = set()
    for block in blocks(text):
        data = block.encode()
        words = data.split()
        shapes = ["=" if a == b else _SHAPES[s]
                  for a, b, s in zip([b"", *words], words, data.translate(_CLASSES).split())]
        found.update(zip(shapes))
        found.update(zip(shapes, shapes[1:]))
        found.update(zip(shapes, shapes[1:], shapes[2:]))
    return {" ".join(x) for x in found}


@dataclass(frozen=True)
class QualityModel:
    """Weights by n-gram, the intercept, and the slope that turns a margin into a probability."""

    weights: dict[str, float]
    intercept: float
    slope: float

    def score(self, text: str | None) -> float:
        """Probability that a text is of good quality."""
        known = [w for w in map(self.weights.get, shape_ngrams(text)) if w is not None]
        margin = self.intercept + sum(known) / max(1.0, len(known)) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin, -30, 30))))


def fit_quality(labelled: DataFrame, max_ngrams: int = 50_000, min_docs: int = 3, fit_rows: int = 12_000) -> QualityModel:
    """Fit on rows of ``text`` and ``label`` (1: good, 0: bad; others are ignored).

    Class counts cover all rows. The support vector model is fitted on about
    ``fit_rows`` of them; the ``max_ngrams`` most common n-grams found in at
    least ``min_docs`` texts have weights. Null or equal texts are sampled like
    others if a further column, such as an id, tells them apart. If a class has
    no rows, every text scores the share of good rows, or 0.5 without any.
    """
    labelled = labelled.where(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("int"))
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(totals) < 2:
        share = 0.5 if not totals else float(*totals)
        return QualityModel({}, 2 * share - 1, 30.0)
    counts = (
        feature_counts(labelled, shape_ngrams).withColumn("docs", F.col("positive") + F.col("negative"))
        .where(F.col("docs") >= min_docs).orderBy(F.desc("docs"), "feature").limit(max_ngrams).toPandas()
    )
    good, bad = counts["positive"].to_numpy() + 1.0, counts["negative"].to_numpy() + 1.0
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    place = {feature: i for i, feature in enumerate(counts["feature"])}

    @F.pandas_udf("array<int>")
    def places(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(place[n] for n in shape_ngrams(t) if n in place) for t in texts])

    sample = sample_rows(labelled, fit_rows, sum(totals.values())).select("label", places("text").alias("places")).toPandas()
    # In one order, whatever order the tasks end in.
    fitted = sorted((label, tuple(p)) for label, p in zip(sample["label"], sample["places"]))
    rows = [np.array(p, dtype=np.int64) for _, p in fitted]
    signs = np.array([2.0 * label - 1 for label, _ in fitted])
    weights, intercept = hinge_descent(rows, signs, ratios)
    margins = np.array([intercept + weights[r] @ ratios[r] / max(1, len(r)) ** 0.5 for r in rows])
    return QualityModel(dict(zip(counts["feature"], (weights * ratios).tolist())), intercept, _slope(margins, signs))


def hinge_descent(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, penalty: float = 1.0,
                  passes: int = 12, seed: int = 3) -> tuple[np.ndarray, float]:
    """Weights and intercept of the least regularised hinge loss, by dual coordinate descent.

    Row ``i`` has the value ``ratios[k]`` at each of its places ``k``, divided
    by the root of their number. The rarer class counts as much as the other.
    """
    weights, intercept, duals = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    values = [ratios[r] / max(1, len(r)) ** 0.5 for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    share = (signs > 0).mean()
    limits = np.where(signs > 0, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) * penalty
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + intercept) - 1
            new = min(max(duals[i] - gradient / norms[i], 0.0), limits[i])
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                intercept += step
                duals[i] = new
    return weights, intercept


def _slope(margins: np.ndarray, signs: np.ndarray) -> float:
    """The slope at which a logistic curve through margin 0 fits best."""
    slopes = np.geomspace(0.25, 16, 25)
    return float(min(slopes, key=lambda s: np.logaddexp(0, -s * signs * margins).mean()))


def quality_score(model: QualityModel, text: Column) -> Column:
    """The model's score of each text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
