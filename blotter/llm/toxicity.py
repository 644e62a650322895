"""Toxic severity by cumulative-link ordinal regression.

A text's features are the first letters of its words, so that inflected and
compounded insults are seen too. One set of weights gives a text its place on
a line; ordered thresholds on that line separate the severity grades. The
output is the expected grade.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.labelled import blocks, feature_counts, sample_rows

_WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)
#: Grades of toxic texts; 0 is a text that is not toxic.
GRADES = 3
#: Least evidence of a word beginning: toxic texts that have it, times the log ratio of its class rates.
MIN_EVIDENCE = 12


def word_beginnings(text: str | None) -> set[str]:
    """The first four, five and six letters of each word, shorter words whole."""
    words = {w for block in blocks(text) for w in _WORD.findall(block.lower())}
    return {w[:n] for n in PREFIXES for w in words}


@dataclass(frozen=True)
class SeverityModel:
    """Weights by word beginning and the thresholds between the grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def above(self, text: str | None) -> np.ndarray:
        """Probabilities that the grade is above 0, above 1, and so on."""
        place = sum(w for w in map(self.weights.get, word_beginnings(text)) if w is not None)
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - place, -30, 30)))


def fit_severity(labelled: DataFrame, max_features: int = 200, fit_rows: int = 12_000) -> SeverityModel:
    """Fit on rows of ``text`` and ``label`` (1: toxic, 0: not; others are ignored).

    Class counts cover all rows; the ``max_features`` word beginnings that
    most surely point to toxic texts get weights. None points away from them,
    so a text without known words is clean, and no length hides an insult. Labels say whether a text
    is toxic, not how much: toxic texts are graded 1 to ``GRADES`` by how many
    word beginnings they have that are all but confined to toxic texts. The regression is
    fitted on about ``fit_rows`` rows. Null or equal texts are sampled like
    others if a further column, such as an id, tells them apart. If a class has
    no rows, no text is toxic, or every text if all rows are.
    """
    labelled = labelled.where(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("int"))
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(totals) < 2:
        return SeverityModel({}, (-30.0 if 1 in totals else 30.0,) * GRADES)
    toxic, clean = F.col("positive"), F.col("negative")
    evidence = toxic * F.log((toxic + 0.5) / (totals[1] + 1) / ((clean + 0.5) / (totals[0] + 1)))
    counts = (
        feature_counts(labelled, word_beginnings).withColumn("evidence", evidence).where(F.col("evidence") > MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature").limit(max_features).toPandas()
    )
    rates = counts["positive"] / totals[1], counts["negative"] / totals[0]
    confined = frozenset(np.flatnonzero(rates[0] > 50 * rates[1]).tolist())
    place = {feature: i for i, feature in enumerate(counts["feature"])}

    @F.pandas_udf("array<int>")
    def places(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(place[n] for n in word_beginnings(t) if n in place) for t in texts])

    sample = sample_rows(labelled, fit_rows, sum(totals.values())).select("label", places("text").alias("places")).toPandas()
    # In one order, whatever order the tasks end in.
    fitted = sorted((label, tuple(p)) for label, p in zip(sample["label"], sample["places"]))
    toxic_rows = np.array([label == 1 for label, _ in fitted])
    insults = np.array([len(confined.intersection(p)) for _, p in fitted])
    ranks = np.searchsorted(np.sort(insults[toxic_rows]), insults)
    grades = np.where(toxic_rows, np.minimum(1 + GRADES * ranks // max(1, toxic_rows.sum()), GRADES), 0)
    weights, thresholds = cumulative_link([np.array(p, dtype=np.int64) for *_, p in fitted], grades, len(counts))
    return SeverityModel(dict(zip(counts["feature"], weights.tolist())), tuple(thresholds.tolist()))


def cumulative_link(rows: list[np.ndarray], grades: np.ndarray, n_features: int, penalty: float = 1e-4,
                    steps: int = 600, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the proportional-odds model, by gradient steps with momentum.

    Row ``i`` has the value 1 at each of its places. Weights and thresholds
    are kept from going below 0: a row without places has the lowest grade.
    """
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    places = np.concatenate(rows) if rows else np.array([], dtype=np.int64)
    values = np.concatenate([np.zeros(n_features), np.linspace(1, 3, GRADES)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    # Toxic rows together count as much as the others.
    toxic = grades > 0
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    for step in range(1, steps + 1):
        weights, limits = values[:n_features], values[n_features:]
        line = np.bincount(at, weights[places], len(rows))
        edges = np.concatenate([[-np.inf], limits, [np.inf]])
        below = 1 / (1 + np.exp(-np.clip(edges[grades + 1] - line, -30, 30)))
        under = 1 / (1 + np.exp(-np.clip(edges[grades] - line, -30, 30)))
        chance = np.maximum(below - under, 1e-9)
        pull = (1 - below - under) * share
        up, down = below * (1 - below) / chance * share, under * (1 - under) / chance * share
        slope = np.concatenate([
            np.bincount(places, pull[at], n_features) + penalty * weights,
            -np.bincount(grades, up, GRADES + 1)[:GRADES] + np.bincount(grades, down, GRADES + 1)[1:]])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        values = values - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        values = np.maximum(values, 0)
        values[n_features:] = np.maximum.accumulate(np.maximum(values[n_features:], 0.1) + 1e-3 * np.arange(GRADES))
    return values[:n_features], values[n_features:]


def severity(model: SeverityModel, text: Column) -> Column:
    """A struct of ``severity`` (expected grade, 0 to ``GRADES``) and ``toxic`` (probability of a grade above 0)."""

    @F.pandas_udf("severity double, toxic double")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        above = [model.above(t) for t in texts]
        return pd.DataFrame({"severity": [float(a.sum()) for a in above], "toxic": [float(a[0]) for a in above]}, dtype="float64")

    return of_texts(text)
