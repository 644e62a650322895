"""Class counts and bounded samples of labelled texts, shared by the classifiers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counts that a task holds before it passes them on.
HELD = 500_000
_SPACE = re.compile(r"\s")


def blocks(text: str | None, size: int = 1 << 20) -> Iterator[str]:
    """A text in pieces of about ``size`` characters, cut at white space."""
    start, text = 0, text or ""
    while start < len(text):
        space = _SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def feature_counts(rows: DataFrame, features: Callable[[str | None], Iterable[str]]) -> DataFrame:
    """Per ``feature``: ``positive`` and ``negative``, the rows of label 1 and 0 whose ``text`` has it."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"]):
                counts[label].update(features(text))
                if sum(map(len, counts.values())) > HELD:
                    yield _table(counts)
                    counts = {0: Counter(), 1: Counter()}
        if any(counts.values()):  # A task may have no rows.
            yield _table(counts)

    return (
        rows.select("text", "label").mapInPandas(count, "feature string, positive long, negative long")
        .groupBy("feature").agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    )


def _table(counts: dict[int, Counter]) -> pd.DataFrame:
    names = list(counts[0].keys() | counts[1].keys())
    return pd.DataFrame({"feature": names, "positive": [counts[1][n] for n in names],
                         "negative": [counts[0][n] for n in names]}).astype({"positive": "int64", "negative": "int64"})


def sample_rows(rows: DataFrame, bound: int, total: int) -> DataFrame:
    """About ``bound`` of ``total`` rows, or all if there are fewer; the same ones each time.

    Rows are picked by all their columns, so an id thins out null and repeated texts too.
    """
    if total <= bound:
        return rows
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) < int((1 << 30) * bound / total))
