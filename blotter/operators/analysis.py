"""Reads over a star: rates, trends, mixes, modal shares, drill-across.

Every analysis aggregates an already aggregated snapshot where one exists,
so its cost is bounded by the snapshot, not by the events. Rates are always
ratios of summed counts, never means of ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as double; null when the denominator is 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def summed(measures: Sequence[str]) -> list[Column]:
    """``sum`` of each measure, as bigint, under its own name."""
    return [F.sum(m).cast("bigint").alias(m) for m in measures]


def rates(
    df: DataFrame,
    by: Sequence[str | Column],
    total: str,
    flags: Sequence[str],
    rate_fmt: str,
) -> DataFrame:
    """Sum ``total`` and ``flags`` per group and divide each flag sum by the total."""
    sums = df.groupBy(*by).agg(*summed([total, *flags]))
    rate_cols = [ratio(f, total).alias(rate_fmt.format(f.replace("_count", ""))) for f in flags]
    return sums.select(*sums.columns, *rate_cols)


def set_share(
    df: DataFrame,
    by: Sequence[str],
    label: str,
    members: Sequence[str],
    weight: str | None = None,
    total_name: str = "crime_count",
    set_name: str = "set_count",
    share_name: str = "set_share",
) -> DataFrame:
    """Share of each group's total whose ``label`` is in ``members``.

    ``weight`` names a count column of a rollup; without it each row counts 1.
    Labels compare exactly; a null label is never in the set.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    in_set = F.coalesce(F.col(label).isin(list(members)), F.lit(False))
    sums = df.groupBy(*by).agg(
        F.sum(w).cast("bigint").alias(total_name),
        F.sum(F.when(in_set, w).otherwise(F.lit(0))).cast("bigint").alias(set_name),
    )
    return sums.select(*by, total_name, set_name, ratio(set_name, total_name).alias(share_name))


def modal_share(profile: DataFrame, parent: str, share: str, total: str, min_counts: Sequence[int]) -> DataFrame:
    """Mean over parents of each parent's largest share, for several size floors.

    One row per floor: ``min_events``, the number of parents whose ``total``
    reaches it and the mean of their modal shares (null when none).
    """
    per_parent = profile.groupBy(parent).agg(F.max(share).alias("__modal"), F.max(total).alias("__total"))
    aggs = []
    for i, m in enumerate(min_counts):
        keep = F.col("__total") >= F.lit(m)
        aggs.append(F.count_if(keep).alias(f"b{i}"))
        aggs.append(F.avg(F.when(keep, F.col("__modal").cast("double"))).alias(f"s{i}"))
    one = per_parent.agg(*aggs)
    pairs = ", ".join(f"{int(m)}, b{i}, s{i}" for i, m in enumerate(min_counts))
    return one.select(F.expr(f"stack({len(min_counts)}, {pairs})").alias("min_events", "blocks", "mean_modal_share")).select(
        F.col("min_events").cast("int"), F.col("blocks").cast("bigint"), F.col("mean_modal_share").cast("double")
    )


def top_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row of ``df`` by ``order``: a one-row frame."""
    return df.orderBy(*order).limit(1)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    Spark plans the rank filter as a group limit, so each group is cut to
    ``k`` rows before the window sorts it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(rank_name), *df.columns).where(
        F.col(rank_name) <= k
    )


def align_on_key(
    dim: DataFrame,
    key: str,
    facts: Sequence[tuple[DataFrame, Column, str]],
) -> DataFrame:
    """Roll each fact up to ``key`` and align the totals on the dimension's rows.

    ``facts`` holds ``(frame, measure, name)``; each frame is aggregated to one
    row per key before it is joined, and a missing total is 0.
    """
    out = dim
    for frame, measure, name in facts:
        rolled = frame.where(F.col(key).isNotNull()).groupBy(key).agg(measure.cast("bigint").alias(name))
        out = out.join(rolled, key, "left")
    return out.select(*dim.columns, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for _, _, n in facts])
