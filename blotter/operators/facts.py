"""Fact builders: flag-count rollups, densified grids, running totals, shares.

Rollups aggregate with Spark's partial (map-side) aggregation, so a key that
holds a third of all events still reaches the shuffle as one row per task.
Windows only ever see aggregated rows (one per month or per location type).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import columns as C


def flag_counts(flags: Sequence[tuple[str, str]]) -> list[Column]:
    """Aggregates counting true flags, as ``(flag column, output name)`` pairs."""
    return [C.count_true(flag).alias(name) for flag, name in flags]


def rollup_counts(
    df: DataFrame,
    by: Sequence[str | Column],
    flags: Sequence[tuple[str, str]],
    count_name: str = "crime_count",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Group ``df`` by ``by`` and count rows and true flags per group.

    Null keys form their own group. ``extra`` adds further aggregates such as
    a distinct count.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_name),
        *flag_counts(flags),
        *extra,
    )


def densify(
    sparse: DataFrame,
    rows: DataFrame,
    cols: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Every ``rows`` x ``cols`` pair, with ``sparse`` measures or 0 where absent.

    ``rows`` and ``cols`` are dimension frames whose columns include ``keys``
    (the first key from ``rows``, the second from ``cols``). The grid is the
    product of two dimensions, months times codes, so it is bounded by the
    dimensions and not by the events; the sparse side joins by hash on its keys.
    """
    grid = rows.crossJoin(cols)
    joined = grid.join(sparse.select(*keys, *measures), list(keys), "left")
    out = [F.col(c) for c in grid.columns]
    out += [F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    return joined.select(*out)


def running_totals(
    df: DataFrame,
    entity: str,
    order: str,
    period: str,
    measures: Sequence[str],
    cumulative_fmt: str = "cumulative_{}",
    period_fmt: str = "ytd_{}",
) -> DataFrame:
    """Running sums per ``entity`` over ``order``, and sums that reset per ``period``.

    Both windows share the ``entity`` prefix, so Spark plans one shuffle and
    two sorts. Each window partition holds one row per month of one entity.
    """
    all_time = Window.partitionBy(entity).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = (
        Window.partitionBy(entity, period).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cols = [F.col(c) for c in df.columns]
    cols += [F.sum(m).over(all_time).cast("bigint").alias(cumulative_fmt.format(m)) for m in measures]
    cols += [F.sum(m).over(to_date).cast("bigint").alias(period_fmt.format(m)) for m in measures]
    return df.select(*cols)


def share_of_parent(
    df: DataFrame,
    parent: str,
    child: str,
    count_name: str = "crime_count",
    total_name: str = "block_crime_count",
    share_name: str = "share_of_block",
    scale: int = 6,
) -> DataFrame:
    """Count per (parent, child), the parent's total and the exact rounded share.

    The share is computed in decimal and rounded half away from zero. Pairs
    are counted first with partial aggregation, so a parent holding a third of
    all rows reaches the parent window as one row per child.
    """
    pairs = df.groupBy(parent, child).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(parent)).cast("bigint")
    with_total = pairs.select(parent, child, count_name, total.alias(total_name))
    share = F.round(F.col(count_name).cast("decimal(19,0)") / F.col(total_name).cast("decimal(19,0)"), scale)
    return with_total.select(
        parent,
        child,
        count_name,
        total_name,
        share.cast(f"decimal({scale + 1},{scale})").alias(share_name),
    )
