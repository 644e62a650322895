"""Data-quality operators: each returns the violating rows; empty means pass.

The checks scan whole tables, so they are product features as well as
tests. All are distributed: repeated values and orphan keys are found with
partial-aggregated group-bys and anti joins, and null counts for all tested
columns of one table are taken in a single aggregate pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import columns as C

def repeated_values(df: DataFrame, table: str, col: str) -> DataFrame:
    """Non-null values of ``col`` that occur more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            C.as_text(col).alias("value"),
            "occurrences",
        )
    )


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Null count of each of ``cols`` in one aggregate pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(cols)}, {pairs})").alias("column_name", "null_rows"),
    ).select("table_name", "column_name", F.col("null_rows").cast("bigint"))


def orphan_keys(child: DataFrame, table: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-null child keys with no parent row, with child row counts.

    The child side is pre-aggregated to its distinct keys before the anti
    join, so the join handles one row per key however many events share it.
    """
    keys = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull())
    orphans = keys.join(parents, keys[fk] == parents["__pk"], "left_anti")
    return orphans.select(
        F.lit(table).alias("table_name"),
        F.lit(fk).alias("column_name"),
        C.as_text(fk).alias("value"),
        F.col("child_rows").cast("bigint"),
    )


def repeated_grain(df: DataFrame, cols: Sequence[str], count_name: str = "n") -> DataFrame:
    """Composite keys occurring on more than one row; null keys group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def reconcile_total(
    rollup: DataFrame, measure: str, atomic: DataFrame, rollup_name: str, atomic_name: str
) -> DataFrame:
    """One row when ``sum(measure)`` of a rollup differs from the atomic row count.

    An empty rollup sums to null, and a null never differs, so it gives no row.
    Both sides are read in one aggregate over their union, so no join is made.
    """
    sides = rollup.select(
        F.col(measure).cast("bigint").alias("__m"), F.lit(None).cast("int").alias("__a")
    ).unionByName(atomic.select(F.lit(None).cast("bigint").alias("__m"), F.lit(1).alias("__a")))
    totals = sides.agg(
        F.sum("__m").cast("bigint").alias(rollup_name), F.count("__a").cast("bigint").alias(atomic_name)
    )
    return totals.where(F.col(rollup_name) != F.col(atomic_name))


def shares_off_one(df: DataFrame, parent: str, share: str, tolerance: str = "0.0001") -> DataFrame:
    """Parents whose exact decimal share total misses 1 by more than ``tolerance``."""
    totals = df.groupBy(parent).agg(F.sum(share).alias("total_share"))
    return totals.where(F.abs(F.col("total_share") - F.lit(1)) > F.lit(tolerance).cast("decimal(10,6)")).select(
        parent, F.col("total_share").cast("decimal(17,6)").alias("total_share")
    )


def final_total_mismatch(
    cumulative: DataFrame,
    atomic: DataFrame,
    key: str,
    order: str,
    running: str,
    count_name: str,
) -> DataFrame:
    """Keys whose running total in the last period differs from their atomic count.

    The last period is the largest ``order`` value. Both sides are matched on
    equal non-null keys with a full outer join; a missing side counts as 0.
    """
    last = cumulative.agg(F.max(order).alias("__last"))
    left = cumulative.join(last, cumulative[order] == last["__last"], "inner").select(
        F.col(key).alias("__lk"), F.col(running).cast("bigint").alias(running)
    )
    right = atomic.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(count_name)).select(
        F.col(key).alias("__rk"), count_name
    )
    joined = left.join(right, left["__lk"] == right["__rk"], "full_outer")
    differ = F.coalesce(F.col(running), F.lit(0)) != F.coalesce(F.col(count_name), F.lit(0))
    return joined.where(differ).select(
        F.coalesce(F.col("__lk"), F.col("__rk")).alias(key), running, count_name
    )
