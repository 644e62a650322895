"""Helpers shared by the corpus operators: stored tables, words, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import new_workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"

#: Most rows of a table that a join sends to every executor.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    work that led to the table.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a stored table of narrow rows if it is small.

    Beyond ``rows`` rows the table stays as it is and Spark shuffles the join.
    """
    return F.broadcast(table) if table.count() <= rows else table


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, keys: list[str], cell: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same ``keys``.

    Rows are ordered by ``cell`` and then by ``order``. A key may hold any
    share of the rows: sums are first taken per cell, so no task gets more
    than one cell's rows, and only one row per cell is ordered per key.
    Keys and cells are not null, so that the join and the window share a shuffle.
    """
    cells = (
        df.groupBy(*keys, cell).agg(F.sum(value).alias("_in_cell"))
        .withColumn("_before", F.sum("_in_cell").over(
            Window.partitionBy(*keys).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)))
        .select(*keys, cell, "_before")
    )
    within = Window.partitionBy(*keys, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return (
        df.join(cells, [*keys, cell])
        .withColumn(name, F.coalesce(F.col("_before"), zero) + F.coalesce(F.sum(value).over(within), zero))
        .select(*df.columns, name)
    )
