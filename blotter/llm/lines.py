"""Repeated lines across documents, returned as keep bitmaps instead of texts.

The hashes of all lines are range-partitioned and sorted by document and
position within a hash, so that one pass over a partition sees each line's
first occurrence and counts its documents. A line found in very many documents
is dealt out over ``SLICES`` ranges, whose counts are added up afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import ascii_lower, broadcast_if_small, stored

#: Ranges that the documents of one line are dealt out over.
SLICES = 64
SPACE = " \t\n\x0b\x0c\r"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(SPACE)))


def keep_bitmaps(docs: DataFrame, row: list[str], text_col: str = "text", min_docs: int = 10, min_chars: int = 1,
                 keep_first: bool = False) -> DataFrame:
    """For each document that loses lines: the ``row`` columns, ``n_dropped`` and ``keep``.

    Lines whose key has at least ``min_chars`` characters and occurs in at
    least ``min_docs`` documents go, everywhere or, with ``keep_first``, all
    but the first by the order of ``row`` and position. ``keep`` maps a line's
    number div 64 to 64 bits, set for lines that stay; stretches of 64 lines
    that lose nothing are left out. The ``row`` columns must tell different
    documents apart; repeated rows count as one document.
    """
    occurrences = (
        docs.select(*row, F.posexplode(split_lines(F.col(text_col))).alias("line", "_text"))
        .withColumn("_key", line_key(F.col("_text"))).where(F.length("_key") >= min_chars)
        .select(*row, "line", F.unhex(F.md5("_key")).alias("key"), F.pmod(F.xxhash64(*row), F.lit(SLICES)).alias("slice"))
    )
    in_order = Window.partitionBy("key", "slice").orderBy(*row, "line")
    document = F.struct(*row)
    index = stored(
        occurrences.repartitionByRange("key", "slice")
        .withColumn("new_doc", ~F.coalesce(F.lag(document).over(in_order).eqNullSafe(document), F.lit(False)))
        .withColumn("leads", F.row_number().over(in_order) == 1), "lines")
    place = F.struct(*row, "line")
    repeated = stored(
        index.where("new_doc").groupBy("key").agg(
            F.count("*").alias("docs"), F.min(F.when(F.col("leads"), place)).alias("first"))
        .where(F.col("docs") >= min_docs).select("key", "first"), "repeated-lines")
    dropped = index.join(broadcast_if_small(repeated), "key")
    if keep_first:
        dropped = dropped.where(~place.eqNullSafe(F.col("first")))
    bit = F.expr("shiftleft(1L, line % 64)")
    return (
        dropped.dropDuplicates([*row, "line"]).groupBy(*row, F.expr("line div 64").cast("int").alias("stretch"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"), F.count("*").alias("lines"))
        .groupBy(*row).agg(F.sum("lines").alias("n_dropped"),
                           F.map_from_entries(F.collect_list(F.struct("stretch", "bits"))).alias("keep"))
    )


def kept_text(text: Column, keep: Column) -> Column:
    """The text without the lines that the bitmap drops; a null bitmap keeps all."""
    stays = lambda line, i: F.coalesce(F.getbit(F.try_element_at(keep, F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(F.filter(split_lines(text), stays), "\n"))
