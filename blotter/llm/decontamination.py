"""Benchmark decontamination: short test items found inside long documents.

A MinHash signature of a whole document says little about a short item in it,
so containment is searched from the item's side. Items are partitioned by
size, and each partition has a sketch length: so many of an item's smallest
shingle hashes that a document with the wanted share of the item's shingles
must hold one of them. Documents look their shingles up in the sketches, and
every hit is verified by the exact share of the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import broadcast_if_small, stored


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(found: Column, size: int, of: callable) -> Column:
    """``of`` applied to every run of ``size`` words; no runs if there are fewer words."""
    return F.when(F.size(found) >= size, F.transform(
        F.sequence(F.lit(0), F.size(found) - size), lambda i: of(*[F.get(found, i + k) for k in range(size)]))
    ).otherwise(F.array().cast("array<bigint>"))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of whose distinct shingles it holds at least ``threshold``.

    Returns the two ids, ``shared``, ``shingles`` (the item's) and
    ``containment``, each pair once. Case and punctuation don't count. An item
    of fewer than ``shingle_words`` words is one shingle: its whole sequence.
    Null texts and texts without words match nothing. Items with equal texts
    are all reported. Document ids may be null or repeated.
    """
    worded = items.select(F.col(item_id_col).alias("item"), words(F.col(item_text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(shingle_words))
    lengths = sorted(r[0] for r in worded.select(length).distinct().collect()) or [shingle_words]
    own = F.concat(*[F.when(length == n, _shingles(F.col("words"), n, F.xxhash64)).otherwise(F.array().cast("array<bigint>"))
                     for n in lengths])
    listed = stored(worded.select("item", F.array_sort(F.array_distinct(own)).alias("held")).withColumn(
        "item_key", F.xxhash64("held")), "items")
    distinct = listed.select("item_key", "held").dropDuplicates(["item_key"])
    # The largest size of an item's partition: the next power of two.
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("held"))))
    sketch = (F.floor(largest * (1 - threshold) + 1e-9) + 1).cast("int")
    sketches = stored(distinct.select(F.explode(F.slice("held", F.lit(1), sketch)).alias("hash")).distinct(), "sketches")

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words(F.col(text_col)).alias("words"))
    shingles = F.explode(F.concat(*[_shingles(F.col("words"), n, F.xxhash64) for n in lengths])).alias("hash")
    candidates = stored(texts.select("id", "text_hash", shingles).join(broadcast_if_small(sketches), "hash").select(
        F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct(), "documents-to-verify")

    # Each candidate's shingles are looked up once in those of all items.
    in_items = distinct.select("item_key", F.size("held").alias("shingles"), F.explode("held").alias("hash"))
    same_text = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    held = (
        texts.join(broadcast_if_small(candidates), same_text, "left_semi").select("id", "text_hash", shingles)
        .join(broadcast_if_small(stored(in_items, "item-shingles")), "hash").distinct()
        .groupBy("id", "text_hash", "item_key", "shingles").agg(F.count("*").cast("int").alias("shared"))
        .withColumn("containment", F.col("shared") / F.col("shingles")).where(F.col("containment") >= threshold)
    )
    return (
        held.join(listed.select("item", "item_key"), "item_key")
        .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_id_col))
        .agg(F.max_by(F.struct("shared", "shingles", "containment"), "containment").alias("best"))
        .select(id_col, item_id_col, "best.*")
    )
