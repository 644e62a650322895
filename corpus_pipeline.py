"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark items go, sources are mixed to their target
weights in interleaved blocks, and the mix is cut into shards. Each stage is written as Parquet and
read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import decontamination, mixing, queries, sharding, simhash, toxicity
from blotter.llm.common import broadcast_if_small, stored, word_count
from blotter.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of all labelled documents."""
    model = queries.severity_model(read_table(spark, folder, "documents"), folder)
    return docs.where(toxicity.severity(model, F.col("text"))["toxic"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Ids may be null or repeated, so documents are told apart by a stored key
    of their own. A null id comes after all others; equal ids go by content.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("content"),
                   F.monotonically_increasing_id().alias("row"))
    keyed = stored(docs.withColumn("_key", key), "keyed-documents")
    groups = simhash.near_duplicates(keyed, id_col="_key", shingle_words=3, max_distance=2)
    others = stored(groups.where("_key.row != component_id.row").select(F.col("_key.row").alias("_gone")), "duplicates")
    return keyed.join(broadcast_if_small(others), F.col("_key.row") == F.col("_gone"), "left_anti").drop("_key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, told apart by their texts: ids may be null or repeated."""
    text_hash = F.xxhash64("text")
    found = decontamination.contained_items(
        docs.select("text", text_hash.alias("text_hash")), read_table(spark, folder, "benchmark"), id_col="text_hash")
    held = stored(found.select(F.col("text_hash").alias("_held")).distinct(), "contaminated")
    return docs.join(broadcast_if_small(held), text_hash == F.col("_held"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that the mix takes of every source, in blocks interleaved by their target weights.

    ``mix_slot`` gives the order. Ids may be null or repeated, so documents go by all that they hold.
    """
    named = docs.withColumn("_row", F.xxhash64(*docs.columns))
    sizes = stored(named.select("_row", "source", word_count(F.col("text")).alias("size")), "sizes")
    spans = mixing.mix(sizes, mixing.source_targets(sizes), ["_row"])
    return mixing.mixed_texts(named, sizes, spans, "_row").drop("_row")


def cut_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix with a shard and a slot for every document."""
    text = F.col("text")
    return sharding.assign_shards(docs, 40, F.coalesce(text, F.lit("")), queries.shard_size(text))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
