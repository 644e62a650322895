"""The corpus operators applied to a folder of tables, one function each.

Every function takes the session and the folder, and returns the operator's
result over whole tables in a compact form: ids, scores, labels and digests
instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    decontamination, divergence, language, licenses, lines, mixing, neighbours, phrases, quality, sharding, simhash,
    toxicity,
)
from blotter.llm.common import broadcast_if_small, stored, word_count
from blotter.session import read_table


def fold(doc_id: str, folds: int) -> Column:
    """The fold that a document belongs to when a model is held against rows it has not seen."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels outside fold 1 of 3."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(labelled_texts(docs.where(fold("doc_id", 3) != 1), folder, "quality"))
    return docs.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most two bits."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    sizes = stored(document_sizes(read_table(spark, folder, "documents")), "sizes")
    targets = mixing.source_targets(sizes)
    taken = mixing.mix(sizes, targets, ["row"]).groupBy("row").agg(F.sum("n_words").alias("taken"))
    by_source = F.broadcast(targets.table.withColumnRenamed("source", "_source"))
    return (
        sizes.join(taken, "row", "left").join(by_source, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Documents with their sizes in words, and a ``row`` key made from what they hold.

    Only exact repeats are numbered. So the keys are the same however the files are read.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    counted = sized.groupBy("doc_id", "source", "size", "text_hash").agg(F.count("*").alias("copies"))
    return counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", "source", "size", F.struct("doc_id", "source", "text_hash", "copy").alias("row"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    row = ["doc_id", "text_hash"]
    bitmaps = stored(lines.keep_bitmaps(docs, row, min_docs=10), "bitmaps").withColumnsRenamed({c: f"_{c}" for c in row})
    same_row = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    kept = lines.kept_text(F.col("text"), F.col("keep"))
    return docs.join(lines.broadcast_if_small(bitmaps, 200_000), same_row, "left").select(
        "doc_id", F.size(lines.split_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"), F.sha2(kept, 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxic severity of every document, learned from all labels."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", toxicity.severity(severity_model(docs, folder), F.col("text")).alias("found"))
    return scored.select("doc_id", "found.severity", F.col("found.toxic").alias("score"),
                         (F.col("found.toxic") >= 0.5).cast("int").alias("predicted"))


def severity_model(docs: DataFrame, folder: str) -> toxicity.SeverityModel:
    """The severity model of the labelled documents."""
    return toxicity.fit_severity(labelled_texts(docs, folder, "toxic"))


def labelled_texts(docs: DataFrame, folder: str, label: str) -> DataFrame:
    """Texts with one of their labels. Texts are not shuffled unless there are very many labels."""
    labels = read_table(docs.sparkSession, folder, "labels").select("doc_id", F.col(label).alias("label"))
    return docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from documents outside fold 0 of 5."""
    docs = read_table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(fold("doc_id", 5) != 0))
    return docs.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), language.language(profiles, F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in forty shards of near equal bytes; equal texts share a shard."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), shard_size(F.col("text")).alias("bytes"))
    return sharding.assign_shards(docs, 40, F.col("text_hash"), F.col("bytes")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_size(text: Column) -> Column:
    """Bytes that a document takes in a shard: its UTF-8 text and a header of 16."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, by phrase and by notice."""
    found = licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    at, labels = F.col("places.word"), lambda column: F.array_distinct(F.col(f"{column}.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.array_join(F.array_sort(labels("places")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels("places"), labels("notices"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.col("notices.containment")), F.lit(0.0))).alias("score"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words, and the words that mark them."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words of each language."""
    return phrases.collocations(read_table(spark, folder, "documents"))
