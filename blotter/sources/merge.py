"""Merging newer versions into a stored table, rewriting only what changes, or nothing.

The table is kept in folders by range of the key. A merge joins the incoming
keys with the stored keys and versions only (a narrow columnar scan) and
rewrites the folders that hold a replaced row. Keys that rise with time keep
most revisions in the last few folders. Where merges follow one another and
touch rows all over the table, they can add the new rows alone instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.tables import Changes

#: Keys per folder.
RANGE = 5_000_000


def merge_versions(changes: Changes, table: str, latest: DataFrame, key: str, version: str, width: int = RANGE,
                   rewrite: bool = True) -> int:
    """Merge ``latest`` (one row per key) into ``table``; return the number of folders rewritten.

    A key absent from the table is inserted; a key whose stored row has a
    null or older version is replaced; otherwise the stored row stays. Merging
    the same ``latest`` again changes nothing.

    Without ``rewrite`` the new rows are added and readers leave out those that
    they replace: a merge then writes as much as it changes, however large the
    table is. Rows without a version are then inserted, but replace nothing.
    """
    if not rewrite:
        _add_versions(changes, table, latest, key, version)
        return 0
    held = changes.read(table, folder_name="__folder")
    schema = changes.read(table).schema
    stored = held.select(F.col(key).alias("__k"), F.col(version).alias("__bv"), "__folder")
    incoming = latest.select(F.col(key).alias("__nk"), F.col(version).alias("__nv"))
    # Inner join first: the incoming side is small and may be broadcast, so
    # the stored keys are scanned in place. New keys are found afterwards
    # among the incoming keys alone.
    matched = incoming.join(stored, incoming["__nk"] == stored["__k"])
    newer = F.col("__bv").isNull() | (F.col("__bv") < F.col("__nv"))
    known = matched.select(F.col("__nk").alias("__mk"))
    found = matched.where(newer).select(F.col("__nk").alias(key), "__folder").unionByName(
        incoming.join(known, F.col("__nk") == F.col("__mk"), "left_anti")
        .select(F.col("__nk").alias(key), F.lit(None).cast("string").alias("__folder")))
    # Written once: it is read for the touched folders, the new rows and the rows that they replace.
    wins = changes.store.spark.read.schema(found.schema).parquet(*changes.write(found, f"{table}-merged-keys"))
    names = {r[0] for r in wins.select("__folder").distinct().collect()}
    if not names:
        return 0
    touched = [f for name, folders in changes.by_folder_name(table).items() if name in names for f in folders]
    rows = latest.join(wins.select(key), key, "left_semi").select(*schema.names)
    if touched:
        replaced = wins.where("__folder is not null").select(F.col(key).alias("__rk"))
        old = changes.read(table, touched)
        rows = old.join(replaced, old[key] == replaced["__rk"], "left_anti").unionByName(rows)
    ranged = rows.withColumn("range", F.floor(F.col(key) / width))
    written = changes.write(ranged.hint("rebalance", F.col("range")), table, partition="range")
    changes.put(table, [f for f in changes.folders(table) if f not in touched] + written, schema)
    return len(touched)


def _add_versions(changes: Changes, table: str, latest: DataFrame, key: str, version: str) -> None:
    schema = changes.read(table).schema
    stored = changes.read(table, older_versions=True).select(F.col(key).alias("__k"), F.col(version).alias("__bv"))
    incoming = latest.select(F.col(key).alias("__nk"))
    newest = incoming.join(stored, incoming["__nk"] == stored["__k"]).groupBy("__k").agg(F.max("__bv").alias("__held"))
    newer = F.coalesce(F.col("__held") < F.col(version), F.col(version).isNotNull())
    rows = latest.where(F.col(key).isNotNull()).join(newest, F.col(key) == F.col("__k"), "left").where(
        F.col("__k").isNull() | newer)
    folders = changes.write(rows.select(*schema.names), table)
    if not changes.store.spark.read.schema(schema).parquet(*folders).isEmpty():
        changes.revise(table, folders, key, version)
