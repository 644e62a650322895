"""Version handling for change feeds: dedupe, latest version, upsert, staleness.

A feed delivers versions of keyed records. A version is identified by
(key, version stamp); deliveries may repeat, arrive late, or arrive after a
newer version. Every operator here aggregates per key with partial
aggregation (``max`` of a struct), so a key with many deliveries never needs
its rows gathered in one place, and joins against the large base table are
planned so that only the feed side needs to be small to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keys_present(keys: DataFrame, key: str, table: DataFrame, table_key: str | None = None) -> DataFrame:
    """The distinct non-null values of ``keys[key]`` that occur in ``table``.

    Written as an inner join of the table's key column with the (small) set
    of wanted keys, which Spark may broadcast, so the large table is scanned
    in place and never shuffled. A semi join with the small side on the left
    could only broadcast the large side.
    """
    wanted = keys.select(F.col(key).alias("__want")).where(F.col("__want").isNotNull()).distinct()
    have = table.select(F.col(table_key or key).alias("__have"))
    hits = have.join(wanted, have["__have"] == wanted["__want"], "inner")
    return hits.select(F.col("__want").alias(key)).distinct()


def distinct_versions(
    feed: DataFrame, key: str, version: str, arrival: str, columns: Sequence[str],
    first_name: str = "first_received_at", count_name: str = "deliveries",
) -> DataFrame:
    """One row per (key, version): the content of its latest delivery, first arrival, count."""
    payload = [c for c in columns if c not in (key, version)]
    latest = F.max(F.struct(F.col(arrival).alias("__at"), *[F.col(c) for c in payload])).alias("__latest")
    grouped = feed.groupBy(key, version).agg(
        latest, F.min(arrival).alias(first_name), F.count(F.lit(1)).alias(count_name)
    )
    return grouped.select(key, version, *[F.col(f"__latest.{c}").alias(c) for c in payload], first_name, count_name)


def latest_versions(feed: DataFrame, key: str, version: str, arrival: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the delivery with the greatest version, then the latest arrival.

    Arrival order does not matter; a version received late still wins.
    """
    rest = [c for c in columns if c not in (key, version, arrival)]
    best = F.max(F.struct(F.col(version).alias("__v"), F.col(arrival).alias("__a"), *[F.col(c) for c in rest]))
    grouped = feed.groupBy(key).agg(best.alias("__best"))
    out = {key: F.col(key), version: F.col("__best.__v"), arrival: F.col("__best.__a")}
    out.update({c: F.col(f"__best.{c}") for c in rest})
    return grouped.select(*[out[c].alias(c) for c in columns])


def upsert(base: DataFrame, latest: DataFrame, key: str, version: str, columns: Sequence[str]) -> DataFrame:
    """Merge ``latest`` (one row per key) into ``base`` (one row per key).

    A key absent from ``base`` is inserted; a key whose base row has a null or
    older version is replaced; otherwise the base row is kept. Replaying the
    same ``latest`` changes nothing. Only the keys of ``latest`` are joined
    with ``base``; the bulk of ``base`` passes through an anti join against
    the replaced keys, which Spark broadcasts when they are few.
    """
    current = base.select(F.col(key).alias("__k"), F.col(version).alias("__bv"))
    incoming = latest.select(*columns)
    matched = incoming.join(current, incoming[key] == current["__k"], "inner")
    newer = F.col("__bv").isNull() | (F.col("__bv") < F.col(version))
    replacing = matched.where(newer).select(*columns)
    inserts = incoming.join(matched.select(F.col(key).alias("__mk")), F.col(key) == F.col("__mk"), "left_anti")
    changed_keys = replacing.select(F.col(key).alias("__rk"))
    kept = base.join(changed_keys, base[key] == changed_keys["__rk"], "left_anti").select(*columns)
    return kept.unionByName(replacing).unionByName(inserts.select(*columns))


def changed_keys(base: DataFrame, latest: DataFrame, key: str, version: str) -> DataFrame:
    """Keys that ``upsert`` would insert or replace.

    The incoming keys meet the base in an inner join (the incoming side is
    the one Spark can broadcast); keys with no base row are found among the
    incoming keys alone.
    """
    current = base.select(F.col(key).alias("__k"), F.col(version).alias("__bv"))
    incoming = latest.select(key, version)
    matched = incoming.join(current, incoming[key] == current["__k"], "inner")
    newer = F.col("__bv").isNull() | (F.col("__bv") < F.col(version))
    replaced = matched.where(newer).select(key)
    inserted = incoming.join(matched.select(F.col(key).alias("__mk")), F.col(key) == F.col("__mk"), "left_anti")
    return replaced.unionByName(inserted.select(key))


def stale_arrivals(
    feed: DataFrame, key: str, version: str, arrival: str,
    newest_name: str = "newest_seen_updated_on", count_name: str = "deliveries",
) -> DataFrame:
    """Deliveries that arrived after a newer version of the same key had arrived.

    The feed is first reduced to one row per (key, arrival instant) with the
    largest version delivered then; a running maximum over strictly earlier
    instants gives the newest version seen before each delivery.
    """
    instants = feed.groupBy(key, arrival).agg(F.max(version).alias("__v"))
    earlier = Window.partitionBy(key).orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    seen = instants.select(key, arrival, F.max("__v").over(earlier).alias(newest_name))
    triples = feed.groupBy(key, version, arrival).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    joined = triples.join(seen, [key, arrival], "inner")
    return joined.where(F.col(newest_name) > F.col(version)).select(key, version, arrival, newest_name, count_name)
