"""The history of every report: its versions, how long each held, and what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.plans.revisions import KEY, VERSION, feed_distinct_versions
from blotter.sources.landing import LANDING_NAMES, to_landing


def report_history(landing: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per report version, numbered from 1, a null version stamp first.

    ``valid_to`` is the next version's stamp, null for the current one;
    ``changed_columns`` names the columns that differ from the version before.
    Where the landing table and the feed hold the same version, the landing row counts.
    """
    landing, fed = to_landing(landing), to_landing(feed_distinct_versions(feed))
    content = [c for c in LANDING_NAMES if c not in (KEY, VERSION)]
    report = Window.partitionBy(KEY)
    order = report.orderBy(F.asc_nulls_first(VERSION))
    same_version = Window.partitionBy(KEY, VERSION).orderBy(F.desc("__landed"), *map(F.desc, content))
    # Reports are dealt by id once; all that follows stays within a report.
    both = landing.where(F.col(KEY).isNotNull()).withColumn("__landed", F.lit(True)).unionByName(
        fed.withColumn("__landed", F.lit(False))).repartition(KEY)
    versions = both.select(
        KEY, VERSION, F.struct(*content).alias("__row"), F.row_number().over(same_version).alias("__copy"),
        (~F.min("__landed").over(report)).alias("__revised")).where("__copy = 1 or not __revised")
    numbered = versions.select(
        "*", F.row_number().over(order).alias("version_no"), F.lead(VERSION).over(order).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(order).alias("is_current"), F.lag("__row").over(order).alias("__before"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"__row.{c}").eqNullSafe(F.col(f"__before.{c}")), F.lit(c)) for c in content]))
    nothing = F.array().cast("array<string>")
    # A report that the feed doesn't revise has no history: each of its rows is current.
    revised = F.col("__revised")
    histories = numbered.select(
        *[F.col(c if c in (KEY, VERSION) else f"__row.{c}").alias(c) for c in LANDING_NAMES],
        F.when(revised, F.col("version_no")).otherwise(1).alias("version_no"), F.when(revised, F.col("valid_to")).alias("valid_to"),
        (~revised | F.col("is_current")).alias("is_current"),
        F.when(revised & (F.col("version_no") > 1), changed).otherwise(nothing).alias("changed_columns"))
    unnamed = landing.where(F.col(KEY).isNull()).select(
        *LANDING_NAMES, F.lit(1).alias("version_no"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"), nothing.alias("changed_columns"))
    return unnamed.unionByName(histories)
