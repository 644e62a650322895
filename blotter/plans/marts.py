"""The warehouse under lasting names in the catalog, for clients that read by name.

Dimensions and facts are tables of ``dw_marts`` and staging is a view of
``dw_staging``. A new build is written beside the old one; publishing then
points each name to it. With a shared metastore, later sessions find the names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.warehouse import CODE_COLUMNS, LABEL_COLUMNS
from blotter.sources.landing import LANDING_NAMES
from blotter.sources.tables import TableStore

MARTS, STAGING = "dw_marts", "dw_staging"


def publish(store: TableStore, relations: list[str], landing_path: str) -> None:
    """Point the names of ``relations`` to their last build, and staging to the landing table."""
    spark, built = store.spark, store.begin()
    for schema in (MARTS, STAGING):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    spark.sql(f"CREATE OR REPLACE VIEW {STAGING}.stg_crimes AS {staging_sql(landing_path)}")
    for name in relations:
        table, location = f"{MARTS}.{name}", built.folders(name)[0].replace("'", "\\'")
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")


def staging_sql(landing_path: str) -> str:
    """The staging rules as the text of a view, which a catalog can keep."""
    columns = ["id AS crime_id"]
    for name in LANDING_NAMES[1:]:
        cleaned = f"nullif(trim({name}), '')"
        columns.append(f"{cleaned} AS {name}" if name in CODE_COLUMNS
                       else f"upper({cleaned}) AS {name}" if name in LABEL_COLUMNS else name)
    return (f"SELECT {', '.join(columns)}, cast(date_format(crime_date, 'yyyyMMdd') AS int) AS date_key "
            f"FROM parquet.`{landing_path}` WHERE crime_date IS NOT NULL")


def event_detail(spark: SparkSession) -> DataFrame:
    """One row per published event with the labels of its six dimensions; missing members give nulls.

    A place that is literally named like the unknown member shares its key;
    its events count as events without a known place.
    """

    def labels(name: str, key: str, *columns: str) -> DataFrame:
        return spark.table(f"{MARTS}.{name}").select(key, *columns)

    places = spark.table(f"{MARTS}.dim_location_type").groupBy("location_type_key").agg(
        F.when(F.count_if(F.col("location_type").isNull()) == 0, F.min("location_type")).alias("location_type"))
    return (
        spark.table(f"{MARTS}.fct_crimes")
        .join(labels("dim_date", "date_key", "full_date", "day_name", "is_weekend"), "date_key", "left")
        .join(labels("dim_time_of_day", "time_key", "time_label", "day_part", "is_midnight_default"), "time_key", "left")
        .join(labels("dim_crime_type", "crime_type_key", "iucr", "primary_type", "description"), "crime_type_key", "left")
        .join(labels("dim_location", "location_key", "beat", "district", "ward", "community_area"), "location_key", "left")
        .join(places, "location_type_key", "left")
        .join(labels("dim_block", "block_key", "block"), "block_key", "left")
        .select("crime_id", "case_number", "full_date", "day_name", "is_weekend", "time_label", "day_part",
                "is_midnight_default", "iucr", "primary_type", "description", "beat", "district",
                F.col("ward").cast("smallint").alias("ward"), F.col("community_area").cast("smallint").alias("community_area"),
                "location_type", "block", "arrest", "domestic", "latitude", "longitude")
    )
