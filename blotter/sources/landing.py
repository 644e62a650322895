"""The landing table: its fixed schema, text limits and declaration.

The landing table holds one typed row per report. Nothing is inferred from
data: every load casts to this schema, and text columns carry a maximum length
in characters that loads enforce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landing columns in file order, with their Spark types and, for text, the
# maximum length in characters.
LANDING_COLUMNS: list[tuple[str, T.DataType, int | None]] = [
    ("id", T.LongType(), None),
    ("case_number", T.StringType(), 20),
    ("crime_date", T.TimestampNTZType(), None),
    ("block", T.StringType(), 50),
    ("iucr", T.StringType(), 10),
    ("primary_type", T.StringType(), 60),
    ("description", T.StringType(), 120),
    ("location_description", T.StringType(), 80),
    ("arrest", T.BooleanType(), None),
    ("domestic", T.BooleanType(), None),
    ("beat", T.StringType(), 10),
    ("district", T.StringType(), 10),
    ("ward", T.ShortType(), None),
    ("community_area", T.ShortType(), None),
    ("fbi_code", T.StringType(), 10),
    ("x_coordinate", T.IntegerType(), None),
    ("y_coordinate", T.IntegerType(), None),
    ("year", T.ShortType(), None),
    ("updated_on", T.TimestampNTZType(), None),
    ("latitude", T.DecimalType(9, 6), None),
    ("longitude", T.DecimalType(9, 6), None),
]

LANDING_NAMES: list[str] = [name for name, _, _ in LANDING_COLUMNS]

LANDING_SCHEMA = T.StructType(
    [T.StructField(name, dtype, name != "id") for name, dtype, _ in LANDING_COLUMNS]
)

TEXT_LIMITS: dict[str, int] = {name: n for name, _, n in LANDING_COLUMNS if n is not None}

# Width of an export file: the 21 landing fields plus a redundant Location.
EXPORT_WIDTH = 22


def landing_ddl() -> str:
    """Column list of the landing table in SQL DDL form."""
    return ", ".join(f"{name} {dtype.simpleString()}" for name, dtype, _ in LANDING_COLUMNS)


def to_landing(df: DataFrame) -> DataFrame:
    """Project any frame with the landing column names onto the landing schema."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype, _ in LANDING_COLUMNS])


def create_landing_table(spark: SparkSession, name: str, location: str) -> bool:
    """Declare the landing table ``name`` stored at ``location`` if it is absent.

    Returns True when the table was created, False when it already existed; an
    existing table and its rows are left alone.
    """
    if "." in name:
        database = name.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    existed = spark.catalog.tableExists(name)
    if not existed:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({landing_ddl()}) USING parquet "
            f"LOCATION '{location}'"
        )
    return not existed
