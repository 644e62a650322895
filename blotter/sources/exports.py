"""CSV exports: header verdicts, positional records, typed rows and offenders.

An export file is a CSV text with a header of 22 fields, matched by
position: the 21 landing columns and a redundant ``Location``. The frame of
export files (``file_id, file_name, exported_at, body``) may hold thousands of
files; every step here is a narrow transformation per file or per record,
except the key guard, which needs one shuffle on the id.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import csv_text as X
from blotter.operators.versions import keys_present
from blotter.sources.landing import EXPORT_WIDTH, LANDING_COLUMNS, LANDING_NAMES

FILE_KEY = "file_id"


def spread_records(records: DataFrame) -> DataFrame:
    """Records hashed over the cluster by (file, record number).

    Typing is the CPU-heavy step and one file cannot be split while it is
    read, so records are redistributed before they are typed: one export
    file holding a third of all records is then typed by every core, not by
    the task that read it.
    """
    return records.repartition(FILE_KEY, "record_no")


def header_check(files: DataFrame, width: int = EXPORT_WIDTH) -> DataFrame:
    """Per file: the width of its header record and whether it equals ``width``.

    Field names are not compared; a byte-order mark does not change the width.
    """
    header_width = F.coalesce(F.size(X.csv_fields(X.first_record(F.col("body")))), F.lit(0))
    return files.select(
        FILE_KEY, "file_name", header_width.cast("int").alias("header_width")
    ).withColumn("header_ok", F.col("header_width") == width)


def csv_records(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record after the header, numbered from 1, as 21 positional text fields.

    A missing or empty field is null; fields from the 22nd on are dropped; all
    other text is kept exactly. Files with a bad header are parsed too.

    The two generators are deliberate plan boundaries: they keep the
    optimizer from inlining the record and field split into each of the 21
    column expressions, so every file is split once and every record once.
    """
    with_records = files.select(FILE_KEY, *keep, X.csv_records(F.col("body")).alias("__records"))
    after_header = F.slice(F.col("__records"), 2, F.greatest(F.size("__records") - 1, F.lit(0)))
    exploded = with_records.select(FILE_KEY, *keep, F.posexplode(after_header).alias("pos", "record"))
    numbered = exploded.select(FILE_KEY, *keep, (F.col("pos") + 1).cast("bigint").alias("record_no"), "record")
    fields = spread_records(numbered).select(FILE_KEY, *keep, "record_no", X.csv_fields(F.col("record")).alias("f"))
    positional = [
        F.nullif(F.try_element_at(F.col("f"), F.lit(i + 1)), F.lit("")).alias(name) for i, name in enumerate(LANDING_NAMES)
    ]
    return fields.select(FILE_KEY, *keep, "record_no", F.inline(F.array(F.struct(*positional))))


def _converted(record: Column, name: str, dtype: T.DataType) -> tuple[Column, Column]:
    text = record[name]
    if isinstance(dtype, T.TimestampNTZType):
        return X.parse_timestamp(text, record[f"__parts_{name}"])
    if isinstance(dtype, T.BooleanType):
        return X.parse_boolean(text)
    if isinstance(dtype, T.DecimalType):
        return X.parse_decimal(text, dtype.precision, dtype.scale)
    return X.parse_integer(text, dtype.simpleString())


def typed_fields(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records with each landing column typed, plus ``__errors``: the failing fields.

    ``__errors`` is an array of ``(column_name, raw_value)`` for every
    non-null field that does not convert.
    """
    stamps = [name for name, dtype, _ in LANDING_COLUMNS if isinstance(dtype, T.TimestampNTZType)]
    records = records.select("*", *[X.timestamp_parts(F.col(n)).alias(f"__parts_{n}") for n in stamps])
    converting = [(name, dtype) for name, dtype, limit in LANDING_COLUMNS if limit is None]

    def convert(record: Column) -> Column:
        return F.struct(*[_converted(record, name, dtype)[0].cast(dtype).alias(f"__value_{name}") for name, dtype in converting])

    # One function of the record: as columns of their own, the conversions
    # become a single method that is too long to be compiled. The generators
    # keep the parse in one place: filters on __errors read the generated
    # columns instead of re-running every conversion.
    texts = F.struct(*[name for name, _ in converting], *[f"__parts_{name}" for name in stamps])
    converted = records.select("*", F.inline(F.transform(F.array(texts), convert)))
    checks = []
    for name, dtype, limit in LANDING_COLUMNS:
        text = F.col(name)
        ok = X.parse_text(text, limit)[1] if limit is not None else text.isNull() | F.col(f"__value_{name}").isNotNull()
        checks.append((name, ok | X.is_blank(text) if isinstance(dtype, T.TimestampNTZType) else ok))
    found = F.filter(F.array(*[F.when(~ok, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")))
                               for name, ok in checks]), lambda c: c.isNotNull())
    sound = reduce(and_, [ok for _, ok in checks])
    errors = F.when(sound, F.array().cast("array<struct<column_name:string,raw_value:string>>")).otherwise(found)
    typed = [F.col(name if limit else f"__value_{name}").alias(name) for name, _, limit in LANDING_COLUMNS]
    return converted.select(FILE_KEY, *keep, "record_no", F.inline(F.array(F.struct(*typed, errors.alias("__errors")))))


def typed_records(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the records whose every field converts, in landing types."""
    return typed.where(F.size("__errors") == 0).select(FILE_KEY, *keep, "record_no", *LANDING_NAMES)


def value_errors(typed: DataFrame) -> DataFrame:
    """One row per record and column whose text does not convert."""
    return typed.select(FILE_KEY, "record_no", F.explode("__errors").alias("e")).select(
        FILE_KEY, "record_no", F.col("e.column_name").alias("column_name"), F.col("e.raw_value").alias("raw_value")
    )


def key_violations(records: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Primary-key guard: null ids, ids repeated within a file, ids already present.

    Only records whose id is null or converts to bigint are judged. A record
    may carry two reasons. Repeats are counted per (file, id); presence is an
    inner join of the landing table's ids with the batch's ids, so only the
    small batch side is ever broadcast or shuffled against the big table.
    """
    id_value, id_ok = X.parse_integer(F.col("id"), "bigint")
    ids = records.select(FILE_KEY, "record_no", id_value.alias("id"), id_ok.alias("__ok")).where("__ok").drop("__ok")
    nulls = ids.where(F.col("id").isNull()).select(FILE_KEY, "record_no", F.lit("null").alias("reason"), "id")
    counted = ids.where(F.col("id").isNotNull()).groupBy(FILE_KEY, "id").agg(F.count(F.lit(1)).alias("__n"))
    repeated_keys = counted.where(F.col("__n") > 1).select(FILE_KEY, "id")
    repeated = ids.join(repeated_keys, [FILE_KEY, "id"], "left_semi").select(
        FILE_KEY, "record_no", F.lit("repeated").alias("reason"), "id"
    )
    present = keys_present(ids, "id", existing_ids)
    existing = ids.join(present, "id", "left_semi").select(
        FILE_KEY, "record_no", F.lit("existing").alias("reason"), "id"
    )
    return nulls.unionByName(repeated).unionByName(existing)


def read_csv_files(spark, path: str) -> DataFrame:
    """A folder of raw CSV export files as export-file rows, one per file.

    Each file is read whole (quoted line breaks never split a record); the
    file name, its modification time and a 64-bit hash of its path stand in
    for ``file_name``, ``exported_at`` and ``file_id``.
    """
    files = spark.read.format("text").option("wholetext", True).option("pathGlobFilter", "*.csv").load(path)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias(FILE_KEY),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
        F.col("value").alias("body"),
    )
