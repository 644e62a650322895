"""Session helpers: input tables and the shared work folder.

Jobs that write (loads, builds, streams) write under the shared folder that
the cluster names in ``spark.checkpoint.dir``. A local session without that
setting (a laptop, a unit test) gets a fresh local folder, set once for the
session; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/blotter/{purpose}-{uuid.uuid4().hex[:12]}"


def lasting_workspace(spark: SparkSession, purpose: str, table: str) -> str:
    """The folder that every run of a job over the Parquet table ``table`` shares.

    It lies directly under ``spark.checkpoint.dir``, so a later session finds
    it again. A table that was written anew gets a new folder.
    """
    written = spark.read.parquet(table).agg(F.max("_metadata.file_modification_time").cast("string")).first()[0]
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    name = hashlib.sha256(f"{table} {written}".encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/blotter/{purpose}-{name}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that it is computed once."""
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
