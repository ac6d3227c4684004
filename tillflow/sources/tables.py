"""Readers for the Parquet tables the jobs consume and produce."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table in a folder (`<folder>/<name>.parquet`)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows. Spark plans it as empty, so joins with it shuffle nothing."""
    return spark.range(0).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files").select("file_id", "path", "modified_at", "size_bytes")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines").select("file_id", "line_no", "text")


def processed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "processed_files").select("path", "processed_at")


def version_log(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table's commit log (one row per key written by a commit)."""
    return read_table(spark, folder, "txn_versions")


def restore_log(spark: SparkSession, folder: str) -> DataFrame:
    """The commit log of a keyed table that was rolled back at times; `removed` marks lost keys."""
    return read_table(spark, folder, "txn_restore_log")


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "events")
