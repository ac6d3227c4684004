"""A landing folder of CSV files as the files / lines DataFrames the jobs consume.

Files come from a `binaryFile` listing that selects only path, length and modification time,
so no content is read for it. Lines come from the text source split on '\\n' (a CRLF line keeps
its '\\r', which the parsers strip). Large files are read in splits like any text input; each
line's number is rebuilt from its split's start offset and its position inside the split, with
one small per-split table, so no task has to read a whole file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _decoded(path: F.Column) -> F.Column:
    """File-source metadata paths are URL-encoded; '+' is literal there, so escape it first."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, folder: str, id_base: int = 0) -> DataFrame:
    """One row per file under `folder`: file_id in (modification time, path) order, path,
    modified_at, size_bytes. Zero-byte files are not listed by the binary source."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"))
    )
    return number_files(listing, id_base)


def number_files(listing: DataFrame, id_base: int = 0) -> DataFrame:
    """Number listed files from `id_base` on in (modified_at, path) order, without gaps.

    One task orders them: a listing has one small row per file.
    """
    place = F.row_number().over(Window.orderBy("modified_at", "path")) - 1
    return listing.withColumn("file_id", F.lit(id_base) + place).select("file_id", "path", "modified_at", "size_bytes")


def read_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """file_id, line_no, text for every line of the listed files."""
    paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", r[0]) for r in files.select("path").collect()]  # names, not patterns
    if not paths:
        return spark.createDataFrame([], "file_id bigint, line_no int, text string")
    raw = (
        spark.read.option("lineSep", "\n").text(paths)
        .select(
            _decoded(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("text"),
        )
    )
    splits = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = raw.join(splits, ["path", "block"]).select(
        "path", (F.col("offset") + F.col("row_id") - F.col("first_row") + 1).cast("int").alias("line_no"), "text"
    )
    return numbered.join(files.select("file_id", "path"), "path").select("file_id", "line_no", "text")


def landing_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(files, lines) of a landing folder as it is now, for reports and a single run of the layer jobs.

    Files are numbered by age, so a file that lands later can change the others' numbers. A folder
    that grows between runs is ingested with `tillflow.streaming.ingest.ingest_folder`.
    """
    files = list_files(spark, folder).cache()
    return files, read_lines(spark, files)
