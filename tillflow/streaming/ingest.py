"""Incremental ingestion of a landing folder with Structured Streaming.

The file source (`binaryFile`, only path, length and modification time selected) discovers
new files and remembers every path it delivered in its checkpoint, so a file is picked up once
and a known path that is overwritten later is not read again. `maxFileAge` is raised so that a
copied-in file with an old modification time is still picked up. Each micro-batch hands its
files to the raw-table ingestion of `Layers`; the keyed upsert and the KPI refresh follow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans.layers import Layers, drain
from tillflow.sources.folder import number_files, read_lines

ID_STRIDE = 1 << 32


def ingest_folder(spark: SparkSession, layers: Layers, landing: str, files_per_trigger: int = 1000) -> None:
    """Drain every file that landed since the last run into the raw table, then stop."""
    listing = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .load(landing)
        .select("path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"))
    )

    batch = layers.finish_batches()

    def each(found: DataFrame, name: str) -> None:
        nonlocal batch
        record = layers.batch_record(name, batch, layers.p("landed_rows", f"batch={batch}"), ["0"])
        batch = max(batch, record["batch"] + 1)
        fresh = found.join(layers.seen().select("path"), "path", "left_anti")  # a stream with a new checkpoint finds every file again
        files = number_files(fresh, id_base=(record["batch"] + 1) * ID_STRIDE).withColumn("part", F.lit("0")).cache()
        if not files.isEmpty():
            layers.prepare_rows(files, read_lines(spark, files), record["rows"])
        layers.publish_batches(record)
        files.unpersist()

    drain(listing, os.path.join(layers.base, "_checkpoints", "landing"), each)


def run_folder(spark: SparkSession, base: str, landing: str, **layer_options) -> DataFrame:
    """Raw ingestion from a landing folder, keyed upsert and KPI refresh; returns the KPI row."""
    layers = Layers(spark, base, **layer_options)
    ingest_folder(spark, layers, landing)
    layers.create_tables()
    layers.run_silver()
    layers.run_gold()
    return layers.gold()
