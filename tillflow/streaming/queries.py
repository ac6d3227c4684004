"""Streaming entry points: KPIs from the commit log's stream and from the landed feed's changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import IngestConfig
from tillflow.plans.layers import CHANGE_SCHEMA, Layers
from tillflow.session import new_run_folder
from tillflow.sources import fs, tables
from tillflow.streaming.kpi import LOG_CHANGE_SCHEMA, kpi_from_changes, log_to_changes


def stream_kpi(spark: SparkSession, folder: str, versions_per_trigger: int = 64) -> DataFrame:
    """The KPI row kept from the keyed table's commit log read as a stream of whole versions, and
    published after each of its triggers."""
    work = new_run_folder(spark, "stream-kpi")

    def refresh() -> None:
        kpi_from_changes(spark, os.path.join(work, "changes"), LOG_CHANGE_SCHEMA, work)

    changes = log_to_changes(tables.version_log(spark, folder), work, versions_per_trigger, after_trigger=refresh)
    return kpi_from_changes(spark, changes, LOG_CHANGE_SCHEMA, work)


def change_feed_with_restores(spark: SparkSession, folder: str, versions_per_trigger: int = 64) -> DataFrame:
    """Every change of a keyed table that was rolled back at times, so that copies of it stay right."""
    changes = log_to_changes(tables.restore_log(spark, folder), new_run_folder(spark, "change-feed"), versions_per_trigger)
    value = lambda c: F.coalesce(F.col(c), F.lit(0))
    rows = spark.read.schema(LOG_CHANGE_SCHEMA).parquet(changes) if fs.list_dirs(spark, changes) else spark.createDataFrame([], LOG_CHANGE_SCHEMA)
    return rows.select("version", "transaction_id", "change", "amount_before", "amount_after", (value("amount_after") - value("amount_before")).cast("decimal(18,2)").alias("amount_change"))


def stream_gold_from_landing(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    """The KPI row kept from the keyed table's change feed while the landed files are ingested
    batch by batch, instead of rescanning the keyed table."""
    files, lines = tables.landing_files(spark, folder), tables.landing_lines(spark, folder)
    work = new_run_folder(spark, "stream-gold")
    layers = Layers(spark, work, IngestConfig(files_per_batch=files_per_batch))

    def refresh() -> None:
        layers.run_silver()
        kpi_from_changes(spark, layers.p("silver_changes"), CHANGE_SCHEMA, work)

    layers.run_bronze(files, lines, after_batch=refresh)
    return kpi_from_changes(spark, layers.p("silver_changes"), CHANGE_SCHEMA, work)
