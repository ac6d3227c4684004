"""Runs of the layer jobs over a landing folder given as `landing_files` / `landing_lines`.

Each function starts from empty state in a new folder under the checkpoint root, runs the jobs
the way a scheduler would, and returns the table it is about.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import IngestConfig
from tillflow.operators import landing as L
from tillflow.plans.landing.view import LandingView
from tillflow.plans.layers import Layers, StopRequested
from tillflow.session import new_run_folder
from tillflow.sources import tables


def _landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.landing_files(spark, folder), tables.landing_lines(spark, folder)


def _layers(spark: SparkSession, label: str, config: IngestConfig | None = None, **kw) -> Layers:
    return Layers(spark, new_run_folder(spark, label), config, **kw)


def ingest_report(layers: Layers, files: DataFrame) -> DataFrame:
    seen = layers.seen()
    status = F.when(F.col("status") == "read", F.lit("ingested")).when(
        F.col("status") == "quarantined", F.lit("quarantined")
    ).otherwise(F.lit("skipped"))
    return files.select("file_id").join(seen, "file_id", "left").select(
        "file_id",
        F.col("path").alias("file_name"),
        status.alias("status"),
        F.when(F.col("status") == "read", F.col("rows_appended")).otherwise(F.lit(0)).cast("bigint").alias("rows_appended"),
        F.when(F.col("status") == "read", F.col("rescued_rows")).otherwise(F.lit(0)).cast("bigint").alias("rescued_rows"),
    )


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every landed file once into the raw table; report what each file contributed."""
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "bronze")
    layers.run_bronze(files, lines)
    return ingest_report(layers, files)


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ingestion, then the keyed upsert: the current keyed table."""
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "silver")
    layers.run_bronze(files, lines)
    layers.run_silver()
    return layers.silver.current()


def run_all_layers(spark: SparkSession, folder: str, base: str | None = None, config: IngestConfig | None = None) -> DataFrame:
    """Entry point: raw ingestion, keyed upsert and KPI refresh in order; the KPI row.

    By default the layers start empty in a new folder and are readable by name in a new database.
    """
    files, lines = _landing(spark, folder)
    base = base or new_run_folder(spark, "all")
    config = config or IngestConfig(database="tillflow_" + os.path.basename(base).replace("-", "_"))
    return Layers(spark, base, config).run_all(files, lines)


def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Two environments, each with its own base folder and database: what their tables hold.

    `dev` ingests the files that an earlier run's ledger knows, `prod` all files. Tables are read by
    name in a new session.
    """
    files, lines = _landing(spark, folder)
    known = tables.processed_files(spark, folder).select("path").distinct()
    home, rows = new_run_folder(spark, "environments"), None
    for name, landed in (("dev", files.join(known, "path", "left_semi").select(files.columns)), ("prod", files)):
        database = f"{name}_{os.path.basename(home).replace('-', '_')}"
        run_config = IngestConfig(database=database)
        Layers(spark, f"{home}/{name}", run_config).run_all(landed, lines)
        Layers(spark, f"{home}/{name}", run_config).create_tables()  # setting up again keeps everything
        later = spark.newSession()
        for table, total in (("bronze_transactions", F.lit(None)), ("silver_transactions", F.sum("amount")), ("gold_kpi_metrics", F.sum("total_transaction_value"))):
            row = later.table(f"{database}.{table}").agg(F.count(F.lit(1)).alias("rows"), total.cast("double").alias("total_amount"))
            row = row.select(F.lit(name).alias("environment"), F.lit(table).alias("table_name"), "rows", "total_amount")
            rows = row if rows is None else rows.unionByName(row)
    return rows


def merge_evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table when it gains the columns that new files bring; those a row has, as a map."""
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "evolving", IngestConfig(evolve=True))
    layers.run_bronze(files, lines)
    layers.run_silver()
    brought = layers.brought_columns()
    entries = [F.struct(F.lit(column).alias("k"), F.col(f"`{name}`").alias("v")) for column, name in brought.items()]
    held = F.filter(F.array(*entries), lambda e: e["v"].isNotNull()) if entries else F.array().cast("array<struct<k:string,v:string>>")
    return layers.silver.current().select("transaction_id", "amount", F.map_from_entries(held).alias("extra"))


def quarantine_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that raw ingestion noted in its ledger as unreadable, with the failed header check."""
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "quarantine")
    layers.run_bronze(files, lines)
    reason = F.substring_index("reason", ": ", -1).alias("reason")
    return layers.ledger().filter("status = 'quarantined'").select("file_id", F.col("file_name").alias("path"), reason)


def ingest_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion resumed from an earlier run's ledger: what became of each file it did not know."""
    files, lines = _landing(spark, folder)
    known = tables.processed_files(spark, folder).select("path")
    layers = _layers(spark, "resumed", known_paths=known)
    layers.run_bronze(files, lines)
    new = layers.seen().filter(F.col("path").endswith(".csv")).join(known, "path", "left_anti")
    first = new.groupBy("path").agg(F.min("file_id").alias("file_id"))
    return new.join(first, ["path", "file_id"]).select("file_id", "path", "status", "rows_appended")


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI row the Gold refresh writes after all layers ran (the alert table is written too)."""
    return run_all_layers(spark, folder)


def landing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """High-value rows of the keyed table, as the KPI run writes them."""
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "alerts")
    layers.run_all(files, lines)
    return layers.alerts()


def preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n keyed rows with the smallest keys, for a quick repeatable look after a run."""
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "preview")
    layers.run_all(files, lines)
    cols = ("transaction_id", "user_id", "amount", "transaction_time", "payment", "processed_time")
    return layers.silver.current().select(*cols).orderBy("transaction_id").limit(n)


def layer_status(spark: SparkSession, folder: str) -> DataFrame:
    """One status row after a full run: files, raw and keyed rows, rounded KPIs."""
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "status")
    layers.run_all(files, lines)
    ledger = layers.ledger().agg(F.count_if(F.col("status") == "ingested").alias("files_processed"))
    bronze = layers.bronze().agg(F.count(F.lit(1)).alias("bronze_rows"))
    silver = layers.silver.current().agg(F.count(F.lit(1)).alias("silver_rows"))
    gold = layers.gold().agg(
        F.first("total_transaction_value").alias("t"), F.first("avg_transaction_value").alias("a"),
        F.first("anomalous_high_value_count").alias("h"),
    )
    return ledger.crossJoin(bronze).crossJoin(silver).crossJoin(gold).select(
        F.col("files_processed").cast("bigint"),
        F.col("bronze_rows").cast("bigint"),
        F.col("silver_rows").cast("bigint"),
        F.round("t", 2).alias("total_value"),
        F.round("a", 2).alias("avg_value"),
        F.coalesce(F.col("h"), F.lit(0)).cast("bigint").alias("high_value_count"),
    )


def _marks(layers: Layers) -> dict:
    """Where each layer stands: last raw batch, keyed-table version, Gold generation."""
    gen = layers.gold_generation()
    return {"batch": layers.last_batch(), "version": layers.silver.max_version() or 0, "generation": gen}


def _tables_at(layers: Layers, marks: dict) -> dict[str, DataFrame]:
    """The layer tables as they stood at `marks`, read back from their versioned storage."""
    bronze = layers.bronze()
    ledger = layers.ledger_with_batch()
    return {
        "bronze": bronze.filter(F.col("batch_id") <= marks["batch"]).drop("batch_id"),
        "silver": layers.silver.as_of(marks["version"]) if marks["version"] else layers.silver.current().limit(0),
        "gold": layers.gold(marks["generation"]),
        "alerts": layers.alerts(marks["generation"]),
        "file_ledger": ledger.filter(F.col("batch_id") <= marks["batch"]).drop("batch_id"),
    }


def idempotent_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Run all layers twice with nothing new landed; the second run must change no table.
    The tables are copied after the first run and compared row by row with those after the second."""
    files, lines = _landing(spark, folder)
    layers = Layers(spark, new_run_folder(spark, "rerun"))
    layers.run_all(files, lines)
    copies, first = new_run_folder(spark, "first-run"), {}
    for name, table in _tables_at(layers, _marks(layers)).items():
        table.write.parquet(f"{copies}/{name}")
        first[name] = spark.read.schema(table.schema).parquet(f"{copies}/{name}")
    layers = Layers(spark, layers.base)
    layers.run_all(files, lines)
    second = _tables_at(layers, _marks(layers))
    counts = None
    for name in ("bronze", "silver", "gold", "alerts", "file_ledger"):
        a, b = first[name], second[name]
        row = a.agg(F.count(F.lit(1)).alias("rows_first")).crossJoin(
            b.agg(F.count(F.lit(1)).alias("rows_second"))
        ).crossJoin(
            a.exceptAll(b).unionByName(b.exceptAll(a)).agg(F.count(F.lit(1)).alias("changed_rows"))
        ).select(F.lit(name).alias("table_name"), "rows_first", "rows_second", "changed_rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def resume_after_stop(spark: SparkSession, folder: str, stops: tuple[int, ...] = (1, 2, 3, 5, 8),
                      files_per_batch: int = 8) -> DataFrame:
    """Stop ingestion and upsert after several writes, restart from the checkpoints each time,
    and return the keyed table, which equals that of an uninterrupted run."""
    files, lines = _landing(spark, folder)
    base = new_run_folder(spark, "resume")
    config = IngestConfig(files_per_batch=files_per_batch)
    for budget in stops:
        try:
            layers = Layers(spark, base, config, stop_after_writes=budget)
            layers.run_bronze(files, lines)
            layers.run_silver()
        except StopRequested:
            continue
    layers = Layers(spark, base, config)
    layers.run_bronze(files, lines)
    layers.run_silver()
    return layers.silver.current().select(
        "transaction_id", "user_id", "amount", "transaction_time", "file_name", "file_arrival_time", "payment"
    )


def drain_in_bounded_batches(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Drain the backlog in batches of at most n readable files, then stop; one row per batch."""
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "drain", IngestConfig(files_per_batch=n))
    layers.run_bronze(files, lines)
    layers.run_silver()
    return layers.batches()


def stream_silver_merge(spark: SparkSession, folder: str, files_per_batch: int = 5) -> DataFrame:
    """Upsert the feed micro-batch by micro-batch as files arrive: each landed batch of files is
    ingested and then drained by the keyed-table stream before the next one lands."""
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "stream", IngestConfig(files_per_batch=files_per_batch))
    layers.run_bronze(files, lines, after_batch=layers.run_silver)
    return layers.silver.current().select(
        "transaction_id", "user_id", "amount", "transaction_time", "file_name", "payment", "processed_flag"
    )


def stream_silver_merge_retry(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Deliver one file's finished micro-batch to the keyed table again; whether any row changed.

    The file, by default the first with an accepted line, is a micro-batch of its own. `replayed` marks
    keys that it has an accepted line of.
    """
    files, lines = _landing(spark, folder)
    if file_id is None:
        file_id = LandingView(files, lines).accepted.agg(F.min("file_id")).first()[0]
    layers = _layers(spark, "retry")
    for part in (F.col("file_id") < file_id, F.col("file_id") == file_id, F.col("file_id") > file_id) if file_id is not None else ():
        layers.run_bronze(files.filter(part), lines)
        layers.run_silver()
    once = new_run_folder(spark, "before-retry")
    layers.silver.current().write.parquet(once)
    raw = layers.bronze().filter(F.col("file_id") == file_id).drop("batch_id")
    path = files.filter(F.col("file_id") == file_id).select(F.col("path").alias("file_name"))
    batch = layers.silver.own_log().join(path, "file_name", "left_semi").agg(F.min("source_batch")).first()[0]
    if batch is not None:
        layers.merge_batch(raw, batch)
    row = F.struct(*layers.silver.names)
    before = spark.read.schema(layers.silver.current().schema).parquet(once).select("transaction_id", row.alias("before"))
    after = layers.silver.current().select("transaction_id", row.alias("after"))
    held = L.accepted(layers.feed(raw)).select("transaction_id", F.lit(True).alias("held")).distinct()
    both = before.join(after, "transaction_id", "full_outer").join(held, "transaction_id", "left")
    shown = ("user_id", "amount", "transaction_time", "file_name", "payment", "processed_flag")
    return both.select(
        "transaction_id", *[F.col(f"after.{name}").alias(name) for name in shown],
        F.col("held").isNotNull().alias("replayed"), (~F.col("before").eqNullSafe(F.col("after"))).alias("changed"),
    )


def rebuild_without_files(spark: SparkSession, folder: str, bad: list[int] | None = None) -> DataFrame:
    """The keyed table after the effects of bad files were taken out of it; `reverted` marks the keys
    whose row was from such a file. The KPI row and the alerts follow.

    `bad` lists file_ids; by default it is the read file with the most accepted lines.
    """
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "rebuilt")
    layers.run_all(files, lines)
    if bad is None:
        accepted = F.col("input_rows") - F.col("null_dropped")
        most = layers.run_metrics().orderBy(accepted.desc(), "file_id").limit(1) if layers.has_run_metrics() else layers.left_out()
        out = most.select("file_id")
    else:
        out = spark.createDataFrame([(i,) for i in bad], "file_id long")
    version = layers.rebuild_without(out)
    layers.run_gold()
    names = ("user_id", "amount", "transaction_time", "file_name", "payment")
    reverted = F.col("last_version") == F.lit(version) if version is not None else F.lit(False)
    return layers.silver.state(columns=names).select("transaction_id", *names, reverted.alias("reverted"))


def keyed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table's change feed from the landed files: before and after images per file."""
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "changes")
    layers.run_bronze(files, lines)
    layers.run_silver()
    return layers.changes().select(
        "file_id", "transaction_id", "change", "amount_before", "amount_after", "payment_before", "payment_after",
        "sign_amount",
    )


def silver_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counters per upsert batch (each read file, in file_id order) as the keyed upsert appends
    them to its run-metrics table; files without data lines count zero."""
    files, lines = _landing(spark, folder)
    layers = _layers(spark, "metrics")
    layers.run_bronze(files, lines)
    layers.run_silver()
    read = layers.seen().filter(F.col("status") == "read").select("file_id")
    cols = ("input_rows", "null_dropped", "duplicates_dropped", "inserts", "updates", "merged_rows")
    if not layers.has_run_metrics():
        return read.select("file_id", *[F.lit(0).cast("bigint").alias(c) for c in cols])
    metrics = layers.run_metrics().drop("version")
    return read.join(metrics, "file_id", "left").select(
        "file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
