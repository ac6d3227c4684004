"""Changes and KPIs kept current from a commit log, instead of rescanning the keyed table.

* `log_to_changes` takes the log's versions as a stream, some at a time and in order, and writes one
  change row per key and version that alters the key's row: rows listed again unchanged and replayed
  commits give none, a removed key gives a deletion and a returning one an insertion.
* `kpi_from_changes` is a streaming aggregation over change rows in complete mode: each change takes
  its old amount out and puts its new one in. Rows are counted by their time, so the newest time
  falls back when its last row is replaced or removed. Every trigger publishes the whole KPI row.

Both resume from their checkpoints, so a restart repeats no change.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.operators.versions import KEY, deleted
from tillflow.plans.layers import KPI_SCHEMA, drain, step_of
from tillflow.sources import fs
from tillflow.sources.tables import empty_table

LOG_CHANGE_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("change", T.StringType()),
    T.StructField("amount_before", T.DecimalType(18, 2)),
    T.StructField("amount_after", T.DecimalType(18, 2)),
    T.StructField("processed_time_before", T.TimestampType()),
    T.StructField("processed_time", T.TimestampType()),
    T.StructField("processed_flag", T.IntegerType()),
])
#: Log columns that say when and how a row was written, not what the table holds.
WRITTEN = ("version", "committed_at", "operation", "source_batch", "_deleted", "removed")
#: Tasks that keep the KPI state: it has one small row per commit time, and each task costs every trigger some files.
STATE_PARTITIONS = 8
#: A trigger whose keys and rows take less than this has few enough keys to be handed to every task.
FEW_KEYS_BYTES = 32 << 20


def _publish(df: DataFrame, work: str, target: str, **options) -> None:
    """Write `df` as the folder `target`, whole or not at all, unless an earlier try has."""
    if not fs.exists(df.sparkSession, target):
        staged = fs.staging_path(work, "part")
        df.write.parquet(staged, **options)
        fs.rename(df.sparkSession, staged, target)


def _list_versions(log: DataFrame, work: str, per_trigger: int) -> str:
    """The log's versions as a table of small parts in order, `per_trigger` versions in the first and more
    in later ones (see `step_of`); versions after those listed are added."""
    spark, listed = log.sparkSession, os.path.join(work, "versions")
    versions, runs = log.select("version").distinct(), fs.list_dirs(spark, listed)
    if runs:
        last = spark.read.schema("version long").parquet(listed).agg(F.max("version")).first()[0]
        versions = versions.filter(F.col("version") > last)
    if not versions.isEmpty():
        place = F.row_number().over(Window.orderBy("version")) - 1  # one small row per commit
        parts = versions.withColumn("part", step_of(F.floor(place / per_trigger)))
        _publish(parts.coalesce(1).sortWithinPartitions("version"), work, os.path.join(listed, f"run={len(runs):08d}"), partitionBy=["part"])
    return listed


def log_to_changes(log: DataFrame, work: str, versions_per_trigger: int = 16, after_trigger: Callable[[], None] | None = None) -> str:
    """Turn the versions of a commit log that `work` has not seen into change rows; returns their folder."""
    spark, state_path, out = log.sparkSession, os.path.join(work, "emitted"), os.path.join(work, "changes")
    row = F.struct(*[c for c in log.columns if c not in (*WRITTEN, KEY)])
    steps = log.select(KEY, "version", deleted(log).alias("gone"), row.alias("row"))
    schema = T.StructType([*steps.schema.fields, T.StructField("batch", T.LongType())])

    def each(part: DataFrame, name: str) -> None:
        batch = int(name.rsplit("-", 1)[1])
        first, last = part.agg(F.min("version"), F.max("version")).first()
        new = steps.filter(F.col("version").between(first, last)).dropDuplicates([KEY, "version"])
        latest = new.groupBy(KEY).agg(F.max_by(F.struct("version", "gone", "row"), "version").alias("s")).select(KEY, "s.*")
        own, both = os.path.join(state_path, f"batch={batch}"), new.withColumn("new", F.lit(True))
        _publish(latest, work, own)
        if len(fs.list_dirs(spark, state_path)) > 1:
            keys = spark.read.schema(T.StructType([steps.schema[KEY]])).parquet(own)
            if sum(size for _, size in fs.list_files(spark, own)) < FEW_KEYS_BYTES:
                keys = F.broadcast(keys)  # the state stays where it is, instead of being shuffled in every trigger
            old = spark.read.schema(schema).parquet(state_path).filter(F.col("batch") < batch).join(keys, KEY, "left_semi")
            old = old.groupBy(KEY).agg(F.max_by(F.struct("version", "gone", "row"), "version").alias("s")).select(KEY, "s.*")
            both = both.unionByName(old.withColumn("new", F.lit(False)))
        by_key = Window.partitionBy(KEY).orderBy("version")
        both = both.withColumns({"had": F.coalesce(~F.lag("gone").over(by_key), F.lit(False)), "old": F.lag("row").over(by_key)})
        altered = F.when(F.col("had") & ~F.col("gone"), ~F.col("row").eqNullSafe(F.col("old"))).otherwise(F.col("had") | ~F.col("gone"))
        before, after = (lambda c: F.when(F.col("had"), F.col(f"old.{c}"))), (lambda c: F.when(~F.col("gone"), F.col(f"row.{c}")))
        flag = F.col("row.processed_flag") if "processed_flag" in log.columns else F.lit(1)
        changes = both.filter(F.col("new") & altered).select(
            "version", KEY, F.when(~F.col("had"), "insert").when(F.col("gone"), "delete").otherwise("update").alias("change"),
            before("amount").alias("amount_before"), after("amount").alias("amount_after"),
            before("processed_time").alias("processed_time_before"), after("processed_time").alias("processed_time"), flag.cast("int").alias("processed_flag"))
        _publish(changes, work, os.path.join(out, f"batch={batch}"))
        if after_trigger:
            after_trigger()

    listed = _list_versions(log, work, versions_per_trigger)
    if fs.list_dirs(spark, listed):
        parts = spark.readStream.schema("version long, run string, part string").option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d").parquet(listed)
        drain(parts, os.path.join(work, "_checkpoints", "log_to_changes"), each)
    return out


def _images(threshold: str) -> Column:
    """What a change takes out of the table and puts into it, as signed rows."""
    def image(sign: int, amount: str, time: str) -> Column:
        high = F.when(F.col(amount) > F.lit(threshold).cast("decimal(18,2)"), sign).otherwise(0)
        return F.struct(F.lit(sign).alias("n"), (F.col(amount) * sign).alias("amount"), high.alias("high"), F.col(time).alias("time"))

    out, into = image(-1, "amount_before", "processed_time_before"), image(1, "amount_after", "processed_time")
    return F.when(F.col("change") == "insert", F.array(into)).when(F.col("change") == "delete", F.array(out)).otherwise(F.array(out, into))


def kpi_from_changes(spark: SparkSession, changes_folder: str, change_schema: T.StructType, work: str, threshold: str = "19") -> DataFrame:
    """Streaming KPI aggregation over change rows; returns the last published KPI row."""
    out = os.path.join(work, "kpi")
    if not fs.list_dirs(spark, changes_folder):
        return empty_table(spark, KPI_SCHEMA)
    changes = spark.readStream.schema(change_schema).option("maxFileAge", "36500d").parquet(changes_folder)
    images = changes.select("processed_flag", F.explode(_images(threshold)).alias("i")).select("processed_flag", "i.*")
    by_time = images.groupBy("processed_flag", "time").agg(F.sum("n").alias("n"), F.sum("amount").alias("total"), F.sum("high").alias("high"))

    def publish(times: DataFrame, name: str) -> None:
        total = F.sum("total").cast("double")
        row = times.groupBy(F.col("processed_flag").cast("int")).agg(
            F.sum("n").cast("bigint").alias("total_records_processed"),
            F.max(F.when(F.col("n") > 0, F.col("time"))).alias("latest_data_freshness"),
            total.alias("total_transaction_value"),
            (total / F.nullif(F.sum("n"), F.lit(0))).alias("avg_transaction_value"),
            F.sum("high").cast("bigint").alias("anomalous_high_value_count"),
        ).filter("total_records_processed <> 0")
        _publish(row, work, os.path.join(out, f"trigger={name.rsplit('-', 1)[1]}"))

    drain(by_time, os.path.join(work, "_checkpoints", "kpi"), publish, mode="complete", partitions=STATE_PARTITIONS)
    triggers = [int(n.split("=", 1)[1]) for n in fs.list_dirs(spark, out) if n.startswith("trigger=")]
    if not triggers:
        return empty_table(spark, KPI_SCHEMA)
    return spark.read.schema(KPI_SCHEMA).parquet(os.path.join(out, f"trigger={max(triggers)}"))
