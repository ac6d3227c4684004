"""Cleaning and upsert of a feed that arrives as numbered batches.

The feed is one DataFrame with a `batch` number, an `arrival` column that orders rows within
a batch, and the transaction columns. Batches apply in increasing order: rows lacking key or
amount are dropped first, the last-arriving row per key wins within a batch, and a later batch
replaces whole rows. Applying the batches one after another gives each key its accepted row
with the greatest (batch, arrival), so the whole sequence is one `max_by` aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators import keyed as K

KEY = "transaction_id"
REQUIRED = ("transaction_id", "amount")


def accepted_rows(feed: DataFrame, required: tuple[str, ...] = REQUIRED) -> DataFrame:
    return feed.dropna(subset=list(required))


def apply_batches(feed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The keyed table after every batch: one row per surviving key with `columns`."""
    acc = accepted_rows(feed).select("batch", "arrival", KEY, *columns)
    return K.keep_last(acc, key=KEY, order=("batch", "arrival")).select(KEY, *columns)


def batch_metrics(feed: DataFrame) -> DataFrame:
    """Counters per batch applied one at a time: input, null and duplicate drops, inserts (keys
    no earlier batch kept) and updates (keys kept before, even if unchanged)."""
    nulls = F.col(KEY).isNull() | F.col("amount").isNull()
    inputs = feed.groupBy("batch").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count_if(nulls).alias("null_dropped")
    )
    keys = accepted_rows(feed).select("batch", KEY).distinct()
    first = keys.groupBy(KEY).agg(F.min("batch").alias("first_batch"))
    labelled = keys.join(first, KEY).groupBy("batch").agg(
        F.count_if(F.col("batch") == F.col("first_batch")).alias("inserts"),
        F.count_if(F.col("batch") != F.col("first_batch")).alias("updates"),
    )
    out = inputs.join(labelled, "batch", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("input_rows", "null_dropped", "inserts", "updates")}
    return out.select(
        F.col("batch").cast("int").alias("batch"),
        z["input_rows"].alias("input_rows"),
        z["null_dropped"].alias("null_dropped"),
        (z["input_rows"] - z["null_dropped"] - z["inserts"] - z["updates"]).alias("duplicates_dropped"),
        z["inserts"].alias("inserts"),
        z["updates"].alias("updates"),
        (z["inserts"] + z["updates"]).alias("merged_rows"),
    )


def single_batch_metrics(feed: DataFrame) -> DataFrame:
    """Counters when every batch runs as one: corrections then count as duplicates."""
    nulls = F.col(KEY).isNull() | F.col("amount").isNull()
    one = feed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(nulls).alias("null_dropped"),
        F.count_distinct(F.when(~nulls, F.col(KEY))).alias("inserts"),
    )
    return one.select(
        F.col("input_rows").cast("bigint"),
        F.col("null_dropped").cast("bigint"),
        (F.col("input_rows") - F.col("null_dropped") - F.col("inserts")).cast("bigint").alias("duplicates_dropped"),
        F.col("inserts").cast("bigint"),
        F.lit(0).cast("bigint").alias("updates"),
        F.col("inserts").cast("bigint").alias("merged_rows"),
    )


def kpis(keyed: DataFrame, threshold: str = "19") -> DataFrame:
    """Count, exact total as double, mean and high-value count of a keyed table (no flag column)."""
    row = K.kpi_row(keyed.withColumn("processed_flag", F.lit(1)).withColumn("processed_time", F.lit(None).cast("timestamp")), threshold)
    return row.select("total_records_processed", "total_transaction_value", "avg_transaction_value", "anomalous_high_value_count")
