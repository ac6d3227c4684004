"""Keyed-table operators: de-duplication, change classification, upsert and KPIs.

Arrival order decides between rows of one key: within a batch the greatest (file_id, line_no)
wins, across batches the later batch wins. Winners are picked with `max_by` aggregates, which
Spark combines map-side, so a key that holds a large share of all rows never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ("file_id", "line_no")
#: What `kpi_row` and `high_value` read of the keyed table, besides its key.
KPI_COLUMNS = ("amount", "processed_time", "processed_flag")
ALERT_COLUMNS = ("user_id", "amount", "payment")


def keep_last(df: DataFrame, key: str = "transaction_id", order: tuple[str, ...] = ARRIVAL,
              group: tuple[str, ...] = ()) -> DataFrame:
    """One row per key (within each `group`): the row with the greatest `order`."""
    payload = [c for c in df.columns if c not in (*group, key)]
    latest = F.max_by(F.struct(*payload), F.struct(*order)).alias("_row")
    return df.groupBy(*group, key).agg(latest).select(*group, key, "_row.*")


def batch_survivors(accepted: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Per file batch and key: the last accepted line, and how many other accepted lines it drops."""
    return accepted.groupBy("file_id", key).agg(
        F.max("line_no").alias("kept_line_no"),
        (F.count(F.lit(1)) - 1).alias("dropped_lines"),
    )


def classify_batches(survivors: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Label each batch's surviving key an insert (first batch with the key) or an update, with
    the previous batch that wrote the key. Batches apply in file_id order."""
    w = Window.partitionBy(key).orderBy("file_id")
    prev = F.lag("file_id").over(w)
    return survivors.withColumn("previous_file_id", prev).withColumn(
        "change", F.when(F.col("previous_file_id").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    )


def stamp(df: DataFrame, processed_time: Column) -> DataFrame:
    """Processing stamp of the keyed layer."""
    return df.withColumns({"processed_time": processed_time, "processed_flag": F.lit(1).cast("int")})


def kpi_row(keyed: DataFrame, threshold: str = "19") -> DataFrame:
    """KPI row per processed_flag over the keyed table: the decimal total is exact and converted
    to double last; the mean is that double over the count; 'high value' is strictly above the
    threshold. An empty table gives no row."""
    amount = F.col("amount")
    total = F.sum(amount).cast("double")
    return keyed.groupBy("processed_flag").agg(
        F.count(F.lit(1)).alias("total_records_processed"),
        F.max("processed_time").alias("latest_data_freshness"),
        total.alias("total_transaction_value"),
        (total / F.count(F.lit(1))).alias("avg_transaction_value"),
        F.count_if(amount > F.lit(threshold).cast("decimal(18,2)")).cast("bigint").alias("anomalous_high_value_count"),
    )


def high_value(keyed: DataFrame, threshold: str = "19") -> DataFrame:
    """Alert rows: every keyed row whose amount is strictly above the threshold."""
    return keyed.filter(F.col("amount") > F.lit(threshold).cast("decimal(18,2)")).select(
        "transaction_id", "user_id", "amount", "payment"
    )
