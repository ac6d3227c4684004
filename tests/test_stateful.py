"""The layer jobs over the landing tables against reference SQL, on clean and odd tables."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import compare
from tillflow.plans import runs
from tillflow.plans.landing import queries as landing
from tillflow.plans.landing import sql as landing_sql
from tillflow.sources import fs
from tillflow.streaming import queries as streaming
from tillflow.streaming.kpi import LOG_CHANGE_SCHEMA, kpi_from_changes, log_to_changes

SILVER_FIXED = ["transaction_id", "user_id", "amount", "transaction_time", "file_name", "file_arrival_time",
                "processed_flag", "product_id", "payment", "credit_card", "loyalty_card", "cost", "quantity"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silver_upsert_fixed_columns(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    df = runs.silver_upsert(spark, folder)
    assert df.filter("processed_time IS NULL OR ingestion_time IS NULL").count() == 0
    ok, msg = compare(df.select(*SILVER_FIXED), folder, landing_sql.SILVER_FIXED_SQL)
    assert ok, msg


@pytest.mark.parametrize("n", [1, 7])
def test_outcome_does_not_depend_on_batch_size(spark, data_root, n):
    folder = os.path.join(data_root, "sf0.001")
    ok, msg = compare(runs.stream_silver_merge(spark, folder, files_per_batch=n), folder, landing_sql.STREAM_SILVER_MERGE_SQL)
    assert ok, msg


def test_stream_gold_equals_batch_gold(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    streamed = streaming.stream_gold_from_landing(spark, folder).first()
    batch = runs.gold_refresh(spark, folder).first()
    for c in ("total_records_processed", "anomalous_high_value_count"):
        assert streamed[c] == batch[c]
    assert abs(streamed["total_transaction_value"] - batch["total_transaction_value"]) < 1e-6


def _log(spark, rows):
    """A made-up commit log: (version, key, amount, removed, second of processing) each."""
    log = spark.createDataFrame(rows, "version long, transaction_id long, amount decimal(18,2), removed boolean, second long")
    return log.select("version", "transaction_id", "amount", "removed", F.timestamp_seconds("second").alias("processed_time"))


FIRST = [(1, 1, Decimal("5.00"), False, 10), (1, 2, Decimal("30.00"), False, 20), (3, 2, Decimal("30.00"), False, 20), (3, 1, Decimal("25.00"), False, 9)]
LATER = [(4, 2, Decimal("30.00"), True, 20), (6, 2, Decimal("31.00"), False, 8), (6, 2, Decimal("31.00"), False, 8), (7, 3, Decimal("1.00"), True, 30)]


def _changes(spark, folder):
    rows = spark.read.schema(LOG_CHANGE_SCHEMA).parquet(folder).orderBy("version", "transaction_id").collect()
    return [(r.version, r.transaction_id, r.change, r.amount_before and int(r.amount_before), r.amount_after and int(r.amount_after)) for r in rows]


@pytest.mark.parametrize("per_trigger", [1, 100])
def test_changes_and_kpis_after_a_restart(spark, tmp_path, per_trigger):
    work = str(tmp_path / "work")
    log_to_changes(_log(spark, FIRST), work, per_trigger)
    kpi = kpi_from_changes(spark, os.path.join(work, "changes"), LOG_CHANGE_SCHEMA, work).first()
    assert (kpi.total_records_processed, kpi.total_transaction_value, kpi.latest_data_freshness.second) == (2, 55.0, 20)
    folder = log_to_changes(_log(spark, FIRST + LATER), work, per_trigger)
    assert _changes(spark, folder) == [(1, 1, "insert", None, 5), (1, 2, "insert", None, 30), (3, 1, "update", 5, 25), (4, 2, "delete", 30, None), (6, 2, "insert", None, 31)]
    kpi = kpi_from_changes(spark, folder, LOG_CHANGE_SCHEMA, work).first()
    assert (kpi.total_records_processed, kpi.total_transaction_value, kpi.anomalous_high_value_count) == (2, 56.0, 2)
    assert kpi.latest_data_freshness.second == 9  # the row of second 20 was removed


def test_streamed_changes_survive_a_stop_between_state_and_changes(spark, tmp_path, monkeypatch):
    work, log, rename = str(tmp_path / "work"), _log(spark, FIRST[:2]), fs.rename

    def stops(session, source, target):
        if "/changes/" in target:
            raise RuntimeError("stopped for the test")
        rename(session, source, target)

    monkeypatch.setattr(fs, "rename", stops)
    with pytest.raises(Exception, match="stopped for the test"):
        log_to_changes(log, work)
    monkeypatch.setattr(fs, "rename", rename)
    assert _changes(spark, log_to_changes(log, work)) == [(1, 1, "insert", None, 5), (1, 2, "insert", None, 30)]


def test_a_long_log_is_read_in_few_triggers(spark, tmp_path):
    log, triggers = _log(spark, [(v, v % 2, Decimal(v), False, v) for v in range(1, 8)]), []
    folder = log_to_changes(log, str(tmp_path / "work"), 1, after_trigger=lambda: triggers.append(1))
    assert len(triggers) == 3  # versions 1, 2 to 3 and 4 to 7
    assert _changes(spark, folder) == [(v, v % 2, "insert" if v < 3 else "update", None if v < 3 else v - 2, v) for v in range(1, 8)]


def test_the_kpi_state_is_kept_by_few_tasks(spark, tmp_path):
    work, usual = str(tmp_path / "work"), spark.conf.get("spark.sql.shuffle.partitions")
    folder = log_to_changes(_log(spark, FIRST), work)
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        assert kpi_from_changes(spark, folder, LOG_CHANGE_SCHEMA, work).first().total_transaction_value == 55.0
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    state = os.path.join(work, "_checkpoints", "kpi", "state", "0")
    assert len([name for name in os.listdir(state) if name.isdigit()]) == 8
