"""Every report with a fixed answer against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from oracle import compare
from tillflow.operators.versions import greatest_in_state
from tillflow.plans.landing import history
from tillflow.plans.landing import queries as landing
from tillflow.plans.landing import sql as landing_sql
from tillflow.plans.landing.history import restated_days_of, trace_lines_of
from tillflow.plans.landing.view import LandingView
from tillflow.plans.versions import queries as versions
from tillflow.plans.versions import sql as versions_sql

CASES = {
    "feed_rows": (landing.feed_rows, landing_sql.FEED_ROWS_SQL),
    "readable_files": (landing.readable_files, landing_sql.READABLE_FILES_SQL),
    "pending_files": (landing.pending_files, landing_sql.PENDING_FILES_SQL),
    "file_headers": (landing.file_headers, landing_sql.FILE_HEADERS_SQL),
    "unified_schema": (landing.unified_schema, landing_sql.UNIFIED_SCHEMA_SQL),
    "infer_column_types": (landing.infer_column_types, landing_sql.INFER_COLUMN_TYPES_SQL),
    "rescue_bad_values": (landing.rescue_bad_values, landing_sql.RESCUE_BAD_VALUES_SQL),
    "bad_value_counts": (landing.bad_value_counts, landing_sql.BAD_VALUE_COUNTS_SQL),
    "rescue_keyless_rows": (landing.rescue_keyless_rows, landing_sql.RESCUE_KEYLESS_ROWS_SQL),
    "rejected_rows": (landing.rejected_rows, landing_sql.REJECTED_ROWS_SQL),
    "ledger_orphans": (landing.ledger_orphans, landing_sql.LEDGER_ORPHANS_SQL),
    "late_landed_files": (landing.late_landed_files, landing_sql.LATE_LANDED_FILES_SQL),
    "ignored_relandings": (landing.ignored_relandings, landing_sql.IGNORED_RELANDINGS_SQL),
    "map_aliases": (landing.map_aliases, landing_sql.MAP_ALIASES_SQL),
    "fill_missing_columns": (landing.fill_missing_columns, landing_sql.FILL_MISSING_COLUMNS_SQL),
    "dedup_keep_last": (landing.dedup_keep_last, landing_sql.DEDUP_KEEP_LAST_SQL),
    "dedup_any": (landing.dedup_any, landing_sql.DEDUP_ANY_SQL),
    "classify_changes": (landing.classify_changes, landing_sql.CLASSIFY_CHANGES_SQL),
    "late_corrections": (landing.late_corrections, landing_sql.LATE_CORRECTIONS_SQL),
    "header_layouts": (landing.header_layouts, landing_sql.HEADER_LAYOUTS_SQL),
    "align_column_case": (landing.align_column_case, landing_sql.ALIGN_COLUMN_CASE_SQL),
    "drop_unnamed_columns": (landing.drop_unnamed_columns, landing_sql.DROP_UNNAMED_COLUMNS_SQL),
    "trace_lines": (history.trace_lines, landing_sql.TRACE_LINES_SQL),
    "restated_days": (history.restated_days, landing_sql.RESTATED_DAYS_SQL),
    "keyed_changes_view": (landing.keyed_changes_view, landing_sql.KEYED_CHANGES_SQL),
    "silver_run_metrics_view": (landing.silver_run_metrics, landing_sql.SILVER_RUN_METRICS_SQL),
    "silver_snapshot": (versions.silver_snapshot, versions_sql.SILVER_SNAPSHOT_SQL),
    "restore_as_of": (versions.restore_as_of, versions_sql.RESTORE_AS_OF_SQL),
    "restore_as_of_time": (versions.restore_as_of_time, versions_sql.RESTORE_AS_OF_TIME_SQL),
    "table_history": (versions.table_history, versions_sql.TABLE_HISTORY_SQL),
    "expire_history": (versions.expire_history, versions_sql.EXPIRE_HISTORY_SQL),
    "version_diff": (versions.version_diff, versions_sql.VERSION_DIFF_SQL),
    "changes_since_version": (versions.changes_since_version, versions_sql.CHANGES_SINCE_VERSION_SQL),
    "replayed_rows": (versions.replayed_rows, versions_sql.REPLAYED_ROWS_SQL),
    "rewrite_value_changes": (versions.rewrite_value_changes, versions_sql.REWRITE_VALUE_CHANGES_SQL),
    "replay_commits": (versions.replay_commits, versions_sql.REPLAY_COMMITS_SQL),
    "recover_bad_batch": (versions.recover_bad_batch, versions_sql.RECOVER_BAD_BATCH_SQL),
    "kpi_metrics": (versions.kpi_metrics, versions_sql.KPI_METRICS_SQL),
    "high_value_alerts": (versions.high_value_alerts, versions_sql.HIGH_VALUE_ALERTS_SQL),
    "kpi_as_of_version": (versions.kpi_as_of_version, versions_sql.KPI_AS_OF_VERSION_SQL),
    "kpi_per_version": (versions.kpi_per_version, versions_sql.KPI_PER_VERSION_SQL),
    "kpi_per_version_exact_freshness": (versions.kpi_per_version_exact_freshness, versions_sql.KPI_PER_VERSION_EXACT_FRESHNESS_SQL),
    "validity_periods": (versions.validity_periods, versions_sql.VALIDITY_PERIODS_SQL),
    "column_stats": (versions.column_stats, versions_sql.COLUMN_STATS_SQL),
    "key_audit_trail": (versions.key_audit_trail, versions_sql.KEY_AUDIT_TRAIL_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    fn, sql = CASES[name]
    ok, msg = compare(fn(spark, folder), folder, sql)
    assert ok, msg


def test_freshness_of_a_version_forgets_replaced_rows(spark):
    at = lambda second: dt.datetime(2026, 1, 1, 0, 0, second)
    rows = [(2, 1, at(9)), (2, 2, at(3)), (5, 1, at(1)), (5, 1, at(1)), (9, 3, None), (12, 2, at(2)), (12, 3, at(4))]
    log = spark.createDataFrame(rows, "version long, transaction_id long, processed_time timestamp")
    found = {r.version: r.greatest for r in greatest_in_state(log, "processed_time").collect()}
    assert found == {2: at(9), 5: at(3), 9: at(3), 12: at(4)}


def _view(spark, files):
    """Made-up till exports: (day of landing, lines of "key,amount,date") each, numbered from 1."""
    landed = [(i, f"f{i}.csv", dt.datetime(2026, 1, day, 12), 100) for i, (day, _) in enumerate(files, 1)]
    lines = [(i, n, text) for i, (_, rows) in enumerate(files, 1) for n, text in enumerate(["transaction_id,amount,transaction_time", *rows], 1)]
    return LandingView(spark.createDataFrame(landed, "file_id long, path string, modified_at timestamp, size_bytes long"),
                       spark.createDataFrame(lines, "file_id long, line_no int, text string"))


@pytest.mark.parametrize("chunk_lines", [1, 3, 1 << 16])
def test_lines_of_one_key_are_linked_across_chunks(spark, chunk_lines):
    view = _view(spark, [(1, ["7,1.00,", "7,2.00,", "x,1.00,", "7,3.00,", "", "7,4.00,"]), (2, ["8,1.00,", "8,,"]), (3, ["7,5.00,", "7,5.00,"])])
    found = {(r.file_id, r.line_no): (r.outcome, r.next_file_id, r.next_line_no) for r in trace_lines_of(view, chunk_lines).collect()}
    replaced = {(1, 2): (1, 3), (1, 3): (1, 5), (1, 5): (1, 7), (1, 7): (3, 2), (3, 2): (3, 3)}
    for line, following in replaced.items():
        assert found.pop(line) == ("replaced_in_file" if line[0] == following[0] else "replaced_later", *following)
    assert {line: outcome for line, (outcome, *_) in found.items()} == {
        (1, 1): "header", (1, 4): "no_key", (1, 6): "blank", (2, 1): "header", (2, 2): "current", (2, 3): "no_amount", (3, 1): "header", (3, 3): "current"}


def test_days_restated_by_late_rows_corrections_and_moves(spark):
    at = lambda day: f"2026-01-0{day} 10:00:00"
    files = [(1, [f"1,10.00,{at(1)}", f"2,20.00,{at(1)}", "9,1.00,"]), (3, [f"1,11.00,{at(1)}"]), (2, [f"3,5.00,{at(2)}"]),
             (9, [f"2,20.00,{at(2)}", f"4,7.00,{at(1)}", f"3,6.00,{at(2)}", f"3,5.50,{at(2)}"])]
    rows = {r.sales_day.day: tuple(map(float, r[1:])) for r in restated_days_of(_view(spark, files)).collect()}
    assert rows == {1: (2, 31.0, 2, 18.0, -13.0), 2: (1, 5.0, 2, 25.5, 20.5)}
    assert restated_days_of(_view(spark, files[:0] or [(1, [])])).isEmpty()
