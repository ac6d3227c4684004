"""Reference SQL (DuckDB dialect) for the commit-log reports, over a table named `txn_versions`.

Parameters default as in the DataFrame code: the median distinct version, the newest version,
the most rewritten key and the most disruptive MERGE.
"""

from __future__ import annotations

COLS15 = ("transaction_id, user_id, amount, transaction_time, ingestion_time, file_name, file_arrival_time, "
          "processed_time, processed_flag, product_id, payment, credit_card, loyalty_card, cost, quantity")
VALUE14 = ("user_id", "amount", "transaction_time", "ingestion_time", "file_name", "file_arrival_time",
           "processed_time", "processed_flag", "product_id", "payment", "credit_card", "loyalty_card", "cost", "quantity")

PARAMS = """
WITH log AS (SELECT * FROM txn_versions),
mv AS (SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY version) AS v FROM (SELECT DISTINCT version FROM log)),
top AS (SELECT max(version) AS v FROM log)
"""


def _state(bound: str) -> str:
    return f"""(SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY version DESC) AS rn
      FROM log WHERE version <= {bound}) WHERE rn = 1)"""


DIFFERS = " OR ".join(f"cur.{c} IS DISTINCT FROM prev.{c}" for c in VALUE14)

CHANGES = f""",
uniq AS (SELECT DISTINCT * FROM log),
keyed AS (SELECT version, transaction_id, any_value(operation) AS operation,
                 {", ".join(f"any_value({c}) AS {c}" for c in VALUE14)}
          FROM uniq GROUP BY version, transaction_id),
firsts AS (SELECT transaction_id, min(version) AS first_version FROM keyed GROUP BY transaction_id),
paired AS (
  SELECT cur.version, cur.transaction_id, cur.operation, cur.version = f.first_version AS is_new,
         (cur.version = f.first_version) OR ({DIFFERS}) AS changed
  FROM (SELECT *, lag(version) OVER (PARTITION BY transaction_id ORDER BY version) AS pv FROM keyed) cur
  JOIN firsts f USING (transaction_id)
  LEFT JOIN keyed prev ON prev.transaction_id = cur.transaction_id AND prev.version = cur.pv)
"""

SILVER_SNAPSHOT_SQL = PARAMS + f"""
SELECT transaction_id, version AS last_version, {", ".join(VALUE14)} FROM {_state("(SELECT v FROM top)")}
"""

RESTORE_AS_OF_SQL = PARAMS + f"""
SELECT transaction_id, user_id, amount, transaction_time, file_name, processed_time, payment, credit_card,
       loyalty_card, cost, quantity
FROM {_state("(SELECT v FROM mv)")}
"""

RESTORE_AS_OF_TIME_SQL = PARAMS + f""",
t AS (SELECT max(committed_at) AS at_time FROM log WHERE version = (SELECT v FROM mv)),
cut AS (SELECT max(version) AS v FROM log WHERE committed_at <= (SELECT at_time FROM t))
SELECT transaction_id, version AS last_version, user_id, amount, transaction_time, payment
FROM {_state("(SELECT v FROM cut)")}
"""

TABLE_HISTORY_SQL = PARAMS + CHANGES + """
SELECT k.version, m.committed_at, m.operation, CAST(count(*) AS BIGINT) AS keys,
       CAST(count_if(p.is_new) AS BIGINT) AS new_keys, CAST(count(*) - count_if(p.is_new) AS BIGINT) AS rewritten_keys,
       CAST(count_if(p.changed) AS BIGINT) AS changed_keys
FROM keyed k JOIN paired p USING (version, transaction_id)
JOIN (SELECT version, any_value(committed_at) AS committed_at, any_value(operation) AS operation FROM log GROUP BY version) m
  USING (version)
GROUP BY k.version, m.committed_at, m.operation
"""

REWRITE_VALUE_CHANGES_SQL = PARAMS + CHANGES + """
SELECT version, transaction_id, CASE WHEN is_new THEN 'new_key' ELSE 'changed' END AS reason
FROM paired WHERE operation = 'OPTIMIZE' AND changed
"""

REPLAYED_ROWS_SQL = """
WITH c AS (SELECT version, transaction_id, count(*) AS copies FROM txn_versions GROUP BY 1, 2 HAVING count(*) > 1),
d AS (SELECT version, transaction_id, count(*) AS variants FROM (SELECT DISTINCT * FROM txn_versions) GROUP BY 1, 2)
SELECT c.version, c.transaction_id, CAST(c.copies AS BIGINT) AS copies, d.variants = 1 AS identical
FROM c JOIN d USING (version, transaction_id)
"""

REPLAY_COMMITS_SQL = PARAMS + f""",
s AS {_state("(SELECT v FROM top)")},
n AS (SELECT transaction_id, count(DISTINCT version) AS versions_written FROM log GROUP BY 1)
SELECT s.transaction_id, CAST(n.versions_written AS BIGINT) AS versions_written, s.amount, s.user_id, s.payment
FROM s JOIN n USING (transaction_id)
"""

VERSION_DIFF_SQL = PARAMS + f""",
a AS {_state("(SELECT v FROM mv)")},
b AS {_state("(SELECT v FROM top)")}
SELECT b.transaction_id, CASE WHEN a.transaction_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       a.amount AS amount_before, b.amount AS amount_after, b.version AS version_after
FROM b LEFT JOIN a USING (transaction_id)
WHERE a.transaction_id IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in VALUE14)}
"""

CHANGES_SINCE_VERSION_SQL = PARAMS + """
SELECT DISTINCT version, transaction_id, operation, amount, user_id, processed_time
FROM log WHERE version > (SELECT v FROM mv) AND operation <> 'OPTIMIZE'
"""


KPI_METRICS_SQL = PARAMS + f"""
SELECT processed_flag, CAST(count(*) AS BIGINT) AS total_records_processed, max(processed_time) AS latest_data_freshness,
       CAST(sum(amount) AS DOUBLE) AS total_transaction_value, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction_value,
       CAST(count_if(amount > 19) AS BIGINT) AS anomalous_high_value_count
FROM {_state("(SELECT v FROM top)")} GROUP BY processed_flag
"""

HIGH_VALUE_ALERTS_SQL = PARAMS + f"""
SELECT transaction_id, user_id, amount, payment FROM {_state("(SELECT v FROM top)")} WHERE amount > 19
"""

KPI_AS_OF_VERSION_SQL = PARAMS + f"""
SELECT CAST((SELECT v FROM mv) AS BIGINT) AS as_of_version, CAST(count(*) AS BIGINT) AS total_records_processed,
       max(processed_time) AS latest_data_freshness, CAST(sum(amount) AS DOUBLE) AS total_transaction_value,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction_value,
       CAST(count_if(amount > 19) AS BIGINT) AS anomalous_high_value_count
FROM {_state("(SELECT v FROM mv)")} HAVING count(*) > 0
"""

KPI_PER_VERSION_SQL = PARAMS + """,
vs AS (SELECT DISTINCT version AS vat FROM log),
states AS (
  SELECT * FROM (
    SELECT vs.vat, l.*, row_number() OVER (PARTITION BY vs.vat, l.transaction_id ORDER BY l.version DESC) AS rn
    FROM vs JOIN log l ON l.version <= vs.vat) WHERE rn = 1)
SELECT vat AS version, CAST(count(*) AS BIGINT) AS total_records_processed, max(processed_time) AS latest_data_freshness,
       CAST(sum(amount) AS DOUBLE) AS total_transaction_value, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_transaction_value,
       CAST(count_if(amount > 19) AS BIGINT) AS anomalous_high_value_count
FROM states GROUP BY vat
"""

STREAM_KPI_SQL = KPI_METRICS_SQL


def _text(c: str) -> str:
    if c in ("transaction_time", "ingestion_time", "file_arrival_time", "processed_time"):
        return f"strftime(timezone('UTC', {{f}}({c})), '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({{f}}({c}) AS VARCHAR)"


COLUMN_STATS_SQL = PARAMS + f""",
s AS {_state("(SELECT v FROM top)")}
""" + "UNION ALL".join(
    f"""
SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({c}) AS BIGINT) AS null_count,
       CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, {_text(c).format(f='min')} AS min_value,
       {_text(c).format(f='max')} AS max_value
FROM s
""" for c in ("transaction_id", *VALUE14)
)

KEY_AUDIT_TRAIL_SQL = PARAMS + CHANGES + """,
k AS (SELECT transaction_id FROM (SELECT transaction_id, count(DISTINCT version) AS n FROM log GROUP BY 1)
      ORDER BY n DESC, transaction_id LIMIT 1)
SELECT kk.version, m.committed_at, kk.operation, kk.amount, kk.payment, kk.user_id, kk.transaction_time, p.changed
FROM keyed kk JOIN paired p USING (version, transaction_id)
JOIN (SELECT version, any_value(committed_at) AS committed_at FROM log GROUP BY version) m USING (version)
WHERE kk.transaction_id = (SELECT transaction_id FROM k)
"""

RECOVER_BAD_BATCH_SQL = PARAMS + CHANGES + f""",
hist AS (SELECT version, any_value(operation) AS operation, count_if(changed) AS changed_keys FROM paired GROUP BY version),
bad AS (SELECT version AS v FROM hist WHERE operation = 'MERGE' ORDER BY changed_keys DESC, version DESC LIMIT 1),
prior AS (SELECT max(version) AS v FROM log WHERE version < (SELECT v FROM bad))
SELECT transaction_id, CAST((SELECT v FROM prior) AS BIGINT) AS version_restored, user_id, amount, transaction_time,
       payment, file_name
FROM {_state("(SELECT v FROM prior)")}
"""

EXPIRE_HISTORY_SQL = PARAMS + f""",
r AS (SELECT max(version) AS v FROM log
      WHERE committed_at <= (SELECT max(committed_at) FROM log) - INTERVAL 168 HOUR),
folded AS (SELECT * FROM {_state("(SELECT v FROM r)")})
SELECT CAST((SELECT v FROM r) AS BIGINT) AS version, transaction_id, operation, user_id, amount,
       transaction_time, payment, processed_time
FROM folded WHERE (SELECT v FROM r) IS NOT NULL
UNION ALL
SELECT DISTINCT version, transaction_id, operation, user_id, amount, transaction_time, payment, processed_time
FROM log WHERE version > coalesce((SELECT v FROM r), -9223372036854775808)
"""


#: The table's rows as of every version of a log with removals.
_RESTORED_STATES = """
WITH vs AS (SELECT DISTINCT version AS vat FROM txn_restore_log),
log AS (SELECT DISTINCT * FROM txn_restore_log),
states AS (
  SELECT * FROM (
    SELECT vs.vat, l.*, row_number() OVER (PARTITION BY vs.vat, l.transaction_id ORDER BY l.version DESC) AS rn
    FROM vs JOIN log l ON l.version <= vs.vat) WHERE rn = 1 AND NOT removed)
"""

KPI_PER_VERSION_EXACT_FRESHNESS_SQL = _RESTORED_STATES + """
SELECT vs.vat AS version, CAST(count(transaction_id) AS BIGINT) AS total_records_processed, max(processed_time) AS latest_data_freshness,
       CAST(sum(amount) AS DOUBLE) AS total_transaction_value, CAST(sum(amount) AS DOUBLE) / count(transaction_id) AS avg_transaction_value,
       CAST(count_if(amount > 19) AS BIGINT) AS anomalous_high_value_count
FROM vs LEFT JOIN states ON vs.vat = states.vat GROUP BY vs.vat
"""

CHANGE_FEED_WITH_RESTORES_SQL = """
WITH log AS (SELECT DISTINCT version, transaction_id, removed, amount, {'u': user_id, 'a': amount, 't': transaction_time, 'p': payment, 'c': processed_time} AS image FROM txn_restore_log),
steps AS (SELECT *, lag(image) OVER w AS old, coalesce(NOT lag(removed) OVER w, false) AS had FROM log WINDOW w AS (PARTITION BY transaction_id ORDER BY version)),
changes AS (SELECT version, transaction_id, CASE WHEN NOT had THEN 'insert' WHEN removed THEN 'delete' ELSE 'update' END AS change,
            CASE WHEN had THEN old.a END AS amount_before, CASE WHEN NOT removed THEN amount END AS amount_after
            FROM steps WHERE CASE WHEN had AND NOT removed THEN image IS DISTINCT FROM old ELSE had OR NOT removed END)
SELECT *, CAST(coalesce(amount_after, 0) - coalesce(amount_before, 0) AS DECIMAL(18, 2)) AS amount_change FROM changes
"""

VALIDITY_PERIODS_SQL = """
WITH log AS (
  SELECT DISTINCT version, committed_at, transaction_id, removed, user_id, amount, transaction_time, payment,
         {'u': user_id, 'a': amount, 't': transaction_time, 'p': payment, 'gone': removed} AS image FROM txn_restore_log),
steps AS (SELECT *, row_number() OVER w AS n, lag(image) OVER w AS old, lag(removed) OVER w AS was_removed
          FROM log WINDOW w AS (PARTITION BY transaction_id ORDER BY version)),
turns AS (SELECT * FROM steps WHERE n = 1 OR removed <> was_removed OR (NOT removed AND image IS DISTINCT FROM old)),
periods AS (SELECT *, lead(version) OVER w AS to_version, lead(committed_at) OVER w AS valid_to
            FROM turns WINDOW w AS (PARTITION BY transaction_id ORDER BY version))
SELECT transaction_id, version AS from_version, to_version, committed_at AS valid_from, valid_to, user_id, amount, transaction_time, payment
FROM periods WHERE NOT removed
"""
