"""Reference SQL (DuckDB dialect) for the landing reports, over tables named `landing_files`,
`landing_lines` and `processed_files`. Tests compare each report with its SQL.

The SQL re-derives every rule independently of the DataFrame code: header checks, quoted-field
splitting, aliasing, typing and the last-arrival rule.
"""

from __future__ import annotations

# Shared derivations: file catalog, read files, data lines with fields, typed feed rows.
LANDING_CTES = r"""
WITH
files AS (SELECT file_id, path, modified_at, size_bytes FROM landing_files),
firsts AS (SELECT path, min(file_id) AS first_file_id FROM files GROUP BY path),
hdr AS (SELECT file_id, text AS header_text FROM landing_lines WHERE line_no = 1),
hclean AS (
  SELECT file_id, header_text,
         regexp_replace(CASE WHEN starts_with(header_text, chr(65279)) THEN substr(header_text, 2) ELSE header_text END,
                        '\r$', '') AS clean
  FROM hdr),
hfields AS (
  SELECT file_id, header_text, clean,
         list_transform(
           list_transform(regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"|[^,]*)', 1),
             lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                       THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END),
           lambda x: trim(x)) AS names
  FROM hclean),
catalog0 AS (
  SELECT f.file_id, f.path, f.modified_at, f.size_bytes, fi.first_file_id, h.header_text, h.clean, h.names,
         list_filter(h.names, lambda x: x <> '') AS nonblank
  FROM files f JOIN firsts fi USING (path) LEFT JOIN hfields h USING (file_id)),
catalog1 AS (
  SELECT *,
    CASE WHEN header_text IS NULL THEN 'no_names'
         WHEN instr(clean, chr(0)) > 0 OR instr(clean, chr(65533)) > 0 THEN 'binary'
         WHEN len(nonblank) = 0 THEN 'no_names'
         WHEN len(list_distinct(list_transform(nonblank, lambda x: lower(x)))) < len(nonblank) THEN 'duplicate_names'
    END AS check_failed
  FROM catalog0),
catalog AS (
  SELECT *,
    CASE WHEN NOT ends_with(path, '.csv') THEN 'not_csv'
         WHEN size_bytes = 0 THEN 'empty'
         WHEN file_id <> first_file_id THEN 'known_path'
         WHEN check_failed IS NOT NULL THEN 'quarantined'
         ELSE 'read' END AS status
  FROM catalog1),
readable AS (
  SELECT file_id, path, modified_at, names, list_transform(names, lambda x: lower(x)) AS folded
  FROM catalog WHERE status = 'read'),
dl0 AS (
  SELECT l.file_id, l.line_no, regexp_replace(l.text, '\r$', '') AS text
  FROM landing_lines l JOIN readable r USING (file_id) WHERE l.line_no > 1),
dl AS (
  SELECT d.file_id, d.line_no, d.text, r.path, r.modified_at, r.names, r.folded,
         list_transform(regexp_extract_all(',' || d.text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM dl0 d JOIN readable r USING (file_id) WHERE d.text <> ''),
rawv AS (
  SELECT file_id, line_no, path, modified_at,
    nullif(fields[list_position(folded, 'transaction_id')], '') AS r_transaction_id,
    coalesce(nullif(fields[list_position(folded, 'user_id')], ''), nullif(fields[list_position(folded, 'customer_id')], '')) AS r_user_id,
    coalesce(nullif(fields[list_position(folded, 'amount')], ''), nullif(fields[list_position(folded, 'price')], '')) AS r_amount,
    coalesce(nullif(fields[list_position(folded, 'transaction_time')], ''), nullif(fields[list_position(folded, 'transactional_date')], '')) AS r_time,
    nullif(fields[list_position(folded, 'product_id')], '') AS product_id,
    nullif(fields[list_position(folded, 'payment')], '') AS payment,
    nullif(fields[list_position(folded, 'credit_card')], '') AS credit_card,
    nullif(fields[list_position(folded, 'loyalty_card')], '') AS loyalty_card,
    nullif(fields[list_position(folded, 'cost')], '') AS r_cost,
    nullif(fields[list_position(folded, 'quantity')], '') AS r_quantity
  FROM dl),
feed AS (
  SELECT file_id, line_no, path AS file_name, modified_at AS file_arrival_time,
    CASE WHEN regexp_full_match(trim(r_transaction_id), '[0-9]+') THEN TRY_CAST(trim(r_transaction_id) AS BIGINT) END AS transaction_id,
    CASE WHEN regexp_full_match(trim(r_user_id), '[0-9]+') THEN TRY_CAST(trim(r_user_id) AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(r_amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(r_amount AS DECIMAL(18,2)) END AS amount,
    coalesce(try_strptime(r_time, '%m/%d/%Y %H:%M'), try_strptime(r_time, '%Y-%m-%d %H:%M:%S')) AS transaction_time,
    product_id, payment, credit_card, loyalty_card,
    CASE WHEN regexp_full_match(r_cost, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(r_cost AS DECIMAL(18,2)) END AS cost,
    CASE WHEN regexp_full_match(r_quantity, '[+-]?[0-9]+') THEN TRY_CAST(r_quantity AS INTEGER) END AS quantity
  FROM rawv),
accepted AS (SELECT * FROM feed WHERE transaction_id IS NOT NULL AND amount IS NOT NULL),
line_counts AS (SELECT file_id, count(*) AS data_lines FROM dl GROUP BY file_id),
headers AS (
  SELECT r.file_id, CAST(p.pos AS INTEGER) AS position, r.names[p.pos] AS name, lower(r.names[p.pos]) AS folded
  FROM readable r, LATERAL (SELECT unnest(range(1, len(r.names) + 1)) AS pos) p),
unified AS (
  SELECT arg_min(name, file_id * 100000 + position) AS column_name, folded,
         min(file_id) AS first_file_id, count(DISTINCT file_id) AS files
  FROM headers WHERE name <> '' GROUP BY folded),
survivors AS (
  SELECT file_id, transaction_id, max(line_no) AS kept_line_no, count(*) - 1 AS dropped_lines
  FROM accepted GROUP BY file_id, transaction_id),
classified AS (
  SELECT file_id, transaction_id, kept_line_no,
         lag(file_id) OVER (PARTITION BY transaction_id ORDER BY file_id) AS previous_file_id
  FROM survivors),
silver AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY file_id DESC, line_no DESC) AS rn FROM accepted)
  WHERE rn = 1)
"""

# Field-level view used by the rescue reports: one row per field with its column and type.
FIELD_CTES = r""",
fields_x AS (
  SELECT d.file_id, d.line_no, CAST(p.pos AS INTEGER) AS position, d.fields[p.pos] AS raw,
         coalesce(d.folded[p.pos], '') AS folded
  FROM dl d, LATERAL (SELECT unnest(range(1, len(d.fields) + 1)) AS pos) p),
hinted AS (
  SELECT * FROM (VALUES
    ('transaction_id', 'bigint'), ('customer_id', 'bigint'), ('user_id', 'bigint'),
    ('price', 'decimal(18,2)'), ('amount', 'decimal(18,2)'), ('cost', 'decimal(18,2)'),
    ('quantity', 'int'), ('transactional_date', 'timestamp'), ('transaction_time', 'timestamp'),
    ('product_id', 'string'), ('payment', 'string'), ('credit_card', 'string'), ('loyalty_card', 'string')
  ) AS t(folded, data_type)),
inferred AS (
  SELECT folded,
    bool_and(regexp_full_match(trim(raw), '[0-9]+') AND TRY_CAST(trim(raw) AS BIGINT) IS NOT NULL) AS all_bigint,
    bool_and(regexp_full_match(trim(raw), '[+-]?[0-9]+(\.[0-9]+)?')) AS all_double
  FROM fields_x WHERE folded <> '' AND raw <> '' GROUP BY folded),
types AS (
  SELECT u.column_name, u.folded,
    coalesce(h.data_type, CASE WHEN i.all_bigint THEN 'bigint' WHEN i.all_double THEN 'double' END, 'string') AS data_type
  FROM unified u LEFT JOIN hinted h USING (folded) LEFT JOIN inferred i USING (folded)),
misfits AS (
  SELECT x.file_id, x.line_no,
    CASE WHEN x.folded = '' THEN '_surplus_' || CAST(x.position AS VARCHAR) ELSE t.column_name END AS column_name,
    x.raw AS raw_value
  FROM fields_x x LEFT JOIN types t USING (folded)
  WHERE x.raw <> '' AND (
    x.folded = ''
    OR (t.data_type = 'bigint' AND NOT coalesce(regexp_full_match(trim(x.raw), '[0-9]+') AND TRY_CAST(trim(x.raw) AS BIGINT) IS NOT NULL, false))
    OR (t.data_type = 'double' AND NOT regexp_full_match(trim(x.raw), '[+-]?[0-9]+(\.[0-9]+)?'))
    OR (t.data_type = 'decimal(18,2)' AND NOT coalesce(regexp_full_match(x.raw, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(x.raw AS DECIMAL(18,2)) IS NOT NULL, false))
    OR (t.data_type = 'int' AND NOT coalesce(regexp_full_match(x.raw, '[+-]?[0-9]+') AND TRY_CAST(x.raw AS INTEGER) IS NOT NULL, false))
    OR (t.data_type = 'timestamp' AND coalesce(try_strptime(x.raw, '%m/%d/%Y %H:%M'), try_strptime(x.raw, '%Y-%m-%d %H:%M:%S')) IS NULL)
  ))
"""

FEED_ROWS_SQL = LANDING_CTES + "SELECT * FROM feed"

READABLE_FILES_SQL = LANDING_CTES + """
SELECT c.file_id, c.path AS file_name, c.modified_at AS file_arrival_time, c.status,
       CAST(CASE WHEN c.status = 'read' THEN coalesce(lc.data_lines, 0) ELSE 0 END AS BIGINT) AS data_lines
FROM catalog c LEFT JOIN line_counts lc USING (file_id)
"""

PENDING_FILES_SQL = """
WITH f AS (SELECT path, arg_min(file_id, file_id) AS file_id, arg_min(modified_at, file_id) AS modified_at,
                  arg_min(size_bytes, file_id) AS size_bytes FROM landing_files GROUP BY path)
SELECT file_id, path, modified_at FROM f
WHERE ends_with(path, '.csv') AND size_bytes > 0 AND path NOT IN (SELECT path FROM processed_files)
"""

LEDGER_ORPHANS_SQL = """
SELECT path, processed_at FROM processed_files WHERE path NOT IN (SELECT path FROM landing_files)
"""

QUARANTINE_FILES_SQL = LANDING_CTES + """
SELECT file_id, path, check_failed AS reason FROM catalog WHERE status = 'quarantined'
"""

FILE_HEADERS_SQL = LANDING_CTES + "SELECT file_id, position, name, folded FROM headers WHERE name <> ''"

UNIFIED_SCHEMA_SQL = LANDING_CTES + "SELECT column_name, first_file_id, CAST(files AS BIGINT) AS files FROM unified"

INFER_COLUMN_TYPES_SQL = LANDING_CTES + FIELD_CTES + """
SELECT t.column_name, t.data_type, CAST(count(m.raw_value) AS BIGINT) AS nonfit
FROM types t LEFT JOIN misfits m ON m.column_name = t.column_name
GROUP BY t.column_name, t.data_type
"""

RESCUE_BAD_VALUES_SQL = LANDING_CTES + FIELD_CTES + "SELECT file_id, line_no, column_name, raw_value FROM misfits"

BAD_VALUE_COUNTS_SQL = LANDING_CTES + FIELD_CTES + """
SELECT column_name, CAST(count(*) AS BIGINT) AS bad_values, CAST(count(DISTINCT file_id) AS BIGINT) AS files,
       min(raw_value) AS example
FROM misfits GROUP BY column_name
"""

RESCUE_KEYLESS_ROWS_SQL = LANDING_CTES + """
SELECT d.file_id, d.line_no, d.text AS raw_line,
  CASE WHEN list_position(d.folded, 'transaction_id') IS NULL THEN 'no_key_column'
       WHEN nullif(d.fields[list_position(d.folded, 'transaction_id')], '') IS NULL THEN 'empty_key'
       ELSE 'bad_key' END AS reason
FROM dl d JOIN feed f USING (file_id, line_no) WHERE f.transaction_id IS NULL
"""

REJECTED_ROWS_SQL = LANDING_CTES + """
SELECT file_id, line_no, CASE WHEN transaction_id IS NULL THEN 'no_key' ELSE 'no_amount' END AS reason
FROM feed WHERE transaction_id IS NULL OR amount IS NULL
"""

MAP_ALIASES_SQL = LANDING_CTES + """,
pairs AS (SELECT * FROM (VALUES ('user_id', 'customer_id'), ('amount', 'price'), ('transaction_time', 'transactional_date')) AS t(target, alias))
SELECT r.file_id, p.target AS target_column,
  CASE WHEN list_position(r.folded, p.target) IS NOT NULL AND list_position(r.folded, p.alias) IS NOT NULL THEN 'both'
       WHEN list_position(r.folded, p.target) IS NOT NULL THEN 'target' ELSE 'alias' END AS source
FROM readable r CROSS JOIN pairs p
WHERE list_position(r.folded, p.target) IS NOT NULL OR list_position(r.folded, p.alias) IS NOT NULL
"""

FILL_MISSING_COLUMNS_SQL = LANDING_CTES + """,
wanted AS (SELECT * FROM (VALUES ('transaction_id', NULL), ('user_id', 'customer_id'), ('amount', 'price'),
  ('transaction_time', 'transactional_date'), ('product_id', NULL), ('payment', NULL), ('credit_card', NULL),
  ('loyalty_card', NULL), ('cost', NULL), ('quantity', NULL)) AS t(name, alias))
SELECT r.file_id, w.name AS column_name
FROM readable r CROSS JOIN wanted w
WHERE list_position(r.folded, w.name) IS NULL AND (w.alias IS NULL OR list_position(r.folded, w.alias) IS NULL)
"""

DEDUP_KEEP_LAST_SQL = LANDING_CTES + """
SELECT file_id, transaction_id, kept_line_no, CAST(dropped_lines AS BIGINT) AS dropped_lines FROM survivors
"""

DEDUP_ANY_SQL = LANDING_CTES + """
SELECT file_id, transaction_id, CAST(count(*) AS BIGINT) AS lines FROM accepted GROUP BY file_id, transaction_id
"""

CLASSIFY_CHANGES_SQL = LANDING_CTES + """
SELECT file_id, transaction_id, kept_line_no AS line_no,
       CASE WHEN previous_file_id IS NULL THEN 'insert' ELSE 'update' END AS change, previous_file_id
FROM classified
"""

SILVER_RUN_METRICS_SQL = LANDING_CTES + """,
per_file AS (SELECT file_id, count(*) AS input_rows,
                    count_if(transaction_id IS NULL OR amount IS NULL) AS null_dropped FROM feed GROUP BY file_id),
outcome AS (SELECT file_id, count_if(previous_file_id IS NULL) AS inserts, count_if(previous_file_id IS NOT NULL) AS updates
            FROM classified GROUP BY file_id)
SELECT r.file_id,
  CAST(coalesce(p.input_rows, 0) AS BIGINT) AS input_rows,
  CAST(coalesce(p.null_dropped, 0) AS BIGINT) AS null_dropped,
  CAST(coalesce(p.input_rows, 0) - coalesce(p.null_dropped, 0) - coalesce(o.inserts, 0) - coalesce(o.updates, 0) AS BIGINT) AS duplicates_dropped,
  CAST(coalesce(o.inserts, 0) AS BIGINT) AS inserts,
  CAST(coalesce(o.updates, 0) AS BIGINT) AS updates,
  CAST(coalesce(o.inserts, 0) + coalesce(o.updates, 0) AS BIGINT) AS merged_rows
FROM readable r LEFT JOIN per_file p USING (file_id) LEFT JOIN outcome o USING (file_id)
"""

LATE_CORRECTIONS_SQL = LANDING_CTES + """,
w AS (SELECT transaction_id, file_id AS wf, line_no AS wl, transaction_time AS wt FROM silver),
older AS (
  SELECT a.transaction_id, max(a.transaction_time) AS newest_replaced_time
  FROM accepted a JOIN w USING (transaction_id)
  WHERE a.file_id < w.wf OR (a.file_id = w.wf AND a.line_no < w.wl)
  GROUP BY a.transaction_id)
SELECT w.transaction_id, w.wf AS winner_file_id, w.wl AS winner_line_no, w.wt AS winner_time, o.newest_replaced_time
FROM w JOIN older o USING (transaction_id)
WHERE w.wt IS NOT NULL AND o.newest_replaced_time > w.wt
"""

HEADER_LAYOUTS_SQL = LANDING_CTES + """,
lay AS (SELECT r.file_id, array_to_string(list_filter(r.folded, lambda x: x <> ''), ',') AS layout, coalesce(lc.data_lines, 0) AS n
        FROM readable r LEFT JOIN line_counts lc USING (file_id))
SELECT layout, CAST(count(*) AS BIGINT) AS files, CAST(sum(n) AS BIGINT) AS data_lines,
       min(file_id) AS first_file_id, max(file_id) AS last_file_id
FROM lay GROUP BY layout
"""

ALIGN_COLUMN_CASE_SQL = LANDING_CTES + """
SELECT h.file_id, h.position, h.name, u.column_name AS stored_name
FROM headers h JOIN unified u USING (folded) WHERE h.name <> '' AND h.name <> u.column_name
"""

DROP_UNNAMED_COLUMNS_SQL = LANDING_CTES + """
SELECT h.file_id, h.position,
  CAST((SELECT count(*) FROM dl d WHERE d.file_id = h.file_id AND coalesce(d.fields[h.position], '') <> '') AS BIGINT) AS "values"
FROM headers h WHERE h.name = ''
"""

INGEST_FROM_LEDGER_SQL = LANDING_CTES + """
SELECT c.file_id, c.path, c.status,
       CAST(CASE WHEN c.status = 'read' THEN coalesce(lc.data_lines, 0) ELSE 0 END AS BIGINT) AS rows_appended
FROM catalog c LEFT JOIN line_counts lc USING (file_id)
WHERE ends_with(c.path, '.csv') AND c.file_id = c.first_file_id AND c.path NOT IN (SELECT path FROM processed_files)
"""

LATE_LANDED_FILES_SQL = """
WITH f AS (SELECT file_id, path, modified_at,
                  max(modified_at) OVER (ORDER BY file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
           FROM landing_files)
SELECT file_id, path, modified_at, prior_max,
       (epoch_us(prior_max) - epoch_us(modified_at)) / 86400000000.0 AS lag_days
FROM f WHERE (epoch_us(prior_max) - epoch_us(modified_at)) / 86400000000.0 > 7
"""

IGNORED_RELANDINGS_SQL = """
WITH firsts AS (SELECT path, min(file_id) AS first_file_id FROM landing_files GROUP BY path),
later AS (SELECT f.file_id, f.path, fi.first_file_id FROM landing_files f JOIN firsts fi USING (path) WHERE f.file_id <> fi.first_file_id),
mine AS (SELECT l.file_id, l.line_no, l.text FROM landing_lines l WHERE l.file_id IN (SELECT file_id FROM later)),
theirs AS (SELECT la.file_id, l.line_no, l.text FROM later la JOIN landing_lines l ON l.file_id = la.first_file_id),
diffs AS (
  SELECT coalesce(m.file_id, t.file_id) AS file_id, count(*) AS n
  FROM mine m FULL OUTER JOIN theirs t ON m.file_id = t.file_id AND m.line_no = t.line_no
  WHERE m.text IS DISTINCT FROM t.text GROUP BY 1),
counts AS (SELECT file_id, count(*) AS n FROM mine WHERE line_no > 1 AND regexp_replace(text, '\r$', '') <> '' GROUP BY file_id)
SELECT la.file_id, la.path, la.first_file_id, CAST(coalesce(c.n, 0) AS BIGINT) AS data_lines, coalesce(d.n, 0) = 0 AS same_content
FROM later la LEFT JOIN diffs d USING (file_id) LEFT JOIN counts c USING (file_id)
"""

# Keyed table after all layers, without its run-clock columns.
SILVER_FIXED_SQL = LANDING_CTES + """
SELECT transaction_id, user_id, amount, transaction_time, file_name, file_arrival_time, processed_flag_one AS processed_flag,
       product_id, payment, credit_card, loyalty_card, cost, quantity
FROM (SELECT *, 1 AS processed_flag_one FROM silver)
"""

RESUME_AFTER_STOP_SQL = LANDING_CTES + """
SELECT transaction_id, user_id, amount, transaction_time, file_name, file_arrival_time, payment FROM silver
"""

STREAM_SILVER_MERGE_SQL = LANDING_CTES + """
SELECT transaction_id, user_id, amount, transaction_time, file_name, payment, 1 AS processed_flag FROM silver
"""

LANDING_ALERTS_SQL = LANDING_CTES + """
SELECT transaction_id, user_id, amount, payment FROM silver WHERE amount > 19
"""

BRONZE_INGEST_SQL = LANDING_CTES + FIELD_CTES + """,
keyless AS (SELECT file_id, line_no FROM feed WHERE transaction_id IS NULL),
rescued_lines AS (SELECT DISTINCT file_id, line_no FROM misfits UNION SELECT file_id, line_no FROM keyless),
rescued_per_file AS (SELECT file_id, count(*) AS n FROM rescued_lines GROUP BY file_id)
SELECT c.file_id, c.path AS file_name,
  CASE WHEN c.status = 'read' THEN 'ingested' WHEN c.status = 'quarantined' THEN 'quarantined' ELSE 'skipped' END AS status,
  CAST(CASE WHEN c.status = 'read' THEN coalesce(lc.data_lines, 0) ELSE 0 END AS BIGINT) AS rows_appended,
  CAST(CASE WHEN c.status = 'read' THEN coalesce(r.n, 0) ELSE 0 END AS BIGINT) AS rescued_rows
FROM catalog c LEFT JOIN line_counts lc USING (file_id) LEFT JOIN rescued_per_file r USING (file_id)
"""

KEYED_CHANGES_SQL = LANDING_CTES + """,
surv AS (
  SELECT * FROM (
    SELECT file_id, line_no, transaction_id, amount, payment,
           row_number() OVER (PARTITION BY file_id, transaction_id ORDER BY line_no DESC) AS rn
    FROM accepted) WHERE rn = 1),
ordered AS (
  SELECT file_id, transaction_id, amount, payment,
         lag(file_id) OVER w AS prev_file, lag(amount) OVER w AS amount_before, lag(payment) OVER w AS payment_before
  FROM surv WINDOW w AS (PARTITION BY transaction_id ORDER BY file_id))
SELECT file_id, transaction_id, CASE WHEN prev_file IS NULL THEN 'insert' ELSE 'update' END AS change,
       amount_before, amount AS amount_after, payment_before, payment AS payment_after,
       CAST(amount - coalesce(amount_before, 0) AS DECIMAL(18,2)) AS sign_amount
FROM ordered
"""

LAYER_STATUS_SQL = LANDING_CTES + """
SELECT CAST((SELECT count(*) FROM catalog WHERE status = 'read') AS BIGINT) AS files_processed,
       CAST((SELECT count(*) FROM feed) AS BIGINT) AS bronze_rows,
       CAST((SELECT count(*) FROM silver) AS BIGINT) AS silver_rows,
       round(CAST((SELECT sum(amount) FROM silver) AS DOUBLE), 2) AS total_value,
       round(CAST((SELECT sum(amount) FROM silver) AS DOUBLE) / (SELECT count(*) FROM silver), 2) AS avg_value,
       CAST((SELECT count_if(amount > 19) FROM silver) AS BIGINT) AS high_value_count
"""

IDEMPOTENT_RERUN_SQL = LANDING_CTES + """
SELECT * FROM (VALUES
  ('bronze', (SELECT count(*) FROM feed)),
  ('silver', (SELECT count(*) FROM silver)),
  ('gold', (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM silver)),
  ('alerts', (SELECT count(*) FROM silver WHERE amount > 19)),
  ('file_ledger', (SELECT count(*) FROM catalog WHERE status IN ('read', 'quarantined')))
) AS t(table_name, n_rows)
"""

COMPACT_RAW_TABLE_SQL = LANDING_CTES + FIELD_CTES + """,
rescued_lines AS (SELECT DISTINCT file_id, line_no FROM misfits)
SELECT f.file_id, f.line_no, f.file_name, f.transaction_id,
       (f.transaction_id IS NULL OR r.file_id IS NOT NULL) AS rescued
FROM feed f LEFT JOIN rescued_lines r USING (file_id, line_no)
"""


TRACE_LINES_SQL = LANDING_CTES + """,
following AS (
  SELECT file_id, line_no, lead(file_id) OVER w AS next_file_id, lead(line_no) OVER w AS next_line_no
  FROM accepted WINDOW w AS (PARTITION BY transaction_id ORDER BY file_id, line_no))
SELECT l.file_id, l.line_no,
       CASE WHEN c.file_id IS NULL THEN 'no_file' WHEN c.status <> 'read' THEN c.status WHEN l.line_no = 1 THEN 'header'
            WHEN f.file_id IS NULL THEN 'blank' WHEN f.transaction_id IS NULL THEN 'no_key' WHEN f.amount IS NULL THEN 'no_amount'
            WHEN n.next_file_id IS NULL THEN 'current' WHEN n.next_file_id = l.file_id THEN 'replaced_in_file'
            ELSE 'replaced_later' END AS outcome,
       n.next_file_id, n.next_line_no
FROM landing_lines l LEFT JOIN catalog c USING (file_id) LEFT JOIN feed f USING (file_id, line_no) LEFT JOIN following n USING (file_id, line_no)
"""

#: The day on which a daily run finds each file.
_RUN_DATES = """,
run_dates AS (SELECT file_id, CAST(max(modified_at) OVER (ORDER BY file_id) AS DATE) AS run_date FROM files)"""

RESTATED_DAYS_SQL = LANDING_CTES + _RUN_DATES + """,
dated AS (SELECT a.*, r.run_date, CAST(a.transaction_time AS DATE) AS own_day FROM accepted a JOIN run_dates r USING (file_id)),
days AS (SELECT DISTINCT own_day AS sales_day FROM dated WHERE own_day IS NOT NULL),
closed AS (
  SELECT sales_day, count(*) AS n, sum(amount) AS total FROM (
    SELECT d.sales_day, x.own_day, x.amount,
           row_number() OVER (PARTITION BY d.sales_day, x.transaction_id ORDER BY x.file_id DESC, x.line_no DESC) AS rn
    FROM days d JOIN dated x ON x.run_date <= d.sales_day + 2)
  WHERE rn = 1 AND own_day = sales_day GROUP BY sales_day),
final AS (
  SELECT CAST(transaction_time AS DATE) AS sales_day, count(*) AS n, sum(amount) AS total
  FROM silver WHERE transaction_time IS NOT NULL GROUP BY 1)
SELECT sales_day, CAST(coalesce(c.n, 0) AS BIGINT) AS closed_records, CAST(coalesce(c.total, 0) AS DECIMAL(28,2)) AS closed_value,
       CAST(coalesce(f.n, 0) AS BIGINT) AS final_records, CAST(coalesce(f.total, 0) AS DECIMAL(28,2)) AS final_value,
       CAST(coalesce(f.total, 0) - coalesce(c.total, 0) AS DECIMAL(28,2)) AS restated_value
FROM closed c FULL JOIN final f USING (sales_day)
"""

REBUILD_WITHOUT_FILES_SQL = LANDING_CTES + """,
bad AS (SELECT r.file_id FROM readable r LEFT JOIN accepted a USING (file_id) GROUP BY 1 ORDER BY count(a.line_no) DESC, 1 LIMIT 1),
good AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY file_id DESC, line_no DESC) AS rn
  FROM accepted WHERE file_id NOT IN (SELECT file_id FROM bad))
SELECT g.transaction_id, g.user_id, g.amount, g.transaction_time, g.file_name, g.payment,
       s.file_id IN (SELECT file_id FROM bad) AS reverted
FROM good g JOIN silver s USING (transaction_id) WHERE g.rn = 1
"""

STREAM_SILVER_MERGE_RETRY_SQL = LANDING_CTES + """
SELECT transaction_id, user_id, amount, transaction_time, file_name, payment, CAST(1 AS INTEGER) AS processed_flag,
       transaction_id IN (SELECT transaction_id FROM accepted WHERE file_id = (SELECT min(file_id) FROM accepted)) AS replayed,
       false AS changed
FROM silver
"""


def drain_in_bounded_batches_sql(n: int = 4) -> str:
    """Batches of n read-or-quarantined files in file_id order."""
    return LANDING_CTES + f""",
eligible AS (
  SELECT c.file_id, CASE WHEN c.status = 'read' THEN coalesce(lc.data_lines, 0) ELSE 0 END AS n_rows,
         row_number() OVER (ORDER BY c.file_id) - 1 AS k
  FROM catalog c LEFT JOIN line_counts lc USING (file_id) WHERE c.status IN ('read', 'quarantined'))
SELECT CAST(k // {int(n)} AS BIGINT) AS batch_id, CAST(count(*) AS BIGINT) AS files, min(file_id) AS first_file_id,
       max(file_id) AS last_file_id, CAST(sum(n_rows) AS BIGINT) AS rows
FROM eligible GROUP BY k // {int(n)}
"""


def idempotent_rerun_sql() -> str:
    return "SELECT table_name, CAST(n_rows AS BIGINT) AS rows_first, CAST(n_rows AS BIGINT) AS rows_second, " \
           "CAST(0 AS BIGINT) AS changed_rows FROM (" + IDEMPOTENT_RERUN_SQL + ")"
