"""History, time travel, audits and KPIs of the keyed table, computed from its commit log.

Each public function takes a SparkSession and the folder holding `txn_versions.parquet`; the
`*_of` variants take the log DataFrame, so they serve both a given log and a store written by
`tillflow.operators.store.KeyedTable`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import KEYED_NAMES, MIN_RETENTION_HOURS
from tillflow.operators import keyed as K
from tillflow.operators import versions as V
from tillflow.operators.store import KeyedTable
from tillflow.session import new_run_folder
from tillflow.sources import fs, tables

STATE_COLUMNS = ("transaction_id", "last_version", *V.VALUE_COLUMNS)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.version_log(spark, folder)


def _max_version(log: DataFrame) -> int | None:
    return log.agg(F.max("version")).first()[0]


# ---------------------------------------------------------------- states


def silver_snapshot_of(log: DataFrame) -> DataFrame:
    return V.state_as_of(log).select(*STATE_COLUMNS)


def silver_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table's current state: per key its row from the highest version."""
    return silver_snapshot_of(_log(spark, folder))


def restore_rows_of(log: DataFrame, version: int) -> DataFrame:
    return V.state_as_of(log, version).select(
        "transaction_id", "user_id", "amount", "transaction_time", "file_name", "processed_time",
        "payment", "credit_card", "loyalty_card", "cost", "quantity",
    )


def restore_as_of_time_of(log: DataFrame, at: _dt.datetime) -> DataFrame:
    """State as of the highest version committed at or before `at`; empty when there is none."""
    version = log.filter(F.col("committed_at") <= F.lit(at)).agg(F.max("version")).first()[0]
    return V.state_as_of(log.filter(F.col("version") <= F.lit(version))).select(
        "transaction_id", "last_version", "user_id", "amount", "transaction_time", "payment"
    )


def version_diff_of(log: DataFrame, v1: int, v2: int) -> DataFrame:
    """Keys inserted or changed between the states as of v1 and v2, in one pass over the log."""
    image = F.struct(F.col("version").alias("version"), V.row_image().alias("img"))
    states = log.filter(F.col("version") <= F.lit(v2)).groupBy("transaction_id").agg(
        F.max_by(image, F.when(F.col("version") <= F.lit(v1), F.col("version"))).alias("a"),
        F.max_by(image, F.col("version")).alias("b"),
    )
    change = F.when(F.col("a").isNull(), F.lit("insert")).when(
        ~F.col("a.img").eqNullSafe(F.col("b.img")), F.lit("update")
    )
    return states.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "transaction_id",
        "change",
        F.col("a.img.amount").alias("amount_before"),
        F.col("b.img.amount").alias("amount_after"),
        F.col("b.version").alias("version_after"),
    )


# ---------------------------------------------------------------- history and audits


def table_history_of(log: DataFrame) -> DataFrame:
    per_key = V.per_version_key_changes(log)
    counts = per_key.groupBy("version").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if("is_new").alias("new_keys"),
        F.count_if("changed").alias("changed_keys"),
    )
    meta = log.groupBy("version").agg(F.first("committed_at").alias("committed_at"), F.first("operation").alias("operation"))
    return meta.join(counts, "version").select(
        "version", "committed_at", "operation", "keys", "new_keys",
        (F.col("keys") - F.col("new_keys")).alias("rewritten_keys"), "changed_keys",
    )


def table_history(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table's versions with time, operation and key counts, to locate a bad batch."""
    return table_history_of(_log(spark, folder))


def replayed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(version, key) pairs written more than once, and whether the copies agree."""
    log = _log(spark, folder)
    whole = F.struct(*[F.col(c) for c in log.columns])
    return (
        log.groupBy("version", "transaction_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("_variants"))
        .filter(F.col("copies") > 1)
        .select("version", "transaction_id", "copies", (F.col("_variants") == 1).alias("identical"))
    )


def rewrite_value_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that a file-rewrite (OPTIMIZE) commit introduced or altered; empty when all rewrites
    preserved values."""
    per_key = V.per_version_key_changes(_log(spark, folder))
    return per_key.filter((F.col("operation") == "OPTIMIZE") & F.col("changed")).select(
        "version", "transaction_id",
        F.when(F.col("is_new"), F.lit("new_key")).otherwise(F.lit("changed")).alias("reason"),
    )


def key_audit_trail_of(log: DataFrame, key: int) -> DataFrame:
    rows = log.filter(F.col("transaction_id") == F.lit(key))
    flagged = V.with_changes(rows)
    return flagged.groupBy("version").agg(
        F.first("committed_at").alias("committed_at"),
        F.first("operation").alias("operation"),
        F.first("amount").alias("amount"),
        F.first("payment").alias("payment"),
        F.first("user_id").alias("user_id"),
        F.first("transaction_time").alias("transaction_time"),
        F.coalesce(F.bool_or("changed"), F.lit(False)).alias("changed"),
    )


def changes_since_of(log: DataFrame, version: int) -> DataFrame:
    rows = log.filter((F.col("version") > F.lit(version)) & (F.col("operation") != "OPTIMIZE"))
    return rows.groupBy("version", "transaction_id").agg(
        F.first(F.struct("operation", "amount", "user_id", "processed_time")).alias("r")
    ).select("version", "transaction_id", "r.*")


def replay_commits(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table rebuilt by upserting every commit in version order, with how many
    versions wrote each key. Upserting version by version ends in each key's latest row, so
    one aggregate over the log replays all commits at once."""
    log = _log(spark, folder)
    return log.groupBy("transaction_id").agg(
        F.count_distinct("version").alias("versions_written"),
        F.max_by(F.struct("amount", "user_id", "payment"), F.col("version")).alias("r"),
    ).select("transaction_id", "versions_written", "r.amount", "r.user_id", "r.payment")


# ---------------------------------------------------------------- KPIs


def kpi_metrics_of(log: DataFrame, threshold: str = "19") -> DataFrame:
    return K.kpi_row(V.state_as_of(log, columns=K.KPI_COLUMNS), threshold)


def kpi_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """KPI row over the keyed table's current state (threshold 19)."""
    return kpi_metrics_of(_log(spark, folder))


def high_value_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the alert table, the current keyed rows whose amount is strictly above 19, and read it back."""
    alerts = K.high_value(V.state_as_of(_log(spark, folder), columns=K.ALERT_COLUMNS))
    table = new_run_folder(spark, "alerts")
    alerts.write.parquet(table)
    return spark.read.schema(alerts.schema).parquet(table)


def kpi_as_of_version_of(log: DataFrame, version: int, threshold: str = "19") -> DataFrame:
    kpi = K.kpi_row(V.state_as_of(log, version, K.KPI_COLUMNS).withColumn("processed_flag", F.lit(1)), threshold)
    return kpi.select(F.lit(version).cast("bigint").alias("as_of_version"), *[c for c in kpi.columns if c != "processed_flag"])


def kpi_per_version_of(log: DataFrame, threshold: str = "19") -> DataFrame:
    """KPIs after every commit. A row counts from its own version up to its key's next one, which
    takes it out again, so running totals over versions give each version's state; removed keys
    count nowhere. Freshness is the maximum over the rows that a version still sees. An empty state
    has counts of 0 and nulls."""
    limit = F.lit(threshold).cast("decimal(18,2)")
    high = F.when(F.col("amount") > limit, 1).otherwise(0)
    ends = lambda version, sign: F.struct(version.alias("version"), F.lit(sign).alias("n"), (F.col("amount") * sign).alias("amount"), (high * sign).alias("high"))
    spans = V.row_spans(log, "amount")
    moves = spans.select(F.explode(F.array(ends(F.col("version"), 1), ends(F.col("until"), -1))).alias("m")).select("m.*")
    per_version = moves.groupBy("version").agg(F.sum("n").alias("d_n"), F.sum("amount").alias("d_total"), F.sum("high").alias("d_high"))
    seen = log.select("version").distinct().join(per_version, "version", "left")
    totals = V.running(seen, "version", sums={c: F.coalesce(F.col(f"d_{c}"), F.lit(0)) for c in ("n", "total", "high")})
    total = F.when(F.col("n") > 0, F.col("total").cast("double"))
    return totals.join(V.greatest_in_state(log, "processed_time"), "version").select(
        "version",
        F.col("n").cast("bigint").alias("total_records_processed"),
        F.col("greatest").alias("latest_data_freshness"),
        total.alias("total_transaction_value"),
        (total / F.nullif(F.col("n"), F.lit(0))).alias("avg_transaction_value"),
        F.col("high").cast("bigint").alias("anomalous_high_value_count"),
    )


def kpi_per_version(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI row as it stood after every commit, to see when a batch moved totals."""
    return kpi_per_version_of(_log(spark, folder))


def kpi_per_version_exact_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI row after every commit of a table that was rolled back at times: it can lose keys, and
    its freshness can fall."""
    return kpi_per_version_of(tables.restore_log(spark, folder))


# ---------------------------------------------------------------- statistics


def _as_text(name: str, dtype: str) -> F.Column:
    c = F.col(name)
    if dtype == "timestamp":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def column_stats_of(state: DataFrame) -> DataFrame:
    """Exact per-column statistics in one aggregate: rows, nulls, distinct values, min and max."""
    types = dict(state.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in KEYED_NAMES:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_distinct(F.col(c)).alias(f"{c}__distinct"),
            F.min(F.col(c)).alias(f"{c}__min"),
            F.max(F.col(c)).alias(f"{c}__max"),
        ]
    one = state.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").cast("bigint").alias("null_count"),
            F.col(f"{c}__distinct").cast("bigint").alias("distinct_count"),
            _as_text(f"{c}__min", types[c]).alias("min_value"),
            _as_text(f"{c}__max", types[c]).alias("max_value"),
        )
        for c in KEYED_NAMES
    ]
    return one.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("s")).select(
        "s.column_name", "rows", "s.null_count", "s.distinct_count", "s.min_value", "s.max_value"
    )


def column_stats_approx_of(state: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like column_stats but with HyperLogLog++ distinct estimates (relative error ~rsd)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in KEYED_NAMES:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.approx_count_distinct(F.col(c), rsd).alias(f"{c}__approx"),
        ]
    one = state.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").cast("bigint").alias("null_count"),
            F.col(f"{c}__approx").cast("double").alias("approx_distinct"),
        )
        for c in KEYED_NAMES
    ]
    return one.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("s")).select(
        "s.column_name", "rows", "s.null_count", "s.approx_distinct"
    )


def check_retention(hours: float, force: bool = False) -> None:
    if hours < MIN_RETENTION_HOURS and not force:
        raise ValueError(f"retention of {hours} hours is under {MIN_RETENTION_HOURS}; pass force=True to allow it")


def expire_history_of(log: DataFrame, hours: float = MIN_RETENTION_HOURS, force: bool = False) -> tuple[DataFrame, int | None]:
    """Fold versions committed more than `hours` before the newest commit into one row per live
    key labelled with the horizon version R; later versions stay as they are (replays
    collapsed). Returns the new log and R (None when nothing is old enough)."""
    check_retention(hours, force)
    newest = log.agg(F.max("committed_at")).first()[0]
    if newest is None:
        return log, None
    unchanged = log.dropDuplicates(["version", "transaction_id"])
    cutoff = newest - _dt.timedelta(hours=hours)
    horizon = log.filter(F.col("committed_at") <= F.lit(cutoff)).agg(
        F.max_by(F.struct("version", "committed_at"), F.col("version"))
    ).first()[0]
    if horizon is None:
        return unchanged, None
    r, r_time = horizon
    cols = [c for c in log.columns if c not in ("version", "committed_at", "transaction_id")]
    folded = V.state_as_of(log, r, tuple(c for c in cols if c != "_deleted")).select(
        F.lit(r).cast("bigint").alias("version"),
        F.lit(r_time).cast("timestamp").alias("committed_at"),
        "transaction_id",
        *[c for c in cols if c != "_deleted"],
    )
    later = log.filter(F.col("version") > F.lit(r)).dropDuplicates(["version", "transaction_id"])
    return folded.unionByName(later.select(*folded.columns)), r


# ---------------------------------------------------------------- parameter defaults


def median_version(log: DataFrame) -> int | None:
    """The middle distinct version (the lower one of an even count), as a default parameter."""
    versions = log.select("version").distinct()
    return versions.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY version)")).first()[0]


def busiest_key(log: DataFrame) -> int | None:
    """The key listed by the most versions (smallest such key), as a default audit subject."""
    per_key = log.groupBy("transaction_id").agg(F.count_distinct("version").alias("n"))
    row = per_key.orderBy(F.desc("n"), "transaction_id").first()
    return None if row is None else row[0]


# ---------------------------------------------------------------- entry points with parameters


def _store(spark: SparkSession, log: DataFrame, label: str) -> KeyedTable:
    return KeyedTable(spark, new_run_folder(spark, label), base=log)


def restore_as_of(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Restore the keyed table to `version` (default: the median version) by appending a RESTORE
    version over the given log; returns the table as restored."""
    log = _log(spark, folder)
    v = median_version(log) if version is None else version
    store = _store(spark, log, "restore")
    store.restore(v)
    return store.current().select(
        "transaction_id", "user_id", "amount", "transaction_time", "file_name", "processed_time",
        "payment", "credit_card", "loyalty_card", "cost", "quantity",
    )


def restore_as_of_time(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    """The keyed table as of a point in time (default: the median version's commit time)."""
    log = _log(spark, folder)
    if at is None:
        v = median_version(log)
        at = log.filter(F.col("version") == F.lit(v)).agg(F.max("committed_at")).first()[0]
    return restore_as_of_time_of(log, at)


def version_diff(spark: SparkSession, folder: str, v1: int | None = None, v2: int | None = None) -> DataFrame:
    """Keys inserted or changed between two versions (default: the median and the newest)."""
    log = _log(spark, folder)
    v1 = median_version(log) if v1 is None else v1
    v2 = _max_version(log) if v2 is None else v2
    return version_diff_of(log, v1, v2)


def changes_since_version(spark: SparkSession, folder: str, version: int | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Rows committed after a consumed version (default: the median), skipping rewrites; the
    highest version returned is stored as the reader's checkpoint."""
    log = _log(spark, folder)
    start = median_version(log) if version is None else version
    reader = IncrementalReader(spark, checkpoint or new_run_folder(spark, "changes-since"), start)
    return reader.read(log)


class IncrementalReader:
    """Reads a commit log incrementally: each read returns rows above the stored checkpoint
    version and then stores the highest version it returned."""

    def __init__(self, spark: SparkSession, checkpoint: str, start: int | None = None):
        self.spark = spark
        self.checkpoint = checkpoint
        self.start = start

    def consumed(self) -> int | None:
        got = fs.latest_json(self.spark, self.checkpoint, default=None)
        return got["version"] if got else self.start

    def read(self, log: DataFrame) -> DataFrame:
        after = self.consumed()
        rows = changes_since_of(log, -1 if after is None else after).cache()
        top = rows.agg(F.max("version")).first()[0]
        if top is not None:
            seq = len(fs.list_files(self.spark, self.checkpoint)) + 1
            fs.write_json(self.spark, f"{self.checkpoint}/{seq}.json", {"version": int(top)})
        return rows


def kpi_as_of_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The KPI row as the keyed table stood at a version (default: the median version)."""
    log = _log(spark, folder)
    v = median_version(log) if version is None else version
    return kpi_as_of_version_of(log, v)


def key_audit_trail(spark: SparkSession, folder: str, key: int | None = None) -> DataFrame:
    """Every version that lists one transaction (default: the most rewritten key)."""
    log = _log(spark, folder)
    k = busiest_key(log) if key is None else key
    return key_audit_trail_of(log, k)


def most_disruptive_merge(history: DataFrame) -> int | None:
    """The MERGE version that changed the most keys (the latest on ties): the first suspect."""
    row = history.filter(F.col("operation") == "MERGE").orderBy(F.desc("changed_keys"), F.desc("version")).first()
    return None if row is None else row["version"]


def recover_bad_batch(spark: SparkSession, folder: str, bad_version: int | None = None) -> DataFrame:
    """Locate a bad commit in the history (default: the most disruptive MERGE) and restore the
    table to the version just before it, appended as a new RESTORE version."""
    log = _log(spark, folder)
    bad = most_disruptive_merge(table_history_of(log)) if bad_version is None else bad_version
    prior = log.filter(F.col("version") < F.lit(bad)).agg(F.max("version")).first()[0]
    store = _store(spark, log, "recover")
    if prior is None:
        current = store.current()
        store.commit(current.withColumn("_deleted", F.lit(True)), "RESTORE")
        restored = store.current()
        p = None
    else:
        store.restore(prior)
        restored = store.current()
        p = prior
    return restored.select(
        "transaction_id", F.lit(p).cast("bigint").alias("version_restored"), "user_id", "amount",
        "transaction_time", "payment", "file_name",
    )


def expire_history(spark: SparkSession, folder: str, hours: float = MIN_RETENTION_HOURS, force: bool = False) -> DataFrame:
    """The commit log after discarding superseded history older than the retention period."""
    log, _ = expire_history_of(_log(spark, folder), hours, force)
    return log.select("version", "transaction_id", "operation", "user_id", "amount", "transaction_time", "payment", "processed_time")


def validity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """From which version to which each transaction had which values, by a log with restores.

    A period ends with a change of user, amount, time or payment, or with the key's removal. To join
    other data as the table stood at version V: from_version <= V and V < to_version, if there is one.
    """
    return V.validity_periods(tables.restore_log(spark, folder), ("user_id", "amount", "transaction_time", "payment"))


def column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact statistics of the current keyed table; the table is also registered in the catalog
    and analysed there so the optimizer can use its statistics."""
    state = V.state_as_of(_log(spark, folder)).select(*KEYED_NAMES)
    path = new_run_folder(spark, "stats")
    state.write.parquet(path)
    spark.sql("CREATE DATABASE IF NOT EXISTS tillflow")
    name = "tillflow.keyed_" + path.rsplit("-", 1)[-1]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return column_stats_of(spark.read.parquet(path))


def column_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap distinct-count estimates per column of the current keyed table."""
    return column_stats_approx_of(V.state_as_of(_log(spark, folder)).select(*KEYED_NAMES))


def cluster_by_key(spark: SparkSession, folder: str, files: int | None = None, target_rows: int = 1 << 20) -> DataFrame:
    """Rewrite the current keyed table range-partitioned and sorted by key; one row per file
    written with its key range. `files` defaults to one per `target_rows` keys."""
    state = V.state_as_of(_log(spark, folder)).select(*KEYED_NAMES)
    n = files or max(1, -(-state.count() // target_rows))
    path = new_run_folder(spark, "clustered")
    clustered = state.repartitionByRange(int(n), "transaction_id").sortWithinPartitions("transaction_id")
    clustered.write.parquet(path)
    written = spark.read.parquet(path).withColumn("_file", F.input_file_name())
    per_file = written.groupBy("_file").agg(
        F.min("transaction_id").alias("min_key"), F.max("transaction_id").alias("max_key"), F.count(F.lit(1)).alias("rows")
    )
    return per_file.select(
        (F.row_number().over(_by_min_key()) - 1).cast("int").alias("file_index"), "min_key", "max_key", "rows"
    )


def _by_min_key():
    from pyspark.sql import Window

    return Window.orderBy("min_key")
