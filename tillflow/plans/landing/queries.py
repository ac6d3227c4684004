"""Reports over a landing folder: which files are read, how their headers drift, what their rows
hold, which values are kept for inspection, and what the keyed table built from them looks like.

Each public function takes a SparkSession and the folder holding `landing_files.parquet`,
`landing_lines.parquet` (and, where named, `processed_files.parquet`) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.config import ALIASES, KEYED_NAMES, SOURCE_COLUMNS, utc_now
from tillflow.operators import keyed as K
from tillflow.operators import landing as L
from tillflow.plans.landing.view import LandingView
from tillflow.sources import tables


def _view(spark: SparkSession, folder: str) -> LandingView:
    return LandingView.from_tables(spark, folder)


# ---------------------------------------------------------------- files


def readable_files_of(view: LandingView) -> DataFrame:
    counts = view.data_line_counts()
    return view.catalog.join(counts, "file_id", "left").select(
        "file_id",
        F.col("path").alias("file_name"),
        F.col("modified_at").alias("file_arrival_time"),
        "status",
        F.when(F.col("status") == "read", F.coalesce(F.col("data_lines"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("data_lines"),
    )


def readable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file with the decision taken before ingestion: read, or skipped and why."""
    return readable_files_of(_view(spark, folder))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV paths whose first landing is non-empty and that the earlier run's ledger lacks."""
    files = tables.landing_files(spark, folder)
    ledger = tables.processed_files(spark, folder)
    first = files.groupBy("path").agg(F.min_by(F.struct("file_id", "modified_at", "size_bytes"), F.col("file_id")).alias("f"))
    return (
        first.filter(F.col("path").endswith(".csv") & (F.col("f.size_bytes") > 0))
        .join(ledger, "path", "left_anti")
        .select(F.col("f.file_id").alias("file_id"), "path", F.col("f.modified_at").alias("modified_at"))
    )


def ledger_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries whose path no longer appears in the landing folder."""
    files = tables.landing_files(spark, folder).select("path")
    return tables.processed_files(spark, folder).join(files, "path", "left_anti").select("path", "processed_at")


def ingest_ledger_of(view: LandingView, clock=None) -> DataFrame:
    processed_at = F.lit(clock or utc_now()).cast("timestamp")
    counts = view.data_line_counts()
    cat = view.catalog.filter(F.col("status").isin("read", "quarantined"))
    return cat.join(counts, "file_id", "left").select(
        F.col("path").alias("file_name"),
        "file_id",
        F.when(F.col("status") == "read", F.lit("ingested")).otherwise(F.lit("quarantined")).alias("status"),
        F.when(F.col("status") == "read", F.coalesce(F.col("data_lines"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("row_count"),
        F.when(F.col("status") == "quarantined", F.concat(F.lit("header check failed: "), F.col("reason"))).alias("reason"),
        processed_at.alias("processed_at"),
    )


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed path: ingested or quarantined, with its row count and the run's clock."""
    return ingest_ledger_of(_view(spark, folder))


def late_landed_files(spark: SparkSession, folder: str, days: float = 7.0, bucket_width: int = 1 << 16) -> DataFrame:
    """Files whose modification time is more than `days` older than that of an earlier landing.

    prior_max is a running maximum in file_id order, computed in two levels so no single task
    sees every file: a running maximum inside file_id buckets, and one over the (few) bucket
    maxima.
    """
    files = tables.landing_files(spark, folder).withColumn("bucket", F.floor(F.col("file_id") / bucket_width))
    in_bucket = Window.partitionBy("bucket").orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
    local = files.withColumn("local_max", F.max("modified_at").over(in_bucket))
    buckets = files.groupBy("bucket").agg(F.max("modified_at").alias("bucket_max"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumn("carry", F.max("bucket_max").over(before)).select("bucket", "carry")
    joined = local.join(carried, "bucket").withColumn("prior_max", F.greatest("local_max", "carry"))
    lag_days = (F.unix_micros("prior_max") - F.unix_micros("modified_at")) / F.lit(86_400_000_000.0)
    return joined.withColumn("lag_days", lag_days).filter(F.col("lag_days") > F.lit(float(days))).select(
        "file_id", "path", "modified_at", "prior_max", "lag_days"
    )


def ignored_relandings(spark: SparkSession, folder: str) -> DataFrame:
    """Later landings of a known path, never read; same_content compares them with the first
    landing line by line."""
    files = tables.landing_files(spark, folder)
    lines = tables.landing_lines(spark, folder)
    first = files.groupBy("path").agg(F.min("file_id").alias("first_file_id"))
    later = files.join(first, "path").filter(F.col("file_id") != F.col("first_file_id")).select(
        "file_id", "path", "first_file_id"
    )
    mine = lines.join(later.select("file_id", "first_file_id"), "file_id").select(
        "file_id", "first_file_id", "line_no", F.col("text").alias("mine")
    )
    theirs = lines.join(later.select(F.col("first_file_id").alias("file_id")).distinct(), "file_id").select(
        F.col("file_id").alias("first_file_id"), "line_no", F.col("text").alias("theirs")
    )
    pairs = later.select("file_id", "first_file_id")
    theirs_per_pair = pairs.join(theirs, "first_file_id")
    both = mine.join(theirs_per_pair, ["file_id", "first_file_id", "line_no"], "full_outer")
    diff = both.groupBy("file_id").agg(
        F.count_if(~F.col("mine").eqNullSafe(F.col("theirs"))).alias("differences"),
        F.count_if((F.col("line_no") > 1) & F.col("mine").isNotNull() & (L.strip_line_end(F.col("mine")) != "")).alias("data_lines"),
    )
    return later.join(diff, "file_id", "left").select(
        "file_id",
        "path",
        "first_file_id",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        (F.coalesce(F.col("differences"), F.lit(0)) == 0).alias("same_content"),
    )


# ---------------------------------------------------------------- headers


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank header names of each read file, with their field position."""
    return _view(spark, folder).headers.filter(F.col("name") != "")


def unified_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw column seen across read files, spelled as first seen, with its file count."""
    return _view(spark, folder).unified.select("column_name", "first_file_id", F.col("files").cast("bigint"))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """One type per raw column (hints first, else inferred), with the count of misfit values."""
    view = _view(spark, folder)
    nonfit = (
        view.misfits.filter(~F.col("column_name").startswith("_surplus_"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("nonfit"))
    )
    return view.types.join(nonfit, "column_name", "left").select(
        "column_name", "data_type", F.coalesce(F.col("nonfit"), F.lit(0)).cast("bigint").alias("nonfit")
    )


def header_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Read files grouped by their ordered list of lower-case header names."""
    view = _view(spark, folder)
    layout = F.array_join(F.filter("folded_names", lambda x: x != ""), ",")
    per_file = view.readable.select("file_id", layout.alias("layout")).join(view.data_line_counts(), "file_id", "left")
    return per_file.groupBy("layout").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.min("file_id").alias("first_file_id"),
        F.max("file_id").alias("last_file_id"),
    )


def align_column_case(spark: SparkSession, folder: str) -> DataFrame:
    """Header names whose spelling differs only by case from the stored spelling of their column."""
    view = _view(spark, folder)
    names = view.headers.filter(F.col("name") != "")
    stored = view.unified.select("folded", F.col("column_name").alias("stored_name"))
    return names.join(stored, "folded").filter(F.col("name") != F.col("stored_name")).select(
        "file_id", "position", "name", "stored_name"
    )


def drop_unnamed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Blank header positions of read files, with how many data lines carry a value there."""
    view = _view(spark, folder)
    blanks = view.headers.filter(F.col("name") == "").select("file_id", "position")
    values = (
        L.field_values(view.data)
        .filter((F.col("folded") == "") & (F.col("raw") != ""))
        .groupBy("file_id", "position")
        .agg(F.count(F.lit(1)).alias("values"))
    )
    return blanks.join(values, ["file_id", "position"], "left").select(
        "file_id", "position", F.coalesce(F.col("values"), F.lit(0)).cast("bigint").alias("values")
    )


def map_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Per read file, whether each aliased keyed column comes from its own name, the alias or both."""
    readable = _view(spark, folder).readable
    rows = []
    for target, alias in ALIASES.items():
        has_t = F.col(f"pos_{target}").isNotNull()
        has_a = F.col(f"pos_{alias}").isNotNull()
        source = F.when(has_t & has_a, F.lit("both")).when(has_t, F.lit("target")).when(has_a, F.lit("alias"))
        rows.append(readable.select("file_id", F.lit(target).alias("target_column"), source.alias("source")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.filter(F.col("source").isNotNull())


def fill_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed-table source columns each read file lacks; its rows get nulls there."""
    readable = _view(spark, folder).readable
    entries = []
    for name in SOURCE_COLUMNS:
        present = F.col(f"pos_{name}").isNotNull()
        if name in ALIASES:
            present = present | F.col(f"pos_{ALIASES[name]}").isNotNull()
        entries.append(F.when(~present, F.lit(name)))
    missing = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return readable.select("file_id", F.explode(missing).alias("column_name"))


# ---------------------------------------------------------------- rows and rescue


def feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the read files as typed, aliased transaction columns with lineage."""
    return _view(spark, folder).feed


def rescue_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that do not fit their column's type, and surplus fields, for inspection."""
    return _view(spark, folder).misfits


def bad_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rescued values per column: how many, in how many files, and the least example."""
    return _view(spark, folder).misfits.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("bad_values"),
        F.count_distinct("file_id").alias("files"),
        F.min("raw_value").alias("example"),
    )


def rescue_keyless_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines without a usable key: they stay raw and never reach the keyed table."""
    return _view(spark, folder).keyless


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines dropped before de-duplication for a missing key or amount."""
    feed = _view(spark, folder).feed
    reason = F.when(F.col("transaction_id").isNull(), F.lit("no_key")).when(F.col("amount").isNull(), F.lit("no_amount"))
    return feed.select("file_id", "line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def rescued_json_of(view: LandingView) -> DataFrame:
    """(file_id, line_no, rescued_json): misfit values by column, or every field of a keyless line."""
    misfit_maps = view.misfits.groupBy("file_id", "line_no").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("column_name", "raw_value")))).alias("misfit_json")
    )
    keyless = view.keyless.select("file_id", "line_no", F.lit(True).alias("keyless"))
    return misfit_maps.join(keyless, ["file_id", "line_no"], "full_outer")


def whole_line_json() -> F.Column:
    """JSON of a line's fields by header name (surplus fields by position)."""
    idx = F.sequence(F.lit(1), F.size("fields"))

    def name(i: F.Column) -> F.Column:
        return F.coalesce(F.nullif(F.try_element_at("names", i), F.lit("")), F.concat(F.lit("_surplus_"), i.cast("string")))

    entries = F.transform(idx, lambda i: F.struct(name(i).alias("k"), F.try_element_at("fields", i).alias("v")))
    return F.to_json(F.map_from_entries(entries))


def bronze_rows_of(view: LandingView, clock=None) -> DataFrame:
    ingestion_time = F.lit(clock or utc_now()).cast("timestamp")
    rescued = rescued_json_of(view)
    lines = view.data.select(
        "file_id", "line_no", F.col("path").alias("file_name"), F.col("modified_at").alias("file_arrival_time"),
        L.parse_id(L.raw_value("transaction_id")).alias("transaction_id"), whole_line_json().alias("line_json"),
    )
    joined = lines.join(rescued, ["file_id", "line_no"], "left")
    is_rescued = F.col("keyless").isNotNull() | F.col("misfit_json").isNotNull()
    return joined.select(
        "file_id",
        "line_no",
        "file_name",
        "file_arrival_time",
        ingestion_time.alias("ingestion_time"),
        "transaction_id",
        is_rescued.alias("rescued"),
        F.when(F.col("keyless").isNotNull(), F.col("line_json")).otherwise(F.col("misfit_json")).alias("rescued_json"),
    )


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table's rows: each data line with lineage and its rescued content as JSON."""
    return bronze_rows_of(_view(spark, folder))


# ---------------------------------------------------------------- batches and the keyed table


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per file batch and key: the last accepted line kept, and how many others were dropped."""
    return K.batch_survivors(_view(spark, folder).accepted)


def dedup_any(spark: SparkSession, folder: str) -> DataFrame:
    """Per file batch and key: how many accepted lines carry the key (one survives, any one)."""
    acc = _view(spark, folder).accepted
    return acc.groupBy("file_id", "transaction_id").agg(F.count(F.lit(1)).alias("lines"))


def classify_changes_of(view: LandingView) -> DataFrame:
    survivors = K.batch_survivors(view.accepted)
    return K.classify_batches(survivors).select(
        "file_id", "transaction_id", F.col("kept_line_no").alias("line_no"), "change", "previous_file_id"
    )


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each file batch's surviving keys labelled insert or update against earlier batches."""
    return classify_changes_of(_view(spark, folder))


def silver_run_metrics_of(view: LandingView) -> DataFrame:
    feed = view.feed
    per_file = feed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("transaction_id").isNull() | F.col("amount").isNull()).alias("null_dropped"),
    )
    changes = classify_changes_of(view).groupBy("file_id").agg(
        F.count_if(F.col("change") == "insert").alias("inserts"),
        F.count_if(F.col("change") == "update").alias("updates"),
    )
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    out = view.readable.select("file_id").join(per_file, "file_id", "left").join(changes, "file_id", "left")
    return out.select(
        "file_id",
        z("input_rows").alias("input_rows"),
        z("null_dropped").alias("null_dropped"),
        (z("input_rows") - z("null_dropped") - z("inserts") - z("updates")).alias("duplicates_dropped"),
        z("inserts").alias("inserts"),
        z("updates").alias("updates"),
        (z("inserts") + z("updates")).alias("merged_rows"),
    )


def silver_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counters per upsert batch (one per read file): input, null and duplicate drops, inserts,
    updates and rows merged; input always equals the sum of the four outcomes."""
    return silver_run_metrics_of(_view(spark, folder))


def keyed_rows_of(view: LandingView, clock=None) -> DataFrame:
    """The keyed table that upserting every read file in order produces (last arrival wins)."""
    now = F.lit(clock or utc_now()).cast("timestamp")
    winners = K.keep_last(view.accepted)
    return K.stamp(winners.withColumn("ingestion_time", now), now).select(*KEYED_NAMES)


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose winning line has an older event time than a line it replaced."""
    acc = _view(spark, folder).accepted.select("transaction_id", "file_id", "line_no", "transaction_time")
    # a time above the winner's can only be that of a line it replaced
    winners = acc.groupBy("transaction_id").agg(
        F.max_by(F.struct("file_id", "line_no", "transaction_time"), F.struct("file_id", "line_no")).alias("w"),
        F.max("transaction_time").alias("newest_replaced_time"),
    )
    return winners.filter(F.col("newest_replaced_time") > F.col("w.transaction_time")).select(
        "transaction_id",
        F.col("w.file_id").alias("winner_file_id"),
        F.col("w.line_no").alias("winner_line_no"),
        F.col("w.transaction_time").alias("winner_time"),
        "newest_replaced_time",
    )


def keyed_changes_of(view: LandingView) -> DataFrame:
    acc = view.accepted
    survivors = K.keep_last(acc.select("file_id", "line_no", "transaction_id", "amount", "payment"),
                            order=("line_no",), group=("file_id",))
    w = Window.partitionBy("transaction_id").orderBy("file_id")
    before_amount = F.lag("amount").over(w)
    before_payment = F.lag("payment").over(w)
    first = F.lag("file_id").over(w).isNull()
    return survivors.select(
        "file_id",
        "transaction_id",
        F.when(first, F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        before_amount.alias("amount_before"),
        F.col("amount").alias("amount_after"),
        F.when(~first, before_payment).alias("payment_before"),
        F.col("payment").alias("payment_after"),
        (F.col("amount") - F.coalesce(before_amount, F.lit(0))).cast("decimal(18,2)").alias("sign_amount"),
    )


def keyed_changes_view(spark: SparkSession, folder: str) -> DataFrame:
    """Before and after images of every insert and update, per file batch in file_id order."""
    return keyed_changes_of(_view(spark, folder))
