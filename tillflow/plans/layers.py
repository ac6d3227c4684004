"""The three layer jobs over one base folder, resumable after a stop at any point.

* Bronze appends each newly landed file exactly once to the raw table, in landing (file_id)
  order and in batches of at most `files_per_batch` readable files. The lines of all new files are
  typed together, by one distributed job, and written apart for each batch. The files are listed in a
  table that a Structured Stream reads step by step; its checkpoint knows what is done. The first step
  delivers one batch, and each later one about as many as all before it, so a backlog takes few steps
  however many batches it has (see `step_of`). A batch's raw rows, ledger rows and seen files are each
  published by a rename of their folder, so a batch costs little besides its rows, and one that is
  delivered again skips what it has published already.
* Silver reads the raw table as a Structured Stream (`availableNow`), and in `foreachBatch`
  drops rows lacking key or amount, keeps the last-arriving row per key, stamps it and
  upserts it into the versioned keyed table (`KeyedTable`). A micro-batch that is delivered
  again finds its version already committed and changes nothing. Each commit also appends
  its change rows (before and after images) and its run metrics.
* Gold recomputes the KPI row and the high-value alerts from the current keyed table and
  publishes them as a new generation; readers take the latest, so Gold is replaced, not
  appended.

The landing folder is given as a files DataFrame (file_id, path, modified_at, size_bytes) and a
lines DataFrame (file_id, line_no, text); for a folder that CSV files keep landing in, whatever their
modification times, `tillflow.streaming.ingest.ingest_folder` hands over what is new. Only small
facts reach the driver, such as the stored schema.

What a stream has done is also recorded beside the tables, under `_state`: which raw batch holds
which micro-batch, and up to which raw batch the keyed table has merged. So a lost checkpoint costs
a second look at old files, not a lost or doubled row.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.config import KEYED_NAMES, SOURCE_COLUMNS, TYPE_HINTS, IngestConfig, keyed_schema
from tillflow.functions.values import parse_as
from tillflow.operators import keyed as K
from tillflow.operators import landing as L
from tillflow.operators import versions as V
from tillflow.operators.store import KeyedTable, log_schema
from tillflow.sources import fs
from tillflow.sources.tables import empty_table

class StopRequested(RuntimeError):
    """Raised by the stop hook to interrupt a run after a given number of writes."""


KPI_SCHEMA = T.StructType([
    T.StructField("processed_flag", T.IntegerType()),
    T.StructField("total_records_processed", T.LongType()),
    T.StructField("latest_data_freshness", T.TimestampType()),
    T.StructField("total_transaction_value", T.DoubleType()),
    T.StructField("avg_transaction_value", T.DoubleType()),
    T.StructField("anomalous_high_value_count", T.LongType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("payment", T.StringType()),
])


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def bronze_base_schema() -> T.StructType:
    return T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_arrival_time", T.TimestampType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("rescued", T.BooleanType()),
        T.StructField("_rescued_data", T.StringType()),
    ])


#: Lines typed by one task. Typing costs far more than reading, so file sizes would give too few tasks.
LINES_PER_TASK = 50_000
#: Files whose headers and outcome one task handles.
FILES_PER_TASK = 5_000
#: Parts whose ledger rows and seen files one task writes, each into a folder of its own.
PARTS_PER_TASK = 200
#: Names of the raw table's own columns, which a file's column can't take.
RESERVED = frozenset((*bronze_base_schema().names, "batch_id"))


def ledger_schema() -> T.StructType:
    return T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ])


def seen_schema() -> T.StructType:
    return T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_appended", T.LongType()),
        T.StructField("rescued_rows", T.LongType()),
        T.StructField("batch", T.LongType()),
    ])


class Layers:
    """Bronze, Silver and Gold of one base folder."""

    def __init__(self, spark: SparkSession, base_path: str, config: IngestConfig | None = None,
                 known_paths: DataFrame | None = None, stop_after_writes: int | None = None):
        self.spark = spark
        self.base = base_path
        self.config = config or IngestConfig()
        self.known_paths = known_paths
        self._writes_left = stop_after_writes
        self.silver = KeyedTable(spark, self.p("silver"), key=self.config.key, clock=self.config.clock)

    def p(self, *parts: str) -> str:
        return os.path.join(self.base, *parts)

    # ------------------------------------------------------------ setup

    def create_tables(self) -> None:
        """Make the layers readable by name in the configured database, created if absent.

        The folders that the jobs write are tables (`raw_batches`, `raw_archive`, `keyed_log`,
        `keyed_folded`, `kpi_generations`, `alert_generations`), typed and readable before anything is
        written. Views over them show each layer as it is now: `bronze_transactions`,
        `silver_transactions`, `gold_kpi_metrics` and `high_value_alerts`. Existing tables and rows
        are kept, and a database that holds another base folder's tables is refused. A catalog that
        lives only as long as its application needs this call once in each.
        """
        database = self.config.database
        if not database:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
        raw = [*self.bronze_schema().fields, T.StructField("batch_id", T.LongType())]
        log = log_schema(self.silver.added_columns()).fields
        folders = {
            "raw_batches": ("bronze", raw), "raw_archive": ("archive", [*raw, T.StructField("bronze_upto", T.LongType())]),
            "keyed_log": ("silver/log", log), "keyed_folded": ("silver/folded", [*log, T.StructField("upto", T.LongType())]),
            "kpi_generations": ("gold", [*KPI_SCHEMA.fields, T.StructField("generation", T.LongType())]),
            "alert_generations": ("alerts", [*ALERT_SCHEMA.fields, T.StructField("generation", T.LongType())]),
        }
        name = {table: f"{_quoted(database)}.{table}" for table in folders}
        for table, (folder, fields) in folders.items():
            self._create_table(name[table], self.p(*folder.split("/")), fields)
        columns = lambda fields: ", ".join(_quoted(f.name) for f in fields)
        compacted, horizon, generation = self.compaction_state(), self.silver.meta().get("horizon"), self.gold_generation() or 0
        upto = compacted["upto_batch"] if compacted else -1
        values = [f for f in log if f.name in self.silver.names and f.name != self.silver.key]
        part = columns([*values, T.StructField("_deleted", T.BooleanType())])
        rows = " UNION ALL ".join(f"SELECT version, {_quoted(self.silver.key)}, {part} FROM {name[table]} WHERE {where}" for table, where in (
            ("keyed_log", f"version > {horizon or 0}"), ("keyed_folded", f"upto = {horizon or 0}")))
        views = {
            "bronze_transactions": f"SELECT {columns(raw)} FROM {name['raw_archive']} WHERE bronze_upto = {upto} UNION ALL SELECT {columns(raw)} FROM {name['raw_batches']} WHERE batch_id > {upto}",
            "silver_transactions": f"SELECT {', '.join(_quoted(n) if n == self.silver.key else f'row.{_quoted(n)}' for n in self.silver.names)} FROM "
                                   f"(SELECT {_quoted(self.silver.key)}, max_by(struct({part}), version) AS row FROM ({rows}) GROUP BY {_quoted(self.silver.key)}) WHERE NOT row._deleted",
            "gold_kpi_metrics": f"SELECT {columns(KPI_SCHEMA)} FROM {name['kpi_generations']} WHERE generation = {generation}",
            "high_value_alerts": f"SELECT {columns(ALERT_SCHEMA)} FROM {name['alert_generations']} WHERE generation = {generation}",
        }
        for view, query in views.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {_quoted(database)}.{view} AS {query}")

    def _create_table(self, table: str, folder: str, fields: list[T.StructField]) -> None:
        typed = lambda chosen: ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in chosen)
        path = folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({typed(fields)}) USING parquet LOCATION '{path}'")
        location = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first().data_type
        if not fs.same_path(self.spark, location, folder):
            raise ValueError(f"{table} belongs to {location}, not {folder}")
        held = {name.lower() for name in self.spark.table(table).columns}
        new = [f for f in fields if f.name.lower() not in held]
        if new:
            self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({typed(new)})")
        self.spark.sql(f"REFRESH TABLE {table}")

    def _wrote(self) -> None:
        if self._writes_left is not None:
            self._writes_left -= 1
            if self._writes_left < 0:
                raise StopRequested("stopped by request")

    def publish(self, df: DataFrame, target: str, label: str, by: list[str] | None = None) -> bool:
        """Write `df` as the folder `target` unless it already exists (a finished earlier write)."""
        if fs.exists(self.spark, target):
            return False
        staged = fs.staging_path(self.base, label)
        df.write.parquet(staged, partitionBy=by)
        fs.rename(self.spark, staged, target)
        self._wrote()
        return True

    def _json(self, path: str, value) -> None:
        if fs.write_json(self.spark, path, value):
            self._wrote()

    # ------------------------------------------------------------ stored raw schema

    def stored_schema(self) -> list[dict]:
        return fs.latest_json(self.spark, self.p("_state", "schema"), default=[]) or []

    def _save_schema(self, cols: list[dict]) -> None:
        folder = self.p("_state", "schema")
        seq = len(fs.list_files(self.spark, folder)) + 1
        self._json(os.path.join(folder, f"{seq}.json"), cols)

    def bronze_schema(self) -> T.StructType:
        fields = list(bronze_base_schema().fields)
        for c in self.stored_schema():
            fields.append(T.StructField(c["column_name"], T._parse_datatype_string(c["data_type"]), True))
        return T.StructType(fields)

    # ------------------------------------------------------------ bronze

    def _seen(self) -> DataFrame:
        path = self.p("files_seen")
        seen = self.spark.read.schema(seen_schema()).parquet(path) if fs.list_dirs(self.spark, path) else empty_table(self.spark, seen_schema())
        return seen.withColumnRenamed("batch", "batch_id")

    def _known(self) -> DataFrame:
        known = self._seen().select("path")
        if self.known_paths is not None:
            known = known.unionByName(self.known_paths.select("path"))
        return known

    def list_new_files(self, files: DataFrame, lines: DataFrame) -> None:
        """Add files not listed before to the table of landed files, each with its part, which becomes
        a raw batch, and prepare their rows.

        A part ends with the N-th file that may be read: a non-empty .csv file whose path is new.
        """
        listed = self.p("landed_files")
        if fs.list_dirs(self.spark, listed):
            old = self.spark.read.schema(LANDED_SCHEMA).parquet(listed)
            moved = old.join(files.select("file_id", F.col("path").alias("_now")), "file_id").filter("path <> _now")
            if not moved.isEmpty():
                raise ValueError("a file_id names another file than in an earlier run; use ingest_folder for a folder that grows")
            files = files.join(old.select("file_id"), "file_id", "left_anti")
        if files.isEmpty():
            return
        first = files.groupBy("path").agg(F.min("file_id").alias("_first"))
        known = self._known().dropDuplicates(["path"]).withColumn("_known", F.lit(True))
        may_be_read = F.col("path").endswith(".csv") & (F.col("size_bytes") > 0) & (F.col("file_id") == F.col("_first")) & F.col("_known").isNull()
        numbered = V.running(files.join(first, "path").join(known, "path", "left").withColumn("_one", may_be_read.cast("int")), "file_id", {"_count": F.col("_one")})
        part = F.floor(F.greatest(F.col("_count") - F.col("_one"), F.lit(0)) / self.config.files_per_batch).cast("int")
        run = f"{len(fs.list_dirs(self.spark, listed)):08d}-{uuid.uuid4().hex[:8]}"  # a try that was stopped has rows of other files
        parts = numbered.select(*LANDED_SCHEMA.names, F.format_string("%08d", part).alias("part"), step_of(part).alias("step"))
        staged = fs.staging_path(self.base, f"landed{run}")
        # One task writes the steps in order, because a file stream takes the oldest first.
        parts.coalesce(1).sortWithinPartitions("step", "file_id").write.parquet(staged, partitionBy=["step"])
        held = self.spark.read.schema(T.StructType([*LANDED_SCHEMA.fields, T.StructField("part", T.StringType())])).parquet(staged)
        self.prepare_rows(held, lines, self.p("landed_rows", f"run={run}"))
        fs.rename(self.spark, staged, os.path.join(listed, f"run={run}"))
        self._wrote()

    def finish_batches(self) -> int:
        """Publish what is missing of raw batches that a stop left unfinished, which a stream that lost
        its checkpoint would not deliver again. Returns the number of the next batch."""
        records = [fs.read_json(self.spark, path) for path, _ in fs.list_files(self.spark, self.p("_state", "batches"))]
        done = self._batches_in("files_seen")
        for record in records:
            if not done.issuperset(range(record["batch"], record["batch"] + len(record["parts"]))):
                self.publish_batches(record)
        return sum(len(record["parts"]) for record in records)

    def batch_record(self, name: str, batch: int, rows: str, parts: list[str]) -> dict:
        """The raw batches of a stream's micro-batch `name`: those noted for it, or else `batch` and the
        following ones, which take the `parts` of the prepared rows in the folder `rows`."""
        path = self.p("_state", "batches", f"{name}.json")
        record = fs.read_json(self.spark, path)
        if record is None:
            record = {"batch": batch, "rows": rows, "parts": parts}
            self._json(path, record)
        return record

    def publish_batches(self, record: dict) -> None:
        """Move prepared rows, ledger rows and seen files into their tables, batch by batch, seen files last."""
        targets = {"rows": ("bronze", "batch_id"), "ledger": ("file_ledger", "batch_id"), "seen": ("files_seen", "batch")}
        held = {table: set(fs.list_dirs(self.spark, os.path.join(record["rows"], table))) for table in targets}
        for batch, part in enumerate(record["parts"], record["batch"]):
            for table, (folder, column) in targets.items():
                if f"batch_id={part}" in held[table]:
                    fs.rename(self.spark, os.path.join(record["rows"], table, f"batch_id={part}"), self.p(folder, f"{column}={batch}"))
                    self._wrote()

    def _batches_in(self, table: str) -> set[int]:
        return {int(n.split("=", 1)[1]) for n in fs.list_dirs(self.spark, self.p(table))}

    def last_batch(self) -> int:
        """The newest raw batch, or -1."""
        return max(self._batches_in("files_seen"), default=-1)

    def _classify(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """Catalog of `files` where a path seen in an earlier batch (or a known ledger) is known."""
        cat = L.file_catalog(files, lines)
        known = self._known().withColumn("_known", F.lit(True)).dropDuplicates(["path"])
        cat = cat.join(known, "path", "left")
        status = F.when(
            F.col("status").isin("read", "quarantined") & F.col("_known").isNotNull(), F.lit("known_path")
        ).otherwise(F.col("status"))
        return cat.withColumn("status", status).withColumn(
            "reason", F.when(F.col("status") == "quarantined", F.col("reason"))
        ).drop("_known")

    def run_bronze(self, files: DataFrame, lines: DataFrame, after_batch: Callable[[], None] | None = None) -> None:
        """Ingest every file not ingested before, batch by batch; `after_batch` runs after each step."""
        batch, listed = self.finish_batches(), self.p("landed_files")
        self.list_new_files(files, lines)
        if not fs.list_dirs(self.spark, listed):
            return

        def each(step: DataFrame, name: str) -> None:
            nonlocal batch
            run, first, last = step.agg(F.first("run"), F.min("part"), F.max("part")).first()
            rows = self.p("landed_rows", f"run={run}")
            left = set(fs.list_dirs(self.spark, os.path.join(rows, "seen")))  # a stream with a new checkpoint finds published ones again
            parts = [part for part in (f"{i:08d}" for i in range(int(first), int(last) + 1)) if f"batch_id={part}" in left]
            if parts:
                record = self.batch_record(name, batch, rows, parts)
                self.publish_batches(record)
                batch = max(batch, record["batch"] + len(record["parts"]))
            if after_batch:
                after_batch()

        schema = T.StructType(LANDED_SCHEMA.fields + [T.StructField(name, T.StringType()) for name in ("part", "run", "step")])
        steps = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("maxFileAge", "36500d")
        drain(steps.parquet(listed), self.p("_checkpoints", "bronze"), each)

    def prepare_rows(self, files: DataFrame, lines: DataFrame, target: str) -> None:
        """Write the raw rows, ledger rows and seen files of `files` into the folder `target`, in a
        folder `batch_id=P` for the files' `part` P."""
        if fs.exists(self.spark, target):
            return
        places_of = files.select("file_id", F.col("part").alias("batch_id")).distinct()
        tasks = -(-places_of.count() // FILES_PER_TASK)
        cat = self._classify(files, lines).join(places_of, "file_id").coalesce(tasks).cache()  # a row per file
        now = self.config.clock()
        readable = L.readable_files(cat)

        stored = self.stored_schema()
        known_folded = [c["folded"] for c in stored]
        fresh = L.unified_columns(readable).filter(~F.col("folded").isin(known_folded)).orderBy("first_file_id", "column_name").collect()
        if fresh:  # columns without a hint stay text, so that no later value can misfit
            taken = {f.name.lower() for f in self.bronze_schema()} | {"batch_id"} | {r["folded"] for r in fresh if r["folded"] not in RESERVED}
            for r in fresh:
                name = r["column_name"]
                while r["folded"] in RESERVED and name.lower() in taken:  # a header may be named like a lineage column
                    name += "_"
                taken.add(name.lower())
                stored = stored + [{"column_name": name, "folded": r["folded"], "data_type": TYPE_HINTS.get(r["folded"], "string")}]
            self._save_schema(stored)

        # Many files share few headers, so what follows from a header is kept once for all of its files.
        headers = readable.groupBy("names").agg(F.min("file_id").alias("header"))
        places = [F.nullif(F.array_position("folded_names", c["folded"]), F.lit(0)).cast("int").alias(f"_place{i}") for i, c in enumerate(stored)]
        facts = readable.drop("path", "modified_at", "size_bytes").withColumnRenamed("file_id", "header").join(headers.select("header"), "header", "left_semi")
        facts = facts.dropDuplicates(["header"]).select("*", *places)
        of_file = readable.select("file_id", "path", "modified_at", "names").join(headers, "names").join(places_of, "file_id").drop("names")
        own = lines.join(F.broadcast(places_of), "file_id", "left_semi")
        dealt = own.repartitionByRange(max(1, -(-own.count() // LINES_PER_TASK)), "file_id", "line_no")
        data = L.data_lines(dealt, F.broadcast(of_file)).join(F.broadcast(facts), "header")
        staged = fs.staging_path(self.base, "rows")
        self._bronze_rows(data, stored, now).write.parquet(f"{staged}/rows", partitionBy=["batch_id"])

        written = self.spark.read.schema(self.bronze_schema()).parquet(f"{staged}/rows")
        counts = written.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("rows_appended"), F.count_if("rescued").alias("rescued_rows")
        )
        seen = cat.join(counts, "file_id", "left").select(
            "file_id", "path", "status", "reason", "batch_id",
            F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended"),
            F.coalesce("rescued_rows", F.lit(0)).cast("bigint").alias("rescued_rows"),
        ).repartition(-(-places_of.select("batch_id").distinct().count() // PARTS_PER_TASK), "batch_id").cache()
        ledger = seen.filter(F.col("status").isin("read", "quarantined")).select(
            F.col("path").alias("file_name"),
            "file_id",
            F.when(F.col("status") == "read", F.lit("ingested")).otherwise(F.lit("quarantined")).alias("status"),
            F.col("rows_appended").alias("row_count"),
            F.when(F.col("status") == "quarantined", F.concat(F.lit("header check failed: "), F.col("reason"))).alias("reason"),
            F.lit(now).cast("timestamp").alias("processed_at"),
            "batch_id",
        )
        ledger.write.parquet(f"{staged}/ledger", partitionBy=["batch_id"])
        seen.drop("reason").write.parquet(f"{staged}/seen", partitionBy=["batch_id"])
        seen.unpersist()
        cat.unpersist()
        fs.rename(self.spark, staged, target)
        self._wrote()

    def _bronze_rows(self, data: DataFrame, stored: list[dict], now) -> DataFrame:
        """Raw rows of data lines that have each stored column's place in their file's header."""
        texts = data.select("*", *[F.nullif(F.try_element_at("fields", F.col(f"_place{i}")), F.lit("")).alias(f"_text{i}") for i in range(len(stored))])
        values, raw_cols, misfits = [], [], []
        for i, c in enumerate(stored):
            raw, parsed = F.col(f"_text{i}"), F.col(f"_value{i}")
            values.append(parse_as(F.trim(raw) if c["data_type"] in ("bigint", "double") else raw, c["data_type"]).alias(f"_value{i}"))
            raw_cols.append(parsed.alias(c["column_name"]))
            if c["data_type"] != "string":
                misfits.append(F.when(raw.isNotNull() & parsed.isNull(), F.struct(F.lit(c["column_name"]).alias("k"), raw.alias("v"))))
        surplus = F.col("_surplus")
        kept = F.concat(F.filter(F.array(*misfits), lambda e: e.isNotNull()), surplus) if misfits else surplus
        key = dict(zip(SOURCE_COLUMNS, L.feed_columns(self.config.aliases)))[self.config.key]
        whole = _line_json()
        typed = texts.select("*", *values, L.surplus_fields().alias("_surplus")).withColumn("_kept", kept).withColumn("_misfits", F.when(F.size("_kept") > 0, F.to_json(F.map_from_entries("_kept"))))
        rows = typed.select(
            "file_id",
            "line_no",
            F.col("path").alias("file_name"),
            F.col("modified_at").alias("file_arrival_time"),
            F.lit(now).cast("timestamp").alias("ingestion_time"),
            (key.isNull() | F.col("_misfits").isNotNull()).alias("rescued"),
            F.when(key.isNull(), whole).otherwise(F.col("_misfits")).alias("_rescued_data"),
            *raw_cols,
            "batch_id",
        )
        return rows

    def bronze(self) -> DataFrame:
        """The raw table: live batches, with compacted batches read from the archive instead."""
        schema = self.bronze_schema()
        live = self.p("bronze")
        archived = self.compaction_state()
        with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        rows = empty_table(self.spark, with_batch)
        if fs.list_dirs(self.spark, live):
            rows = self.spark.read.schema(with_batch).parquet(live)
        if archived:
            old = self.spark.read.schema(with_batch).parquet(archived["path"])
            rows = old.unionByName(rows.filter(F.col("batch_id") > F.lit(archived["upto_batch"])))
        return rows

    def ledger(self) -> DataFrame:
        return self.ledger_with_batch().drop("batch_id")

    def ledger_with_batch(self) -> DataFrame:
        schema = T.StructType(ledger_schema().fields + [T.StructField("batch_id", T.LongType())])
        if not fs.list_dirs(self.spark, self.p("file_ledger")):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.p("file_ledger"))

    def seen(self) -> DataFrame:
        return self._seen()

    def batches(self) -> DataFrame:
        """One row per committed bronze batch with at least one read or quarantined file."""
        seen = self._seen().filter(F.col("status").isin("read", "quarantined"))
        return seen.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("files"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
            F.sum("rows_appended").cast("bigint").alias("rows"),
        )

    # ------------------------------------------------------------ silver

    def feed(self, df: DataFrame, *others: F.Column) -> DataFrame:
        """Typed feed columns of raw rows: aliases resolved (target wins), absent columns null."""
        present = {f.name.lower() for f in df.schema.fields}

        def col(name: str) -> F.Column:
            return F.col(name) if name.lower() in present else F.lit(None)

        def source(name: str, dtype: str) -> F.Column:
            alias, c = self.config.aliases.get(name), col(name)
            if alias:  # a value that did not fit still wins over the alias
                spelled = next((f.name for f in df.schema.fields if f.name.lower() == name), name)
                misfit = F.nullif(F.get_json_object("_rescued_data", f"$['{spelled}']"), F.lit(""))
                c = F.coalesce(c, F.when(misfit.isNull(), col(alias)))
            return c.cast(dtype).alias(name)

        return df.select(
            "file_id", "line_no", "file_name", "file_arrival_time", "ingestion_time",
            source("transaction_id", "bigint"), source("user_id", "bigint"), source("amount", "decimal(18,2)"),
            source("transaction_time", "timestamp"), source("product_id", "string"), source("payment", "string"),
            source("credit_card", "string"), source("loyalty_card", "string"), source("cost", "decimal(18,2)"),
            source("quantity", "int"), *others,
        )

    def brought_columns(self) -> dict[str, str]:
        """Raw columns that the keyed table has no place for yet, with the names it gives them."""
        known, taken = {*KEYED_NAMES, *self.config.aliases.values()}, {name.lower() for name in log_schema().names}
        extra = [c["column_name"] for c in self.stored_schema() if c["folded"] not in known]
        return {name: f"{name}_" if name.lower() in taken else name for name in extra}

    def _keyed_feed(self, raw: DataFrame, brought: dict[str, str]) -> DataFrame:
        return self.feed(raw, *[F.col(_quoted(column)).alias(name) for column, name in brought.items()])

    def _stamped(self, winners: DataFrame, brought: dict[str, str]) -> DataFrame:
        now = F.lit(self.config.clock()).cast("timestamp")
        return K.stamp(winners, now).select(*KEYED_NAMES, *map(_quoted, brought.values()))

    def merge_batch(self, raw: DataFrame, batch: str) -> int | None:
        """Clean, de-duplicate and upsert one micro-batch of raw rows; idempotent per `batch`."""
        brought = self.brought_columns() if self.config.evolve else {}
        self.silver.add_columns(list(brought.values()))
        src = self._keyed_feed(raw, brought).cache()
        accepted = L.accepted(src, (self.config.key, *self.config.required))
        winners = K.keep_last(accepted, key=self.config.key)
        stamped = self._stamped(winners, brought)
        version = self.silver.version_of_batch(batch)
        if version is None and not accepted.isEmpty():
            version = self.silver.commit(stamped, "MERGE", batch=batch)
            self._wrote()
        if version is not None:
            self._write_changes(version, accepted)
        self._write_metrics(version, src, batch)
        src.unpersist()
        return version

    def _write_changes(self, version: int, accepted: DataFrame) -> None:
        """Change rows of commit `version`, per file batch of the micro-batch.

        Files apply in file_id order: a key's first file in the micro-batch compares with the
        keyed table before this commit, later files with the previous file's survivor.
        """
        key = self.config.key
        limit = F.lit(self.config.threshold).cast("decimal(18,2)")
        log = self.silver.log()
        keys = accepted.select(key).distinct()
        touched = log.filter(F.col("version") < F.lit(version)).join(keys, key, "left_semi")
        stored = V.state_as_of(touched, columns=("amount", "payment", "processed_time"), key=key).select(
            key, F.col("amount").alias("_s_amount"), F.col("payment").alias("_s_payment"), F.col("processed_time").alias("_s_time"), F.lit(True).alias("_s_has")
        )
        survivors = K.keep_last(
            accepted.select("file_id", "line_no", key, "amount", "payment"), key=key, order=("line_no",), group=("file_id",)
        )
        w = Window.partitionBy(key).orderBy("file_id")
        first = F.lag("file_id").over(w).isNull()
        prev_amount = F.lag("amount").over(w)
        prev_payment = F.lag("payment").over(w)
        ordered = survivors.join(stored, key, "left").select(
            "file_id", key, "amount", "payment",
            F.when(first, F.col("_s_amount")).otherwise(prev_amount).alias("amount_before"),
            F.when(first, F.col("_s_payment")).otherwise(prev_payment).alias("payment_before"),
            (first & F.col("_s_has").isNull()).alias("_insert"), first.alias("_first"), "_s_time",
        )
        stamp = self.silver.log().filter(F.col("version") == F.lit(version)).select("processed_time", "processed_flag").limit(1)  # one for all rows of a commit

        def high(a: F.Column) -> F.Column:
            return F.when(a > limit, 1).otherwise(0)

        changes = ordered.join(F.broadcast(stamp), F.lit(True), "left").select(
            F.lit(version).cast("bigint").alias("version"),
            "file_id",
            key,
            F.when(F.col("_insert"), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
            "amount_before",
            F.col("amount").alias("amount_after"),
            "payment_before",
            F.col("payment").alias("payment_after"),
            (F.col("amount") - F.coalesce("amount_before", F.lit(0))).cast("decimal(18,2)").alias("sign_amount"),
            F.when(F.col("_insert"), F.lit(1)).otherwise(F.lit(0)).alias("sign_count"),
            (high(F.col("amount")) - F.when(F.col("_insert"), F.lit(0)).otherwise(high(F.col("amount_before")))).alias("sign_high"),
            "processed_time",
            F.when(F.col("_first"), F.col("_s_time")).otherwise(F.col("processed_time")).alias("processed_time_before"),
            "processed_flag",
        )
        self.publish(changes, self.p("silver_changes", f"version={version}"), f"changes{version}")

    def _write_metrics(self, version: int | None, src: DataFrame, batch: str) -> None:
        """Counters per file of a micro-batch; one whose lines were all rejected has no version."""
        key = self.config.key
        written = self.changes().filter(F.col("version") == F.lit(version).cast("bigint"))
        per_file = src.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(F.col(key).isNull() | F.col("amount").isNull()).alias("null_dropped"),
        )
        outcome = written.groupBy("file_id").agg(
            F.count_if(F.col("change") == "insert").alias("inserts"),
            F.count_if(F.col("change") == "update").alias("updates"),
        )

        def z(c: str) -> F.Column:
            return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

        metrics = per_file.join(outcome, "file_id", "left").select(
            F.lit(version).cast("bigint").alias("version"),
            "file_id",
            z("input_rows").alias("input_rows"),
            z("null_dropped").alias("null_dropped"),
            (z("input_rows") - z("null_dropped") - z("inserts") - z("updates")).alias("duplicates_dropped"),
            z("inserts").alias("inserts"),
            z("updates").alias("updates"),
            (z("inserts") + z("updates")).alias("merged_rows"),
        )
        self.publish(metrics, self.p("run_metrics", f"batch={batch}"), f"metrics-{batch}")

    def restore(self, version: int) -> int | None:
        """Return the keyed table to its state as of `version`, in the change feed too."""
        restored = self.silver.restore(version)
        self._write_restores()
        return restored

    def rebuild_without(self, bad: DataFrame) -> int | None:
        """Take what the files `bad` (file_id) brought out of the keyed table, and keep them out.

        Only keys whose current row is from such a file are rewritten, as a new version: each gets back
        its last accepted row among all other merged files, or is removed if there is none. Rows of
        later good files stay, and so do raw rows and earlier versions. Later runs leave the files out.
        Returns the version, or None if no current row was from these files.
        """
        noted = self.p("left_out")
        new = bad.select(F.col("file_id").cast("bigint")).distinct().join(self.left_out(), "file_id", "left_anti")
        if not new.isEmpty():
            at = len(fs.list_dirs(self.spark, noted))
            self.publish(new, os.path.join(noted, f"part={at}"), f"left-out{at}")
        key, out = self.config.key, self.left_out()
        names = self._seen().filter("status = 'read'").join(out, "file_id", "left_semi").select(F.col("path").alias("file_name"))
        touched = self.silver.state(columns=("file_name",)).join(names, "file_name", "left_semi").select(key)
        if touched.isEmpty():
            return None
        brought = self.brought_columns() if self.config.evolve else {}
        merged = self.bronze().filter(F.col("batch_id") <= self.merged_upto()).join(out, "file_id", "left_anti")
        accepted = L.accepted(self._keyed_feed(merged, brought), (key, *self.config.required))
        rows = self._stamped(K.keep_last(accepted.join(touched, key, "left_semi"), key=key), brought)
        gone = rows.withColumn("_deleted", F.lit(False)).join(touched, key, "right").withColumn("_deleted", F.col("_deleted").isNull())
        version = self.silver.commit(gone, "RESTORE")
        self._write_restores()
        return version

    def left_out(self) -> DataFrame:
        """(file_id): landed files whose rows are kept out of the keyed table."""
        schema = T.StructType([T.StructField("file_id", T.LongType())])
        if not fs.list_dirs(self.spark, self.p("left_out")):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.p("left_out")).select("file_id")

    def _write_restores(self) -> None:
        """Change rows of restores that have none yet: a removed key takes its last row back."""
        horizon = self.silver.meta().get("horizon") or 0
        done = set(fs.list_dirs(self.spark, self.p("silver_changes")))
        missing = [v for v in self.silver.own_versions() if v > horizon and f"version={v}" not in done]
        if not missing:
            return
        log = self.silver.log()
        restores = log.filter(F.col("version").isin(missing) & (F.col("operation") == "RESTORE"))
        high = lambda amount: F.coalesce((amount > F.lit(self.config.threshold).cast("decimal(18,2)")).cast("int"), F.lit(0))
        count = lambda amount: amount.isNotNull().cast("int")
        for version in sorted(r.version for r in restores.select("version").distinct().collect()):
            key, before = self.config.key, F.col("amount_before")
            stored = V.state_as_of(log, version - 1, ("amount", "payment", "processed_time"), self.config.key).select(
                key, F.col("amount").alias("amount_before"), F.col("payment").alias("payment_before"), F.col("processed_time").alias("processed_time_before"))
            after = F.when(~F.col("_deleted"), F.col("amount"))
            changes = restores.filter(F.col("version") == version).join(stored, key, "left").select(
                "version", F.lit(None).cast("bigint").alias("file_id"), key,
                F.when(F.col("_deleted"), "delete").when(before.isNull(), "insert").otherwise("update").alias("change"),
                "amount_before", after.alias("amount_after"),
                "payment_before", F.when(~F.col("_deleted"), F.col("payment")).alias("payment_after"),
                (F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))).cast("decimal(18,2)").alias("sign_amount"),
                (count(after) - count(before)).alias("sign_count"),
                (high(after) - high(before)).alias("sign_high"),
                "processed_time", "processed_time_before", "processed_flag",
            )
            self.publish(changes, self.p("silver_changes", f"version={version}"), f"changes{version}")

    def run_silver(self) -> None:
        """Drain new raw rows into the keyed table with a Structured Streaming query
        (availableNow trigger, checkpointed, foreachBatch upsert).

        A raw batch folder appears whole (it is renamed into place), and the trigger takes every
        file available, so a file's rows always arrive in one micro-batch.
        """
        if not fs.list_dirs(self.spark, self.p("bronze")):
            return
        self._write_restores()
        landed = self.spark.readStream.schema("batch_id long").option("maxFileAge", "36500d").parquet(self.p("bronze"))
        drain(landed, self.p("_checkpoints", "silver"), self._merge_new)

    def merged_upto(self) -> int:
        """The raw batch up to which the keyed table has merged every row, or -1."""
        return fs.latest_json(self.spark, self.p("_state", "merged"), default={"upto": -1})["upto"]

    def _merge_new(self, landed: DataFrame, name: str) -> None:
        """Merge the raw batches of a micro-batch, without those merged before.

        The stream says only which batches landed. Their rows are read from the raw table, so that columns
        which the keyed table does not take are never decoded.
        """
        new = landed.filter(F.col("batch_id") > self.merged_upto())
        first, upto = new.agg(F.min("batch_id"), F.max("batch_id")).first()
        if upto is not None:
            schema = T.StructType(self.bronze_schema().fields + [T.StructField("batch_id", T.LongType())])
            rows = self.spark.read.schema(schema).parquet(self.p("bronze")).filter(F.col("batch_id").between(first, upto))
            self.merge_batch(rows.drop("batch_id").join(F.broadcast(self.left_out()), "file_id", "left_anti"), name)
            self._json(self.p("_state", "merged", f"{upto + 1}.json"), {"upto": upto})

    def changes(self) -> DataFrame:
        path, key = self.p("silver_changes"), keyed_schema()[self.config.key]
        schema = T.StructType([key if f.name == "transaction_id" else f for f in CHANGE_SCHEMA])
        if not fs.list_dirs(self.spark, path):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)

    def has_run_metrics(self) -> bool:
        return bool(fs.list_dirs(self.spark, self.p("run_metrics")))

    def run_metrics(self) -> DataFrame:
        return self.spark.read.parquet(self.p("run_metrics")).drop("batch")

    # ------------------------------------------------------------ gold

    def run_gold(self) -> None:
        """Publish the KPI row and alerts of the current keyed table as a new generation, unless
        the keyed table has not changed since the last one."""
        version = self.silver.max_version() or 0
        latest = fs.latest_json(self.spark, self.p("gold", "_generations"), default=None)
        if latest is not None and latest["silver_version"] == version:
            return
        current = self.silver.state(columns=tuple(dict.fromkeys((*K.KPI_COLUMNS, "transaction_id", *K.ALERT_COLUMNS)))).persist()
        gen = (latest["generation"] + 1) if latest else 1
        self.publish(K.kpi_row(current, self.config.threshold), self.p("gold", f"generation={gen}"), f"gold{gen}")
        self.publish(K.high_value(current, self.config.threshold), self.p("alerts", f"generation={gen}"), f"alerts{gen}")
        current.unpersist()
        self._json(self.p("gold", "_generations", f"{gen}.json"), {"generation": gen, "silver_version": version})

    def gold_generation(self) -> int | None:
        latest = fs.latest_json(self.spark, self.p("gold", "_generations"), default=None)
        return None if latest is None else latest["generation"]

    def _generation(self, layer: str, generation: int | None) -> DataFrame | None:
        gen = self.gold_generation() if generation is None else generation
        if gen is None:
            return None
        return self.spark.read.parquet(self.p(layer, f"generation={gen}"))

    def gold(self, generation: int | None = None) -> DataFrame:
        """The published KPI row (the latest generation unless one is named)."""
        got = self._generation("gold", generation)
        if got is None:
            return K.kpi_row(self.silver.current(), self.config.threshold)
        return got

    def alerts(self, generation: int | None = None) -> DataFrame:
        got = self._generation("alerts", generation)
        return got if got is not None else K.high_value(self.silver.current(), self.config.threshold)

    # ------------------------------------------------------------ all layers

    def run_all(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """Bronze, then Silver, then Gold; later stages run even when nothing new landed. A
        failing stage raises and stops the run."""
        self.create_tables()
        self.run_bronze(files, lines)
        self.run_silver()
        self.run_gold()
        self.create_tables()  # the views name the newest generation and columns
        return self.gold()

    # ------------------------------------------------------------ maintenance of bronze

    def compaction_state(self) -> dict | None:
        return fs.latest_json(self.spark, self.p("archive", "_state"), default=None)

    def compact_bronze(self, target_bytes: int = 128 << 20) -> dict | None:
        """Rewrite committed raw batches into files near `target_bytes` under archive/. Batch
        readers switch to the archive; the live folder that streams read is left untouched, so
        no row is delivered downstream twice."""
        live = self.p("bronze")
        names = [n for n in fs.list_dirs(self.spark, live) if n.startswith("batch_id=")]
        if not names:
            return None
        upto = max(int(n.split("=", 1)[1]) for n in names)
        state = self.compaction_state()
        if state and state["upto_batch"] >= upto:
            return state
        size = sum(s for folder in (live, *([state["path"]] if state else [])) for _, s in fs.list_files(self.spark, folder))
        n = max(1, -(-size // max(1, target_bytes)))
        rows = self.bronze().filter(F.col("batch_id") <= F.lit(upto))
        staged = fs.staging_path(self.base, "compact")
        rows.repartition(int(n)).write.parquet(staged)
        target = self.p("archive", f"bronze_upto={upto}")
        fs.rename(self.spark, staged, target)
        seq = len(fs.list_files(self.spark, self.p("archive", "_state"))) + 1
        since = state["upto_batch"] if state else -1
        replaced = [self.p("bronze", n) for n in names if int(n.split("=", 1)[1]) > since] + ([state["path"]] if state else [])
        record = {"upto_batch": upto, "path": target, "files": int(n), "compacted_at": self.config.clock().timestamp(), "replaced": replaced}
        fs.write_json(self.spark, self.p("archive", "_state", f"{seq}.json"), record)
        return record

    def superseded_raw_files(self, hours: float = 0) -> list[tuple[str, float]]:
        """(folder, when it was replaced) of raw rows that nothing reads any more.

        Every compaction lists the folders it replaced: raw batches and the archive before it. A raw
        batch stays needed until the keyed table has merged it. Only folders replaced `hours` ago or
        earlier are returned.
        """
        merged, latest = self.merged_upto(), self.config.clock().timestamp() - hours * 3600
        out = []
        for path, _ in fs.list_files(self.spark, self.p("archive", "_state")):
            record = fs.read_json(self.spark, path)
            for folder in record["replaced"]:
                batch = os.path.basename(folder).partition("batch_id=")[2]
                if record["compacted_at"] <= latest and (not batch or int(batch) <= merged) and fs.exists(self.spark, folder):
                    out.append((folder, record["compacted_at"]))
        return sorted(out)

    def expire_bronze(self, hours: float) -> list[tuple[str, float, bool]]:
        """(folder, when it was replaced, removed) of raw rows replaced `hours` ago or earlier.

        A folder is removed if this process wrote it. Others are for whoever runs the job to remove:
        the list is the same in every later session.
        """
        return [(folder, at, fs.delete_created(self.spark, folder)) for folder, at in self.superseded_raw_files(hours)]


def step_of(part: F.Column) -> F.Column:
    """The step in which a stream takes a part (from 0) of its backlog: part 0, then 1 and 2, then 3 to 6.

    What follows a step, such as an upsert, has a fixed cost and reads what earlier steps left. With steps
    that double, both stay in proportion to the backlog.
    """
    return F.format_string("%08d", F.length(F.bin(part + 1)))


def drain(stream: DataFrame, checkpoint: str, each: Callable[[DataFrame, str], None], mode: str = "append", partitions: int | None = None) -> None:
    """Hand what is new in a stream to `each`, micro-batch by micro-batch, then stop.

    A micro-batch's name holds the stream's own id, since with a new checkpoint numbers start again.
    `partitions` bounds the tasks that keep a stream's state. An error in `each` is raised as it is.
    """
    failure: list[BaseException] = []

    def named(rows: DataFrame, batch_id: int) -> None:
        try:
            each(rows, f"{fs.read_json(rows.sparkSession, os.path.join(checkpoint, 'metadata'))['id']}-{batch_id}")
        except BaseException as exc:
            failure.append(exc)
            raise

    conf, setting = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(setting)
    try:
        conf.set(setting, str(min(int(usual), partitions or int(usual))))  # a query keeps the settings it starts with
        query = stream.writeStream.outputMode(mode).foreachBatch(named).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(setting, usual)
    try:
        query.awaitTermination()
    except Exception:
        if failure:
            raise failure[0]
        raise


LANDED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])

CHANGE_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("change", T.StringType()),
    T.StructField("amount_before", T.DecimalType(18, 2)),
    T.StructField("amount_after", T.DecimalType(18, 2)),
    T.StructField("payment_before", T.StringType()),
    T.StructField("payment_after", T.StringType()),
    T.StructField("sign_amount", T.DecimalType(18, 2)),
    T.StructField("sign_count", T.IntegerType()),
    T.StructField("sign_high", T.IntegerType()),
    T.StructField("processed_time", T.TimestampType()),
    T.StructField("processed_time_before", T.TimestampType()),
    T.StructField("processed_flag", T.IntegerType()),
])


def _line_json() -> F.Column:
    """JSON object of every field of a line by header name (blank or beyond: `_surplus_N`)."""
    idx = F.sequence(F.lit(1), F.size("fields"))

    def name(i: F.Column) -> F.Column:
        return F.coalesce(F.nullif(F.try_element_at("names", i), F.lit("")), F.concat(F.lit("_surplus_"), i.cast("string")))

    entries = F.transform(idx, lambda i: F.struct(name(i).alias("k"), F.try_element_at("fields", i).alias("v")))
    return F.to_json(F.map_from_entries(entries))

