"""The keyed transactions table kept as a versioned commit log of plain Parquet.

Layout under the table folder:

* `log/version=V/` - the rows commit V wrote (after-images; `_deleted` marks keys a restore
  removed), with `committed_at`, `operation` and `source_batch`. A version folder is written
  under a staging name and renamed into place, so a commit is visible whole or not at all.
* `_meta/<n>.json` - append-only table states: the folded base written by expiry and its
  horizon version. The latest document wins.
* `_columns/<n>.json` - text columns that the table has gained since it was made. They are only ever
  added; rows written before hold null.

The current table is each key's latest row: one `max_by` aggregate over the log. An optional
read-only `base` log (an existing commit log such as `txn_versions`) can sit under the table's
own versions. Replaying a batch whose `source_batch` is already committed changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.config import KEYED_COLUMNS, KEYED_NAMES, MIN_RETENTION_HOURS, utc_now
from tillflow.operators import versions as V
from tillflow.sources import fs
from tillflow.sources.tables import empty_table

LOG_META = (("version", "bigint"), ("committed_at", "timestamp"), ("operation", "string"))
LOG_EXTRA = (("source_batch", "string"), ("_deleted", "boolean"))


def log_schema(added: tuple[str, ...] = ()) -> T.StructType:
    fields = [*LOG_META, *KEYED_COLUMNS, *((name, "string") for name in added), *LOG_EXTRA]
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), True) for n, t in fields])


class ExpiredVersionError(ValueError):
    """A restore asked for a version older than the retained history."""


class KeyedTable:
    """Versioned keyed table: commit, read current state or any retained version, restore, expire."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None, key: str = "transaction_id",
                 clock=utc_now):
        self.spark = spark
        self.path = path
        self.key = key
        self.clock = clock
        self.base = base

    # ------------------------------------------------------------ reading

    @property
    def log_path(self) -> str:
        return os.path.join(self.path, "log")

    def meta(self) -> dict:
        return fs.latest_json(self.spark, os.path.join(self.path, "_meta"), default={}) or {}

    def added_columns(self) -> tuple[str, ...]:
        return tuple(fs.latest_json(self.spark, os.path.join(self.path, "_columns"), default=[]))

    def add_columns(self, names: list[str]) -> None:
        """Let the table hold more text columns; those it has already, whatever their case, stay."""
        added = list(self.added_columns())
        taken = {f.name.lower() for f in log_schema(tuple(added))}
        new = [name for name in names if name.lower() not in taken]
        if new:
            seq = len(fs.list_files(self.spark, os.path.join(self.path, "_columns"))) + 1
            fs.write_json(self.spark, os.path.join(self.path, "_columns", f"{seq}.json"), added + new)

    @property
    def names(self) -> tuple[str, ...]:
        """The table's columns in order."""
        return (*KEYED_NAMES, *self.added_columns())

    def state(self, version: int | None = None, columns: tuple[str, ...] | None = None) -> DataFrame:
        """Current rows, or those as of `version`, with `columns` besides the key."""
        columns = self.names if columns is None else columns
        return V.state_as_of(self.log(), version, tuple(c for c in columns if c != self.key), self.key)

    def _conform(self, df: DataFrame) -> DataFrame:
        held = set(df.columns)
        return df.select(*[(F.col(f"`{f.name}`") if f.name in held else F.lit(None)).cast(f.dataType).alias(f.name) for f in log_schema(self.added_columns())])

    def _read(self, path: str) -> DataFrame:
        schema = log_schema(self.added_columns())
        return self.spark.read.schema(schema).parquet(path).select(*[f"`{name}`" for name in schema.names])

    def own_log(self) -> DataFrame:
        if not fs.list_dirs(self.spark, self.log_path):
            return empty_table(self.spark, log_schema(self.added_columns()))
        return self._read(self.log_path)

    def log(self) -> DataFrame:
        """Every retained log row: the folded base (if expired), then later versions."""
        meta = self.meta()
        own = self.own_log()
        parts = [] if self.base is None else [self._conform(self.base)]
        parts.append(own)
        log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        horizon = meta.get("horizon")
        if horizon is not None:
            log = self._read(meta["folded"]).unionByName(log.filter(F.col("version") > F.lit(horizon)))
        return log

    def current(self) -> DataFrame:
        """Current rows, one per key, in table column order."""
        return self.state().select(*[f"`{name}`" for name in self.names])

    def as_of(self, version: int) -> DataFrame:
        self._check_retained(version)
        return self.state(version).select(*[f"`{name}`" for name in self.names])

    def own_versions(self) -> list[int]:
        """The versions this table wrote and still holds, by the names of their folders."""
        names = fs.list_dirs(self.spark, self.log_path)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))

    def max_version(self) -> int | None:
        """The newest version; the table's own versions come after those of its base."""
        own = self.own_versions()
        return max(own[-1], self.meta().get("horizon") or 0) if own else self.log().agg(F.max("version")).first()[0]

    def version_of_batch(self, batch: str) -> int | None:
        """The version that committed `batch`, if any (only the small batch column is read)."""
        row = self.own_log().filter(F.col("source_batch") == F.lit(batch)).agg(F.max("version")).first()
        return row[0]

    def _check_retained(self, version: int) -> None:
        horizon = self.meta().get("horizon")
        if horizon is not None and version < horizon:
            raise ExpiredVersionError(f"version {version} is older than the retained history (from {horizon})")

    # ------------------------------------------------------------ writing

    def commit(self, rows: DataFrame, operation: str, batch: str | None = None,
               committed_at: _dt.datetime | None = None) -> int | None:
        """Append `rows` (keyed columns, optional `_deleted`) as a new version.

        Returns the version, or the earlier version when `batch` was already committed.
        """
        if batch is not None:
            done = self.version_of_batch(batch)
            if done is not None:
                return done
        version = (self.max_version() or 0) + 1
        when = committed_at or self.clock()
        stamped = rows.withColumns({
            "version": F.lit(version).cast("bigint"),
            "committed_at": F.lit(when).cast("timestamp"),
            "operation": F.lit(operation),
            "source_batch": F.lit(batch).cast("string"),
        })
        if "_deleted" not in stamped.columns:
            stamped = stamped.withColumn("_deleted", F.lit(False))
        staged = fs.staging_path(self.path, f"v{version}")
        self._conform(stamped).drop("version").write.mode("errorifexists").parquet(staged)
        fs.rename(self.spark, staged, os.path.join(self.log_path, f"version={version}"))
        return version

    def restore(self, version: int) -> int | None:
        """Append a RESTORE version that returns the table to its state as of `version`: keys whose
        row differs are rewritten, keys written later are marked deleted. History stays."""
        self._check_retained(version)
        names = [name for name in self.names if name != self.key]
        row = F.struct(*[f"`{name}`" for name in names]).alias
        target, now = self.state(version).select(self.key, row("t")), self.state().select(self.key, row("c"))
        joined = target.join(now, self.key, "full_outer").filter(~F.col("t").eqNullSafe(F.col("c")))
        kept = F.coalesce("t", "c")
        rows = joined.select(self.key, *[kept.getField(name).alias(name) for name in names], F.col("t").isNull().alias("_deleted"))
        return self.commit(rows, "RESTORE")

    def expire(self, hours: float = MIN_RETENTION_HOURS, force: bool = False) -> int | None:
        """Fold history committed more than `hours` before the newest commit into one row per live
        key at the horizon version R; restores below R are refused afterwards. Superseded files
        are left in place for `superseded_files` to report."""
        if hours < MIN_RETENTION_HOURS and not force:
            raise ValueError(f"retention of {hours} hours is under {MIN_RETENTION_HOURS}; pass force=True to allow it")
        log = self.log()
        newest = log.agg(F.max("committed_at")).first()[0]
        if newest is None:
            return None
        cutoff = newest - _dt.timedelta(hours=hours)
        head = log.filter(F.col("committed_at") <= F.lit(cutoff)).agg(
            F.max_by(F.struct("version", "committed_at"), F.col("version"))
        ).first()[0]
        if head is None:
            return None
        r, r_time = head
        folded = self._conform(self.state(r, ("operation", *self.names)).withColumns({
            "version": F.lit(r).cast("bigint"), "committed_at": F.lit(r_time).cast("timestamp"), "_deleted": F.lit(False)}))
        staged = fs.staging_path(self.path, f"folded{r}")
        folded.write.parquet(staged)
        target = os.path.join(self.path, "folded", f"upto={r}")
        fs.rename(self.spark, staged, target)
        seq = len(fs.list_files(self.spark, os.path.join(self.path, "_meta"))) + 1
        fs.write_json(self.spark, os.path.join(self.path, "_meta", f"{seq}.json"), {"horizon": r, "folded": target})
        return r

    def superseded_files(self) -> list[str]:
        """Own log folders at or below the expiry horizon, which no reader uses any more."""
        horizon = self.meta().get("horizon")
        if horizon is None:
            return []
        out = []
        for name in fs.list_dirs(self.spark, self.log_path):
            if name.startswith("version=") and int(name.split("=", 1)[1]) <= horizon:
                out.append(os.path.join(self.log_path, name))
        return out


def optimize(table: KeyedTable, files: int | None = None, target_rows: int = 1 << 20) -> int | None:
    """Rewrite the current rows as an OPTIMIZE version, range-partitioned and sorted by key so
    each file covers a disjoint key range (values unchanged)."""
    current = table.current()
    n = files or max(1, -(-current.count() // target_rows))
    clustered = current.repartitionByRange(int(n), table.key).sortWithinPartitions(table.key)
    return table.commit(clustered, "OPTIMIZE")
