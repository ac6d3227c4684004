"""Operators over the keyed table's commit log.

A log row is one key as written by one commit: version, committed_at, operation and the fifteen
table columns (a store written by this library adds `_deleted` for keys a restore removed).
The state as of version V is, per key, its row with the highest version <= V. States are built
with `max_by` aggregates (combined map-side, so hot keys never pile into one task) and version
to version changes with a per-key window ordered by version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import KEYED_NAMES

KEY = "transaction_id"
VALUE_COLUMNS: tuple[str, ...] = tuple(c for c in KEYED_NAMES if c != KEY)


def deleted(log: DataFrame) -> Column:
    """Whether a log row says that its key is gone."""
    flag = next((c for c in ("_deleted", "removed") if c in log.columns), None)
    return F.coalesce(F.col(flag), F.lit(False)) if flag else F.lit(False)


def state_as_of(log: DataFrame, version: int | None = None, columns: tuple[str, ...] = VALUE_COLUMNS, key: str = KEY) -> DataFrame:
    """Per key its latest row at or below `version` (all versions when None), with last_version.

    Keys whose latest row is a deletion are absent.
    """
    rows = log if version is None else log.filter(F.col("version") <= F.lit(version))
    payload = F.struct(F.col("version").alias("last_version"), deleted(rows).alias("_gone"), *[F.col(c) for c in columns])
    latest = rows.groupBy(key).agg(F.max_by(payload, F.col("version")).alias("_s"))
    return latest.filter(~F.col("_s._gone")).select(key, "_s.last_version", *[F.col("_s").getField(c).alias(c) for c in columns])


def row_image(columns: tuple[str, ...] = KEYED_NAMES) -> Column:
    """The fifteen table columns as one struct, for null-safe whole-row comparison."""
    return F.struct(*[F.col(c) for c in columns])


def with_changes(log: DataFrame) -> DataFrame:
    """Each log row with `is_new` (no lower version lists the key) and `changed` (differs from the
    key's row at the highest lower version, or new). Exact replays compare equal to each other."""
    by_key = Window.partitionBy(KEY).orderBy("version")
    prev_image = F.lag(row_image()).over(by_key)
    prev_version = F.lag("version").over(by_key)
    first_version = F.min("version").over(Window.partitionBy(KEY))
    return (
        log.withColumn("_prev_image", prev_image)
        .withColumn("_prev_version", prev_version)
        .withColumn("is_new", F.col("version") == first_version)
        .withColumn(
            "changed",
            F.col("is_new") | ~row_image().eqNullSafe(F.col("_prev_image")),
        )
        .withColumn(
            "changed",
            # a replayed copy sits after its twin in the same version; it inherits the twin's verdict
            F.when(F.col("_prev_version") == F.col("version"), F.lit(None).cast("boolean")).otherwise(F.col("changed")),
        )
    )


def per_version_key_changes(log: DataFrame) -> DataFrame:
    """One row per (version, key): whether the key is new there and whether its row changed."""
    flagged = with_changes(log)
    return flagged.groupBy("version", KEY).agg(
        F.bool_or("is_new").alias("is_new"),
        F.coalesce(F.bool_or("changed"), F.lit(False)).alias("changed"),
        F.first("operation").alias("operation"),
    )


def row_spans(log: DataFrame, *columns: str) -> DataFrame:
    """Per key and version that holds it: `columns`, and `until`, the version that replaces or removes
    the row (1 << 62 if none does). Replayed rows count once."""
    rows = log.select(KEY, "version", *columns, deleted(log).alias("_gone"))
    until = F.coalesce(F.lead("version").over(Window.partitionBy(KEY).orderBy("version")), F.lit(1 << 62))
    return rows.withColumn("until", until).where("version < until and not _gone").drop("_gone")


def validity_periods(log: DataFrame, columns: tuple[str, ...], key: str = KEY) -> DataFrame:
    """One row per key and unbroken stretch of versions in which the key keeps the same `columns`.

    A stretch that still holds has no to_version and valid_to. Replayed rows count once, and a key
    that returns after a removal starts anew. A task sees all versions that wrote a key.
    """
    by_key = Window.partitionBy(key).orderBy("version")
    values = F.when(~deleted(log), F.struct(*columns))
    rows = log.select(key, "version", "committed_at", values.alias("held")).dropDuplicates([key, "version"])
    turns = rows.withColumn("before", F.lag("held").over(by_key)).where(~F.col("held").eqNullSafe(F.col("before")))
    periods = turns.withColumns({"to_version": F.lead("version").over(by_key), "valid_to": F.lead("committed_at").over(by_key)})
    return periods.where("held is not null").select(
        key, F.col("version").alias("from_version"), "to_version", F.col("committed_at").alias("valid_from"), "valid_to", "held.*")


def greatest_in_state(log: DataFrame, column: str) -> DataFrame:
    """(version, greatest): the maximum of `column` over the table's state as of every version.

    A row belongs to the states from its own version up to its key's next one. Such a span is made
    of a few aligned blocks of versions, each twice as long as the next smaller kind, and a version
    lies in one block of each length. So spans and versions meet by equality on their blocks.
    """
    levels = F.sequence(F.lit(0), F.lit(62))
    spans = row_spans(log, column).groupBy("version", "until").agg(F.max(column).alias("value"))

    def blocks(level: Column) -> Column:
        first, end = F.expr("-shiftright(-version, level)"), F.expr("shiftright(until, level)")
        own = lambda number, taken: F.when(taken & (first < end), number)
        return F.array(own(first, first % 2 == 1), own(end - 1, end % 2 == 1))

    at_level = spans.withColumn("level", F.explode(levels)).withColumn("block", F.explode(blocks(F.col("level"))))
    greatest = at_level.where("block is not null").groupBy("level", "block").agg(F.max("value").alias("value"))
    seen = log.select("version").distinct().withColumn("level", F.explode(levels)).withColumn("block", F.expr("shiftright(version, level)"))
    return seen.join(greatest, ["level", "block"], "left").groupBy("version").agg(F.max("value").alias("greatest"))


def running(df: DataFrame, order: str, sums: dict[str, Column], bucket_width: int = 1 << 12) -> DataFrame:
    """Running sums in `order`, computed in two levels (inside order buckets, then over bucket
    totals) so no single task has to see every row."""
    bucket = F.floor(F.col(order) / bucket_width)
    base = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = base.select("*", *[F.sum(e).over(inside).alias(f"_ls_{n}") for n, e in sums.items()])
    totals = base.groupBy("_bucket").agg(*[F.sum(e).alias(f"_bs_{n}") for n, e in sums.items()])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_bucket", *[F.coalesce(F.sum(f"_bs_{n}").over(before), F.lit(0)).alias(f"_cs_{n}") for n in sums])
    out = local.join(carry, "_bucket")
    return out.select(*df.columns, *[(F.col(f"_ls_{n}") + F.col(f"_cs_{n}")).alias(n) for n in sums])


def running_max(df: DataFrame, order: str, column: str, bucket_width: int = 1 << 12) -> DataFrame:
    """`df` with `greatest`, the maximum of `column` up to each row in `order`, in two levels like `running`."""
    base = df.withColumn("_bucket", F.floor(F.col(order) / bucket_width))
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = base.groupBy("_bucket").agg(F.max(column).alias("_most"))
    carry = totals.select("_bucket", F.max("_most").over(before).alias("_carry"))
    local = base.withColumn("_local", F.max(column).over(inside))
    return local.join(carry, "_bucket").select(*df.columns, F.greatest("_local", "_carry").alias("greatest"))
