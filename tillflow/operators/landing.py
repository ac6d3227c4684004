"""The landing folder as DataFrames: which files are read, their headers, and their typed rows.

Inputs are two DataFrames that describe a landing folder:

* files: file_id (landing order), path, modified_at, size_bytes;
* lines: file_id, line_no (1-based), text (a line without its newline).

Everything here is a plain DataFrame transformation. Header work touches one row per file; the
line work is a narrow projection after one join of the lines with the per-file header facts,
which the planner broadcasts when that per-file table is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.config import ALIASES, SOURCE_COLUMNS, TYPE_HINTS
from tillflow.functions.csv_text import has_binary, header_names, split_fields, strip_bom, strip_line_end
from tillflow.functions.values import fits, parse_as, parse_decimal, parse_id, parse_int, parse_timestamp

# Names whose header position is looked up per file (targets, aliases and plain columns).
LOOKUP_NAMES: tuple[str, ...] = tuple(dict.fromkeys(list(SOURCE_COLUMNS) + list(ALIASES.values())))


def _blank(name: Column) -> Column:
    return name == ""


def file_catalog(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per landed file with its header and the first rule that decides whether it is read.

    status: 'not_csv', 'empty', 'known_path' (a later landing of a path already seen), 'quarantined'
    or 'read'; reason names the failed header check of a quarantined file ('binary', 'no_names',
    'duplicate_names'). A path is identified by its lowest file_id; later landings are never read.
    """
    first = files.groupBy("path").agg(F.min("file_id").alias("first_file_id"))
    header = lines.filter(F.col("line_no") == 1).select("file_id", F.col("text").alias("header_text"))
    parsed = header.select(
        "file_id", "header_text", header_names(F.col("header_text")).alias("names"),
        has_binary(strip_line_end(strip_bom(F.col("header_text")))).alias("_binary"),
    )
    parsed = parsed.select("*", F.filter("names", lambda x: ~_blank(x)).alias("_nonblank"))
    parsed = parsed.select(
        "file_id", "header_text", "names",
        F.when(F.col("_binary"), F.lit("binary"))
        .when(F.size("_nonblank") == 0, F.lit("no_names"))
        .when(F.size(F.array_distinct(F.transform("_nonblank", F.lower))) < F.size("_nonblank"), F.lit("duplicate_names"))
        .alias("_check"),
    )
    joined = files.join(first, "path").join(parsed, "file_id", "left")
    check = F.when(F.col("header_text").isNull(), F.lit("no_names")).otherwise(F.col("_check"))
    status = (
        F.when(~F.col("path").endswith(".csv"), F.lit("not_csv"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(F.col("file_id") != F.col("first_file_id"), F.lit("known_path"))
        .when(check.isNotNull(), F.lit("quarantined"))
        .otherwise(F.lit("read"))
    )
    with_status = joined.select("*", status.alias("status"), check.alias("_check2"))
    return with_status.select(
        "file_id", "path", "modified_at", "size_bytes", "first_file_id", "header_text", "names",
        F.when(F.col("status") == "quarantined", F.col("_check2")).alias("reason"), "status",
    )


def readable_files(catalog: DataFrame) -> DataFrame:
    """Files that are read, with per-file header facts used by the line parsers.

    folded_names keeps blank names as '' so that positions stay field indexes; pos_<name> is the
    1-based header position of each looked-up name, or null when the header lacks it.
    """
    folded_all = F.transform(F.col("names"), F.lower)
    cols = [F.col(c) for c in ("file_id", "path", "modified_at", "size_bytes", "names")]
    pos = [F.nullif(F.array_position(folded_all, n), F.lit(0)).cast("int").alias(f"pos_{n}") for n in LOOKUP_NAMES]
    return catalog.filter(F.col("status") == "read").select(*cols, folded_all.alias("folded_names"), *pos)


def data_lines(lines: DataFrame, readable: DataFrame) -> DataFrame:
    """Data lines (line 2 on, trailing CR removed, empty lines skipped) of read files, with fields."""
    body = (
        lines.filter(F.col("line_no") > 1)
        .select("file_id", "line_no", strip_line_end(F.col("text")).alias("text"))
        .filter(F.col("text") != "")
    )
    return body.join(readable, "file_id").withColumn("fields", split_fields(F.col("text")))


def raw_value(name: str) -> Column:
    """The line's field for a looked-up header name; empty and missing fields are null."""
    return F.nullif(F.try_element_at(F.col("fields"), F.col(f"pos_{name}")), F.lit(""))


def feed_columns(aliases: dict[str, str] | None = None) -> list[Column]:
    """Typed, aliased transaction columns of a data line (the target wins over its alias)."""
    aliases = ALIASES if aliases is None else aliases

    def source(name: str) -> Column:
        alias = aliases.get(name)
        return F.coalesce(raw_value(name), raw_value(alias)) if alias else raw_value(name)

    return [
        parse_id(source("transaction_id")).alias("transaction_id"),
        parse_id(source("user_id")).alias("user_id"),
        parse_decimal(source("amount")).alias("amount"),
        parse_timestamp(source("transaction_time")).alias("transaction_time"),
        source("product_id").alias("product_id"),
        source("payment").alias("payment"),
        source("credit_card").alias("credit_card"),
        source("loyalty_card").alias("loyalty_card"),
        parse_decimal(source("cost")).alias("cost"),
        parse_int(source("quantity")).alias("quantity"),
    ]


def feed_rows(lines_with_fields: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """One typed row per data line, with lineage (file_name = path, file_arrival_time = modified_at)."""
    return lines_with_fields.select(
        "file_id",
        "line_no",
        F.col("path").alias("file_name"),
        F.col("modified_at").alias("file_arrival_time"),
        *feed_columns(aliases),
    )


def header_fields(readable: DataFrame) -> DataFrame:
    """One row per header position of each read file: position, name (trimmed), folded."""
    return readable.select(
        "file_id", F.posexplode("names").alias("pos0", "name")
    ).select(
        "file_id", (F.col("pos0") + 1).cast("int").alias("position"), "name", F.lower("name").alias("folded")
    )


def unified_columns(readable: DataFrame) -> DataFrame:
    """Raw-table columns: names equal ignoring case are one column, spelled as first seen."""
    named = header_fields(readable).filter(~_blank(F.col("name")))
    return named.groupBy("folded").agg(
        F.min_by(F.struct("file_id", "position", "name"), F.struct("file_id", "position")).alias("first"),
        F.count_distinct("file_id").alias("files"),
    ).select(
        F.col("first.name").alias("column_name"),
        "folded",
        F.col("first.file_id").alias("first_file_id"),
        "files",
    )


def hinted_type(folded: Column) -> Column:
    """Hinted type of a raw column by lower-case name, null when the name has no hint."""
    expr = None
    for name, dtype in TYPE_HINTS.items():
        expr = (F.when(folded == name, F.lit(dtype)) if expr is None else expr.when(folded == name, F.lit(dtype)))
    return expr


def field_values(lines_with_fields: DataFrame) -> DataFrame:
    """One row per field of each data line: position, folded header name ('' when blank or
    beyond the header), raw value."""
    return lines_with_fields.select(
        "file_id", "line_no", "folded_names", F.posexplode("fields").alias("pos0", "raw")
    ).select(
        "file_id",
        "line_no",
        (F.col("pos0") + 1).cast("int").alias("position"),
        F.coalesce(F.try_element_at("folded_names", F.col("pos0") + 1), F.lit("")).alias("folded"),
        "raw",
    )


def column_types(unified: DataFrame, lines_with_fields: DataFrame) -> DataFrame:
    """One type per raw column: hints win; other columns take the first of bigint, double, string
    that every non-empty trimmed value parses as. nonfit counts non-empty values that miss it."""
    values = field_values(lines_with_fields).filter((F.col("folded") != "") & (F.col("raw") != ""))
    trimmed = F.trim(F.col("raw"))
    per_column = values.groupBy("folded").agg(
        F.bool_and(parse_id(trimmed).isNotNull()).alias("all_bigint"),
        F.bool_and(parse_as(trimmed, "double").isNotNull()).alias("all_double"),
    )
    typed = unified.join(per_column, "folded", "left").withColumn(
        "data_type",
        F.coalesce(
            hinted_type(F.col("folded")),
            F.when(F.col("all_bigint"), F.lit("bigint")).when(F.col("all_double"), F.lit("double")),
            F.lit("string"),
        ),
    )
    return typed.select("column_name", "folded", "data_type", "first_file_id", "files")


def field_misfits(lines_with_fields: DataFrame, types: DataFrame) -> DataFrame:
    """Fields kept for inspection: non-empty values that do not fit their column's type, and
    non-empty fields under a blank header name or beyond the header's width ('_surplus_N')."""
    fields = field_values(lines_with_fields).filter(F.col("raw") != "")
    typed = fields.join(F.broadcast(types.select("folded", "column_name", "data_type")), "folded", "left")
    surplus = F.col("folded") == ""
    value = F.when(typed["data_type"].isin("bigint", "double"), F.trim(F.col("raw"))).otherwise(F.col("raw"))
    bad = surplus | ~fits(value, F.col("data_type"))
    return typed.filter(bad).select(
        "file_id",
        "line_no",
        F.when(surplus, F.concat(F.lit("_surplus_"), F.col("position").cast("string")))
        .otherwise(F.col("column_name"))
        .alias("column_name"),
        F.col("raw").alias("raw_value"),
    )


def surplus_fields() -> Column:
    """array<struct<k, v>>: a data line's non-empty fields under a blank header name or beyond the
    header, as `_surplus_N` by position."""
    numbered = F.transform(F.col("fields"), lambda v, i: F.struct(
        F.when(F.coalesce(F.try_element_at("folded_names", i + 1), F.lit("")) == "", F.concat(F.lit("_surplus_"), (i + 1).cast("string"))).alias("k"), v.alias("v")))
    may_have = (F.size("fields") > F.size("folded_names")) | F.array_contains("folded_names", "")
    return F.when(may_have, F.filter(numbered, lambda e: e["k"].isNotNull() & (e["v"] != ""))).otherwise(F.array().cast("array<struct<k:string,v:string>>"))


def accepted(feed: DataFrame, required: tuple[str, ...] = ("transaction_id", "amount")) -> DataFrame:
    """Feed rows that carry every required column; zero and negative amounts pass."""
    return feed.dropna(subset=list(required))
