"""Shared derivations over one landing folder, built once per query plan."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import ALIASES
from tillflow.operators import landing as L
from tillflow.sources import tables


class LandingView:
    """Lazily derived DataFrames of a landing folder (files and their lines)."""

    def __init__(self, files: DataFrame, lines: DataFrame, aliases: dict[str, str] | None = None):
        self.files = files
        self.lines = lines
        self.aliases = dict(ALIASES if aliases is None else aliases)

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "LandingView":
        return cls(tables.landing_files(spark, folder), tables.landing_lines(spark, folder))

    @cached_property
    def catalog(self) -> DataFrame:
        return L.file_catalog(self.files, self.lines)

    @cached_property
    def readable(self) -> DataFrame:
        return L.readable_files(self.catalog)

    @cached_property
    def data(self) -> DataFrame:
        return L.data_lines(self.lines, self.readable)

    @cached_property
    def feed(self) -> DataFrame:
        return L.feed_rows(self.data, self.aliases)

    @cached_property
    def accepted(self) -> DataFrame:
        return L.accepted(self.feed)

    @cached_property
    def headers(self) -> DataFrame:
        return L.header_fields(self.readable)

    @cached_property
    def unified(self) -> DataFrame:
        return L.unified_columns(self.readable)

    @cached_property
    def types(self) -> DataFrame:
        return L.column_types(self.unified, self.data)

    @cached_property
    def misfits(self) -> DataFrame:
        return L.field_misfits(self.data, self.types)

    @cached_property
    def keyless(self) -> DataFrame:
        """Data lines without a usable key, with the reason."""
        raw_key = L.raw_value("transaction_id")
        reason = (
            F.when(F.col("pos_transaction_id").isNull(), F.lit("no_key_column"))
            .when(raw_key.isNull(), F.lit("empty_key"))
            .otherwise(F.lit("bad_key"))
        )
        key = L.parse_id(raw_key)
        return self.data.filter(key.isNull()).select(
            "file_id", "line_no", F.col("text").alias("raw_line"), reason.alias("reason")
        )

    def data_line_counts(self) -> DataFrame:
        """file_id -> number of feed lines (read files that have data lines only)."""
        return self.data.groupBy("file_id").agg(F.count(F.lit(1)).alias("data_lines"))
