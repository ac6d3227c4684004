"""Settings shared by every job: key, required columns, aliases, types and threshold."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns of the keyed transactions table, in table order.
KEYED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("transaction_id", "bigint"),
    ("user_id", "bigint"),
    ("amount", "decimal(18,2)"),
    ("transaction_time", "timestamp"),
    ("ingestion_time", "timestamp"),
    ("file_name", "string"),
    ("file_arrival_time", "timestamp"),
    ("processed_time", "timestamp"),
    ("processed_flag", "int"),
    ("product_id", "string"),
    ("payment", "string"),
    ("credit_card", "string"),
    ("loyalty_card", "string"),
    ("cost", "decimal(18,2)"),
    ("quantity", "int"),
)
KEYED_NAMES: tuple[str, ...] = tuple(n for n, _ in KEYED_COLUMNS)

# Keyed-table columns that come from the CSV feed (the others are lineage and clocks).
SOURCE_COLUMNS: tuple[str, ...] = (
    "transaction_id", "user_id", "amount", "transaction_time", "product_id",
    "payment", "credit_card", "loyalty_card", "cost", "quantity",
)

# Target column <- alias in the CSV header. The target's value wins when both exist.
ALIASES: dict[str, str] = {
    "user_id": "customer_id",
    "amount": "price",
    "transaction_time": "transactional_date",
}

# Type hints by lower-case raw column name; every other name of the usual header is text.
TYPE_HINTS: dict[str, str] = {
    "transaction_id": "bigint",
    "customer_id": "bigint",
    "user_id": "bigint",
    "price": "decimal(18,2)",
    "amount": "decimal(18,2)",
    "cost": "decimal(18,2)",
    "quantity": "int",
    "transactional_date": "timestamp",
    "transaction_time": "timestamp",
    "product_id": "string",
    "payment": "string",
    "credit_card": "string",
    "loyalty_card": "string",
}

# Accepted timestamp layouts of the feed, tried in this order.
TIMESTAMP_FORMATS: tuple[str, ...] = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")

# Shortest retention that expiry accepts without force (one week).
MIN_RETENTION_HOURS = 168


def keyed_schema() -> T.StructType:
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), True) for n, t in KEYED_COLUMNS])


def utc_now() -> _dt.datetime:
    """The present, with its zone: Spark would read a time without one in the machine's own zone."""
    return _dt.datetime.now(_dt.timezone.utc)


@dataclass(frozen=True)
class IngestConfig:
    """Parameters of the layer jobs; the defaults describe the sales feed.

    `evolve` lets the keyed table gain the columns that new files bring. `database` names a database
    of the session's catalog in which the layers are kept readable by name.
    """

    key: str = "transaction_id"
    required: tuple[str, ...] = ("transaction_id", "amount")
    aliases: dict[str, str] = field(default_factory=lambda: dict(ALIASES))
    threshold: str = "19"
    files_per_batch: int = 1000
    evolve: bool = False
    database: str | None = None
    clock: Callable[[], _dt.datetime] = utc_now
