"""What the corpus operators share: stored intermediate tables and joins that survive hot keys."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import new_run_folder

HOT_KEYS = 1000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder of the cluster's shared checkpoint directory and read it back.

    The result has no lineage, so a lost executor costs no recomputation of what came before.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left join of `rows` to one row per `key` of `groups`, whatever share of the rows a key holds.

    `size` is the column of `groups` with the number of rows of a key and `total` bounds its sum.
    Keys with over `total / HOT_KEYS` rows number fewer than HOT_KEYS, so they are broadcast and
    their rows stay where they are; all other keys are small and are joined by a shuffle.
    """
    values = [c for c in groups.columns if c != key]
    hot = F.broadcast(groups.where(F.col(size) * HOT_KEYS > total))
    rare = groups.where(F.col(size) * HOT_KEYS <= total)
    among_hot = rows.join(hot, key, "inner")
    others = rows.join(hot.select(key), key, "left_anti").join(rare, key, "left")
    return among_hot.select(*rows.columns, *values).unionByName(others.select(*rows.columns, *values))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches cut to a few rows each, so that a task holds the results of few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
