"""Packs documents into as few sequences of a fixed number of tokens as it can.

Pieces of equal length are interchangeable, so the packing is planned on the count of pieces of
each length, which has no more rows than a sequence has tokens, however many documents there are.
Large lengths are sorted, dealt into groups of equal cardinality and rounded up to the longest of
their group; configurations of these few sizes are chosen to fill a sequence best; the pieces'
own lengths then take the places, and small pieces go where they fit best into what is left.
The plan is carried out where the pieces are: a piece's rank among those of its length says which
place is its own.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import slices, stored
from tillflow.llm.wordpieces import word_ids

CAPACITY = 4096
END_ID = 1
GROUPS = 256
SALTS = 512


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids_crc32) of every document's ids followed by `end_id`.

    Only documents of over `capacity` tokens are cut, into pieces of `capacity`; their last piece
    may be shorter. Null and empty texts are the end id alone. Repeated rows stay repeated.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    names = [key, "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(definition.value), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            found = []
            for row, value in enumerate(batch.column("text").to_pylist()):
                ids = words.encode(value or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    found.append((row, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            row, *columns = (np.array(x) for x in zip(*found, strict=True))
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *arrays], names)

    key_type = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{key}` {key_type}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: its place in a sequence, gapless from 0.

    Every piece of 1 to `capacity` tokens in the column `length` gets exactly one place; equal rows
    each get their own. Columns named `sequence_id`, `offset` or as the helpers `_salt` and `_rank`
    are replaced. An empty table gives an empty table.
    """
    spark, names = pieces.sparkSession, [c for c in pieces.columns if c not in ("sequence_id", "offset", "_salt", "_rank")]
    salted = stored(pieces.select(*names, F.pmod(F.xxhash64(*names), F.lit(SALTS)).alias("_salt")), "pieces")
    counts = stored(salted.groupBy("length", "_salt").agg(F.count("*").alias("_n")), "piece-lengths")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"pieces have {min(histogram)} to {max(histogram)} tokens; 1 to {capacity} fit")
    places = spark.sparkContext.broadcast(_places(plan(histogram, capacity, groups)))

    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("length", "_salt").orderBy(*names)
    ranked = salted.withColumn("_rank", F.row_number().over(own) - 1).join(firsts, ["length", "_salt"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts, lengths, ranks, sequences, offsets = places.value
        at = np.searchsorted(starts, length.to_numpy() * 2**48 + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    placed = ranked.withColumn("_place", place("length", F.col("_first") + F.col("_rank")))
    return placed.select(*names, "_place.sequence_id", "_place.offset")


def plan(histogram: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[int, tuple[int, ...]]]:
    """(count, lengths) of the sequences to fill, from the number of pieces of each length.

    Its size depends on `capacity` and `groups`, as pieces of one length are moved together.
    """
    small = capacity // 3
    large = sorted(((n, c) for n, c in histogram.items() if n > small and c), reverse=True)
    free: dict[int, list] = defaultdict(list)
    for count, lengths in _substitute(*_round_up(large, groups), capacity):
        free[capacity - sum(lengths)].append((count, lengths))
    rooms = sorted(free)
    for length in sorted((n for n in histogram if n <= small), reverse=True):
        left = histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, left)
                new = [(left // each, (length,) * each)]
                left -= left // each * each
            else:
                room = rooms[at]
                count, lengths = free[room].pop()
                if not free[room]:
                    rooms.pop(at)
                each = min(room // length, max(1, left // count))
                taken = min(count, left // each)
                new = [(taken, lengths + (length,) * each), (count - taken, lengths)]
                left -= taken * each
            for count, lengths in new:
                if count:
                    room = capacity - sum(lengths)
                    if not free[room]:
                        insort(rooms, room)
                    free[room].append((count, lengths))
    return [x for room in free.values() for x in room]


def _round_up(large: list[tuple[int, int]], groups: int) -> tuple[list[int], list[list[list[int]]]]:
    """The size of each group of equal cardinality, and its pieces as [length, count], longest first."""
    total = sum(c for _, c in large)
    most, sizes, members = -(-total // groups) if total else 0, [], []
    room = 0
    for length, count in large:
        while count:
            if not room:
                sizes.append(length)
                members.append([])
                room = most
            taken = min(room, count)
            members[-1].append([length, taken])
            room, count = room - taken, count - taken
    return sizes, members


def _substitute(sizes: list[int], members: list[list[list[int]]], capacity: int) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Sequences of large pieces: the best configuration of sizes again and again, with real lengths."""
    left = [sum(c for _, c in runs) for runs in members]
    while any(left):
        first = next(g for g, c in enumerate(left) if c)
        chosen = _fill(sizes, left, first, capacity)
        times = min(left[g] // chosen.count(g) for g in set(chosen))
        for g in chosen:
            left[g] -= times
        while times:
            count, lengths = times, []
            for g in set(chosen):  # as many sequences as the runs of equal lengths allow
                need = chosen.count(g)
                count = min(count, max(1, members[g][-1][1] // need))
            for g in chosen:
                lengths += _take(members[g], count)
            yield from _columns(lengths, count)
            times -= count


def _take(runs: list[list[int]], count: int) -> list[tuple[int, int]]:
    """Removes `count` pieces from the short end of a group: one place of `count` sequences."""
    taken = []
    while count:
        length, there = runs[-1]
        n = min(count, there)
        taken.append((length, n))
        runs[-1][1] -= n
        count -= n
        if not runs[-1][1]:
            runs.pop()
    return [tuple(taken)]


def _columns(places: list[tuple[tuple[int, int], ...]], count: int) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Splits `count` sequences where the length in any of their places changes."""
    cuts = sorted({0, count, *(int(x) for place in places for x in np.cumsum([n for _, n in place]))})
    ends = [np.cumsum([n for _, n in place]) for place in places]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield end - start, tuple(place[int(np.searchsorted(e, start, side="right"))][0] for place, e in zip(places, ends, strict=True))


def _fill(sizes: list[int], left: list[int], first: int, capacity: int) -> list[int]:
    """The configuration with a piece of group `first` that leaves the least room free."""
    room = capacity - sizes[first]
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), room // sizes[g])):
            wider = reached | (reached << sizes[g]) & mask
            if wider == reached:
                break
            steps.append((g, reached))
            reached = wider
    total, chosen = reached.bit_length() - 1, [first]
    for g, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(g)
            total -= sizes[g]
    return chosen


def _places(sequences: list[tuple[int, tuple[int, ...]]]) -> tuple[np.ndarray, ...]:
    """Arrays sorted by length and rank: from which rank on, which sequences and which offset."""
    used, rows, first = defaultdict(int), [], 0
    for count, lengths in sequences:
        offset = 0
        for length in lengths:
            rows.append((length * 2**48 + used[length], length, used[length], first, offset))
            used[length] += count
            offset += length
        first += count
    return tuple(np.array(sorted(rows), "int64").reshape(-1, 5).T)
