"""Groups of similar texts: an exact join of word n-gram sets by Jaccard similarity.

Texts with equal sets are one set with copies. N-grams have a global order, that of their hashes,
and a linked pair must share a good part of what comes first in both sets. So only the first four
tenths of each set are compared by a shuffle, which settles most of a corpus; sets that have enough
in common with others there meet at their rarest common n-grams. Sets that meet, directly or through
others, are compared in blocks: one block is stored in a prefix tree, the other block goes down the
tree together, sharing the overlap counted so far, and leaves a subtree when what remains of either
side is too short. Of the links only as many are kept as connect the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import join_groups, slices, stored
from tillflow.llm.components import connect

WORDS = 5
SIMILAR_PERCENT = 80
SETS_PER_BLOCK = 256
GRAMS_PER_BLOCK = 1 << 17
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, n: int = WORDS) -> np.ndarray:
    """The sorted hashes of a text's distinct runs of `n` words, its whole sequence if it has fewer.

    Words are runs without ASCII white space, A-Z in lower case. No words give no hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    n = min(n, len(words))
    if not n:
        return np.empty(0, "i8")
    runs = np.full(len(words) - n + 1, n, "u8")
    for k in range(n):
        runs = runs * _STEP + hashes[k : len(words) - n + 1 + k]
    return np.unique(runs).view("i8")


def identity(grams: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).view("i8"))


def in_common(n: int, percent: int) -> int:
    """How many of the first n-grams a set of size `n` shares with any linked set of its size or larger."""
    return n * (100 - percent) // 100 + 1


def head_size(n: int, percent: int) -> int:
    """How many n-grams, in the global order, are a set's first ones.

    A linked set lacks at most n - ceil(percent * n / 100) of them, so it has `in_common` of these.
    """
    return n - -(-percent * n // 100) + in_common(n, percent)


def placed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, place, text) of every row."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.select("key", F.when(F.col("key").isNull(), F.xxhash64("text")).alias("place"), "text")


def shingle_heads(docs: DataFrame, key: str, text: str, percent: int, n: int) -> DataFrame:
    """(key, place, n, set_id, head) of every row; equal sets have one id, a 64-bit hash.

    `place` finds the text of a row without a key again: it is the text's hash, and null for other rows.
    `head` has the first n-grams of the set; it is null where the same task gave them before.
    """
    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            rows = []
            for value in batch.column("text").to_pylist():
                found = shingles(value, n)
                set_id = identity(found)
                rows.append((len(found), set_id, None if set_id in seen else found[: head_size(len(found), percent)]))
                seen.add(set_id)
            sizes, ids, first = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("place"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(first, pa.list_(pa.int64()))], ["key", "place", "n", "set_id", "head"])

    rows = placed_texts(docs, key, text)
    return rows.mapInArrow(heads, f"key {rows.schema['key'].dataType.simpleString()}, place long, n long, set_id long, head array<long>")


def meeting_sets(heads: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(node, root): the sets that may be linked, by groups that no link leaves.

    The heads of a linked pair have `in_common` of the smaller set's size in common, which is at least
    `percent` of the other's. A set with fewer n-grams held by others than that is linked to nothing. It may
    even leave out its most frequent ones, but for the last of these: the rarest common n-gram stays.
    """
    gram = Window.partitionBy("gram")
    held = heads.select(F.explode("head").alias("gram"), "set_id").withColumns(
        {"first": F.min("set_id").over(gram), "last": F.max("set_id").over(gram), "held": F.count("*").over(gram)})
    shared = held.where("first != last").groupBy("set_id").agg(F.sort_array(F.collect_set(F.struct("held", "gram"))).alias("grams"))
    least = F.floor(F.ceil(percent * F.col("n") / 100) * (100 - percent) / 100) + 1
    rarest = shared.join(heads.select("set_id", "n").distinct(), "set_id").withColumn("kept", (F.size("grams") - least + 1).cast("int")).where("kept > 0")
    posted = stored(rarest.select("set_id", F.explode(F.slice("grams.gram", F.lit(1), F.col("kept"))).alias("gram")), "rare-shingles")
    meeting = posted.groupBy("gram").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a != b")
    return connect(posted.join(meeting.select("gram", "a"), "gram").select("a", F.col("set_id").alias("b")).distinct())


def whole_sets(docs: DataFrame, heads: DataFrame, groups: DataFrame, key: str, text: str, n: int) -> DataFrame:
    """(root, set_id, grams): every set of `groups` once, read again from one of its texts."""
    wanted = heads.join(groups.withColumnRenamed("node", "set_id"), "set_id").groupBy("set_id", "root").agg(F.min("key").alias("key"), F.min("place").alias("place"))
    wanted = wanted.select("set_id", "root", F.col("key").alias("_key"), F.when(F.col("key").isNull(), F.col("place")).alias("_place"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingles(t, n) for t in batch.column("text").to_pylist()]
            same = np.array([identity(x) == i for x, i in zip(found, batch.column("set_id").to_pylist(), strict=True)], bool)
            grams = pa.array([x if s else None for x, s in zip(found, same, strict=True)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("root"), batch.column("set_id"), grams], ["root", "set_id", "grams"]).filter(pa.array(same))

    same_row = F.col("key").eqNullSafe(F.col("_key")) & F.col("place").eqNullSafe(F.col("_place"))
    texts = placed_texts(docs, key, text).join(wanted.hint("merge"), same_row).select("root", "set_id", "text")
    return stored(texts.mapInArrow(sets, "root long, set_id long, grams array<long>"), "whole-sets").dropDuplicates(["set_id"])


def links(sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(a, b): links that connect all of `whole_sets` which linked pairs connect.

    A pair is linked if its common n-grams are at least `percent` of those of both. A large group is
    dealt into blocks by hash, and each two blocks are compared by a task of their own.
    """
    sizes = sets.groupBy("root").agg(F.count("*").alias("sets"), F.sum(F.size("grams")).alias("size")).where("sets > 1")
    sizes = sizes.withColumn("blocks", F.ceil(F.greatest(F.col("sets") / SETS_PER_BLOCK, F.col("size") / GRAMS_PER_BLOCK)).cast("int"))
    placed = sets.join(sizes.select("root", "blocks"), "root").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = placed.withColumn("other", other).select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "set_id", "grams")

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        sizes = frame.grams.map(len).to_numpy()
        _, which, held = np.unique(np.concatenate(frame.grams.to_list()), return_inverse=True, return_counts=True)
        place = np.empty(len(held), "i8")
        place[np.argsort(-held, kind="stable")] = np.arange(len(held))  # common ones first: they share most of the tree
        shared = int((held > 1).sum())
        grams = [np.sort(x[x < shared]) for x in np.split(place[which], np.cumsum(sizes)[:-1])]
        left, right = (np.flatnonzero(frame.block == b) for b in (i, j))
        pairs = tree_join(grams, sizes, left, right, shared, percent)
        ids = frame.set_id.to_numpy()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in forest(pairs, len(ids))], columns=["a", "b"], dtype="int64")

    return dealt.groupBy("root", "i", "j").applyInPandas(compare, "a long, b long")


@dataclass
class Node:
    """A run of n-grams common to all sets below it."""

    run: np.ndarray
    ends: list[int] = field(default_factory=list)  # sets that have no further n-gram
    children: list[Node] = field(default_factory=list)
    smallest: int = 0  # size of the smallest set below
    rest: int = 0  # most n-grams that a set below still has


def prefix_tree(grams: list[np.ndarray], sizes: np.ndarray, members: list[int], depth: int = 0) -> Node:
    """The tree of the sets `members`, which are in lexical order and agree up to `depth`."""
    first, last = grams[members[0]], grams[members[-1]]
    short = min(len(first), len(last))
    differs = np.flatnonzero(first[depth:short] != last[depth:short])
    end = depth + int(differs[0]) if len(differs) else short
    node = Node(first[depth:end], smallest=int(sizes[members].min()), rest=max(len(grams[m]) for m in members) - end)
    below: dict[int, list[int]] = {}
    for m in members:
        if len(grams[m]) == end:
            node.ends.append(m)
        else:
            below.setdefault(int(grams[m][end]), []).append(m)
    node.children = [prefix_tree(grams, sizes, group, end) for group in below.values()]
    return node


def tree_join(grams: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray, places: int, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """(set, its linked ones among `right`) for the sets `left`; `grams` are ascending places."""
    if not len(left) or not len(right):
        return
    holds = np.zeros((len(right), places), bool)
    for row, m in enumerate(right):
        holds[row, grams[m]] = True
    size, shared = sizes[right], np.array([len(grams[m]) for m in right])
    reaches = lambda overlap, a, b: (100 + percent) * overlap >= percent * (a + b)
    todo = [(prefix_tree(grams, sizes, sorted(left.tolist(), key=lambda m: grams[m].tolist())), np.arange(len(right)), np.zeros(len(right), "i8"))]
    while todo:
        node, rows, overlap = todo.pop()
        overlap = overlap + holds[np.ix_(rows, node.run)].sum(1)
        for m in node.ends:
            yield m, right[rows[reaches(overlap, size[rows], sizes[m])]]
        possible = overlap + np.minimum(node.rest, shared[rows] - overlap)
        on = reaches(possible, size[rows], node.smallest)
        if on.any():
            todo += [(child, rows[on], overlap[on]) for child in node.children]


def forest(pairs: Iterator[tuple[int, np.ndarray]], nodes: int) -> Iterator[tuple[int, int]]:
    """Of links from one node to several, those that connect what was not connected before."""
    root = np.arange(nodes)
    for node, others in pairs:
        joined = np.unique(root[np.append(others, node)])
        if len(joined) > 1:
            yield from ((int(joined[0]), int(x)) for x in joined[1:])
            root[np.isin(root, joined)] = joined[0]


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = SIMILAR_PERCENT, n: int = WORDS) -> DataFrame:
    """(key, n_shingles, component_id): the smallest key that each row reaches by links.

    Null and empty texts have no n-grams and only reach themselves. Repeated rows stay repeated. A row
    without a key links others like any row, and has a null component_id if it reaches no row with a key.
    Other columns of `docs` are not read.
    """
    sets = stored(shingle_heads(docs, key, text, percent, n), "shingle-heads")
    groups = connect(links(whole_sets(docs, sets, meeting_sets(sets, percent), key, text, n), percent))
    copies = stored(sets.where("n > 0").groupBy("set_id").agg(F.min("key").alias("least"), F.count("*").alias("copies")), "set-copies")
    rooted = copies.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labelled = stored(rooted.join(least, "root").select("set_id", "copies", "component_id"), "set-groups")
    rows = join_groups(sets.select("key", "n", "set_id"), labelled, "set_id", "copies", sets.count())
    return rows.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
