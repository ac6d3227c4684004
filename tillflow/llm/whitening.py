"""Whitening of vectors: uncorrelated components of variance one.

Vectors are held as whole numbers, so their sums and products are exact in any order and on any
number of executors. The covariance's eigenvectors are first found in single precision and then
refined by the matrix products of Ogita and Aishima in a higher one. Where eigenvalues lie too close
together for that, the small matrix of each such cluster is solved on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import slices, stored

#: An entry c is held as floor(STEPS * c) + ORIGIN.
STEPS, ORIGIN = 64, 1_000_000
#: Entries further from zero count as this large, which keeps all numbers whole.
LARGEST_ENTRY = float(1 << 30)
#: A component whose share of the whole variance is less holds only rounding errors.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    rows: int
    sums: np.ndarray  # whole numbers, one per dimension
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # one unit eigenvector per column
    explained: np.ndarray

    def components(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of rows of whole numbers."""
        centre = self.sums // self.rows
        rest = (self.sums - centre * self.rows).astype("f8") / self.rows
        return ((x - centre).astype("f8") - rest) @ self.vectors / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Per row the sum of (rows * x - sums) ** 2, exact; None where 64 bits may not hold it."""
        centre = self.sums // self.rows
        far = (x - centre) * self.rows - (self.sums - centre * self.rows)
        fits = (((x - centre).astype("f8") * self.rows) ** 2).sum(1) < 2.0**62
        return [int(d) if ok else None for d, ok in zip((far * far).sum(1), fits)]


def fixed_point(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, x): each vector as whole numbers.

    Rows whose vector is null, empty or holds a null or non-finite entry are left out, and so are
    those of another length than most (the longer one, if two are equally frequent).
    """
    finite = F.forall("c", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    held = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("c")).where(F.size("c") > 0).where(finite)
    common = held.groupBy(F.size("c").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    near = lambda c: F.greatest(F.least(c, F.lit(LARGEST_ENTRY)), F.lit(-LARGEST_ENTRY))
    x = F.transform("c", lambda c: F.floor(near(c) * STEPS) + ORIGIN)
    return held.where(F.size("c") == (common.length if common else 0)).select("key", x.alias("x"))


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the small matrix `part` makes of a block of rows.

    Each task adds up its own blocks; the tasks' matrices are added entry by entry by a shuffle, so
    the driver gets one matrix however many tasks there are.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in slices(batches, 4096):
            block = part(matrix(batch.column("x")))
            total = block if total is None else total + block
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64() if kind == "double" else pa.int64()))], ["i", "entries"])

    entries = rows.select("x").mapInArrow(partial, f"i int, entries array<{kind}>").select("i", F.posexplode("entries").alias("j", "entry"))
    found = entries.groupBy("i", "j").agg(F.sum("entry").alias("entry")).toPandas()
    out = np.zeros((found.i.max() + 1, found.j.max() + 1), "f8" if kind == "double" else "i8")
    out[found.i, found.j] = found.entry
    return out


def eigenvectors(a: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix to full double precision.

    Every round measures in extended precision how far the vectors are from orthonormal and from
    making `a` diagonal, and takes both errors out; an error e becomes about e**2. Vectors whose
    eigenvalues differ by less than the remaining error are only made orthonormal. They are then
    turned within the space they span by the eigenvectors of their own small matrix, from which
    their mean eigenvalue is taken first, so that its differences count in full.
    """
    a = a.astype(np.longdouble)
    scale = np.abs(a).max()
    if not scale:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / scale
    x = np.linalg.eigh(a.astype("f4"))[1].astype(np.longdouble)
    unit, last = np.eye(len(a), dtype=np.longdouble), np.inf
    for _ in range(rounds):
        skew, turned = unit - x.T @ x, x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(skew))
        order = np.argsort(-values, kind="stable")
        x, values, skew, turned = x[:, order], values[order], skew[np.ix_(order, order)], turned[np.ix_(order, order)]
        error = 2 * (np.linalg.norm((turned - np.diag(values)).astype("f8"), 2) + np.linalg.norm(skew.astype("f8"), 2))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > max(error, 1e-18)
        fix = np.where(apart, (turned + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        x = x + x @ fix
        starts = np.flatnonzero(np.append(True, values[:-1] - values[1:] > max(error, 1e-18)))
        for start, end in zip(starts, np.append(starts[1:], len(values))):
            if end - start > 1:
                space = x[:, start:end]
                small = space.T @ (a @ space - values[start:end].mean() * space)
                if np.abs(small).max() > 1e-19:
                    small = ((small + small.T) / (2 * np.abs(small).max())).astype("f8")
                    x[:, start:end] = space @ np.linalg.eigh(small)[1][:, ::-1].astype(np.longdouble)
        move = np.abs(fix).max()
        if move < 1e-17 or last / 2 < move < 1e-12:  # what remains are the products' own rounding errors
            break
        last = move
    x = x + x @ (unit - x.T @ x) / 2
    return (np.diag(x.T @ a @ x) * scale).astype("f8"), x.astype("f8")


def fit(distinct: DataFrame, count: int) -> Whitening | None:
    """The first `count` components of distinct rows `x` of whole numbers; None without any row.

    Components that hold no variance are left out, so fewer may come back.
    """
    rows = distinct.count()
    if not rows:
        return None
    sums = summed(distinct, lambda x: x.sum(0, keepdims=True), "bigint")[0]
    centre = sums // rows

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - centre).astype("f8")
        return near.T @ near

    rest = (sums - centre * rows).astype(np.longdouble) / rows
    covariance = summed(distinct, products, "double").astype(np.longdouble) / rows - np.outer(rest, rest)
    values, vectors = eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = np.flatnonzero(values > LEAST_SHARE * total)[:count]
    return Whitening(rows, sums, values[kept], vectors[:, kept], values[kept] / total if total else values[kept])


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 16) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) per usable row and component.

    Components are learned from each distinct vector once, so repeated rows don't weigh more; they
    are returned for every usable row (see `fixed_point`), repeated ones included. `n` is the number
    of distinct vectors, `deviation` the row's exact squared distance from their mean times n**2
    (null where it exceeds 2**62), `explained` the component's share of the variance and
    `identity_error` how far the components' measured covariance is from the identity. Without
    usable rows, or if all vectors are equal, the result is empty.
    """
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = fixed_point(vectors, key, vector)
    distinct = stored(usable.select("x").distinct(), "vectors")
    model = fit(distinct, count)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)

    def moments(x: np.ndarray) -> np.ndarray:
        parts = model.components(x)
        return np.vstack([parts.T @ parts, parts.sum(0)])

    measured = summed(distinct, moments, "double") / model.rows
    error = float(np.abs(measured[:-1] - np.outer(measured[-1], measured[-1]) - np.eye(len(model.values))).max())
    width = len(model.values)

    def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            x = matrix(batch.column("x"))
            each = pa.array(np.repeat(np.arange(len(x)), width))
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(each), pa.array(np.tile(np.arange(1, width + 1, dtype="i4"), len(x))), pa.array(np.full(len(each), model.rows)),
                pa.array(model.deviation(x), pa.int64()).take(each), pa.array(model.components(x).ravel()),
                pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(each), error)),
            ], ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(components, schema).withColumnRenamed("key", key)
