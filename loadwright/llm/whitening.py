"""Whitening of embeddings, with the leading eigenvalues of their covariance isolated by spectrum slicing.

For a shift ``s``, the signs of the pivots in an LDLᵀ factorisation of ``V - s I`` tell how many eigenvalues of ``V``
lie above ``s``. Halving an interval by such counts leaves one eigenvalue in it. Rayleigh quotient iteration then
finds that eigenvalue and its vector in a few steps, and counts just beside it certify its number.

Vectors are made whole numbers first, so copies are told apart exactly. Every different vector counts once in the
covariance, however often it is stored.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.session import fresh_run_dir

SCALE = 256
# Eigenvalues closer than this share of the largest entry are taken as one value met several times.
SAME = 1e-14
# Components with less than this share of the variance have none: their vectors lie in a smaller space.
FLAT = 1e-13


def count_above(v: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric matrix ``v`` are above ``shift``: positive pivots of LDLᵀ.

    Each step takes the largest diagonal entry as pivot, or a block of two rows where an entry beside the
    diagonal is much larger. Such a block has one positive and one negative eigenvalue.
    """
    a = v - shift * np.eye(len(v))
    above = 0
    while len(a):
        beside = np.abs(a - np.diag(np.diag(a)))
        i, j = np.unravel_index(beside.argmax(), a.shape)
        p = int(np.abs(np.diag(a)).argmax())
        if abs(a[p, p]) >= 0.64 * beside[i, j]:
            if a[p, p] == 0:
                return above
            above += a[p, p] > 0
            gone = [p]
        else:
            above += 1
            gone = [i, j]
        rest = np.delete(np.arange(len(a)), gone)
        side = a[np.ix_(rest, gone)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(gone, gone)], side.T)
        a = (a + a.T) / 2
    return int(above)


def refine(v: np.ndarray, guess: float, found: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the value ``guess``, at right angles to the vectors ``found``."""
    size = np.abs(v).max()
    x, value, left = rng.normal(size=len(v)), guess, np.inf
    for turn in range(60):
        try:
            x = np.linalg.solve(v - value * np.eye(len(v)), x)
        except np.linalg.LinAlgError:
            value += size * 1e-15
            continue
        for _ in range(2):
            x -= found @ (found.T @ x)
            x /= np.linalg.norm(x)
        if turn < 2:
            # Two steps at the guess itself turn the random start to the nearest vector.
            continue
        value = float(x @ v @ x)
        before, left = left, np.linalg.norm(v @ x - value * x)
        if left <= 1e-15 * size or left >= before:
            break
    return value, x


def leading_components(v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of the covariance ``v``, falling, and their unit vectors as columns.

    Fewer come back when the variance lies in fewer dimensions.
    """
    size, rng = np.abs(v).max(initial=0.0), np.random.default_rng(0)
    values, vectors = [], np.zeros((len(v), 0))
    top = np.abs(v).sum(1).max(initial=0.0) * (1 + 1e-9)
    while len(values) < min(most, len(v)):
        number = len(values) + 1
        if count_above(v, max(FLAT * np.trace(v), SAME * size)) < number:
            break
        low, high, above_low, above_high = 0.0, top, len(v), 0
        while True:
            middle = (low + high) / 2
            tight = high - low <= SAME * size * 8
            if tight or (above_low == number and above_high == number - 1):
                value, x = refine(v, middle, vectors, rng)
                edge = max(abs(value) * 1e-12, SAME * size * 8)
                if tight or count_above(v, value - edge) >= number > count_above(v, value + edge):
                    break
            above = count_above(v, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors = np.column_stack([vectors, x])
    return np.array(values), vectors


class Whitening(NamedTuple):
    """What is known of the fitted vectors: their number, sums by dimension, trace, and leading components."""

    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.vectors / np.sqrt(self.values)


def whole_vector(vector: Column) -> Column:
    """``floor(256 * c)`` of every entry; null for a vector that is null or holds a null or non-finite entry."""
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    return F.when(~F.exists(vector, odd), whole)


def matrix_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def exact_sums(vectors: DataFrame) -> list[int]:
    """The sum of every dimension. Upper and lower halves are added apart, so that nothing overflows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list[int] = []
        for batch in batches:
            x = matrix_of(batch)
            part = [(int(h) << 32) + int(low) for h, low in zip((x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0), strict=True)]
            total = [a + b for a, b in zip(total, part, strict=True)] if total else part
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(decimal.Decimal, total), pa.decimal128(38))], names=["i", "s"])

    rows = vectors.mapInArrow(add, "i int, s decimal(38,0)").groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").collect()
    return [int(r.s) for r in rows]


def covariance(vectors: DataFrame, n: int, centred) -> np.ndarray:
    """The covariance, divisor ``n``, of ``centred(x)``. Each task sends one matrix, as cells."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            d = centred(matrix_of(batch))
            total = d.T @ d + (0 if total is None else total)
        cells = np.zeros(0) if total is None else total.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "s"])

    rows = vectors.mapInArrow(add, "cell long, s double").groupBy("cell").agg(F.sum("s").alias("s")).orderBy("cell").collect()
    size = round(len(rows) ** 0.5)
    return np.array([r.s for r in rows]).reshape(size, size) / n


def fit(vectors: DataFrame, most: int) -> Whitening:
    """Fits on the table ``vectors`` (column ``x``, each vector once)."""
    n, sums = vectors.count(), exact_sums(vectors)
    mean = np.array([s / n for s in sums])
    v = covariance(vectors, n, lambda x: x - mean)
    return Whitening(n, sums, float(np.trace(v)), *leading_components(v, most))


def whiten(df: DataFrame, vector: str = "embedding", most: int = 4) -> DataFrame:
    """``df`` as a struct ``row`` without its vector, with a row for each of the ``most`` leading ``component`` numbers.

    ``whitened`` is the vector's place along the component, in standard deviations; over the fitted vectors, the
    components' places have the identity as covariance, and ``identity_error`` tells how far off it is.
    ``explained`` is the component's share of the variance, ``n`` the number of different vectors, and ``deviation``
    the exact squared distance from their mean, times ``n`` squared (null where it is beyond 64 bits).

    Rows are left out when their vector is null or empty, holds a null or non-finite entry, or differs in length from
    most of the others. Vectors in a space of fewer dimensions have fewer components; equal ones have none, so no rows.
    """
    spark, base = df.sparkSession, fresh_run_dir(df.sparkSession, "whitening")
    kept = [F.col(f"`{c}`") for c in df.columns if c != vector]
    rows = df.select(F.struct(*kept).alias("row"), whole_vector(F.col(vector)).alias("x")).where("size(x) > 0")
    rows.write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    shape = f"row {rows.schema['row'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return spark.createDataFrame([], shape)
    rows = rows.where(F.size("x") == length[0])
    rows.select("x").distinct().write.parquet(f"{base}/fit")
    fitted = spark.read.parquet(f"{base}/fit")
    model = fit(fitted, most)
    k = len(model.values)
    if not k:
        return spark.createDataFrame([], shape)
    error = float(np.abs(covariance(fitted, model.n, model.project) - np.eye(k)).max())
    shared = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            x = matrix_of(batch)
            far = [sum((m.n * a - s) ** 2 for a, s in zip(v, m.sums, strict=True)) for v in x.tolist()]
            far = pa.array([d if d < 2**63 else None for d in far], pa.int64())
            at = np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(pa.array(at)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))), far.take(pa.array(at)), pa.array(m.project(x).ravel())],
                names=["row", "component", "deviation", "whitened"])

    done = rows.mapInArrow(apply, f"row {rows.schema['row'].dataType.simpleString()}, component int, deviation long, whitened double")
    share = F.element_at(F.array(*map(F.lit, (model.values / model.trace).tolist())), F.col("component"))
    return done.select("row", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error"))
