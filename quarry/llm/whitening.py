"""Whiten embeddings on their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. The
covariance matrix is never built: a pass over the vectors multiplies it with a
narrow block, each task adding up its own vectors. A polynomial of the
covariance, applied by one pass per degree, damps the part of the spectrum below
the block's and lifts the rest; QR and Rayleigh-Ritz then give the block's best
components. This repeats until the residuals certify them.

Entries become whole numbers (``SCALE`` times the entry, rounded down, plus
``SHIFT``), so that sums and deviations are exact at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from quarry.llm.staging import staged

SCALE = 1024
SHIFT = 100_000
SPARE = 24  # columns of the block beyond the wanted components
DEGREES = 10
GREATEST_LIFT = 27.0  # natural logarithm; more would drown lesser components in rounding errors
MOST_ROUNDS = 60
SMALLEST = 1e-12  # of the trace; components below have no spread to scale by


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Add up ``part``, one row of ``width`` numbers per dimension, over blocks of vectors."""
    names = [f"c{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("x")))
                total = found if total is None else total + found
        if total is not None:
            columns = [pa.array(np.arange(len(total))), *[pa.array(c) for c in np.ascontiguousarray(total.T)]]
            yield pa.RecordBatch.from_arrays(columns, names=["dimension", *names])

    schema = ", ".join(["dimension long", *[f"{name} {kind}" for name in names]])
    summed = rows.select("x").mapInArrow(run, schema).groupBy("dimension").agg(*[F.sum(name).alias(name) for name in names])
    found = summed.toArrow().sort_by("dimension")
    return np.column_stack([found[name].to_numpy() for name in names])


def _lower_bound(multiply: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 8) -> float:
    """About the least eigenvalue, from a few Lanczos steps; not far above it, if at all."""
    basis = [start / np.linalg.norm(start)]
    while True:
        block = np.column_stack(basis)
        times = multiply(basis[-1][:, None])[:, 0]
        rest = times - block @ (block.T @ times)
        rest -= block @ (block.T @ rest)
        size = np.linalg.norm(rest)
        if len(basis) == min(steps, len(start)) or size < 1e-9 * np.linalg.norm(times):
            break
        basis.append(rest / size)
    inner = block.T @ multiply(block)
    return max(0.0, float(np.linalg.eigvalsh((inner + inner.T) / 2)[0] - size))


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and unit eigenvectors of a matrix known by its products with blocks.

    Raises an error if the residuals do not become small.
    """
    width = min(dimensions, count + SPARE)
    block = np.linalg.qr(np.random.default_rng(1).standard_normal((dimensions, width)))[0]
    low, last = None, np.inf
    for _ in range(MOST_ROUNDS):
        times = multiply(block)
        inner = block.T @ times
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, times = block @ turn, times @ turn
        residual = np.linalg.norm(times - block * values, axis=0)[:count].max() / max(values[0], 1e-300)
        if width == dimensions or residual < 1e-14 or (residual < 1e-10 and residual > last / 4):
            return values[:count], block[:, :count]
        last = residual
        if low is None:
            low = _lower_bound(multiply, block[:, -1] + block[:, 0])
        # The unwanted part lies between low and the block's least value.
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-9 * values[0])
        growth = np.arccosh(np.maximum((values[[0, count - 1]] - middle) / half, 1 + 1e-12))
        degree = int(np.clip(GREATEST_LIFT / max(growth[0] - growth[1], 1e-3), 2, DEGREES))
        before, block = block, (times - middle * block) / half
        for _ in range(degree - 1):
            before, block = block, 2 * (multiply(block) - middle * block) / half - before
        block = np.linalg.qr(block / np.linalg.norm(block, axis=0))[0]
    raise RuntimeError(f"components not certified after {MOST_ROUNDS} rounds; relative residual {residual:.1e}")


def whiten(vectors: DataFrame, count: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector on the ``count`` leading components: one row per vector and component.

    Returns the id column, ``component`` (from 1), ``n`` (vectors), ``deviation``
    (sum over dimensions of (n*x - S)^2, exact; S are the sums of x over all
    vectors), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error``, the greatest entry of the result's covariance minus the
    identity. Vectors that are NULL, empty, or hold a NULL or a number that is not
    finite are left out, as are those of another length than most. Repeated rows
    each count. There are no more components than dimensions; one without
    spread gives NULL. An empty table gives an empty result.
    """
    x = F.transform(F.col(vector_col), lambda c: (F.floor(c.cast("double") * SCALE) + SHIFT).cast("long"))
    whole = F.forall(F.col(vector_col), lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    rows = staged(vectors.filter(whole & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), x.alias("x")), "vectors")
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.col("count").desc(), F.col("size").desc()).first()
    names = [StructField("component", IntegerType()), StructField("n", LongType()), StructField("deviation", DecimalType(38, 0)),
             *[StructField(name, DoubleType()) for name in ("whitened", "explained", "identity_error")]]
    schema = StructType([StructField(id_col, rows.schema["id"].dataType), *names])
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows, n = rows.filter(F.size("x") == usual["size"]), usual["count"]
    sums = _summed(rows, lambda x: x.sum(axis=0)[:, None], 1, "long")[:, 0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        return _summed(rows, lambda x: centred(x).T @ (centred(x) @ block), block.shape[1], "double") / n

    trace = float(_summed(rows, lambda x: (centred(x) ** 2).sum(axis=0)[:, None], 1, "double").sum()) / n
    values, components = leading_components(multiply, len(sums), min(count, len(sums)))
    spread = values > SMALLEST * trace
    scaled = components / np.sqrt(np.where(spread, values, np.nan))
    off = scaled.T @ multiply(np.nan_to_num(scaled)) - np.eye(len(values))
    identity_error = float(np.abs(off[np.ix_(spread, spread)]).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x")) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            off_mean = n * x - sums
            if len(x) and float(np.abs(off_mean).max()) ** 2 * len(sums) >= 2**63:
                off_mean = off_mean.astype(object)
            deviation = pa.array((off_mean**2).sum(axis=1).tolist(), pa.decimal128(38, 0))
            whitened = (centred(x) @ scaled).ravel()
            each = np.repeat(np.arange(len(x)), len(values))
            component = np.tile(np.arange(len(values)), len(x))
            columns = [
                batch.column("id").take(pa.array(each)), pa.array((component + 1).astype(np.int32)), pa.array(np.full(len(each), n)),
                deviation.take(pa.array(each)), pa.array(whitened, from_pandas=True), pa.array(values[component] / (trace or 1)),
                pa.array(np.full(len(each), identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
