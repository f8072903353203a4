"""Whitening of embeddings: projections on the leading components, each of unit variance.

Entries become whole numbers on a fine grid, so counts and sums are exact however the table
is split.  One pass finds the mean, a second one the covariance of the centred vectors: each
task adds up its own matrix, and the rows of these matrices are dealt out by number and
added in a stream.  Only one matrix reaches the driver.  Its leading eigenvectors go
back to the tasks, which project their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.symmetric_eigen import leading_eigenpairs
from stowage.session import Stager, new_work_dir

GRID = 1024
SHIFT = 100_000
LARGEST = 2.0 ** 40
BLOCK = 4096


class Whitener(NamedTuple):
    """What a fit learns: exact count and sums, and the components with their variances."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    total: float


def usable_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Which vectors are whole: ``width`` entries, none of them null or not finite."""
    whole = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False).to_numpy(zero_copy_only=False)
    entries = vectors.filter(pa.array(whole)).flatten()
    finite = np.isfinite(pc.fill_null(entries, np.nan).to_numpy(zero_copy_only=False))
    whole[whole] = finite.reshape(-1, width).all(1)
    return whole


def on_grid(vectors: pa.Array, width: int) -> np.ndarray:
    """Usable vectors as whole numbers; entries beyond ``LARGEST`` grid steps are brought back to it."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.clip(np.floor(GRID * entries), -LARGEST, LARGEST).astype(np.int64) + SHIFT


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Usable rows, and their vectors on the grid, a bounded number at a time."""
    for batch in batches:
        for k in range(0, len(batch), BLOCK):
            some = batch.slice(k, BLOCK)
            some = some.filter(pa.array(usable_rows(some.column("vector"), width)))
            if len(some):
                yield some, on_grid(some.column("vector"), width)


def _added(rows: DataFrame, width: int, add) -> np.ndarray:
    """The sum over all tasks of the matrix that ``add`` makes of a task's vectors.

    Every task sends its matrix row by row.  Rows of one number meet in one task, which
    keeps only their running sum.
    """
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _blocks(batches, width):
            total = add(x) if total is None else total + add(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total])], ["row", "sums"])

    kind = add(np.zeros((0, width), np.int64)).dtype

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[row] = totals.get(row, 0) + np.frombuffer(sums, kind)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["row", "sums"])

    parts = rows.select("vector").mapInArrow(own, "row int, sums binary").repartition("row").mapInArrow(merged, "row int, sums binary")
    found = sorted((r["row"], r["sums"]) for r in parts.collect())  # one matrix, of at most width x width
    return np.array([np.frombuffer(sums, kind) for _, sums in found], kind)


def covariance(rows: DataFrame, width: int, project) -> tuple[int, np.ndarray]:
    """Number of vectors, and covariance (divided by it) of what ``project`` makes of them.

    ``project`` must return centred vectors.
    """
    def products(x: np.ndarray) -> np.ndarray:
        y = project(x)
        return np.vstack([y.T @ y, np.full((1, y.shape[1]), float(len(y)))])

    total = _added(rows, width, products)
    if not len(total):
        return 0, total
    return int(total[-1, 0]), total[:-1] / total[-1, 0]


def fit(rows: DataFrame, width: int, most: int = 8) -> Whitener | None:
    """Up to ``most`` leading components of the vectors in column ``vector``; None without usable ones.

    Directions without variance can't be scaled to one, so they are left out.
    """
    found = _added(rows, width, lambda x: np.vstack([x.sum(0), np.full(width, len(x), np.int64)]))
    if not len(found):
        return None
    sums, n = found[0], int(found[1, 0])
    mean = _mean(sums, n)
    _, matrix = covariance(rows, width, lambda x: (x - mean[0]) - mean[1])
    values, components = leading_eigenpairs((matrix + matrix.T) / 2, most)
    real = values > 1e-12 * max(np.trace(matrix), np.finfo(float).tiny)
    return Whitener(n, sums, values[real], components[:, real], float(np.trace(matrix)))


def _mean(sums: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean as a whole part and a rest, so that centring loses no digits."""
    return sums // n, (sums % n) / n


def _deviations(x: np.ndarray, sums: np.ndarray, n: int) -> pa.Array:
    """For each vector, the exact sum of squares of ``n * x - sums``."""
    largest = int(np.abs(x).max()) * n + int(np.abs(sums).max())
    if largest >= 1 << 62:
        apart = x.astype(object) * n - sums.astype(object)
    else:
        apart = x * n - sums
        if int(np.abs(apart).max()) ** 2 * x.shape[1] >= 1 << 63:
            apart = apart.astype(object)
    return pa.array([str(s) for s in (apart * apart).sum(1)])


def vector_width(vectors: DataFrame) -> int:
    """The length of most vectors without null or non-finite entries; the larger one on a tie, 0 if there are none."""
    real = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    found = (vectors.where(real).groupBy(F.size("vector").alias("width")).count()
             .orderBy(F.desc("count"), F.desc("width")).first())
    return found["width"] if found else 0


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 8) -> DataFrame:
    """``id, n, deviation, whitened, explained, identity_error``, one row per usable vector.

    Vectors that are null or hold null or non-finite entries are left out, as are those whose
    length isn't that of most others.  ``whitened`` and ``explained`` (a component's share of
    the variance) have one entry per component, by falling variance.  ``deviation`` is the exact
    squared distance from the mean, in grid steps times ``n``.  ``identity_error`` is the largest
    entry of the whitened vectors' covariance less the identity, measured over all of them.
    Equal vectors, or a single one, have no variance and so no components.  An empty table
    gives an empty result.
    """
    spark = table.sparkSession
    stage = Stager(spark, new_work_dir(spark, "whitening"))
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    width = vector_width(rows)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, deviation string, vector array<double>"
    model = fit(rows, width, most) if width else None
    if model is None:
        whitened, error = spark.createDataFrame([], schema), 0.0
        model = Whitener(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 1.0)
    else:
        whole, rest = _mean(model.sums, model.n)
        scaled = model.components / np.sqrt(model.values)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for some, x in _blocks(batches, width):
                y = ((x - whole) - rest) @ scaled
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()), pa.array(y.ravel()))
                yield pa.RecordBatch.from_arrays([some.column("id"), _deviations(x, model.sums, model.n), lists], ["id", "deviation", "vector"])

        whitened = stage(rows.mapInArrow(run, schema), "whitened")
        error = _identity_error(whitened, len(model.values))
    return whitened.select(
        "id", F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        F.col("vector").alias("whitened"),
        F.lit([float(v) for v in model.values / model.total]).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))


def _identity_error(whitened: DataFrame, count: int) -> float:
    """Largest absolute entry of the covariance of ``vector`` less the identity."""
    if not count:
        return 0.0
    entry = lambda k: F.get("vector", F.lit(k))
    mean = whitened.agg(*[F.avg(entry(k)) for k in range(count)]).first()
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    found = whitened.agg(*[F.avg((entry(i) - mean[i]) * (entry(j) - mean[j])) for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True))
