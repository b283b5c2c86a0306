"""Whitening of embeddings: uncorrelated components of unit variance, the widest first.

The components are found by spectral divide and conquer.  The polar factor of a shifted covariance has eigenvalue 1 where
the covariance's is above the shift and -1 below, so it projects on either side, and each side is divided in turn.  The
polar factor comes from the dynamically weighted Halley iteration in its inverse-free form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: Entries are rounded down to this part of 1, and moved up by OFFSET to be positive.
GRID = 64
OFFSET = 1_000_000
#: Entries of this size and more count as not finite: their grid values would not be exact.
TOO_LARGE = 2.0 ** 46
COMPONENTS = 32

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, that is, the sign of each eigenvalue with its eigenvectors."""
    n = len(a)
    x, least = a / np.linalg.norm(a), _EPS  # least: a bound below the singular values of x
    while abs(1 - least) > 4 * _EPS:
        square = least * least
        d = np.cbrt(4 * (1 - square) / square / square)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        upper, lower = np.vsplit(np.linalg.qr(np.vstack((np.sqrt(r) * x, np.eye(n))))[0], 2)
        x = q / r * x + (p - q / r) / np.sqrt(r) * upper @ lower.T
        x = (x + x.T) / 2
        least = min(1.0, least * (p + q * square) / (1 + r * square))
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces that add up to the whole space, or None if all eigenvalues are equal."""
    n = len(a)
    middle = np.trace(a) / n  # between the least and the greatest eigenvalue
    spread = np.linalg.norm(a - middle * np.eye(n))
    if spread <= 4 * n * _EPS * np.linalg.norm(a):
        return None
    for tries in range(4 * n):  # a shift that hits an eigenvalue gives no projector
        shift = middle + spread / n * (-1) ** tries * tries / (16 * n)
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        size = round(np.trace(above))
        if 0 < size < n and np.linalg.norm(above @ above - above) < n * 1e-13:
            basis = np.random.default_rng(n).standard_normal((n, n))
            for _ in range(2):
                basis = np.linalg.qr(np.hstack((above @ basis[:, :size], basis[:, size:] - above @ basis[:, size:])))[0]
            return basis[:, :size], basis[:, size:]
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns."""
    vectors, todo = [], [np.eye(len(covariance))]
    while todo:
        basis = todo.pop()
        inner = basis.T @ covariance @ basis
        halves = _halves((inner + inner.T) / 2) if len(inner) > 1 else None
        if halves is None:
            vectors.append(basis)
        else:
            todo += [basis @ half for half in halves]
    vectors = np.hstack(vectors)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _grid_values(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the vectors have `size` entries, all finite, and their grid values."""
    rows = np.flatnonzero(pc.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False) == size)
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    fine = (np.abs(flat) < TOO_LARGE).all(axis=1)  # false for NaN too
    return rows[fine], np.floor(GRID * flat[fine]).astype(np.int64) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        vectors = batch.column("embedding")
        for size in pc.unique(pc.list_value_length(vectors)).drop_null().to_pylist():
            if size:
                rows, x = _grid_values(vectors, size)
                n, total = found.get(size, (0, np.zeros(size, np.int64)))
                found[size] = n + len(rows), total + x.sum(axis=0)
    yield pa.RecordBatch.from_pylist([{"size": size, "i": i, "n": n, "total": int(t)} for size, (n, total) in found.items() if n
                                      for i, t in enumerate(total)],
                                     pa.schema([("size", pa.int32()), ("i", pa.int32()), ("n", pa.int64()), ("total", pa.int64())]))


def _covariance(embeddings: DataFrame, n: int, size: int, prepare) -> np.ndarray:
    """Mean products of the entries of prepare(grid values), which must have mean 0.  Tasks send one sum for each pair of entries."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            z = prepare(_grid_values(batch.column("embedding"), size)[1])
            total = total + z.T @ z
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "v"])

    cells = embeddings.mapInArrow(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    i, j, v = (cells.column(c).to_numpy() for c in ("i", "j", "v"))
    full = np.zeros((i.max() + 1, j.max() + 1))
    full[i, j] = full[j, i] = v / n
    return full


RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector along the widest components of all vectors, a row for each component.

    Takes vec_id and embedding, ignoring other columns.  Rows are left out if their vector is NULL, has a NULL or non-finite
    entry, or has another length than most (of equally frequent lengths, the greatest counts).  Repeated rows count each.
    Returns vec_id, component (from 1), n (vectors used), deviation (squared distance from the mean in grid steps, times
    n squared; NULL if it doesn't fit), whitened, explained (the component's share of the variance) and identity_error (how
    far the covariance of the results is from the identity).  Components without variance are left out, so equal vectors,
    or a single one, have no rows.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    embeddings = embeddings.select("vec_id", "embedding")
    spark = embeddings.sparkSession
    sums = (embeddings.select("embedding").mapInArrow(_sums, "size int, i int, n long, total long")
            .groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas())
    nothing = spark.createDataFrame([], f"vec_id {kind}, {RESULT}")
    if sums.empty:
        return nothing
    n, size = max(zip(sums["n"].tolist(), sums["size"].tolist()))
    total = sums[sums["size"] == size].sort_values("i")["total"].to_numpy()
    mean, rest = total // n, total % n / n  # apart, so that centred values lose no digits

    covariance = _covariance(embeddings.select("embedding"), n, size, lambda x: (x - mean) - rest)
    values, vectors = principal_components(covariance)
    wide = values[:components] > size * _EPS * max(values[0], 0)
    if not wide.any():
        return nothing
    values, vectors = values[:components][wide], vectors[:, :components][:, wide]
    weights = spark.sparkContext.broadcast(vectors / np.sqrt(values))
    error = np.abs(_covariance(embeddings.select("embedding"), n, size, lambda x: ((x - mean) - rest) @ weights.value)
                   - np.eye(len(values))).max()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, x = _grid_values(batch.column("embedding"), size)
            z = ((x - mean) - rest) @ weights.value
            off = n * (x - mean) - total % n  # n * x - total, without its large numbers
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]), pa.array(z.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(kept)), pa.array((off * off).sum(axis=1), mask=~fits), whitened],
                                             ["vec_id", "deviation", "z"])

    shares = F.array(*map(F.lit, (values / np.trace(covariance)).tolist()))
    return (embeddings.mapInArrow(rows, f"vec_id {kind}, deviation long, z array<double>")
            .select("vec_id", "deviation", F.posexplode("z").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitening_of_folder(spark, folder: str) -> DataFrame:
    """The `embeddings` table of a folder along its widest components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
