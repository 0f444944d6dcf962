"""Whitening of vectors with exact covariances from bit planes.

Every entry becomes an integer. For a block of rows, each bit of each
dimension is one plane: a row of bits packed into 64-bit words. The sum of
products of two dimensions is then the sum, over pairs of their planes, of the
number of common bits times the planes' place values. These sums are exact, so
large offsets cost no precision when they are centred.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: An entry c becomes floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Rows whose bit planes are compared at a time.
BLOCK_ROWS = 8192
#: Exact sums travel as two numbers, the higher one in units of this.
UNIT = 2 ** 60
#: Eigenvalues below this share of the largest one are rounding errors.
NO_VARIANCE = 1e-13


@dataclass
class Whitening:
    """Exact column sums and the components of one set of vectors."""
    n: int
    sums: list[int]
    #: Unit eigenvectors as columns, by falling eigenvalue.
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Packed planes of non-negative integers (rows by dimensions), one row of
    64-bit words per dimension and bit, and the number of bits."""
    bits = max(1, int(values.max()).bit_length())
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.uint64)
    padded[:len(values)] = values
    planes = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool), axis=0) for b in range(bits)]
    by_dimension = np.ascontiguousarray(np.stack(planes).transpose(2, 0, 1))
    return by_dimension.reshape(values.shape[1] * bits, -1).view(np.uint64), bits


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of the products of every two columns, for
    non-negative integers, as Python integers."""
    planes, bits = bit_planes(values)
    dims = values.shape[1]
    # Place values are 64-bit integers where no sum can exceed them.
    kind = np.int64 if bits + len(values).bit_length() < 62 else object
    places = np.array([1 << b for b in range(bits)], kind)
    out = np.zeros((dims, dims), object)
    for k, plane in enumerate(planes):
        common = np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64).reshape(dims, bits)
        out[k // bits] += (common.astype(kind) @ places).astype(object) * (1 << k % bits)
    return out


def block_sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums and sums of products of any 64-bit integers."""
    least = x.min(axis=0)
    shifted = x.astype(np.uint64) - least.astype(np.uint64)  # right for any range, as both wrap around
    low = least.astype(object)
    rest = shifted.astype(object).sum(axis=0) if shifted.max() > 2 ** 49 else shifted.sum(axis=0).astype(object)
    products = (cross_products(shifted) + np.outer(low, rest) + np.outer(rest, low) + len(x) * np.outer(low, low))
    return rest + len(x) * low, products


def as_integers(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows that take part, with the vector as integers in the column ``x``."""
    entries = F.transform(F.col(f"`{vector}`"), lambda c: F.floor(F.col("scale") * c.cast("double")))
    limit = 2.0 ** 61 / SCALE
    usable = F.forall(F.col(f"`{vector}`"), lambda c: F.coalesce(
        c.cast("double").between(-limit, limit) & ~F.isnan(c), F.lit(False)))
    return (vectors.where((F.size(f"`{vector}`") > 0) & usable).withColumn("scale", F.lit(float(SCALE)))
            .withColumn("x", F.transform(entries, lambda v: v + OFFSET)).drop("scale"))


def matrices(batches: Iterator[pa.RecordBatch], place: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows with their vectors of equal length as a matrix."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(begin, BLOCK_ROWS)
            yield rows, rows.column(place).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def summed(rows: DataFrame, dims: int, sums_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all blocks of ``x`` of the integer matrix ``sums_of`` returns.

    Each task sends one matrix. Only their sum, which has a fixed number of
    entries, reaches the driver."""
    def add(batches):
        total = 0
        for _, x in matrices(batches, 0):
            total = total + sums_of(x)
        if isinstance(total, int):
            return
        flat = [divmod(int(v), UNIT) for v in total.ravel()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(flat))), pa.array([str(high) for high, _ in flat]),
             pa.array([low for _, low in flat], pa.int64())], ["entry", "high", "low"])

    wide = "decimal(38,0)"
    found = (rows.select("x").mapInArrow(add, "entry long, high string, low long").groupBy("entry")
             .agg(F.sum(F.col("high").cast(wide)), F.sum(F.col("low").cast(wide))).collect())
    out = np.zeros(len(found), object)
    for entry, high, low in found:
        out[entry] = int(high) * UNIT + int(low)
    return out.reshape(-1, dims)


def fit(rows: DataFrame) -> Whitening | None:
    """Whitening by all rows of ``as_integers``, which have equal lengths;
    None for an empty table."""
    first = rows.select(F.size("x")).first()
    if first is None:
        return None
    dims = first[0]
    total = summed(rows, dims, lambda x: np.vstack([*block_sums(x), np.full((1, x.shape[1]), len(x), object)]))
    sums, products, n = total[0], total[1:-1], total[-1][0]
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in centred], float)
    eigenvalues, components = np.linalg.eigh(covariance)
    eigenvalues, components = np.maximum(eigenvalues[::-1], 0), components[:, ::-1]
    trace = sum(int(v) for v in np.diag(centred)) / (n * n)
    return Whitening(n, [int(s) for s in sums], components, eigenvalues, eigenvalues / (trace or 1.0))


def whitened_rows(x: np.ndarray, model: Whitening, k: int) -> tuple[np.ndarray, list[int | None]]:
    """The first ``k`` whitened components of each row, and its exact squared
    distance from the mean, times n squared; None where that exceeds 64 bits."""
    whole = np.array([s // model.n for s in model.sums], np.int64)
    rest = np.array([s % model.n for s in model.sums], np.int64)
    apart = x - whole
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = (apart - rest / model.n) @ model.components[:, :k] / np.sqrt(model.eigenvalues[:k])
    scores[:, model.eigenvalues[:k] <= NO_VARIANCE * model.eigenvalues[0]] = np.nan
    estimate = ((apart.astype(float) * model.n - rest) ** 2).sum(axis=1)
    exact = ((apart * model.n - rest) ** 2).sum(axis=1)  # wraps around only where the estimate is beyond 2**62
    deviations = [int(v) if e < 2.0 ** 62 else None for v, e in zip(exact, estimate)]
    for i in np.flatnonzero((estimate >= 2.0 ** 62) & (estimate < 2.0 ** 64)):
        value = sum((int(a) * model.n - int(r)) ** 2 for a, r in zip(apart[i], rest))
        deviations[i] = value if value < 2 ** 63 else None
    return scores, deviations


def identity_error(rows: DataFrame, model: Whitening, k: int) -> float:
    """Largest difference between the covariance of the whitened rows and the
    identity, over the components that have variance."""
    def add(batches):
        total = np.zeros((k + 1, k))
        for _, x in matrices(batches, 0):
            scores, _ = whitened_rows(x, model, k)
            total += np.vstack([scores.sum(axis=0), scores.T @ scores])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "value"])

    found = rows.select("x").mapInArrow(add, "entry long, value double").groupBy("entry").agg(F.sum("value")).collect()
    total = np.array([value for _, value in sorted(found)]).reshape(k + 1, k) / model.n
    return float(np.nanmax(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(k)), initial=0.0))


def whiten(vectors: DataFrame, components: int = 32, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    One row per vector that takes part: ``vec_id``, ``n`` (vectors fitted),
    ``deviation`` (sum over dimensions of (n*x - sum of x) squared, null beyond 64 bits),
    ``whitened`` and ``explained`` (arrays over at most ``components``
    components, by falling variance), ``identity_error``. Components without
    variance have null entries in ``whitened``.

    Vectors that are null, empty, or hold entries that are null, not finite or
    beyond 64-bit integers take no part, nor do those of another length than
    the commonest (of equally common ones, the longest). Repeated rows count
    one by one.
    """
    rows = as_integers(vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").alias("vector")), "vector")
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = 0 if lengths is None else lengths["dims"]
    rows = rows.where(F.size("x") == dims).select("vec_id", "x")

    def schema(fields: str) -> T.StructType:
        return T.StructType([rows.schema["vec_id"], *T.StructType.fromDDL(fields)])

    model = fit(rows)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema(
            "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"))
    k = min(components, dims)
    error = identity_error(rows, model, k)
    explained = model.explained[:k].tolist()

    def project(batches):
        for block, x in matrices(batches, 1):
            scores, deviations = whitened_rows(x, model, k)
            flat = pa.array(scores.ravel(), from_pandas=True)  # no variance: null
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(deviations, pa.int64()),
                 pa.ListArray.from_arrays(np.arange(0, len(x) * k + 1, k, np.int32), flat)],
                ["vec_id", "deviation", "whitened"])

    projected = rows.mapInArrow(project, schema("deviation long, whitened array<double>"))
    return projected.select("vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                            F.array(*map(F.lit, explained)).alias("explained"), F.lit(error).alias("identity_error"))
