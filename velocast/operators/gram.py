"""Distributed Gram aggregate: sums of cross-products of ``[1, x, y]``.

One pass over the rows gives everything a least-squares, ridge, lasso or
elastic-net solve needs, for any number of groups (folds, stations,
bootstrap replicates).  Each task folds its Arrow batches into one small
matrix per group with NumPy; only those partial matrices are shuffled and
summed, so the data never leaves the executors and what reaches the driver is
``groups x (p+2)(p+3)/2`` numbers whatever the row count.

Columns are shifted by a reference centre before squaring, which keeps the
sums well conditioned for large-valued terms such as epoch seconds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Matrices that a task holds before it passes on what it has summed so far, so
# that its memory does not grow with the number of groups.
HELD_GROUPS = 2000


@dataclass
class GramStats:
    """Weighted sums over rows: n, x, x x^T, x y, y, y^2 (x already shifted)."""

    n: float
    sx: np.ndarray
    sxx: np.ndarray
    sxy: np.ndarray
    sy: float
    syy: float

    def __sub__(self, other: "GramStats") -> "GramStats":
        return GramStats(self.n - other.n, self.sx - other.sx, self.sxx - other.sxx,
                         self.sxy - other.sxy, self.sy - other.sy, self.syy - other.syy)

    def __add__(self, other: "GramStats") -> "GramStats":
        return GramStats(self.n + other.n, self.sx + other.sx, self.sxx + other.sxx,
                         self.sxy + other.sxy, self.sy + other.sy, self.syy + other.syy)

    @staticmethod
    def zero(p: int) -> "GramStats":
        return GramStats(0.0, np.zeros(p), np.zeros((p, p)), np.zeros(p), 0.0, 0.0)


def _packed_size(p: int) -> int:
    m = p + 2
    return m * (m + 1) // 2


def _partial_grams(p: int, k: int, shift: np.ndarray):
    """Arrow function: per batch and group key, the packed upper triangle of
    ``A' W A`` with ``A = [1, x - shift, y]``; sums over the task's batches."""
    iu = np.triu_indices(p + 2)
    names = [f"_g{j}" for j in range(k)]

    def run(batches):
        acc: dict[tuple, np.ndarray] = {}
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            g = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in names], axis=1)
            x = batch.column("_x").flatten().to_numpy(zero_copy_only=False).reshape(n, p)
            y = batch.column("_y").to_numpy(zero_copy_only=False)
            w = batch.column("_w").to_numpy(zero_copy_only=False)
            a = np.empty((n, p + 2))
            a[:, 0] = 1.0
            a[:, 1:p + 1] = x - shift
            a[:, p + 1] = y
            keys, inverse = np.unique(g, axis=0, return_inverse=True)
            inverse = inverse.reshape(-1)
            for i, key in enumerate(keys):
                sel = inverse == i
                aw = a[sel] * w[sel, None]
                m = aw.T @ a[sel]
                kk = tuple(int(v) for v in key)
                if kk in acc:
                    acc[kk] += m
                else:
                    acc[kk] = m
            if len(acc) > HELD_GROUPS:
                yield from packed(acc)
                acc = {}
        yield from packed(acc)

    def packed(acc):
        for kk, m in acc.items():
            vals = m[iu]
            cols = [pa.array(np.full(len(vals), v, dtype=np.int64)) for v in kk]
            yield pa.RecordBatch.from_arrays(
                cols + [pa.array(np.arange(len(vals), dtype=np.int32)), pa.array(vals)],
                names=names + ["_i", "_v"])

    return run


def _group_list(group) -> list[Column]:
    if group is None:
        return [F.lit(0)]
    if isinstance(group, Column):
        return [group]
    return list(group)


def gram_table(df: DataFrame, x: list[Column], y: Column, group=None,
               weight: Column | None = None, shift: list[float] | None = None) -> DataFrame:
    """Long table ``(_g0.., _i, _v)`` of summed packed Gram entries per group.

    ``group`` is None (one group), an integer column, or a list of them.
    Each task reduces its rows to one small matrix per group before the
    shuffle, so a group holding most rows costs one partial matrix per task.
    Rows with a NULL among ``x`` or ``y`` must be removed by the caller.
    """
    p = len(x)
    groups = _group_list(group)
    k = len(groups)
    sh = np.asarray(shift if shift is not None else np.zeros(p), dtype=float)
    sel = df.select(
        *[g.cast("bigint").alias(f"_g{j}") for j, g in enumerate(groups)],
        F.array(*[c.cast("double") for c in x]).alias("_x"),
        y.cast("double").alias("_y"),
        (weight if weight is not None else F.lit(1.0)).cast("double").alias("_w"),
    )
    schema = ", ".join([f"_g{j} bigint" for j in range(k)] + ["_i int", "_v double"])
    parts = sel.mapInArrow(_partial_grams(p, k, sh), schema)
    return parts.groupBy(*[f"_g{j}" for j in range(k)], "_i").agg(F.sum("_v").alias("_v"))


def replicate_grams(df: DataFrame, x: list[Column], y: Column, group: Column, weights: Column) -> DataFrame:
    """As ``gram_table`` for many weightings of the same rows: ``weights`` is an
    array, and ``_g1`` the place of the weight in it. Each row is read once."""
    p, iu = len(x), np.triu_indices(len(x) + 2)

    def run(batches):
        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            n, key = batch.num_rows, batch.column("_g0").to_numpy()
            rows = np.column_stack([np.ones(n), batch.column("_x").flatten().to_numpy().reshape(n, p),
                                    batch.column("_y").to_numpy()])
            wide = batch.column("_w").flatten().to_numpy().reshape(n, -1)
            for k in np.unique(key).tolist():
                a, w = rows[key == k], wide[key == k]
                acc[k] = acc.get(k, 0) + np.stack([((a * v[:, None]).T @ a)[iu] for v in w.T])
            if len(acc) * wide.shape[1] > HELD_GROUPS:
                yield from packed(acc)
                acc = {}
        yield from packed(acc)

    def packed(acc):
        for k, m in acc.items():
            place, entry = np.indices(m.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(m.size, k)), pa.array(place.ravel()), pa.array(entry.ravel().astype(np.int32)),
                 pa.array(m.ravel())], names=["_g0", "_g1", "_i", "_v"])

    sent = df.select(group.cast("bigint").alias("_g0"), F.array(*[c.cast("double") for c in x]).alias("_x"),
                     y.cast("double").alias("_y"), weights.alias("_w"))
    return (sent.mapInArrow(run, "_g0 bigint, _g1 bigint, _i int, _v double")
            .groupBy("_g0", "_g1", "_i").agg(F.sum("_v").alias("_v")))


def unpack(p: int, values: np.ndarray) -> GramStats:
    m = np.zeros((p + 2, p + 2))
    iu = np.triu_indices(p + 2)
    m[iu] = values
    m = m + np.triu(m, 1).T
    return GramStats(float(m[0, 0]), m[0, 1:p + 1].copy(), m[1:p + 1, 1:p + 1].copy(),
                     m[1:p + 1, p + 1].copy(), float(m[0, p + 1]), float(m[p + 1, p + 1]))


def collect_grams(df: DataFrame, x: list[Column], y: Column, group=None,
                  weight: Column | None = None,
                  shift: list[float] | None = None) -> dict:
    """Gram statistics per group, collected to the driver (model-sized).

    Keys are ints for one group column and tuples for several."""
    p = len(x)
    k = len(_group_list(group))
    tbl = gram_table(df, x, y, group, weight, shift).toArrow()
    size = _packed_size(p)
    keys = np.stack([tbl.column(f"_g{j}").to_numpy() for j in range(k)], axis=1)
    idx = tbl.column("_i").to_numpy()
    val = tbl.column("_v").to_numpy()
    packed: dict = {}
    uniq, inverse = np.unique(keys, axis=0, return_inverse=True)
    inverse = inverse.reshape(-1)
    for u, key in enumerate(uniq):
        sel = inverse == u
        vec = np.zeros(size)
        vec[idx[sel]] = val[sel]
        packed[int(key[0]) if k == 1 else tuple(int(v) for v in key)] = vec
    return {key: unpack(p, v) for key, v in packed.items()}


def centres(df: DataFrame, x: list[Column]) -> list[float]:
    """Column means, used as the shift that conditions the Gram sums."""
    row = df.agg(*[F.avg(c.cast("double")).alias(f"c{i}") for i, c in enumerate(x)]).collect()[0]
    return [float(row[f"c{i}"]) if row[f"c{i}"] is not None else 0.0 for i in range(len(x))]


def solve_per_group(grams: DataFrame, p: int, keys: list[str], solve, schema: str,
                    extra: DataFrame | None = None) -> DataFrame:
    """Run ``solve(key_values, {sub_key: GramStats}, extras)`` on the
    executors, once per value of ``keys`` (a prefix of the group columns).

    Used when there are many groups (stations, stacks): each group's packed
    matrices are small, so the solves spread over tasks instead of passing
    every matrix through the driver.  ``extra`` is a table keyed by ``keys``
    whose other columns reach ``solve`` as the dict ``extras``.  ``solve``
    returns a pandas DataFrame in ``schema``.  Remaining group columns form
    the sub-key.
    """
    gcols = [c for c in grams.columns if c.startswith("_g")]
    rest = [c for c in gcols if c not in keys]
    extra_cols: list[str] = []
    if extra is not None:
        extra_cols = [c for c in extra.columns if c not in keys]
        grams = grams.join(extra, keys)
    size = _packed_size(p)

    def run(pdf):
        key_vals = tuple(int(pdf[k].iloc[0]) for k in keys)
        extras = {c: pdf[c].iloc[0] for c in extra_cols}
        stats = {}
        for sub, part in (pdf.groupby(rest, sort=True) if rest else [((), pdf)]):
            sub = sub if isinstance(sub, tuple) else (sub,)
            vec = np.zeros(size)
            vec[part["_i"].to_numpy()] = part["_v"].to_numpy()
            stats[tuple(int(v) for v in sub)] = unpack(p, vec)
        return solve(key_vals, stats, extras)

    return grams.groupBy(*keys).applyInPandas(run, schema)
