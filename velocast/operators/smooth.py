"""Penalised cubic regression spline fitted from one Gram aggregate.

The basis is ``1, u, u^2, u^3`` and truncated cubes ``(u - k)_+^3`` at knots
placed at quantiles of ``u``, where ``u`` is the variable rescaled to [0, 1].
The truncated-cube coefficients carry a ridge penalty; its weight is chosen by
generalised cross-validation, ``n * RSS / (n - edf)^2``, computed for every
candidate from the same p-by-p statistics, so the rows are read once for the
knots and once for the Gram sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.operators import gram

KNOTS = 20
PENALTIES = 10.0 ** np.arange(-12.0, 4.01, 0.25)


def _basis(u: Column, knots: list[float]) -> list[Column]:
    cols = [u, u * u, u * u * u]
    for k in knots:
        d = F.greatest(u - F.lit(k), F.lit(0.0))
        cols.append(d * d * d)
    return cols


def _basis_np(u: np.ndarray, knots: list[float]) -> np.ndarray:
    cols = [np.ones_like(u), u, u ** 2, u ** 3] + [np.maximum(u - k, 0.0) ** 3 for k in knots]
    return np.column_stack(cols)


def fit_smooth(df: DataFrame, x: Column, y: Column, points: int = 80,
               knots: int = KNOTS) -> dict:
    """Fitted curve at ``points`` evenly spaced values from min to max of x."""
    clean = df.select(x.cast("double").alias("_x"), y.cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    probs = [(i + 1) / (knots + 1) for i in range(knots)]
    row = clean.agg(F.min("_x"), F.max("_x"),
                    F.percentile_approx("_x", probs, 10_000)).first()
    lo, hi, qs = float(row[0]), float(row[1]), row[2]
    span = hi - lo if hi > lo else 1.0
    kn = sorted({(float(q) - lo) / span for q in qs if 0.0 < (float(q) - lo) / span < 1.0})
    u = (F.col("_x") - F.lit(lo)) / F.lit(span)
    st = gram.collect_grams(clean, _basis(u, kn), F.col("_y"))[0]
    p = 4 + len(kn)
    xtx = np.zeros((p, p))
    xtx[0, 0] = st.n
    xtx[0, 1:] = st.sx
    xtx[1:, 0] = st.sx
    xtx[1:, 1:] = st.sxx
    xty = np.concatenate([[st.sy], st.sxy])
    pen = np.diag([0.0] * 4 + [1.0] * len(kn))
    scale = np.trace(xtx[4:, 4:]) / max(len(kn), 1) if kn else 1.0
    best = None
    for lam in PENALTIES:
        a = xtx + lam * scale * pen
        beta = np.linalg.lstsq(a, xty, rcond=None)[0]
        rss = float(st.syy - 2 * beta @ xty + beta @ xtx @ beta)
        edf = float(np.trace(np.linalg.lstsq(a, xtx, rcond=None)[0]))
        denom = (st.n - edf) ** 2
        gcv = st.n * max(rss, 0.0) / denom if denom > 0 else np.inf
        if best is None or gcv < best[0]:
            best = (gcv, lam, beta, edf)
    gcv, lam, beta, edf = best
    grid = np.linspace(0.0, 1.0, points)
    fitted = _basis_np(grid, kn) @ beta
    return {"x": lo + grid * span, "fitted": fitted, "penalty": float(lam), "edf": edf,
            "gcv": gcv, "rows": int(st.n)}
