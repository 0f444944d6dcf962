"""Penalised spline against a known curve, with missing values mixed in."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from velocast.operators import smooth


def test_spline_recovers_a_smooth_curve(spark):
    rng = np.random.default_rng(11)
    n = 4000
    x = rng.uniform(-5.0, 35.0, n)

    def truth(v):
        return 10 + 8 * np.sin(v / 6.0) + 0.02 * v * v

    y = truth(x) + rng.normal(0, 1.0, n)
    rows = [(float(a), float(b)) for a, b in zip(x, y)]
    # Rows with a missing value, which the fit must skip.
    rows += [(None, 3.0), (7.0, None), (None, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    out = smooth.fit_smooth(df, F.col("x"), F.col("y"), points=80)
    assert out["rows"] == n
    assert len(out["x"]) == 80
    assert abs(out["x"][0] - x.min()) < 1e-9 and abs(out["x"][-1] - x.max()) < 1e-9
    err = np.abs(out["fitted"] - truth(out["x"]))
    assert np.max(err[5:-5]) < 0.6
    assert 4.0 < out["edf"] < 24.0


def test_penalty_grows_for_pure_noise(spark):
    rng = np.random.default_rng(12)
    n = 3000
    x = rng.uniform(0.0, 1.0, n)
    y = rng.normal(0, 1.0, n)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    out = smooth.fit_smooth(df, F.col("x"), F.col("y"), points=80)
    assert np.max(np.abs(out["fitted"])) < 0.3
    assert out["edf"] < 8.0
