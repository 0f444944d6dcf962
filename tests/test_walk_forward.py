"""Monthly forecasts without hindsight, against a fit per month in NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from velocast.plans import common, walk_forward


def terms(df: pd.DataFrame) -> np.ndarray:
    """One column per level of each category, then the numbers."""
    time = df.datetime
    categories = {"season": range(1, 5), "holiday": (0, 1), "workingday": (0, 1), "weather": range(1, 4)}
    parts = [df[c].clip(upper=max(levels)).to_numpy()[:, None] == list(levels) for c, levels in categories.items()]
    parts += [time.dt.weekday.to_numpy()[:, None] == range(7), time.dt.hour.to_numpy()[:, None] == range(24)]
    return np.column_stack([np.ones(len(df)), *parts, df[["temp", "atemp", "humidity", "windspeed"]],
                            (time - pd.Timestamp("2024-01-01")).dt.total_seconds() / 1e7]).astype(float)


def by_month(rentals: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    measures = ["weather", "temp", "atemp", "humidity", "windspeed"]
    out = []
    for _, month in requests.groupby(requests.datetime.dt.to_period("M")):
        cutoff = month.datetime.min()
        known = rentals[(rentals.datetime < cutoff) & (rentals.loaded_at < cutoff)].sort_values(["loaded_at", "rec_id"])
        known = known.drop_duplicates(["station_id", "datetime"], keep="last")
        known = known[(known["count"] > 0) & known[measures].notna().all(axis=1)]
        forecast = np.full(len(month), np.nan)
        if len(known):
            x, z = terms(known), terms(month)
            size = np.maximum(np.abs(x).max(axis=0), 1e-9)
            _, s, v = np.linalg.svd(x / size, full_matrices=False)
            row_space = v[s > 1e-9 * s[0]]
            scaled = z / np.where(size > 1e-9, size, 1.0)
            off = np.abs(scaled - scaled @ row_space.T @ row_space).max(axis=1)
            solved = np.linalg.lstsq(x / size, np.log(known["count"].to_numpy(float)), rcond=1e-9)[0]
            forecast = np.where(off < 1e-6, np.exp(scaled @ solved), np.nan)
        out.append(pd.DataFrame({"request_id": month.request_id, "cutoff": cutoff, "training_rows": len(known), "want": forecast}))
    return pd.concat(out)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_a_fit_per_month(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    got = walk_forward.monthly_walk_forward_forecast(spark, base_dir).toPandas()
    want = by_month(common.rentals(spark, base_dir).toPandas(), common.requests(spark, base_dir).toPandas())
    both = got.merge(want, on="request_id", suffixes=("", "_want"))
    assert len(both) == len(got) == len(want)
    assert (both.cutoff == both.cutoff_want).all() and (both.training_rows == both.training_rows_want).all()
    assert (both["count"].isna() == both.want.isna()).all()
    assert np.allclose(both["count"], both.want, rtol=1e-5, equal_nan=True)


def test_later_arrivals_change_nothing(spark):
    """A correction counts from the first cutoff after it, and not before."""
    rows = spark.createDataFrame([(1, 1, "2024-01-05", "2024-01-06", 4), (2, 1, "2024-01-05", "2024-03-09", 9),
                                  (2, 1, "2024-01-05", "2024-03-09", 9), (3, 1, "2024-03-02", "2024-05-01", 5)],
                                 "rec_id long, station_id long, datetime string, loaded_at string, count long")
    rows = rows.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("datetime", "loaded_at")})
    cutoffs = [pd.Timestamp(f"2024-0{m}-01").to_pydatetime() for m in range(1, 6)]
    spans = walk_forward.known_spans(rows, cutoffs).select("rec_id", "first", "end").collect()
    assert sorted(map(tuple, spans)) == [(1, 1, 3), (2, 3, 5)]
