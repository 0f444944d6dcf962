"""From uploads to a forecast, against a fill and fit in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from test_walk_forward import terms
from velocast.plans import common, feeds, recurring

WEATHER = recurring.WEATHER


def filled_by_hand(requests: pd.DataFrame, history: pd.DataFrame) -> pd.DataFrame:
    """Each missing value looked up by itself among all earlier rows of the system."""
    seen = pd.concat([history, requests])[["system_id", "datetime", *WEATHER]]
    out = requests.copy()
    for c in WEATHER:
        known = seen.dropna(subset=[c]).groupby(["system_id", "datetime"], as_index=False)[c].max()
        for i in requests.index[requests[c].isna()]:
            row = requests.loc[i]
            earlier = known[(known.system_id == row.system_id) & (known.datetime <= row.datetime)]
            if len(earlier):
                out.loc[i, c] = earlier.loc[earlier.datetime.idxmax(), c]
    out["filled"] = (requests[WEATHER].isna() & out[WEATHER].notna()).sum(axis=1)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_a_fill_and_fit_by_hand(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    got = recurring.uploads_to_forecast(spark, base_dir).toPandas()
    history = feeds.merged_history(spark, base_dir).toPandas()
    want = filled_by_hand(common.requests(spark, base_dir).toPandas(), history)
    both = got.drop(columns="datetime").merge(want, on="request_id", suffixes=("", "_want"))
    assert got.request_id.is_unique and len(both) == len(got) == len(want)
    assert (both.filled == both.filled_want).all() and both.filled.sum() > 0
    train = history[(history["count"] > 0) & history[WEATHER].notna().all(axis=1)]
    x, z = terms(train), terms(both)
    solved = np.linalg.lstsq(x, np.log(train["count"].to_numpy(float)), rcond=1e-10)[0]
    seen = pd.Series(both[WEATHER].notna().all(axis=1))
    seen &= ((z != 0) <= (x != 0).any(axis=0)).all(axis=1)
    assert (both["count"].notna() == seen).all()
    assert np.allclose(np.log(both["count"][seen]), (z @ solved)[seen], atol=1e-5)


def test_takes_the_latest_known_value_of_the_system(spark):
    columns = "request_id long, system_id long, datetime string, weather int, temp double, atemp double, humidity double, windspeed double"
    rows = [(1, 1, "2024-01-03", None, None, 1.0, 1.0, 1.0),   # weather from 2 January, the warmer of two temperatures
            (2, 1, "2024-01-01", 1, None, None, 1.0, 1.0),     # nothing is known yet
            (3, 2, "2024-01-03", None, 1.0, 1.0, 1.0, 1.0)]    # other systems don't count
    history = [(0, 1, "2024-01-02", 2, 5.0, 9.0, 9.0, 9.0), (0, 1, "2024-01-02", None, 7.0, 9.0, 9.0, 9.0),
               (0, 1, "2024-01-04", 3, 8.0, 9.0, 9.0, 9.0)]
    requests, past = (spark.createDataFrame(r, columns).withColumn("datetime", F.col("datetime").cast("timestamp_ntz"))
                      for r in (rows, history))
    got = recurring.with_weather_filled(requests, past).select("request_id", "weather", "temp", "atemp", "filled").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 7.0, 1.0, 2), (2, 1, None, None, 0), (3, None, 1.0, 1.0, 0)]


def test_loading_the_same_uploads_again_changes_nothing(spark, small_dir, tmp_path):
    runs = [recurring.uploads_to_forecast(spark, small_dir, str(tmp_path / f"{i}.csv"), str(tmp_path / "history"),
                                          str(tmp_path / f"{i}-bad")).toPandas().sort_values("request_id") for i in range(2)]
    assert np.allclose(runs[0]["count"], runs[1]["count"], equal_nan=True)
    written = spark.read.option("header", True).csv(str(tmp_path / "1.csv"))
    assert written.columns == ["request_id", "datetime", "count"] and written.count() == len(runs[0])
    assert "reason" in spark.read.parquet(str(tmp_path / "0-bad")).columns
