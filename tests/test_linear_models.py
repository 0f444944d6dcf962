"""Linear, Poisson and elastic-net fits checked with NumPy on the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from table_checks import duck_for
from velocast.plans import linear_models as lm
from velocast.plans.exploration import CURRENT_RENTALS_SQL

MEASURES = ["temp", "atemp", "humidity", "windspeed"]


@pytest.fixture(scope="module")
def current(medium_dir) -> pd.DataFrame:
    df = duck_for(medium_dir).execute(CURRENT_RENTALS_SQL).df()
    df["datetime"] = pd.to_datetime(df["datetime"])
    df["hour"] = df["datetime"].dt.hour
    df["weekday"] = (df["datetime"].dt.dayofweek + 1) % 7 + 1  # 1 = Sunday
    df["weather3"] = df["weather"].where(df["weather"] != 4, 3)
    df["trend_seconds"] = (df["datetime"] - pd.Timestamp("1970-01-01")).dt.total_seconds()
    return df


def _complete(df):
    return df.dropna(subset=["weather"] + MEASURES)


def _dummies(df, col, name):
    levels = sorted(df[col].dropna().unique())
    return {f"{name}_{int(v)}": (df[col] == v).astype(float).to_numpy() for v in levels[1:]}


def calendar_design(df):
    cols = {"trend_seconds": df["trend_seconds"].to_numpy(float)}
    cols.update(_dummies(df, "season", "season"))
    cols.update(_dummies(df, "holiday", "holiday"))
    cols.update(_dummies(df, "workingday", "workingday"))
    cols.update(_dummies(df, "weather3", "weather"))
    for m in MEASURES:
        cols[m] = df[m].to_numpy(float)
    cols.update(_dummies(df, "weekday", "weekday"))
    cols.update(_dummies(df, "hour", "hour"))
    return pd.DataFrame(cols)


def raw_design(df):
    cols = {"trend_seconds": df["trend_seconds"].to_numpy(float)}
    cols.update(_dummies(df, "season", "season"))
    cols.update(_dummies(df, "holiday", "holiday"))
    cols.update(_dummies(df, "workingday", "workingday"))
    cols.update(_dummies(df, "weather", "weather"))
    for m in MEASURES:
        cols[m] = df[m].to_numpy(float)
    cols.update(_dummies(df, "weekday", "weekday"))
    return pd.DataFrame(cols)


def _fitted(coef: pd.DataFrame, x: pd.DataFrame) -> np.ndarray:
    est = dict(zip(coef["term"], coef["estimate"]))
    out = np.full(len(x), est["intercept"])
    for t in x.columns:
        if est.get(t) is not None and not np.isnan(est[t]):
            out = out + est[t] * x[t].to_numpy()
    return out


def test_ols_matches_lstsq(spark, medium_dir, current):
    train = _complete(current[current["count"] > 0]).reset_index(drop=True)
    x = calendar_design(train)
    y = np.log(train["count"].to_numpy(float))
    coef = lm.ols_coefficients(spark, medium_dir).toPandas()
    assert list(coef["term"]) == ["intercept"] + list(x.columns)
    xs = (x - x.mean()) / x.std().replace(0, 1)
    a = np.column_stack([np.ones(len(xs)), xs.to_numpy()])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    assert np.allclose(_fitted(coef, x), a @ beta, atol=1e-6)
    assert coef["aliased"].sum() == len(x.columns) + 1 - np.linalg.matrix_rank(a)


def test_poisson_score_equations(spark, medium_dir, current):
    train = _complete(current).reset_index(drop=True)
    x = raw_design(train)
    y = train["count"].to_numpy(float)
    coef = lm.poisson_coefficients(spark, medium_dir).toPandas()
    mu = np.exp(_fitted(coef, x))
    assert abs(mu.sum() - y.sum()) / y.sum() < 1e-6
    xs = (x - x.mean()) / x.std().replace(0, 1)
    score = xs.to_numpy().T @ (y - mu) / len(y)
    assert np.max(np.abs(score)) < 1e-5


def test_elastic_net_optimality(spark, medium_dir, current):
    train = _complete(current[current["count"] > 0]).reset_index(drop=True)
    x = calendar_design(train).drop(columns=["trend_seconds"])
    order = ([c for c in x.columns if c.split("_")[0] in
              ("season", "holiday", "workingday", "weather", "weekday", "hour")] + MEASURES)
    x = x[order]
    sd = x.std().to_numpy()
    z = ((x - x.mean()) / x.std().replace(0, 1)).to_numpy()
    z[:, sd == 0] = 0.0
    y = np.log(train["count"].to_numpy(float))
    n = len(y)
    est = lm.elastic_net_coefficients(spark, medium_dir).toPandas()
    for preset, (lam, alpha) in lm.ELASTIC_NET_PRESETS.items():
        part = est[est["preset"] == preset].set_index("term")["estimate"]
        b = part.loc[order].to_numpy()
        b0 = part.loc["intercept"]
        resid = y - b0 - z @ b
        assert abs(resid.mean()) < 1e-8
        grad = -(z.T @ resid) / n + lam * (1 - alpha) * b
        act = np.abs(b) > 0
        assert np.all(np.abs(grad[act] + lam * alpha * np.sign(b[act])) < 1e-6), preset
        assert np.all(np.abs(grad[~act]) <= lam * alpha + 1e-6), preset


def test_out_of_fold_predictions_ignore_own_fold(spark, medium_dir, current):
    oof = lm.ols_out_of_fold_predictions(spark, medium_dir).toPandas()
    train = _complete(current[current["count"] > 0]).reset_index(drop=True)
    merged = train.merge(oof, on="rec_id")
    assert len(merged) == len(train) == len(oof)
    x = calendar_design(merged)
    xs = ((x - x.mean()) / x.std().replace(0, 1)).to_numpy()
    a = np.column_stack([np.ones(len(xs)), xs])
    y = merged["label"].to_numpy()
    for k in (0, 3):
        tr = merged["fold"].to_numpy() != k
        beta, *_ = np.linalg.lstsq(a[tr], y[tr], rcond=None)
        got = merged.loc[~tr, "prediction"].to_numpy()
        ok = ~np.isnan(got)
        assert ok.mean() > 0.99
        assert np.allclose(got[ok], (a[~tr] @ beta)[ok], atol=1e-6)


def test_resample_metrics_cover_every_row(spark, medium_dir):
    m = lm.ols_resample_metrics(spark, medium_dir).toPandas()
    oof = lm.ols_out_of_fold_predictions(spark, medium_dir).toPandas()
    assert m["rows"].sum() == len(oof)
    assert (m["rmse"] >= m["mae"]).all()


def test_per_station_forecast_matches_station_lstsq(spark, medium_dir, current):
    got = lm.per_station_log_ols_forecast(spark, medium_dir).toPandas().set_index("request_id")
    req = duck_for(medium_dir).execute(
        "SELECT DISTINCT ON (request_id) * FROM hourly_requests").df()
    req["datetime"] = pd.to_datetime(req["datetime"])
    req["hour"] = req["datetime"].dt.hour
    req["weather3"] = req["weather"].where(req["weather"] != 4, 3)
    train = _complete(current[current["count"] > 0])
    checked = 0
    for sid, part in train.groupby("station_id"):
        cols = {}
        levels = {}
        for name, col in (("workingday", "workingday"), ("weather", "weather3"), ("hour", "hour")):
            lv = sorted(part[col].unique())
            levels[col] = set(lv)
            for v in lv[1:]:
                cols[f"{name}_{v}"] = (col, v)
        def design(df):
            x = [np.ones(len(df))] + [(df[c] == v).astype(float).to_numpy() for c, v in cols.values()]
            x += [df[m].to_numpy(float) for m in ("temp", "humidity", "windspeed")]
            return np.column_stack(x)
        beta, *_ = np.linalg.lstsq(design(part), np.log(part["count"].to_numpy(float)), rcond=None)
        r = req[req["station_id"] == sid].dropna(subset=["weather", "temp", "humidity", "windspeed"])
        known = r["workingday"].isin(levels["workingday"]) & r["weather3"].isin(levels["weather3"]) \
            & r["hour"].isin(levels["hour"])
        r = r[known]
        want = np.exp(design(r) @ beta)
        have = got.loc[r["request_id"], "count"].to_numpy()
        assert np.allclose(have, want, rtol=1e-6)
        checked += len(r)
    assert checked > 0
    assert got["count"].notna().sum() == checked


def test_component_forecast_matches_lstsq(spark, medium_dir, current):
    got = lm.component_ols_forecast(spark, medium_dir).toPandas().set_index("request_id")
    train = _complete(current.dropna(subset=["casual", "registered"])).reset_index(drop=True)
    train["year"] = train["datetime"].dt.year
    train["working_hour"] = train["workingday"] * train["hour"]

    def design(df, ref):
        cols = [np.ones(len(df))]
        for c in ("season", "workingday", "weather3", "year", "weekday", "hour"):
            for v in sorted(ref[c].unique())[1:]:
                cols.append((df[c] == v).astype(float).to_numpy())
        cols += [df[m].to_numpy(float) for m in ("atemp", "humidity", "windspeed", "working_hour")]
        return np.column_stack(cols)

    req = duck_for(medium_dir).execute(
        "SELECT DISTINCT ON (request_id) * FROM hourly_requests").df()
    req["datetime"] = pd.to_datetime(req["datetime"])
    req["hour"] = req["datetime"].dt.hour
    req["weekday"] = (req["datetime"].dt.dayofweek + 1) % 7 + 1
    req["weather3"] = req["weather"].where(req["weather"] != 4, 3)
    req["year"] = req["datetime"].dt.year
    req["working_hour"] = req["workingday"] * req["hour"]
    req = req.dropna(subset=["weather", "atemp", "humidity", "windspeed"])
    for c in ("season", "workingday", "weather3", "year", "weekday", "hour"):
        req = req[req[c].isin(set(train[c]))]
    x, xr = design(train, train), design(req, train)
    total = np.zeros(len(req))
    for comp in ("casual", "registered"):
        beta, *_ = np.linalg.lstsq(x, np.log(train[comp].to_numpy(float) + 1e-4), rcond=None)
        part = np.maximum(np.exp(xr @ beta) - 1e-4, 0.0)
        assert np.allclose(got.loc[req["request_id"], f"{comp}_pred"].to_numpy(), part,
                           rtol=1e-6, atol=1e-9)
        total += part
    assert np.allclose(got.loc[req["request_id"], "count"].to_numpy(), total, rtol=1e-6, atol=1e-9)


def _requests(medium_dir):
    req = duck_for(medium_dir).execute(
        "SELECT DISTINCT ON (request_id) * FROM hourly_requests").df()
    req["datetime"] = pd.to_datetime(req["datetime"])
    req["hour"] = req["datetime"].dt.hour
    req["weekday"] = (req["datetime"].dt.dayofweek + 1) % 7 + 1
    req["weather3"] = req["weather"].where(req["weather"] != 4, 3)
    req["trend_seconds"] = (req["datetime"] - pd.Timestamp("1970-01-01")).dt.total_seconds()
    return req


def _forecast_check(got, train, req, design_fn, y, cats, inverse):
    x = design_fn(train)
    xs_mean, xs_sd = x.mean(), x.std().replace(0, 1)
    a = np.column_stack([np.ones(len(x)), ((x - xs_mean) / xs_sd).to_numpy()])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    ok = req.dropna(subset=["weather"] + MEASURES)
    for c in cats:
        ok = ok[ok[c].isin(set(train[c]))]
    xr = design_fn(ok)[x.columns]
    ar = np.column_stack([np.ones(len(ok)), ((xr - xs_mean) / xs_sd).to_numpy()])
    want = inverse(ar @ beta)
    have = got.loc[ok["request_id"], "count"].to_numpy()
    assert np.allclose(have, want, rtol=1e-6, atol=1e-8)
    assert got["count"].notna().sum() == len(ok)


def test_raw_ols_forecast_matches_lstsq(spark, medium_dir, current):
    from velocast.plans import linear_forecasts
    got = linear_forecasts.raw_ols_forecast(spark, medium_dir).toPandas().set_index("request_id")
    train = _complete(current).reset_index(drop=True)
    req = _requests(medium_dir)
    ref = train

    def design(df):
        cols = {"trend_seconds": df["trend_seconds"].to_numpy(float)}
        for name, col in (("season", "season"), ("holiday", "holiday"),
                          ("workingday", "workingday"), ("weather", "weather")):
            for v in sorted(ref[col].unique())[1:]:
                cols[f"{name}_{v}"] = (df[col] == v).astype(float).to_numpy()
        for m in MEASURES:
            cols[m] = df[m].to_numpy(float)
        for v in sorted(ref["weekday"].unique())[1:]:
            cols[f"weekday_{v}"] = (df["weekday"] == v).astype(float).to_numpy()
        return pd.DataFrame(cols)

    _forecast_check(got, train, req, design, train["count"].to_numpy(float),
                    ["season", "holiday", "workingday", "weather", "weekday"],
                    lambda v: np.maximum(v, 0.0))


def test_calendar_log_forecast_matches_lstsq(spark, medium_dir, current):
    from velocast.plans import linear_forecasts
    got = linear_forecasts.calendar_log_ols_forecast(spark, medium_dir).toPandas()
    got = got.set_index("request_id")
    train = _complete(current[current["count"] > 0]).reset_index(drop=True)
    req = _requests(medium_dir)
    ref = train

    def design(df):
        cols = {"trend_seconds": df["trend_seconds"].to_numpy(float)}
        for name, col in (("season", "season"), ("holiday", "holiday"),
                          ("workingday", "workingday"), ("weather", "weather3")):
            for v in sorted(ref[col].unique())[1:]:
                cols[f"{name}_{v}"] = (df[col] == v).astype(float).to_numpy()
        for m in MEASURES:
            cols[m] = df[m].to_numpy(float)
        for name in ("weekday", "hour"):
            for v in sorted(ref[name].unique())[1:]:
                cols[f"{name}_{v}"] = (df[name] == v).astype(float).to_numpy()
        return pd.DataFrame(cols)

    _forecast_check(got, train, req, design, np.log(train["count"].to_numpy(float)),
                    ["season", "holiday", "workingday", "weather3", "weekday", "hour"], np.exp)


def test_day_backtest_beats_training_mean(spark, medium_dir):
    out = lm.calendar_ols_day_backtest(spark, medium_dir).toPandas().set_index("period")
    assert out.loc["all", "rmse"] < out.loc["all", "baseline_rmse"]
    assert out.loc["all", "rows"] == out.drop(index="all")["rows"].sum()
    assert (out["rmse"] >= out["mae"]).all()


def test_elastic_net_heldout_predictions_match_metrics(spark, medium_dir):
    import os
    import tempfile

    out = os.path.join(tempfile.mkdtemp(prefix="velocast-heldout-"), "heldout")
    m = lm.elastic_net_grid_cv_metrics(spark, medium_dir, heldout_output=out).toPandas()
    held = spark.read.parquet(out).toPandas()
    assert held.groupby("rec_id")["candidate"].nunique().eq(100).all()
    err = held["label"] - held["prediction"]
    keys = [held["penalty"], held["mixture"], held["fold"]]
    rmse = np.sqrt((err ** 2).groupby(keys).mean())
    mae = err.abs().groupby(keys).mean()
    got = m.pivot_table(index=["penalty", "mixture", "fold"], columns="metric", values="estimate")
    assert np.allclose(got["rmse"].sort_index().to_numpy(), rmse.sort_index().to_numpy(), atol=1e-9)
    assert np.allclose(got["mae"].sort_index().to_numpy(), mae.sort_index().to_numpy(), atol=1e-9)
