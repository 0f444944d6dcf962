"""Saved models: the same forecasts after a restart, without another fit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from velocast.plans import common, linear_forecasts, linear_models, recipes
from velocast.sources import models
from velocast.streaming import request_scoring


def test_a_restart_reads_the_model(spark, small_dir, tmp_path, monkeypatch):
    folder = str(tmp_path / "model")
    requests = common.requests(spark, small_dir)

    def forecast():
        prediction = request_scoring.saved_prediction(spark, small_dir, folder)
        return {r[0]: r[1] for r in requests.select("request_id", prediction.alias("count")).na.fill(-1.0).collect()}

    first = forecast()
    want = linear_forecasts.calendar_log_ols_forecast(spark, small_dir).na.fill(-1.0).collect()
    assert first == pytest.approx({r.request_id: r["count"] for r in want}, rel=1e-9)
    monkeypatch.setattr(linear_models, "calendar_log_ols", None)  # a second fit would fail
    assert forecast() == first


def test_other_features_are_an_error(spark, small_dir, tmp_path):
    folder = str(tmp_path / "model")
    train = common.prepared(common.log_training(spark, small_dir, recipes.tree()))
    fitted = recipes.tree().fit(train)
    assert models.load_linear(spark, folder, recipes.tree()) is None
    models.save_linear(spark, folder, fitted, common.fit_linear(train, fitted, F.ln("count"))[0])
    assert models.load_linear(spark, folder, recipes.tree())[0].levels == fitted.levels
    with pytest.raises(ValueError, match="other features"):
        models.load_linear(spark, folder, recipes.calendar())
