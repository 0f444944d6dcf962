"""Forecasts of casual and registered rentals by learners of their own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from velocast.functions import targets
from velocast.plans import common, component_forecasts, recipes

SMALL = {"random_forest": {"n_trees": 8}, "boosted_trees": {"rounds": 6, "learn_rate": 0.3}, "mlp": {"iterations": 25}}


@pytest.mark.parametrize("learner", SMALL)
def test_beats_the_training_mean_on_later_days(spark, small_dir, learner):
    recipe = recipes.tree_year()
    current = common.current(spark, small_dir)
    day = F.dayofmonth("datetime")
    later = common.complete(current, recipe).where(day.between(15, 19) & (F.col("casual") >= 0))
    label = targets.offset_log_target("casual")
    mean = common.complete(current, recipe).where((day <= 14) & (F.col("casual") >= 0)).agg(F.avg(label)).first()[0]
    got = component_forecasts.component_predictions(current.where(day <= 14), later, recipe, "rec_id", "casual", learner, **SMALL[learner])
    error, base, n = got.join(later, "rec_id").agg(F.avg((label - F.col("prediction")) ** 2), F.avg((label - mean) ** 2),
                                                   F.count("prediction")).first()
    assert n == later.count() and error < base


def test_forecast_is_the_sum_of_its_parts(spark, small_dir):
    got = component_forecasts.component_learner_forecast(spark, small_dir, n_trees=4).toPandas()
    assert got.request_id.is_unique and len(got) == common.requests(spark, small_dir).count()
    assert list(got.columns) == ["request_id", "datetime", "casual_pred", "registered_pred", "count"]
    known = got.dropna()
    assert 0.9 * len(got) < len(known) and (known[["casual_pred", "registered_pred"]] >= 0).all().all()
    assert ((known.casual_pred + known.registered_pred - known["count"]).abs() < 1e-9).all()
    assert got[got["count"].isna()][["casual_pred", "registered_pred"]].isna().all().all()
