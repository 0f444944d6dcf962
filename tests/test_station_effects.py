"""One model with an effect per station, against the dense fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from velocast.functions import targets
from velocast.operators import level_effects
from velocast.plans import common, recipes, station_effects


def dense_fit(train, requests, fitted):
    """ln(count) forecast by NumPy with one column per station."""
    def rows(df, *more):
        return df.where(fitted.known()).select("station_id", *more, F.array(*(c for _, c in fitted.terms())).alias("x")).toPandas()

    fit, new = rows(train, "count"), rows(requests, "request_id")
    stations = sorted(set(fit.station_id))
    new = new[new.station_id.isin(stations)]
    x, z = (np.stack(part.x) for part in (fit, new))
    centre, size = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    design, wanted = (np.column_stack([(v - centre) / size, part.station_id.to_numpy()[:, None] == stations])
                      for v, part in ((x, fit), (z, new)))
    solved = np.linalg.lstsq(design, np.log(fit["count"].to_numpy(float)), rcond=1e-10)[0]
    return dict(zip(new.request_id, wanted @ solved))


def test_equals_the_fit_with_a_column_per_station(spark, small_dir):
    recipe = recipes.calendar()
    train = common.prepared(common.log_training(spark, small_dir, recipe))
    want = dense_fit(train, common.requests(spark, small_dir), recipe.fit(train))
    got = station_effects.station_effect_forecast(spark, small_dir).toPandas().set_index("request_id")["count"]
    assert len(got) == common.requests(spark, small_dir).count()
    assert set(got.dropna().index) == set(want)
    assert np.allclose(np.log(got[list(want)]), list(want.values()), atol=1e-6)


def test_many_levels_and_terms_fixed_within_them(spark):
    """20,000 levels, one of which holds a third of the rows; ``size`` is fixed by the level."""
    rows = spark.range(90_000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 ELSE id % 20000 END AS level", "(id * 37 % 101) / 10 AS x") \
        .withColumn("size", F.col("level") % 5).withColumn("y", 2 * F.col("x") + F.sin("level"))
    terms = [("size", F.col("size")), ("x", F.col("x"))]
    fit = level_effects.fit(rows, "level", terms, F.col("y"))
    assert fit.slopes.aliased.tolist() == [True, False] and abs(fit.slopes.coef[1] - 2) < 1e-9
    scored = fit.score(rows, [c for _, c in terms])
    assert scored.agg(F.max(F.abs(F.col("prediction") - F.col("y")))).first()[0] < 1e-8
    unseen = fit.score(spark.createDataFrame([(-1, 1.0, 1)], "level long, x double, size long"), [c for _, c in terms])
    assert unseen.first().prediction is None


def test_residuals_of_each_station_sum_to_zero(spark, small_dir):
    recipe = recipes.calendar()
    train = common.prepared(common.log_training(spark, small_dir, recipe))
    terms = recipe.fit(train).terms()
    scored = level_effects.fit(train, "station_id", terms, targets.log_target("count")).score(train, [c for _, c in terms])
    sums = scored.groupBy("station_id").agg(F.sum(F.ln("count") - F.col("prediction")).alias("s"))
    assert sums.agg(F.max(F.abs("s"))).first()[0] < 1e-6


def test_no_training_rows(spark):
    empty = spark.createDataFrame([], "level long, x double, y double")
    fit = level_effects.fit(empty, "level", [("x", F.col("x"))], F.col("y"))
    assert fit.score(spark.createDataFrame([(1, 1.0)], "level long, x double"), [F.col("x")]).first().prediction is None
