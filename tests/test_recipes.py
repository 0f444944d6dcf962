"""Feature state is fitted on training rows and replayed unchanged; unseen
levels and missing inputs give NULL forecasts instead of dropping rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.operators.design import Categorical, Numeric, Recipe, fit_standardizer
from velocast.plans import common


def _rows(spark):
    # Made-up hours for the test.
    base = dt.datetime(2024, 1, 1)
    rows = [(i, base + dt.timedelta(hours=i), 1 + i % 3, float(i % 7), float(1 + i % 5))
            for i in range(60)]
    return spark.createDataFrame(rows, "id long, datetime timestamp_ntz, weather int, temp double, y double")


def test_levels_sorted_numerically_and_first_dropped(spark):
    df = _rows(spark)
    recipe = Recipe([Categorical("hour", cal.hour("datetime")), Numeric("temp", F.col("temp"))])
    fitted = recipe.fit(df)
    assert fitted.levels["hour"] == list(range(24))
    names = fitted.term_names()
    assert names[0] == "hour_1" and names[1] == "hour_2" and names[9] == "hour_10"


def test_unseen_level_and_null_give_null(spark):
    df = _rows(spark)
    recipe = Recipe([Categorical("weather", F.col("weather")), Numeric("temp", F.col("temp"))])
    fitted = recipe.fit(df)
    train = df.where(recipe.inputs_present())
    fit = common.fit_linear(train, fitted, F.col("y"))[0]
    new = spark.createDataFrame([(1, 2, 3.0), (2, 4, 3.0), (3, None, 3.0), (4, 1, None)],
                                "id long, weather int, temp double")
    got = {r["id"]: r["p"] for r in new.select("id", common.score(new, fitted, fit).alias("p")).collect()}
    assert got[1] is not None and got[2] is None and got[3] is None and got[4] is None


def test_standardizer_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "a double, b double")
    terms = [("a", F.col("a")), ("b", F.col("b"))]
    std = fit_standardizer(df, terms)
    out = df.select(*[e.alias(n) for n, e in std.apply(terms)]).collect()
    assert all(r["b"] == 0.0 for r in out)
    assert abs(sum(r["a"] for r in out)) < 1e-12
