"""Shared inputs and steps of the jobs: current rentals, training rows,
distinct requests, linear fits of a recipe and the forecast table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.functions import targets
from velocast.operators import gram, linear
from velocast.operators.design import FittedRecipe, Recipe
from velocast.operators.history import current_rentals, distinct_by_key
from velocast.session import materialize
from velocast.sources import tables

TRAIN_COLUMNS = ["rec_id", "station_id", "system_id", "datetime", "season", "holiday",
                 "workingday", "weather", "temp", "atemp", "humidity", "windspeed", "casual",
                 "registered", "count"]

PREDICTOR_INPUTS = ["season", "holiday", "workingday", "weather",
                    "temp", "atemp", "humidity", "windspeed", "datetime"]


def rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.load(spark, base_dir, tables.RENTALS)


def current(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Valid record of every station-hour; ``columns`` narrows what is read
    and shuffled to those columns and the key."""
    return current_rentals(rentals(spark, base_dir), columns)


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request once (repeats are identical rows)."""
    return distinct_by_key(tables.load(spark, base_dir, tables.REQUESTS), "request_id")


def complete(df: DataFrame, recipe: Recipe) -> DataFrame:
    return df.where(recipe.inputs_present())


def log_training(spark: SparkSession, base_dir: str, recipe: Recipe) -> DataFrame:
    """Current rentals with count > 0 and every predictor present."""
    cur = current(spark, base_dir)
    return complete(cur.where(targets.positive("count")), recipe)


def prepared(df: DataFrame) -> DataFrame:
    """Training rows with only the model columns, written once to the
    checkpoint folder: the fits read them several times, and the history
    deduplication behind them then runs once."""
    return materialize(df.select(*TRAIN_COLUMNS))


def fit_linear(train: DataFrame, fitted: FittedRecipe, y: Column,
               group: Column | None = None) -> dict[int, linear.LinearFit]:
    """OLS of ``y`` on the recipe's terms, per group (one group if None)."""
    terms = fitted.terms()
    cols = [c for _, c in terms]
    shift = gram.centres(train, cols)
    stats = gram.collect_grams(train, cols, y, group=group, shift=shift)
    names = [n for n, _ in terms]
    return {k: linear.ols(s, names, np.asarray(shift)) for k, s in stats.items()}


def score(df: DataFrame, fitted: FittedRecipe, fit: linear.LinearFit) -> Column:
    """Linear predictor, NULL for a NULL input or an unseen level."""
    return F.when(fitted.known(), fit.predict([c for _, c in fitted.terms()]))


def forecast_table(scored: DataFrame, prediction: Column, key: str = "request_id") -> DataFrame:
    """(key, datetime as text, count)."""
    return scored.select(F.col(key), cal.format_time("datetime").alias("datetime"),
                         prediction.cast("double").alias("count"))


def maybe_write(df: DataFrame, output: str | None) -> DataFrame:
    if output:
        tables.write_csv(df, output)
    return df
