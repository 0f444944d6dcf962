"""Least-squares and Poisson forecasts of requested hours.

Each job fits feature state (level lists) and the model on current rentals
only, then scores every distinct request in one projection: no shuffle, no
Python in the scoring stage.  A request with a NULL predictor or a level not
seen in training keeps its row with a NULL forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions import targets
from velocast.operators.design import drop_columns
from velocast.operators.history import current_rentals, distinct_by_key
from velocast.plans import common, recipes
from velocast.session import materialize
from velocast.sources import tables


def _log_ols_forecast(spark: SparkSession, base_dir: str, recipe, output: str | None):
    train = common.prepared(common.log_training(spark, base_dir, recipe))
    fitted = recipe.fit(train)
    fit = common.fit_linear(train, fitted, targets.log_target("count"))[0]
    req = common.requests(spark, base_dir)
    out = common.forecast_table(req, F.exp(common.score(req, fitted, fit)))
    return common.maybe_write(out, output)


def calendar_log_ols_forecast(spark: SparkSession, base_dir: str,
                              output: str | None = None) -> DataFrame:
    """exp of least squares of ln(count) on calendar features with hour as a category."""
    return _log_ols_forecast(spark, base_dir, recipes.calendar(), output)


def raw_log_ols_forecast(spark: SparkSession, base_dir: str,
                         output: str | None = None) -> DataFrame:
    """exp of least squares of ln(count) on the raw predictors; no bias correction."""
    return _log_ols_forecast(spark, base_dir, recipes.raw(), output)


def raw_ols_forecast(spark: SparkSession, base_dir: str,
                     output: str | None = None) -> DataFrame:
    """Least squares of count on the raw predictors, floored at zero."""
    return _raw_ols(common.current(spark, base_dir), common.requests(spark, base_dir), output)


def _raw_ols(current: DataFrame, requests: DataFrame, output: str | None) -> DataFrame:
    recipe = recipes.raw()
    train = materialize(common.complete(current, recipe).select("count", *common.PREDICTOR_INPUTS))
    fitted = recipe.fit(train)
    fit = common.fit_linear(train, fitted, F.col("count").cast("double"))[0]
    out = common.forecast_table(requests, targets.clamp_zero(common.score(requests, fitted, fit)))
    return common.maybe_write(out, output)


# Columns of the CSV files, by type.
_HOUR = {T.LongType: ["station_id"], T.TimestampNTZType: ["datetime"], T.DoubleType: ["temp", "atemp", "humidity", "windspeed"],
         T.IntegerType: ["season", "holiday", "workingday", "weather"]}
REQUEST_FILE = T.StructType([T.StructField(name, kind()) for kind, names in _HOUR.items() for name in names]
                            + [T.StructField("request_id", T.LongType())])
RENTAL_FILE = T.StructType([T.StructField(name, kind()) for kind, names in _HOUR.items() for name in names]
                           + [T.StructField(name, T.LongType()) for name in ("rec_id", "casual", "registered", "count")]
                           + [T.StructField("loaded_at", T.TimestampNTZType())])


def csv_raw_ols_forecast(spark: SparkSession, rentals_csv: str, requests_csv: str,
                         output: str | None = None) -> DataFrame:
    """``raw_ols_forecast`` from headed CSV files of labelled and requested
    hours. Columns are found by name. The parts of the total are dropped first,
    as a model must not see them."""
    rentals = drop_columns(tables.read_declared_csv(spark, rentals_csv, RENTAL_FILE), ["casual", "registered"])
    requests = distinct_by_key(tables.read_declared_csv(spark, requests_csv, REQUEST_FILE), "request_id")
    return _raw_ols(current_rentals(rentals), requests, output)
