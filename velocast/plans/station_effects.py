"""One demand model for all stations, in which each has a level of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions import targets
from velocast.operators import level_effects
from velocast.plans import common, recipes


def station_effect_forecast(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """exp of least squares of ln(count) on the calendar features and the station.

    Calendar and weather effects are shared. There may be any number of
    stations, as their effects are joined to the requests rather than listed in
    the model. A request of a station without training rows, with a missing
    predictor or an unseen level has a NULL forecast."""
    recipe = recipes.calendar()
    train = common.prepared(common.log_training(spark, base_dir, recipe))
    fitted = recipe.fit(train)
    fit = level_effects.fit(train, "station_id", fitted.terms(), targets.log_target("count"))
    requests = common.requests(spark, base_dir)
    scored = fit.score(requests, [c for _, c in fitted.terms()])
    return common.maybe_write(common.forecast_table(scored, F.when(fitted.known(), F.exp("prediction"))), output)
