"""The whole recurring job: new uploads go into the rental history, the model is
fitted anew, and every requested hour gets a forecast.

Requests often lack some of their weather. Each missing value is the latest one
seen in the same bike-share system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.functions import targets
from velocast.plans import common, feeds, recipes
from velocast.session import materialize

WEATHER = ["weather", "temp", "atemp", "humidity", "windspeed"]


def latest_weather(observed: DataFrame) -> DataFrame:
    """For every system and hour in ``observed``, the latest known value of each
    weather column up to that hour; the largest where an hour has several.

    Records are first reduced to one row per system and hour. So a window holds
    the hours of one system, however many stations and records it has."""
    hours = observed.groupBy("system_id", "datetime").agg(*(F.max(c).alias(c) for c in WEATHER))
    so_far = Window.partitionBy("system_id").orderBy("datetime")
    return hours.select("system_id", "datetime", *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in WEATHER))


def with_weather_filled(requests: DataFrame, history: DataFrame) -> DataFrame:
    """``requests`` with missing weather taken from the latest hour of their system
    in ``history`` or ``requests``, and ``filled``, the number of values taken."""
    columns = ["system_id", "datetime", *WEATHER]
    known = latest_weather(history.select(columns).unionByName(requests.select(columns)))
    joined = requests.alias("own").join(known.alias("seen"), ["system_id", "datetime"], "left")
    taken = [(F.col(f"own.{c}").isNull() & F.col(f"seen.{c}").isNotNull()).cast("int") for c in WEATHER]
    rest = [c for c in requests.columns if c not in WEATHER]
    return joined.select(*rest, *(F.coalesce(f"own.{c}", f"seen.{c}").alias(c) for c in WEATHER),
                         sum(taken[1:], taken[0]).alias("filled"))


def uploads_to_forecast(spark: SparkSession, base_dir: str, output: str | None = None, history_dir: str | None = None,
                        quarantine_dir: str | None = None) -> DataFrame:
    """exp of least squares of ln(count) on the calendar features, fitted to the
    history with all valid uploads, for every requested hour.

    ``filled`` counts the request's weather values that were missing and taken from
    its system's latest hour. Training rows aren't filled: incomplete ones are left
    out. ``count`` is NULL for a value still missing or a level unseen in training.
    ``history_dir`` keeps the merged history between runs (see
    ``feeds.rental_history_upsert``), ``quarantine_dir`` gets the invalid lines with
    their reason, and ``output`` the forecast as CSV. Loading the same uploads again
    changes nothing."""
    if quarantine_dir:
        feeds.feed_quarantine(spark, base_dir, quarantine_dir)
    recipe = recipes.calendar()
    history = materialize(feeds.rental_history_upsert(spark, base_dir, history_dir)
                          .select("system_id", "count", *common.PREDICTOR_INPUTS))
    train = common.complete(history.where(targets.positive("count")), recipe)
    fitted = recipe.fit(train)
    fit = common.fit_linear(train, fitted, targets.log_target("count"))[0]
    requests = with_weather_filled(common.requests(spark, base_dir), history)
    out = requests.select("request_id", cal.format_time("datetime").alias("datetime"), "filled",
                          F.exp(common.score(requests, fitted, fit)).alias("count"))
    common.maybe_write(out.drop("filled"), output)
    return out
