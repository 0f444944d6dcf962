"""Feature recipes of the hourly demand models.

Each preset is an ordered list of features over the rental and request
tables; the order fixes the order of model terms.  Indicator terms are named
``<feature>_<level>``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.operators.design import Categorical, Numeric, Recipe

MEASURES = ["temp", "atemp", "humidity", "windspeed"]


def _season():
    return Categorical("season", F.col("season"))


def _holiday():
    return Categorical("holiday", F.col("holiday"))


def _workingday():
    return Categorical("workingday", F.col("workingday"))


def _weather_raw():
    return Categorical("weather", F.col("weather"))


def _weather3():
    return Categorical("weather", cal.weather3("weather"))


def _weekday():
    return Categorical("weekday", cal.weekday_num("datetime"))


def _hour():
    return Categorical("hour", cal.hour("datetime"))


def _year():
    return Categorical("year", cal.year("datetime"))


def _num(name: str):
    return Numeric(name, F.col(name))


def _trend():
    return Numeric("trend_seconds", cal.trend_seconds("datetime"))


def _working_hour():
    return Numeric("working_hour", cal.working_hour("workingday", "datetime"))


def raw() -> Recipe:
    """Trend, codes as categories (weather keeps 4 levels), measures, weekday."""
    return Recipe([_trend(), _season(), _holiday(), _workingday(), _weather_raw(),
                   *[_num(m) for m in MEASURES], _weekday()])


def calendar() -> Recipe:
    """As ``raw`` with weather 4 merged into 3 and hour of day as a category."""
    return Recipe([_trend(), _season(), _holiday(), _workingday(), _weather3(),
                   *[_num(m) for m in MEASURES], _weekday(), _hour()])


def dense() -> Recipe:
    """36 indicators (season, holiday, workingday, weather, weekday, hour), then
    the four measures; standardised before penalised or network fits."""
    return Recipe([_season(), _holiday(), _workingday(), _weather3(), _weekday(), _hour(),
                   *[_num(m) for m in MEASURES]])


def dense_working_hour() -> Recipe:
    """``dense`` plus the working-day-by-hour interaction."""
    return Recipe(dense().features + [_working_hour()])


def tree() -> Recipe:
    """Compact recipe for tree models: no holiday, temp or trend."""
    return Recipe([_season(), _workingday(), _weather3(), _weekday(), _hour(),
                   _num("atemp"), _num("humidity"), _num("windspeed"), _working_hour()])


def tree_year() -> Recipe:
    """``tree`` plus calendar year as a category."""
    return Recipe([_season(), _workingday(), _weather3(), _year(), _weekday(), _hour(),
                   _num("atemp"), _num("humidity"), _num("windspeed"), _working_hour()])


def station() -> Recipe:
    """Small recipe fitted separately at each station."""
    return Recipe([_workingday(), _weather3(), _hour(),
                   _num("temp"), _num("humidity"), _num("windspeed")])


def stack_member() -> Recipe:
    """``dense`` plus calendar year, for the members of a stack."""
    return Recipe([_season(), _holiday(), _workingday(), _weather3(), _year(), _weekday(), _hour(),
                   *[_num(m) for m in MEASURES]])
