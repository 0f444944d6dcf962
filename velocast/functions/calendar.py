"""Column expressions for calendar, label and interaction features.

Every function returns a ``Column`` built from built-in Spark functions, so the
features are evaluated inside generated code and a row's features never depend
on other rows.  Timestamps are ``timestamp_ntz``; nothing here reads the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels in the order of dayofweek() (1 = Sunday).
WEEKDAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
# Season codes 1-4 are the quarters of the year.
SEASON_LABELS = {1: "Spring", 2: "Summer", 3: "Fall", 4: "Winter"}
# Weather codes as recorded (1-4) and after merging heavy into light rain (1-3).
WEATHER_LABELS = {1: "Sunny", 2: "Cloudy", 3: "Light Rain", 4: "Heavy Rain"}
WEATHER3_LABELS = {1: "Sunny", 2: "Cloudy", 3: "Rainy"}

TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year(ts: str | Column) -> Column:
    return F.year(_c(ts))


def hour(ts: str | Column) -> Column:
    return F.hour(_c(ts))


def weekday_num(ts: str | Column) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_c(ts))


def weekday_label(ts: str | Column) -> Column:
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.element_at(labels, F.dayofweek(_c(ts)))


def trend_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00, reading the wall-clock time as UTC."""
    t = _c(ts)
    return (F.unix_date(F.to_date(t)).cast("bigint") * 86400
            + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("bigint")


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(_c(ts)), "month")


def format_time(ts: str | Column) -> Column:
    """Full ``yyyy-MM-dd HH:mm:ss`` text; midnight keeps ``00:00:00``."""
    return F.date_format(_c(ts), TIME_TEXT_FORMAT)


def code_label(c: str | Column, labels: dict[int, str]) -> Column:
    """Label of an integer code through a literal map; NULL stays NULL."""
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, _c(c))


def collapse_level(c: str | Column, mapping: dict[int, int]) -> Column:
    """Merge codes into others, e.g. ``{4: 3}``; other values pass through."""
    col = _c(c)
    out = col
    for src, dst in mapping.items():
        out = F.when(col == src, F.lit(dst)).otherwise(out)
    return out


def weather3(c: str | Column = "weather") -> Column:
    return collapse_level(c, {4: 3})


def working_hour(workingday: str | Column = "workingday",
                 ts: str | Column = "datetime") -> Column:
    return _c(workingday) * F.hour(_c(ts))


def working_hour_season(workingday: str | Column = "workingday",
                        ts: str | Column = "datetime",
                        season: str | Column = "season") -> Column:
    return working_hour(workingday, ts) * _c(season)
