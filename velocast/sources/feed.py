"""Parser and validator for raw CSV uploads of labelled hours.

Uploads arrive as one row per physical line (``upload_id, line_no,
received_at, line``).  Line 1 of an upload is the header.  Every other
non-empty line is a data line, parsed with a fixed 13-column schema (types are
never inferred) and checked in this order; the first failing check names the
quarantine reason:

1. ``field_count``: exactly 13 comma-separated fields;
2. ``datetime``: ``yyyy-MM-dd HH:mm:ss`` on the hour, a real calendar date;
3. ``station``: an integer station id present in the station table;
4. ``code``: season 1-4, holiday and workingday 0/1, weather 1-4;
5. ``number``: temp, atemp, humidity, windspeed decimal or ``NA``;
6. ``counts``: non-negative integer casual, registered and count, with
   count = casual + registered.

Everything is built-in column expressions plus one join to the station ids,
so validation runs in generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of an upload, in file order.
FEED_COLUMNS = ["datetime", "station_id", "season", "holiday", "workingday", "weather",
                "temp", "atemp", "humidity", "windspeed", "casual", "registered", "count"]
MEASURES = ["temp", "atemp", "humidity", "windspeed"]
CHECKS = ["field_count", "datetime", "station", "code", "number", "counts"]

BOM = "﻿"
_INT = r"^[0-9]+$"
_SIGNED_INT = r"^-?[0-9]+$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00:00$"


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_clean`` text, ``_kind`` (header, empty, data) and ``_fields``."""
    no_bom = F.regexp_replace(F.col("line"), f"^{BOM}", "")
    clean = F.regexp_replace(no_bom, "\r$", "")
    kind = (F.when(F.col("line_no") == 1, F.lit("header"))
            .when(F.trim(F.col("_clean")) == "", F.lit("empty"))
            .otherwise(F.lit("data")))
    fields = F.transform(F.split(F.col("_clean"), ",", -1), lambda s: F.trim(s))
    return (lines.withColumn("_clean", clean)
            .withColumn("_kind", kind)
            .withColumn("_fields", fields))


def _typed(name: str, i: int) -> Column:
    raw = _field(i)
    if name == "datetime":
        day = F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd")
        return F.timestamp_add("HOUR", F.substring(raw, 12, 2).try_cast("int"),
                               day.cast("timestamp_ntz"))
    if name in MEASURES:
        return F.when(raw != "NA", raw.try_cast("double"))
    if name in ("station_id", "casual", "registered", "count"):
        return raw.try_cast("bigint")
    return raw.try_cast("int")


def _datetime_ok() -> Column:
    raw = _field(0)
    day_text = F.substring(raw, 1, 10)
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    hour = F.substring(raw, 12, 2).try_cast("int")
    real_day = F.date_format(day, "yyyy-MM-dd") == day_text
    return F.coalesce(raw.rlike(_TIME) & real_day & (hour < 24), F.lit(False))


def _in_range(i: int, low: int, high: int) -> Column:
    raw = _field(i)
    return F.coalesce(raw.rlike(_INT) & raw.try_cast("int").between(low, high), F.lit(False))


def _measure_ok(i: int) -> Column:
    raw = _field(i)
    return F.coalesce((raw == "NA") | raw.rlike(_DECIMAL), F.lit(False))


def _counts_ok() -> Column:
    c, r, t = _field(10), _field(11), _field(12)
    shaped = c.rlike(_INT) & r.rlike(_INT) & t.rlike(_INT)
    total = F.try_add(c.try_cast("bigint"), r.try_cast("bigint")) == t.try_cast("bigint")
    return F.coalesce(shaped & total, F.lit(False))


def validate(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Data lines with ``reason`` (NULL when valid) and typed columns.

    Header and empty lines are removed.  The station check is a left join to
    the distinct station ids, which Catalyst broadcasts when small.
    """
    data = classify_lines(lines).where(F.col("_kind") == "data")
    sid = _field(1)
    data = data.withColumn(
        "_sid", F.when(sid.rlike(_SIGNED_INT), sid.try_cast("bigint")))
    known = (stations.select(F.col("station_id").alias("_known_sid"),
                             F.col("system_id").alias("_system_id"))
             .dropDuplicates(["_known_sid"]))
    data = data.join(known, data["_sid"] == known["_known_sid"], "left")
    n_fields = F.size("_fields") == 13
    code_ok = (_in_range(2, 1, 4) & _in_range(3, 0, 1) & _in_range(4, 0, 1)
               & _in_range(5, 1, 4))
    number_ok = _measure_ok(6) & _measure_ok(7) & _measure_ok(8) & _measure_ok(9)
    reason = (F.when(~n_fields, F.lit("field_count"))
              .when(~_datetime_ok(), F.lit("datetime"))
              .when(F.col("_known_sid").isNull(), F.lit("station"))
              .when(~code_ok, F.lit("code"))
              .when(~number_ok, F.lit("number"))
              .when(~_counts_ok(), F.lit("counts")))
    data = data.withColumn("reason", reason)
    typed = [F.when(F.col("reason").isNull(), _typed(name, i)).alias(name)
             for i, name in enumerate(FEED_COLUMNS)]
    return data.select("upload_id", "line_no", "received_at", "line", "reason",
                       F.col("_system_id").alias("system_id"), *typed)


def valid_records(validated: DataFrame, with_system: bool = False) -> DataFrame:
    """Typed rows of the valid data lines, keyed by (upload_id, line_no);
    ``with_system`` adds the station's system_id."""
    extra = ["system_id"] if with_system else []
    return validated.where(F.col("reason").isNull()).select(
        "upload_id", "line_no", "received_at", *extra,
        F.col("datetime").cast("timestamp_ntz").alias("datetime"),
        F.col("station_id").cast("bigint").alias("station_id"),
        *[F.col(c).cast("int").alias(c) for c in ["season", "holiday", "workingday", "weather"]],
        *[F.col(c).cast("double").alias(c) for c in MEASURES],
        *[F.col(c).cast("bigint").alias(c) for c in ["casual", "registered", "count"]],
    )


def quarantined(validated: DataFrame) -> DataFrame:
    """Invalid data lines with their original text and first failed check."""
    return validated.where(F.col("reason").isNotNull()).select(
        "upload_id", "line_no", "received_at", "line", "reason")
