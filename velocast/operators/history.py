"""Rental history maintenance: collapsing re-deliveries and corrections.

A station-hour may arrive more than once: identical re-deliveries and
corrections with a new record id and a later arrival time.  The valid record is
the latest arrival, ties to the larger record id.  The choice is one
``max_by`` aggregate keyed by station-hour: partial aggregation runs before the
shuffle, the key is fine-grained (one hour of one station), so no single key
can hold a large share of rows, and the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION_HOUR = ["station_id", "datetime"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the whole row with the largest ``order`` tuple.

    Rows are kept whole, never merged field by field; input column order is
    preserved.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    picked = (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    )
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in cols])


def current_rentals(rentals: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid record of each station-hour: latest ``loaded_at``, then larger ``rec_id``.

    With ``columns``, only those columns (plus the station-hour key) are kept,
    and only they and the ordering columns are read and shuffled."""
    order = ["loaded_at", "rec_id"]
    if columns is None:
        return latest_per_key(rentals, STATION_HOUR, order)
    wanted = [c for c in rentals.columns
              if c in STATION_HOUR or c in order or c in columns]
    picked = latest_per_key(rentals.select(*wanted), STATION_HOUR, order)
    return picked.select(*[c for c in picked.columns if c in STATION_HOUR or c in columns])


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows equal in ``key`` are identical copies: keep one per key."""
    return df.dropDuplicates([key])


HISTORY_SCHEMA = """station_id long, datetime timestamp_ntz, system_id long, season int, holiday int, workingday int,
    weather int, temp double, atemp double, humidity double, windspeed double, casual long, registered long, count long,
    arrived_at timestamp_ntz, source string, rec_id long, upload_id long, line_no int"""
HISTORY_COLUMNS = [column.split()[0] for column in HISTORY_SCHEMA.split(",")]
#: Columns that tell which of two records of a station-hour is valid.
ARRIVAL = ["arrived_at", "source", "upload_id", "line_no", "rec_id"]


def history_candidates(rentals: DataFrame) -> DataFrame:
    """Rental rows as merge candidates: arrival = loaded_at, source 'history'."""
    return rentals.select(
        "station_id", "datetime", "system_id", "season", "holiday", "workingday", "weather",
        "temp", "atemp", "humidity", "windspeed", "casual", "registered", "count",
        F.col("loaded_at").alias("arrived_at"), F.lit("history").alias("source"),
        F.col("rec_id"), F.lit(None).cast("bigint").alias("upload_id"),
        F.lit(None).cast("int").alias("line_no"))


def feed_candidates(records: DataFrame) -> DataFrame:
    """Valid uploaded records (with ``system_id`` resolved from the station
    table) as merge candidates: arrival = received_at, source 'feed'."""
    return records.select(
        "station_id", "datetime", "system_id", "season", "holiday", "workingday", "weather",
        "temp", "atemp", "humidity", "windspeed", "casual", "registered", "count",
        F.col("received_at").alias("arrived_at"), F.lit("feed").alias("source"),
        F.lit(None).cast("bigint").alias("rec_id"), F.col("upload_id"), F.col("line_no"))


def merge_latest(candidates: DataFrame) -> DataFrame:
    """One row per station-hour: latest arrival, ties to feed over history,
    then larger upload_id, line_no, rec_id.  Deterministic and idempotent:
    merging the same uploads again picks the same winners."""
    ranked = candidates.withColumn("_is_feed", (F.col("source") == "feed").cast("int"))
    picked = latest_per_key(ranked, STATION_HOUR,
                            ["arrived_at", "_is_feed", "upload_id", "line_no", "rec_id"])
    return picked.select(*candidates.columns)
