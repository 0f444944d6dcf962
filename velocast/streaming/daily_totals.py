"""Daily rental totals per system, maintained from the rental feed as a stream.

Records are accepted when they arrive at most seven days after their hour.
State is kept per station and month: for each of its hours the accepted record
with the latest arrival (ties to the larger record id).  A correction that
arrives in time replaces the hour's record and the station-day's totals are
emitted again.  Whether a record counts depends on its own times only, not on
when its file lands, so state is kept for every month: at most 744 hours'
records each.  Every update is a call of Python, and with months there are far
fewer of them than with days.

The output table holds one row per station-day and micro-batch in which it
changed; the current totals are the latest row of each station-day, summed
per system and day.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from velocast.streaming import sinks

LATENESS_DAYS = 7

OUTPUT_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("system_id", T.LongType()), T.StructField("hours", T.LongType()),
    T.StructField("rentals", T.LongType())])

#: What is kept of an hour's record; ``hour`` counts from the start of the month.
KEPT = ["hour", "system_id", "loaded", "rec_id", "count"]
STATE_SCHEMA = T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in KEPT])


def accepted(df: DataFrame) -> DataFrame:
    """Records that arrived at most seven days after their hour."""
    limit = F.timestamp_add("DAY", F.lit(LATENESS_DAYS), F.col("datetime"))
    return df.where(F.col("loaded_at") <= limit)


def _update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    station_id, month = key
    new = pd.concat(list(batches))
    new["loaded"] = new["loaded_at"].to_numpy(dtype="datetime64[ns]").astype(np.int64)
    rows = new[KEPT]
    if state.exists:
        rows = pd.concat([rows, pd.DataFrame(dict(zip(KEPT, state.get)))])
    current = rows.sort_values(["hour", "loaded", "rec_id"]).drop_duplicates("hour", keep="last")
    state.update(tuple(current[name].tolist() for name in KEPT))
    changed = current[(current["hour"] // 24).isin(new["hour"] // 24)]
    days = changed.groupby(changed["hour"] // 24).agg(
        system_id=("system_id", "last"), hours=("hour", "size"), rentals=("count", "sum"))
    yield pd.DataFrame({"station_id": station_id, "day": [month + timedelta(days=int(d)) for d in days.index],
                        "system_id": days["system_id"].to_numpy(), "hours": days["hours"].to_numpy(),
                        "rentals": days["rentals"].to_numpy()})


def station_day_updates(records: DataFrame) -> DataFrame:
    """Streaming station-day totals from a stream of rental records."""
    hour = (F.dayofmonth("datetime") - 1) * 24 + F.hour("datetime")
    s = accepted(records).select(
        "station_id", "system_id", F.trunc(F.to_date("datetime"), "month").alias("month"),
        hour.cast("long").alias("hour"), "loaded_at", "rec_id", "count")
    return s.groupBy("station_id", "month").applyInPandasWithState(
        _update, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def start(spark: SparkSession, source_dir: str, schema: T.StructType, sink_dir: str,
          checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Process every file now in ``source_dir`` and stop; a later call with the
    same checkpoint continues with files added since."""
    records = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
               .parquet(source_dir))
    updates = station_day_updates(records)
    return (updates.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, batch_id: sinks.write_batch(df, sink_dir, batch_id))
            .trigger(availableNow=True).start())


def totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current totals per system and day from the update table."""
    updates = spark.read.parquet(sink_dir)
    latest = updates.groupBy("station_id", "day").agg(
        F.max_by(F.struct("system_id", "hours", "rentals"), F.col(sinks.BATCH_COLUMN)).alias("_u"))
    return (latest.select("station_id", "day", "_u.*").where(F.col("hours") > 0)
            .groupBy("system_id", "day").agg(
                F.countDistinct("station_id").alias("stations"),
                F.sum("hours").cast("bigint").alias("hours"),
                F.sum("rentals").cast("bigint").alias("rentals")))
