"""Scoring hours to forecast as they arrive, with a model fitted once.

The stream keeps no state and drops no row, however late its file lands.
Repeated deliveries of a request are identical rows with the same forecast;
the table of forecasts shows each request once.  Each micro-batch's forecasts go to the
batch's own folder, so a re-run batch replaces its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from velocast.functions import calendar as cal
from velocast.plans import common, linear_models, recipes
from velocast.sources import models
from velocast.streaming import sinks


def saved_prediction(spark: SparkSession, base_dir: str, model_dir: str) -> Column:
    """exp of the calendar least-squares model of ln(count). It is fitted to the
    rentals in ``base_dir`` at the first start and read from ``model_dir`` at later
    ones, so that a restart doesn't change the forecasts."""
    fitted, fit = models.saved_linear(spark, model_dir, recipes.calendar(),
                                      lambda: linear_models.calendar_log_ols(spark, base_dir)[1:])
    return F.exp(common.score(None, fitted, fit))


def scored_stream(requests: DataFrame, prediction: Column) -> DataFrame:
    return requests.select("request_id", cal.format_time("datetime").alias("datetime"),
                           prediction.cast("double").alias("count"))


def start(spark: SparkSession, source_dir: str, schema: T.StructType, prediction: Column,
          sink_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    requests = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                .parquet(source_dir))
    return (scored_stream(requests, prediction).writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, batch_id: sinks.write_batch(df, sink_dir, batch_id))
            .trigger(availableNow=True).start())


def scored(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All forecasts written so far, one row per request."""
    out = spark.read.parquet(sink_dir).drop(sinks.BATCH_COLUMN)
    return out.dropDuplicates(["request_id"])
