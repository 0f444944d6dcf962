"""Readers and writers for the tables the jobs consume and produce."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RENTALS = "hourly_rentals"
REQUESTS = "hourly_requests"
STATIONS = "stations"
SYSTEMS = "systems"
FEED_LINES = "feed_lines"
CV_METRICS = "cv_metrics"
HELDOUT_PREDS = "heldout_preds"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` under ``base_dir``; columns are pruned and
    filters pushed into the scan by the optimizer."""
    return spark.read.parquet(table_path(base_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_value: str = "NA") -> DataFrame:
    """Headed CSV. With ``schema`` the types are fixed; without it they are
    inferred, which costs an extra pass over the file."""
    reader = spark.read.option("header", "true").option("nullValue", null_value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_declared_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "NA") -> DataFrame:
    """Headed CSV with the columns of ``schema``, found by name in any order;
    a missing one is an error, and so are files of one folder whose headers differ."""
    text = (spark.read.option("header", "true").option("enforceSchema", "false").option("nullValue", null_value)
            .csv(path))
    missing = [f.name for f in schema if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    return text.select(*(text[f.name].cast(f.dataType).alias(f.name) for f in schema))


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              sort_by: list[str] | None = None) -> None:
    """Headed, comma-delimited output to a new folder.  By default every partition writes its
    own part file; ``single_file`` sorts globally and writes one part, which
    is only sensible for small results."""
    out = df
    if single_file:
        out = out.orderBy(*(sort_by or out.columns[:1])).coalesce(1)
    out.write.option("header", "true").option("sep", ",").csv(path)
