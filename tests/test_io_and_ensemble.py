"""CSV round trip, name-checked drops and stack scoring."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T
from velocast.operators.design import drop_columns
from velocast.plans import linear_forecasts
from velocast.sources import tables


def test_forecast_csv_round_trip(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="velocast-csv-"), "forecast")
    df = linear_forecasts.calendar_log_ols_forecast(spark, small_dir, output=out)
    back = tables.read_csv(spark, out, schema=df.schema)
    a = sorted(df.collect())
    b = sorted(back.collect())
    assert [r["request_id"] for r in a] == [r["request_id"] for r in b]
    assert all(x["datetime"] == y["datetime"] for x, y in zip(a, b))
    assert all((x["count"] is None and y["count"] is None) or abs(x["count"] - y["count"]) < 1e-9
               for x, y in zip(a, b))
    inferred = tables.read_csv(spark, out)
    assert set(inferred.columns) == {"request_id", "datetime", "count"}


def test_drop_columns_checks_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, casual int, registered int")
    assert drop_columns(df, ["casual", "registered"]).columns == ["a"]
    with pytest.raises(ValueError):
        drop_columns(df, ["casul"])


def test_files_with_other_headers_are_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    schema = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])
    with pytest.raises(Exception, match="header"):
        tables.read_declared_csv(spark, str(tmp_path), schema).collect()
