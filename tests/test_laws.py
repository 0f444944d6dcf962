"""Laws of the exploration, history and feed jobs, checked with rows the
tests build and with brute force over the test tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from table_checks import duck_for
from velocast.operators import history
from velocast.plans import exploration as ex
from velocast.plans import feeds
from velocast.sources import feed


def test_approx_quantiles_within_rank_error(spark, medium_dir):
    got = ex.approx_station_count_quantiles(spark, medium_dir).toPandas()
    cur = duck_for(medium_dir).execute(ex.CURRENT_RENTALS_SQL).df()
    for _, row in got.iterrows():
        counts = np.sort(cur.loc[cur["station_id"] == row["station_id"], "count"].to_numpy())
        n = len(counts)
        assert n == row["hours"]
        for p, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            below = np.searchsorted(counts, v, side="left") / n
            upto = np.searchsorted(counts, v, side="right") / n
            assert below - 0.01 <= p <= upto + 0.01, (row["station_id"], p, v)


def test_approx_distinct_within_five_percent(spark, medium_dir):
    got = ex.approx_distinct_station_hours(spark, medium_dir).toPandas()
    exact = duck_for(medium_dir).execute("""
        SELECT system_id, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS records,
               count(DISTINCT (station_id, datetime)) AS d
        FROM hourly_rentals GROUP BY 1, 2""").df()
    m = got.merge(exact, on=["system_id", "records"], how="inner")
    assert len(exact) == len(got)
    assert (np.abs(m["approx_station_hours"] - m["d"]) <= 0.05 * m["d"]).all()


def test_folds_are_a_partition(spark, medium_dir):
    folds = ex.kfold_assignment(spark, medium_dir).toPandas()
    per = folds.groupby(["rec_id", "v"]).size()
    assert (per == 1).all()
    assert folds.loc[folds["v"] == 5, "fold"].between(0, 4).all()
    assert set(folds.loc[folds["v"] == 10, "fold"]) == set(range(10))


def test_current_history_ignores_row_order(spark, medium_dir):
    rentals = spark.read.parquet(f"{medium_dir}/hourly_rentals.parquet")
    a = history.current_rentals(rentals).toPandas()
    shuffled = rentals.orderBy(F.rand(7)).repartition(5)
    b = history.current_rentals(shuffled).toPandas()
    key = ["station_id", "datetime"]
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True),
                                  b.sort_values(key).reset_index(drop=True))


def test_merge_is_idempotent(spark, medium_dir):
    once = feeds.merged_history(spark, medium_dir)
    lines = spark.read.parquet(f"{medium_dir}/feed_lines.parquet")
    stations = spark.read.parquet(f"{medium_dir}/stations.parquet")
    records = feed.valid_records(feed.validate(lines, stations), with_system=True)
    again = history.merge_latest(once.unionByName(history.feed_candidates(records)))
    key = ["station_id", "datetime"]
    pd.testing.assert_frame_equal(once.toPandas().sort_values(key).reset_index(drop=True),
                                  again.toPandas().sort_values(key).reset_index(drop=True))


def test_feed_parser_on_made_up_lines(spark):
    # Made-up upload lines covering each check; none comes from real data.
    t = dt.datetime(2024, 3, 1, 9)
    header = "datetime,station_id,season,holiday,workingday,weather,temp,atemp,humidity,windspeed,casual,registered,count"
    good = "2024-03-01 08:00:00, 11 ,1,0,1,2,3.5,NA,40,0,1,2,3\r"
    lines = [
        (1, 1, t, "﻿" + header),
        (1, 2, t, good),
        (1, 3, t, "   "),
        (1, 4, t, "2024-03-01 08:00:00,11,1,0,1,2,3.5"),
        (1, 5, t, "2024-02-30 08:00:00,11,1,0,1,2,3.5,NA,40,0,1,2,3"),
        (1, 6, t, "2024-03-01 08:30:00,11,1,0,1,2,3.5,NA,40,0,1,2,3"),
        (1, 7, t, "2024-03-01 08:00:00,99,1,0,1,2,3.5,NA,40,0,1,2,3"),
        (1, 8, t, "2024-03-01 08:00:00,11,1,0,1,5,3.5,NA,40,0,1,2,3"),
        (1, 9, t, "2024-03-01 08:00:00,11,1,0,1,2,warm,NA,40,0,1,2,3"),
        (1, 10, t, "2024-03-01 08:00:00,11,1,0,1,2,3.5,NA,40,0,1,2,4"),
        (1, 11, t, "2024-03-01 08:00:00,11,1,0,1,2,3.5,NA,40,0,-1,2,1"),
        (1, 12, t, "# comment line"),
        (2, 1, t, header),
        (2, 2, t, good),
    ]
    df = spark.createDataFrame(lines, "upload_id long, line_no int, received_at timestamp_ntz, line string")
    stations = spark.createDataFrame([(11, 1)], "station_id long, system_id long")
    v = feed.validate(df, stations)
    reasons = {(r["upload_id"], r["line_no"]): r["reason"] for r in v.collect()}
    assert reasons == {
        (1, 2): None, (1, 4): "field_count", (1, 5): "datetime", (1, 6): "datetime",
        (1, 7): "station", (1, 8): "code", (1, 9): "number", (1, 10): "counts",
        (1, 11): "counts", (1, 12): "field_count", (2, 2): None}
    rec = feed.valid_records(v).orderBy("upload_id").collect()
    assert len(rec) == 2
    assert rec[0]["datetime"] == dt.datetime(2024, 3, 1, 8)
    assert rec[0]["station_id"] == 11 and rec[0]["atemp"] is None and rec[0]["temp"] == 3.5


def test_upsert_in_place_twice_equals_merge(spark, medium_dir):
    import tempfile
    import os
    target = os.path.join(tempfile.mkdtemp(prefix="velocast-hist-"), "history")
    key = ["station_id", "datetime"]
    want = feeds.merged_history(spark, medium_dir).toPandas().sort_values(key).reset_index(drop=True)
    for _ in range(2):
        got = feeds.rental_history_upsert(spark, medium_dir, history_dir=target).toPandas()
        got = got.sort_values(key).reset_index(drop=True)
        assert len(got) == len(want)
        pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)
