"""Late files, repeated merges and names or counts outside the usual ones.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velocast.functions import targets
from velocast.operators.design import fit_levels
from velocast.plans import common, feeds, linear_models, recipes
from velocast.sources import feed, tables
from velocast.streaming import daily_totals, feed_upsert, request_scoring

HEADER = "datetime,station_id,season,holiday,workingday,weather,temp,atemp,humidity,windspeed,casual,registered,count"


def upload(spark, upload_id: int, line: str):
    now = dt.datetime(2025, 1, 1, upload_id)
    return spark.createDataFrame([(upload_id, 1, now, HEADER), (upload_id, 2, now, line)],
                                 "upload_id long, line_no int, received_at timestamp_ntz, line string")


def test_overflowing_counts_are_quarantined(spark, small_dir):
    stations = tables.load(spark, small_dir, tables.STATIONS)
    station = stations.first().station_id
    line = f"2024-05-01 10:00:00,{station},2,0,1,1,10,10,50,5,9223372036854775807,1,5"
    assert [r.reason for r in feed.validate(upload(spark, 1, line), stations).collect()] == ["counts"]


def test_later_merges_keep_earlier_uploads(spark, small_dir, tmp_path):
    rentals, stations = (tables.load(spark, small_dir, t) for t in (tables.RENTALS, tables.STATIONS))
    station, folder = stations.first().station_id, str(tmp_path / "history")
    for i in (1, 2):
        feed_upsert.initialise(rentals, folder)
        lines = upload(spark, i, f"2026-0{i}-01 10:00:00,{station},1,0,1,1,10,10,50,5,1,{i},{1 + i}")
        feed_upsert.merge_records(feed.valid_records(feed.validate(lines, stations), with_system=True), folder)
    added = feed_upsert.current_history(spark, folder).where("datetime >= '2026-01-01'")
    assert sorted(r["count"] for r in added.collect()) == [2, 3]


def test_interrupted_merge_leaves_the_history_readable(spark, small_dir, tmp_path, monkeypatch):
    """The merged months are written, but the merge stops before it is complete."""
    folder = str(tmp_path / "history")
    rentals = tables.load(spark, small_dir, tables.RENTALS)
    feed_upsert.initialise(rentals, folder)

    def cut_off(*_):
        raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(feed_upsert._Folder, "mark", cut_off)
        feeds.rental_history_upsert(spark, small_dir, folder)
    before = feed_upsert.read_history(spark, folder)
    assert before.count() == rentals.select("station_id", "datetime").distinct().count()
    assert before.where("source = 'feed'").count() == 0
    got, want = feeds.rental_history_upsert(spark, small_dir, folder), feeds.merged_history(spark, small_dir)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_small_uploads_do_not_rewrite_their_months(spark, small_dir, tmp_path):
    """Each upload adds one invented record to a month that has many, until the changes have grown."""
    rentals, stations = (tables.load(spark, small_dir, t) for t in (tables.RENTALS, tables.STATIONS))
    station, folder = stations.first().station_id, str(tmp_path / "history")
    feed_upsert.initialise(rentals, folder)
    before = feed_upsert.read_history(spark, folder).count()
    written = []
    for i in range(1, 9):
        line = f"2023-05-31 0{i}:00:00,{station},2,0,1,1,10,10,50,5,1,{i},{1 + i}"
        records = feed.valid_records(feed.validate(upload(spark, i, line), stations), with_system=True)
        feed_upsert.merge_records(records, folder)
        written.append(spark.read.parquet(f"{folder}/version={i + 1:08d}").count())
        assert feed_upsert.read_history(spark, folder).count() == before + i
    assert written[0] == 1 and max(written) > 8
    added = feed_upsert.current_history(spark, folder).where("source = 'feed'")
    assert sorted(r["count"] for r in added.collect()) == list(range(2, 10))


def test_history_can_start_without_rentals(spark, small_dir, tmp_path):
    rentals, stations = (tables.load(spark, small_dir, t) for t in (tables.RENTALS, tables.STATIONS))
    folder = str(tmp_path / "history")
    feed_upsert.initialise(rentals.limit(0), folder)
    assert feed_upsert.read_history(spark, folder).count() == 0
    lines = upload(spark, 1, f"2026-01-01 10:00:00,{stations.first().station_id},1,0,1,1,10,10,50,5,1,2,3")
    feed_upsert.merge_records(feed.valid_records(feed.validate(lines, stations), with_system=True), folder)
    assert [r["count"] for r in feed_upsert.current_history(spark, folder).collect()] == [3]


def test_files_that_land_late_are_not_dropped(spark, small_dir, tmp_path):
    rentals, requests = (tables.load(spark, small_dir, t) for t in (tables.RENTALS, tables.REQUESTS))
    for name, table, start in (("rentals", rentals, daily_totals.start),
                               ("requests", requests, lambda s, a, b, c, d: request_scoring.start(s, a, b, F.lit(1.0), c, d))):
        source, sink, checkpoint = (str(tmp_path / f"{name}-{x}") for x in ("in", "out", "checkpoint"))
        cut = table.agg(F.expr("percentile_approx(unix_micros(CAST(loaded_at AS timestamp)), 0.5)")).first()[0]
        late = F.unix_micros(F.col("loaded_at").cast("timestamp")) <= cut
        for part in (table.where(~late), table.where(late)):  # the older half lands last
            part.write.mode("append").parquet(source)
            start(spark, source, table.schema, sink, checkpoint).awaitTermination()
    scored = request_scoring.scored(spark, str(tmp_path / "requests-out"))
    assert scored.count() == requests.select("request_id").distinct().count()
    valid = daily_totals.accepted(rentals).groupBy("station_id", "datetime").agg(
        F.max_by("count", F.struct("loaded_at", "rec_id")).alias("n"))
    totals = daily_totals.totals(spark, str(tmp_path / "rentals-out"))
    assert totals.agg(F.sum("rentals")).first()[0] == valid.agg(F.sum("n")).first()[0]


def test_many_levels_are_learned(spark):
    levels = fit_levels(spark.range(12_000), {"id": F.col("id")})
    assert levels["id"] == list(range(12_000))


def test_unconverged_poisson_fit_is_an_error(spark, small_dir):
    recipe = recipes.station()
    train = common.prepared(common.complete(common.current(spark, small_dir).where(targets.positive("count")), recipe))
    with pytest.raises(RuntimeError, match="not converged"):
        linear_models.poisson_fit(train, recipe.fit(train), max_iter=2)
