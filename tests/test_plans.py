"""Physical plans: scoring and feature steps stay in generated JVM code."""

from __future__ import annotations

import re

from velocast.plans import exploration, linear_forecasts, linear_models


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_forecast_scoring_has_one_exchange_and_no_python(spark, small_dir):
    plan = _plan(linear_forecasts.calendar_log_ols_forecast(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    # The only shuffle removes repeated requests.
    assert plan.count("Exchange") == 1


def test_feature_steps_have_no_python(spark, small_dir):
    for df in (exploration.calendar_features(spark, small_dir),
               linear_models.dense_design_matrix(spark, small_dir)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = exploration.weather_category_counts(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "temp" not in plan and "humidity" not in plan


def test_station_quality_uses_more_tasks_for_a_larger_table(spark, medium_dir, tmp_path):
    """A task's station-hours must not grow with the table, nor each row be copied per distinct count."""
    rentals = spark.read.parquet(f"{medium_dir}/hourly_rentals.parquet")
    rentals.repartition(6).write.parquet(f"{tmp_path}/hourly_rentals.parquet")
    sizes = {"spark.sql.files.maxPartitionBytes": "100k", "spark.sql.files.openCostInBytes": "100k"}
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        splits = spark.read.parquet(f"{tmp_path}/hourly_rentals.parquet").rdd.getNumPartitions()
        plan = exploration.station_data_quality(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(station_id#\d+L, datetime#\d+, (\d+)\)", plan)]
    assert splits >= 6 and tasks == [exploration.TASKS_A_SPLIT * splits] and "Expand" not in plan
