"""Exploration and monitoring tables over the rental history.

Each job reads the rental table (and the station or system table where it
needs names or capacity), takes the valid record of each station-hour where
the question is about demand, and answers with grouped aggregates.  The SQL
constants beside each job state the same result for DuckDB over tables
registered under their own names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.operators import explore, smooth
from velocast.operators.design import level_table
from velocast.operators.resample import fold_of
from velocast.plans import common
from velocast.sources import tables

# DuckDB: valid record of each station-hour.
CURRENT_RENTALS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, datetime
                               ORDER BY loaded_at DESC, rec_id DESC) AS rn
  FROM hourly_rentals) WHERE rn = 1
"""


def _with_current(body: str) -> str:
    return f"WITH cur AS ({CURRENT_RENTALS_SQL})\n{body}"


# ------------------------------------------------------------------ history

def rental_history_current(spark: SparkSession, base_dir: str,
                           output: str | None = None) -> DataFrame:
    """One valid record per station-hour, all columns unchanged; written as
    the deduplicated history table when ``output`` is given."""
    out = common.current(spark, base_dir)
    if output:
        out.write.parquet(output)
    return out


RENTAL_HISTORY_CURRENT_SQL = _with_current("SELECT * FROM cur")


# ------------------------------------------------------------ bar and boxes

def weather_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rentals per weather code (NULL included), labelled, with share."""
    counts = explore.category_counts(common.current(spark, base_dir, ["weather"]), "weather")
    return counts.select("weather", cal.code_label("weather", cal.WEATHER_LABELS).alias("label"),
                         "hours", "share")


WEATHER_CATEGORY_COUNTS_SQL = _with_current("""
SELECT weather,
       CASE weather WHEN 1 THEN 'Sunny' WHEN 2 THEN 'Cloudy' WHEN 3 THEN 'Light Rain'
                    WHEN 4 THEN 'Heavy Rain' END AS label,
       count(*) AS hours, count(*) / sum(count(*)) OVER () AS share
FROM cur GROUP BY weather
""")


def season_box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of hourly rentals per season."""
    cur = common.current(spark, base_dir, ["season", "count"])
    box = explore.box_summary(cur, "season", "count")
    return box.select(
        "season", cal.code_label("season", cal.SEASON_LABELS).alias("label"),
        F.col("hours").cast("bigint").alias("hours"), "q1", "median", "q3", "iqr",
        F.col("lower_whisker").cast("bigint").alias("lower_whisker"),
        F.col("upper_whisker").cast("bigint").alias("upper_whisker"),
        F.col("outliers").cast("bigint").alias("outliers"))


SEASON_BOX_SUMMARY_SQL = _with_current("""
, q AS (
  SELECT season, count(*) AS hours,
         quantile_cont("count", 0.25) AS q1, quantile_cont("count", 0.5) AS median,
         quantile_cont("count", 0.75) AS q3
  FROM cur GROUP BY season),
w AS (
  SELECT q.*, q3 - q1 AS iqr,
         (SELECT min("count") FROM cur c WHERE c.season = q.season
            AND c."count" >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         (SELECT max("count") FROM cur c WHERE c.season = q.season
            AND c."count" <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM q)
SELECT season,
       CASE season WHEN 1 THEN 'Spring' WHEN 2 THEN 'Summer' WHEN 3 THEN 'Fall'
                   WHEN 4 THEN 'Winter' END AS label,
       hours, q1, median, q3, iqr, lower_whisker, upper_whisker,
       (SELECT count(*) FROM cur c WHERE c.season = w.season
          AND (c."count" < lower_whisker OR c."count" > upper_whisker)) AS outliers
FROM w
""")


# ---------------------------------------------------------------- densities

def temp_count_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours and mean rentals per 2-degree temperature bin and 25-rental bin."""
    cur = common.current(spark, base_dir, ["temp", "count"]).where(F.col("temp").isNotNull())
    return explore.binned_density(
        cur,
        {"temp_bin": explore.floor_bin("temp", 2.0).cast("double"),
         "count_bin": explore.floor_bin("count", 25).cast("bigint")},
        [F.count(F.lit(1)).alias("hours"), F.avg("count").alias("mean_count")])


TEMP_COUNT_DENSITY_SQL = _with_current("""
SELECT CAST(floor(temp / 2) * 2 AS DOUBLE) AS temp_bin,
       CAST(floor("count" / 25) * 25 AS BIGINT) AS count_bin,
       count(*) AS hours, avg("count") AS mean_count
FROM cur WHERE temp IS NOT NULL GROUP BY 1, 2
""")


def time_count_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours and distinct stations per calendar month and 25-rental bin."""
    cur = common.current(spark, base_dir, ["count"])
    return explore.binned_density(
        cur,
        {"month": cal.month_start("datetime"),
         "count_bin": explore.floor_bin("count", 25).cast("bigint")},
        [F.count(F.lit(1)).alias("hours"),
         F.countDistinct("station_id").alias("stations")])


TIME_COUNT_DENSITY_SQL = _with_current("""
SELECT CAST(date_trunc('month', datetime) AS DATE) AS month,
       CAST(floor("count" / 25) * 25 AS BIGINT) AS count_bin,
       count(*) AS hours, count(DISTINCT station_id) AS stations
FROM cur GROUP BY 1, 2
""")


# ----------------------------------------------------------------- profiles

def hourly_demand_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rentals by working day and hour; registered riders' share."""
    cur = common.current(spark, base_dir, ["workingday", "count", "casual", "registered"])
    both = F.col("casual").isNotNull() & F.col("registered").isNotNull()
    reg = F.sum(F.when(both, F.col("registered")))
    tot = F.sum(F.when(both, F.col("casual") + F.col("registered")))
    return (cur.withColumn("hour", cal.hour("datetime"))
            .groupBy("workingday", "hour").agg(
                F.count(F.lit(1)).alias("hours"),
                F.avg("count").alias("mean_count"),
                F.avg("casual").alias("mean_casual"),
                F.avg("registered").alias("mean_registered"),
                F.when(tot != 0, reg / tot).alias("registered_share")))


HOURLY_DEMAND_PROFILE_SQL = _with_current("""
SELECT workingday, CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS hours,
       avg("count") AS mean_count, avg(casual) AS mean_casual,
       avg(registered) AS mean_registered,
       CASE WHEN sum(CASE WHEN casual IS NOT NULL AND registered IS NOT NULL
                          THEN casual + registered END) <> 0
            THEN sum(CASE WHEN casual IS NOT NULL AND registered IS NOT NULL THEN registered END)
                 / sum(CASE WHEN casual IS NOT NULL AND registered IS NOT NULL
                            THEN casual + registered END) END AS registered_share
FROM cur GROUP BY 1, 2
""")


def _tidy_city(c: str):
    """Surrounding white space removed, first letter upper-case, rest lower."""
    t = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def system_monthly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals per system and month, with the system's name and tidied city."""
    cur = common.current(spark, base_dir, ["system_id", "count"])
    per = (cur.withColumn("month", cal.month_start("datetime"))
           .groupBy("system_id", "month").agg(
               F.countDistinct("station_id").alias("stations"),
               F.count(F.lit(1)).alias("hours"),
               F.sum("count").alias("rentals")))
    systems = tables.load(spark, base_dir, tables.SYSTEMS).select(
        "system_id", "system_name", _tidy_city("city").alias("city"))
    return (per.join(systems, "system_id", "left")
            .select("system_id", "month", "system_name", "city", "stations", "hours",
                    "rentals", (F.col("rentals") / F.col("hours")).alias("per_station_hour")))


SYSTEM_MONTHLY_DEMAND_SQL = _with_current("""
, per AS (
  SELECT system_id, CAST(date_trunc('month', datetime) AS DATE) AS month,
         count(DISTINCT station_id) AS stations, count(*) AS hours, sum("count") AS rentals
  FROM cur GROUP BY 1, 2)
SELECT per.system_id, month, s.system_name,
       upper(substr(trim(s.city), 1, 1)) || lower(substr(trim(s.city), 2)) AS city,
       stations, hours, CAST(rentals AS BIGINT) AS rentals, rentals / hours AS per_station_hour
FROM per LEFT JOIN systems s USING (system_id)
""")


def station_capacity_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: hours, mean and peak rentals, peak per dock, busy hours."""
    hist = explore.histogram(common.current(spark, base_dir, ["count"]), ["station_id"], "count")
    stations = tables.load(spark, base_dir, tables.STATIONS).select(
        "station_id", "system_id", "capacity")
    v, n, cap = F.col("count"), F.col("freq"), F.col("capacity")
    per = (stations.join(hist, "station_id", "left")
           .groupBy("station_id", "system_id", "capacity").agg(
               F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("hours"),
               (F.sum(v * n) / F.sum(n)).alias("mean_count"),
               F.max(v).alias("peak_count"),
               F.coalesce(F.sum(F.when(v > cap, n)), F.lit(0)).cast("bigint").alias("busy_hours")))
    return per.select(
        "station_id", "system_id", "capacity", "hours", "mean_count", "peak_count",
        F.when(cap.isNotNull() & (cap != 0), F.col("peak_count") / cap).alias("peak_per_dock"),
        "busy_hours")


STATION_CAPACITY_UTILIZATION_SQL = _with_current("""
SELECT s.station_id, s.system_id, s.capacity, count(c.station_id) AS hours,
       avg(c."count") AS mean_count, max(c."count") AS peak_count,
       CASE WHEN s.capacity <> 0 THEN max(c."count") / s.capacity END AS peak_per_dock,
       count(CASE WHEN c."count" > s.capacity THEN 1 END) AS busy_hours
FROM stations s LEFT JOIN cur c ON c.station_id = s.station_id
GROUP BY s.station_id, s.system_id, s.capacity
""")


def holiday_effect_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours, mean, median and zero hours per season, holiday and working day."""
    keys = ["season", "holiday", "workingday"]
    hist = explore.histogram(common.current(spark, base_dir, keys + ["count"]), keys, "count")
    med = explore.exact_quantiles(hist, keys, "count", [0.5])
    stats = hist.groupBy(*keys).agg(
        (F.sum(F.col("count") * F.col("freq")) / F.sum("freq")).alias("mean_count"),
        F.coalesce(F.sum(F.when(F.col("count") == 0, F.col("freq"))), F.lit(0))
        .cast("bigint").alias("zero_hours"))
    return med.join(stats, keys).select(
        *keys, F.col("n").cast("bigint").alias("hours"), "mean_count",
        F.col("q0").alias("median_count"), "zero_hours")


HOLIDAY_EFFECT_SUMMARY_SQL = _with_current("""
SELECT season, holiday, workingday, count(*) AS hours, avg("count") AS mean_count,
       quantile_cont("count", 0.5) AS median_count,
       count(CASE WHEN "count" = 0 THEN 1 END) AS zero_hours
FROM cur GROUP BY 1, 2, 3
""")


def count_smooth_trend(spark: SparkSession, base_dir: str, points: int = 80) -> DataFrame:
    """Smooth curves of hourly rentals against temperature and against time,
    each a penalised cubic spline with its penalty chosen by generalised
    cross-validation, evaluated at ``points`` evenly spaced values.  Time is
    measured in seconds since 1970-01-01 (``x``), also given as text."""
    cur = (common.current(spark, base_dir, ["temp", "count"])
           .select("temp", "datetime", "count").cache())
    try:
        curves = {
            "temp": smooth.fit_smooth(cur, F.col("temp"), F.col("count"), points),
            "datetime": smooth.fit_smooth(cur, cal.trend_seconds("datetime"), F.col("count"),
                                          points),
        }
    finally:
        cur.unpersist()
    rows = []
    for var, c in curves.items():
        for i, (x, f) in enumerate(zip(c["x"], c["fitted"])):
            rows.append((var, i + 1, float(x), float(f), c["edf"], c["penalty"], c["rows"]))
    out = spark.createDataFrame(
        rows, "variable string, point int, x double, fitted double, edf double, "
              "penalty double, rows bigint")
    when = F.when(F.col("variable") == "datetime",
                  F.date_format(F.timestamp_seconds(F.col("x")).cast("timestamp_ntz"),
                                cal.TIME_TEXT_FORMAT))
    return out.withColumn("x_text", when)


# ------------------------------------------------------------ approximations

def approx_station_count_quantiles(spark: SparkSession, base_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of hourly rentals per station from a
    mergeable quantile sketch (rank error about 1/accuracy of the rows)."""
    cur = common.current(spark, base_dir, ["count"])
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    return (cur.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("hours"), q.alias("_q"))
            .select("station_id", "hours", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_distinct_station_hours(spark: SparkSession, base_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog estimate of distinct station-hours per system and
    month, over all delivered rows (repeats and corrections included)."""
    rentals = common.rentals(spark, base_dir)
    return (rentals.withColumn("month", cal.month_start("datetime"))
            .groupBy("system_id", "month").agg(
                F.count(F.lit(1)).alias("records"),
                F.approx_count_distinct(F.struct("station_id", "datetime"), rsd)
                .cast("bigint").alias("approx_station_hours")))


# ---------------------------------------------------------------- features

def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar, label and interaction features of every distinct record."""
    rows = common.rentals(spark, base_dir).dropDuplicates(["rec_id"])
    w3 = cal.weather3("weather")
    return rows.select(
        "rec_id", "station_id", "datetime",
        cal.year("datetime").alias("year"),
        cal.hour("datetime").alias("hour"),
        cal.weekday_num("datetime").alias("weekday_num"),
        cal.weekday_label("datetime").alias("weekday"),
        cal.trend_seconds("datetime").alias("trend_seconds"),
        cal.code_label("season", cal.SEASON_LABELS).alias("season_label"),
        w3.cast("int").alias("weather3"),
        cal.code_label(w3, cal.WEATHER3_LABELS).alias("weather_label"),
        cal.working_hour().cast("int").alias("working_hour"),
        cal.working_hour_season().cast("int").alias("working_hour_season"))


CALENDAR_FEATURES_SQL = """
SELECT DISTINCT ON (rec_id) rec_id, station_id, datetime,
       CAST(year(datetime) AS INTEGER) AS year, CAST(hour(datetime) AS INTEGER) AS hour,
       CAST(dayofweek(datetime) + 1 AS INTEGER) AS weekday_num,
       ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][dayofweek(datetime) + 1] AS weekday,
       CAST(epoch(datetime) AS BIGINT) AS trend_seconds,
       CASE season WHEN 1 THEN 'Spring' WHEN 2 THEN 'Summer' WHEN 3 THEN 'Fall'
                   WHEN 4 THEN 'Winter' END AS season_label,
       CAST(CASE WHEN weather = 4 THEN 3 ELSE weather END AS INTEGER) AS weather3,
       CASE CASE WHEN weather = 4 THEN 3 ELSE weather END
            WHEN 1 THEN 'Sunny' WHEN 2 THEN 'Cloudy' WHEN 3 THEN 'Rainy' END AS weather_label,
       CAST(workingday * hour(datetime) AS INTEGER) AS working_hour,
       CAST(workingday * hour(datetime) * season AS INTEGER) AS working_hour_season
FROM hourly_rentals
"""


def category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered level list of each categorical predictor with its row count."""
    cur = common.current(spark, base_dir, ["season", "holiday", "workingday", "weather"])
    cols = {
        "season": F.col("season"), "holiday": F.col("holiday"),
        "workingday": F.col("workingday"), "weather": F.col("weather"),
        "weather3": cal.weather3("weather"), "weekday_num": cal.weekday_num("datetime"),
        "hour": cal.hour("datetime"), "year": cal.year("datetime"),
    }
    levels = level_table(cur, cols)
    # One row per level: the ranking window sorts a handful of rows per column.
    pos = F.row_number().over(Window.partitionBy("column_name").orderBy("level"))
    return levels.select("column_name", F.col("level").cast("string").alias("level"),
                         pos.cast("int").alias("position"), "rows")


CATEGORY_LEVELS_SQL = _with_current("""
, stacked AS (
  SELECT 'season' AS column_name, season AS level FROM cur
  UNION ALL SELECT 'holiday', holiday FROM cur
  UNION ALL SELECT 'workingday', workingday FROM cur
  UNION ALL SELECT 'weather', weather FROM cur
  UNION ALL SELECT 'weather3', CASE WHEN weather = 4 THEN 3 ELSE weather END FROM cur
  UNION ALL SELECT 'weekday_num', dayofweek(datetime) + 1 FROM cur
  UNION ALL SELECT 'hour', hour(datetime) FROM cur
  UNION ALL SELECT 'year', year(datetime) FROM cur)
SELECT column_name, CAST(level AS VARCHAR) AS level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS position,
       count AS rows
FROM (SELECT column_name, level, count(*) AS count FROM stacked
      WHERE level IS NOT NULL GROUP BY 1, 2)
""")


def kfold_assignment(spark: SparkSession, base_dir: str,
                     folds: tuple[int, ...] = (5, 10), seed: int = 50) -> DataFrame:
    """Fold of every current record for each v, hashed from the seed and rec_id."""
    cur = common.current(spark, base_dir, ["rec_id"]).select("rec_id")
    vs = F.explode(F.array(*[F.lit(v) for v in folds])).alias("v")
    rows = cur.select("rec_id", vs)
    per_v = F.when(F.lit(False), F.lit(0))
    for v in folds:
        per_v = per_v.when(F.col("v") == v, fold_of("rec_id", v, seed))
    return rows.select("rec_id", F.col("v").cast("int").alias("v"), per_v.cast("int").alias("fold"))


KFOLD_ASSIGNMENT_SQL = _with_current("""
SELECT rec_id, CAST(v AS INTEGER) AS v,
       CAST(('0x' || substr(md5('50:' || CAST(rec_id AS VARCHAR)), 1, 8))::BIGINT % v AS INTEGER) AS fold
FROM cur, (VALUES (5), (10)) t(v)
""")


# ------------------------------------------------------------- data quality

def _epoch_micros(c: str):
    t = F.col(c)
    return (F.unix_date(F.to_date(t)).cast("bigint") * 86_400_000_000
            + F.hour(t).cast("bigint") * 3_600_000_000 + F.minute(t).cast("bigint") * 60_000_000
            + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint"))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per system and arrival-delay bucket, with corrections and the
    largest delay in hours."""
    recs = common.rentals(spark, base_dir).dropDuplicates(["rec_id"])
    first = F.row_number().over(
        Window.partitionBy("station_id", "datetime").orderBy("loaded_at", "rec_id"))
    delay_h = (_epoch_micros("loaded_at") - _epoch_micros("datetime")) / F.lit(3_600_000_000.0)
    bucket = (F.when(delay_h < 6, "a_under_6h").when(delay_h < 24, "b_6h_to_1d")
              .when(delay_h < 168, "c_1d_to_7d").otherwise("d_7d_plus"))
    return (recs.select("system_id", delay_h.alias("_delay"), bucket.alias("bucket"),
                        (first > 1).alias("_corr"))
            .groupBy("system_id", "bucket").agg(
                F.count(F.lit(1)).alias("records"),
                F.count(F.when(F.col("_corr"), 1)).alias("corrections"),
                F.max("_delay").alias("max_delay_hours")))


LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (rec_id) * FROM hourly_rentals),
d AS (
  SELECT system_id, epoch_us(loaded_at - datetime) / 3600e6 AS delay,
         row_number() OVER (PARTITION BY station_id, datetime ORDER BY loaded_at, rec_id) > 1 AS corr
  FROM r)
SELECT system_id,
       CASE WHEN delay < 6 THEN 'a_under_6h' WHEN delay < 24 THEN 'b_6h_to_1d'
            WHEN delay < 168 THEN 'c_1d_to_7d' ELSE 'd_7d_plus' END AS bucket,
       count(*) AS records, count(CASE WHEN corr THEN 1 END) AS corrections,
       max(delay) AS max_delay_hours
FROM d GROUP BY 1, 2
"""


#: Tasks that work on the station-hours of one split of the input, so that a task's rows don't grow with the table.
TASKS_A_SPLIT = 8


def _labelled_hours_before(c: str):
    """Hours on days 1-19 of each month strictly before the hour ``c``."""
    t = F.col(c)
    months = F.year(t).cast("bigint") * 12 + F.month(t)
    within = F.least((F.dayofmonth(t) - 1) * 24 + F.hour(t), F.lit(19 * 24))
    return months * (19 * 24) + within


def station_data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: volume, repeats, corrections, late arrivals, missing
    weather, zero hours, first and last hour, and missing labelled hours."""
    raw = common.rentals(spark, base_dir)
    arrived = F.coalesce(_epoch_micros("loaded_at"), F.lit(-2**57))  # earlier than any time
    late = F.coalesce(_epoch_micros("loaded_at") - _epoch_micros("datetime") > 24 * 3_600_000_000, F.lit(False))
    no_weather, no_rentals = F.col("weather").isNull(), F.coalesce(F.col("count") == 0, F.lit(False))
    # Numbers only: what a record's last delivery says of its hour is kept in the two lowest bits of its arrival.
    narrow = raw.select("station_id", "datetime", "rec_id", late.cast("int").alias("late"),
                        (arrived * 4 + no_weather.cast("long") * 2 + no_rentals.cast("long")).alias("last"))
    dealt = narrow.repartition(TASKS_A_SPLIT * raw.rdd.getNumPartitions(), "station_id", "datetime")
    per_record = dealt.groupBy("station_id", "datetime", "rec_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("late").alias("late"), F.max("last").alias("last"))
    per_hour = per_record.groupBy("station_id", "datetime").agg(
        F.sum("rows").alias("rows"),
        F.count("rec_id").alias("records"),
        F.count(F.when(F.col("late") == 1, F.col("rec_id"))).alias("late_records"),
        F.max_by(F.col("last").bitwiseAND(3), F.struct(F.shiftright("last", 2), "rec_id")).alias("current"))
    labelled = F.dayofmonth("datetime") <= 19
    per_station = per_hour.groupBy("station_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("records").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(F.col("records") > 1, 1)).alias("corrected_hours"),
        F.sum("late_records").cast("bigint").alias("late_records"),
        F.count(F.when(F.col("current") >= 2, 1)).alias("null_weather_hours"),
        F.count(F.when(F.col("current") % 2 == 1, 1)).alias("zero_count_hours"),
        F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"),
        F.count(F.when(labelled, 1)).alias("_labelled_seen"))
    expected = (_labelled_hours_before("last_hour")
                + F.when(F.dayofmonth("last_hour") <= 19, 1).otherwise(0)
                - _labelled_hours_before("first_hour"))
    return per_station.select(
        "station_id", "rows", (F.col("rows") - F.col("records")).alias("repeated_rows"),
        "records", "hours", "corrected_hours", "late_records", "null_weather_hours",
        "zero_count_hours", "first_hour", "last_hour",
        (expected - F.col("_labelled_seen")).cast("bigint").alias("missing_hours"))


STATION_DATA_QUALITY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, datetime
                               ORDER BY loaded_at DESC, rec_id DESC) AS rn
  FROM hourly_rentals),
per_hour AS (
  SELECT station_id, datetime, count(*) AS n_rows, count(DISTINCT rec_id) AS records,
         count(DISTINCT CASE WHEN loaded_at > datetime + INTERVAL 24 HOUR THEN rec_id END) AS late,
         max(CASE WHEN rn = 1 THEN (weather IS NULL)::INT END) AS null_w,
         max(CASE WHEN rn = 1 THEN ("count" = 0)::INT END) AS zero_c
  FROM ranked GROUP BY 1, 2),
per_station AS (
  SELECT station_id, sum(n_rows) AS n_rows, sum(records) AS records, count(*) AS hours,
         count(*) FILTER (WHERE records > 1) AS corrected_hours, sum(late) AS late_records,
         sum(null_w) AS null_weather_hours, sum(zero_c) AS zero_count_hours,
         min(datetime) AS first_hour, max(datetime) AS last_hour,
         count(*) FILTER (WHERE day(datetime) <= 19) AS seen
  FROM per_hour GROUP BY 1)
SELECT station_id, CAST(n_rows AS BIGINT) AS rows, CAST(n_rows - records AS BIGINT) AS repeated_rows,
       CAST(records AS BIGINT) AS records, hours, corrected_hours,
       CAST(late_records AS BIGINT) AS late_records,
       CAST(null_weather_hours AS BIGINT) AS null_weather_hours,
       CAST(zero_count_hours AS BIGINT) AS zero_count_hours, first_hour, last_hour,
       CAST((SELECT count(*) FROM generate_series(first_hour, last_hour, INTERVAL 1 HOUR) AS g(t)
             WHERE day(t) <= 19) - seen AS BIGINT) AS missing_hours
FROM per_station
"""


def request_scoring_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct request: copies, known station, NULL predictors, weather
    code in range, and whether it is ready to score."""
    req = tables.load(spark, base_dir, tables.REQUESTS)
    measures = ["weather", "temp", "atemp", "humidity", "windspeed"]
    per = req.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        *[F.first(c).alias(c) for c in ["station_id", "system_id", "datetime"] + measures])
    known = (tables.load(spark, base_dir, tables.STATIONS).select("station_id").distinct()
             .withColumn("_known", F.lit(True)))
    out = per.join(known, "station_id", "left")
    nulls = sum((F.col(c).isNull().cast("int") for c in measures), F.lit(0))
    weather_ok = F.coalesce(F.col("weather").between(1, 4), F.lit(False))
    station_known = F.coalesce(F.col("_known"), F.lit(False))
    return out.select(
        "request_id", "station_id", "system_id", "datetime", "copies",
        station_known.alias("station_known"), nulls.cast("int").alias("null_predictors"),
        weather_ok.alias("weather_ok"),
        (station_known & (nulls == 0) & weather_ok).alias("ready"))


REQUEST_SCORING_READINESS_SQL = """
WITH per AS (
  SELECT request_id, count(*) AS copies, any_value(station_id) AS station_id,
         any_value(system_id) AS system_id, any_value(datetime) AS datetime,
         any_value(weather) AS weather, any_value(temp) AS temp, any_value(atemp) AS atemp,
         any_value(humidity) AS humidity, any_value(windspeed) AS windspeed
  FROM hourly_requests GROUP BY request_id)
SELECT request_id, station_id, system_id, datetime, CAST(copies AS INTEGER) AS copies,
       station_id IN (SELECT station_id FROM stations) AS station_known,
       CAST((weather IS NULL)::INT + (temp IS NULL)::INT + (atemp IS NULL)::INT
            + (humidity IS NULL)::INT + (windspeed IS NULL)::INT AS INTEGER) AS null_predictors,
       coalesce(weather BETWEEN 1 AND 4, false) AS weather_ok,
       station_id IN (SELECT station_id FROM stations)
         AND weather IS NOT NULL AND temp IS NOT NULL AND atemp IS NOT NULL
         AND humidity IS NOT NULL AND windspeed IS NOT NULL
         AND coalesce(weather BETWEEN 1 AND 4, false) AS ready
FROM per
"""
