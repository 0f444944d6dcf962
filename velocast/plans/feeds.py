"""Jobs over uploaded CSV lines: parse, quarantine, summarise, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators import history
from velocast.sources import feed, tables


def _validated(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = tables.load(spark, base_dir, tables.FEED_LINES)
    stations = tables.load(spark, base_dir, tables.STATIONS)
    return feed.validate(lines, stations)


def feed_csv_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records of every valid uploaded data line."""
    return feed.valid_records(_validated(spark, base_dir))


def feed_quarantine(spark: SparkSession, base_dir: str,
                    output: str | None = None) -> DataFrame:
    """Invalid data lines with the first failed check; written to their own
    table when ``output`` is given."""
    out = feed.quarantined(_validated(spark, base_dir))
    if output:
        out.write.parquet(output)
    return out


def merged_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental history with the valid uploads merged in (latest arrival wins)."""
    validated = _validated(spark, base_dir)
    records = feed.valid_records(validated, with_system=True)
    rentals = tables.load(spark, base_dir, tables.RENTALS)
    cands = history.history_candidates(rentals).unionByName(history.feed_candidates(records))
    return history.merge_latest(cands)


def rental_history_upsert(spark: SparkSession, base_dir: str,
                          history_dir: str | None = None,
                          quarantine_dir: str | None = None) -> DataFrame:
    """Rental history after merging the valid uploads; idempotent.

    Without ``history_dir`` the merged history is returned as a DataFrame.
    With it, the history table there (started from the rental records if it
    does not exist) gets a new version with the merged records, and
    invalid lines are first written to ``quarantine_dir`` when given."""
    if history_dir is None:
        return merged_history(spark, base_dir)
    from velocast.streaming import feed_upsert
    feed_upsert.initialise(tables.load(spark, base_dir, tables.RENTALS), history_dir)
    validated = _validated(spark, base_dir)
    if quarantine_dir:
        feed.quarantined(validated).write.parquet(quarantine_dir)
    feed_upsert.merge_records(feed.valid_records(validated, with_system=True), history_dir)
    return feed_upsert.read_history(spark, history_dir)


def feed_upload_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload: lines, data lines, valid, quarantined, new station-hours
    and corrections of hours already in the rental history."""
    lines = tables.load(spark, base_dir, tables.FEED_LINES)
    stations = tables.load(spark, base_dir, tables.STATIONS)
    per_upload = (feed.classify_lines(lines).groupBy("upload_id").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_kind") == "data", 1)).alias("data_lines")))
    valid = feed.valid_records(feed.validate(lines, stations))
    known_hours = (tables.load(spark, base_dir, tables.RENTALS)
                   .select("station_id", "datetime").distinct()
                   .withColumn("_seen", F.lit(True)))
    classified = valid.join(known_hours, ["station_id", "datetime"], "left")
    per_valid = classified.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count(F.when(F.col("_seen").isNull(), 1)).alias("new_hours"),
        F.count(F.when(F.col("_seen"), 1)).alias("corrections"))
    out = per_upload.join(per_valid, "upload_id", "left")
    valid_lines = F.coalesce(F.col("valid_lines"), F.lit(0)).cast("bigint")
    return out.select(
        "upload_id", "received_at", "lines", "data_lines",
        valid_lines.alias("valid_lines"),
        (F.col("data_lines") - valid_lines).alias("quarantined_lines"),
        F.coalesce(F.col("new_hours"), F.lit(0)).cast("bigint").alias("new_hours"),
        F.coalesce(F.col("corrections"), F.lit(0)).cast("bigint").alias("corrections"))


# DuckDB: every data line with its first failed check (NULL when valid) and
# typed values.  Checks in order: field count, datetime, station, codes,
# numbers, counts.
_VALIDATED_SQL = r"""
WITH l AS (
  SELECT upload_id, line_no, received_at, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS clean
  FROM feed_lines),
k AS (
  SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN trim(clean) = '' THEN 'empty'
                 ELSE 'data' END AS kind,
         list_transform(string_split(clean, ','), lambda x: trim(x)) AS f
  FROM l),
d AS (SELECT * FROM k WHERE kind = 'data'),
c AS (
  SELECT d.*,
    len(f) = 13 AS ok_fields,
    coalesce(regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00:00')
             AND strftime(try_strptime(substr(f[1], 1, 10), '%Y-%m-%d'), '%Y-%m-%d')
                 = substr(f[1], 1, 10)
             AND TRY_CAST(substr(f[1], 12, 2) AS INTEGER) < 24, false) AS ok_time,
    coalesce(regexp_full_match(f[2], '-?[0-9]+')
             AND TRY_CAST(f[2] AS BIGINT) IN (SELECT station_id FROM stations), false) AS ok_station,
    coalesce(regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS INTEGER) BETWEEN 1 AND 4
             AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS INTEGER) BETWEEN 0 AND 1
             AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[5] AS INTEGER) BETWEEN 0 AND 1
             AND regexp_full_match(f[6], '[0-9]+') AND TRY_CAST(f[6] AS INTEGER) BETWEEN 1 AND 4,
             false) AS ok_code,
    coalesce((f[7] = 'NA' OR regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?'))
             AND (f[8] = 'NA' OR regexp_full_match(f[8], '-?[0-9]+(\.[0-9]+)?'))
             AND (f[9] = 'NA' OR regexp_full_match(f[9], '-?[0-9]+(\.[0-9]+)?'))
             AND (f[10] = 'NA' OR regexp_full_match(f[10], '-?[0-9]+(\.[0-9]+)?')), false) AS ok_num,
    coalesce(regexp_full_match(f[11], '[0-9]+') AND regexp_full_match(f[12], '[0-9]+')
             AND regexp_full_match(f[13], '[0-9]+')
             AND TRY_CAST(f[11] AS BIGINT) + TRY_CAST(f[12] AS BIGINT) = TRY_CAST(f[13] AS BIGINT),
             false) AS ok_counts
  FROM d),
v AS (
  SELECT *, CASE WHEN NOT ok_fields THEN 'field_count' WHEN NOT ok_time THEN 'datetime'
                 WHEN NOT ok_station THEN 'station' WHEN NOT ok_code THEN 'code'
                 WHEN NOT ok_num THEN 'number' WHEN NOT ok_counts THEN 'counts' END AS reason
  FROM c)
"""

FEED_CSV_PARSE_SQL = _VALIDATED_SQL + """
SELECT upload_id, line_no, received_at,
       CAST(strptime(f[1], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS datetime,
       CAST(f[2] AS BIGINT) AS station_id, CAST(f[3] AS INTEGER) AS season,
       CAST(f[4] AS INTEGER) AS holiday, CAST(f[5] AS INTEGER) AS workingday,
       CAST(f[6] AS INTEGER) AS weather,
       CASE WHEN f[7] <> 'NA' THEN CAST(f[7] AS DOUBLE) END AS temp,
       CASE WHEN f[8] <> 'NA' THEN CAST(f[8] AS DOUBLE) END AS atemp,
       CASE WHEN f[9] <> 'NA' THEN CAST(f[9] AS DOUBLE) END AS humidity,
       CASE WHEN f[10] <> 'NA' THEN CAST(f[10] AS DOUBLE) END AS windspeed,
       CAST(f[11] AS BIGINT) AS casual, CAST(f[12] AS BIGINT) AS registered,
       CAST(f[13] AS BIGINT) AS "count"
FROM v WHERE reason IS NULL
"""

FEED_QUARANTINE_SQL = _VALIDATED_SQL + """
SELECT upload_id, line_no, received_at, line, reason FROM v WHERE reason IS NOT NULL
"""

FEED_UPLOAD_SUMMARY_SQL = _VALIDATED_SQL + """
, per AS (SELECT upload_id, max(received_at) AS received_at, count(*) AS lines,
                 count(*) FILTER (WHERE kind = 'data') AS data_lines FROM k GROUP BY 1),
ok AS (
  SELECT v.upload_id, EXISTS (SELECT 1 FROM hourly_rentals r
                              WHERE r.station_id = CAST(v.f[2] AS BIGINT)
                                AND r.datetime = strptime(v.f[1], '%Y-%m-%d %H:%M:%S')) AS seen
  FROM v WHERE reason IS NULL),
pv AS (SELECT upload_id, count(*) AS valid_lines, count(*) FILTER (WHERE NOT seen) AS new_hours,
              count(*) FILTER (WHERE seen) AS corrections FROM ok GROUP BY 1)
SELECT per.upload_id, received_at, lines, data_lines, coalesce(valid_lines, 0) AS valid_lines,
       data_lines - coalesce(valid_lines, 0) AS quarantined_lines,
       coalesce(new_hours, 0) AS new_hours, coalesce(corrections, 0) AS corrections
FROM per LEFT JOIN pv USING (upload_id)
"""

RENTAL_HISTORY_UPSERT_SQL = """
WITH rec AS (""" + FEED_CSV_PARSE_SQL + """),
cand AS (
  SELECT station_id, datetime, system_id, season, holiday, workingday, weather, temp, atemp,
         humidity, windspeed, casual, registered, "count", loaded_at AS arrived_at,
         'history' AS source, rec_id, CAST(NULL AS BIGINT) AS upload_id,
         CAST(NULL AS INTEGER) AS line_no
  FROM hourly_rentals
  UNION ALL
  SELECT rec.station_id, datetime, s.system_id, season, holiday, workingday, weather, temp,
         atemp, humidity, windspeed, casual, registered, "count", received_at, 'feed', NULL,
         upload_id, line_no
  FROM rec JOIN stations s USING (station_id))
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, datetime
                               ORDER BY arrived_at DESC, (source = 'feed') DESC,
                                        upload_id DESC NULLS LAST, line_no DESC NULLS LAST,
                                        rec_id DESC NULLS LAST) AS rn
  FROM cand) WHERE rn = 1
"""
