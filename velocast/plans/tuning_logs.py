"""Jobs over cross-validation logs: summaries per candidate, tuning curves,
best candidates, a leaderboard of model families and a completeness check.

A log holds one row per run, candidate, fold and metric; a result logged twice
is two identical rows, so every job first keeps one row per result key.  All
groupings are keyed by run and candidate, never by a single global key, and the
only windows run over tables already aggregated to one row per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.sources import tables

RESULT_KEY = ["run_id", "candidate", "fold", "metric"]
PARAMS = ["penalty", "mixture", "tree_depth", "cost_complexity", "min_n", "mtry",
          "learn_rate", "hidden_units"]


def results(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (run, candidate, fold, metric)."""
    return tables.load(spark, base_dir, tables.CV_METRICS).dropDuplicates(RESULT_KEY)


def _candidate_fields():
    """Model and parameters, identical within a candidate."""
    return [F.max("model").alias("model"), *[F.max(p).alias(p) for p in PARAMS]]


def summarise(res: DataFrame) -> DataFrame:
    """Mean, number of non-NULL folds and standard error per candidate and metric."""
    n = F.count("estimate")
    return res.groupBy("run_id", "candidate", "metric").agg(
        *_candidate_fields(),
        n.alias("n"),
        F.avg("estimate").alias("mean"),
        F.when(n >= 2, F.stddev_samp("estimate") / F.sqrt(n)).alias("std_err"))


def collect_cv_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, candidate and metric: mean over folds, folds and standard error."""
    out = summarise(results(spark, base_dir))
    return out.select("run_id", "candidate", "metric", "model", *PARAMS, "n", "mean", "std_err")


_DEDUP_SQL = "SELECT DISTINCT * FROM cv_metrics"

COLLECT_CV_METRICS_SQL = f"""
WITH r AS ({_DEDUP_SQL})
SELECT run_id, candidate, metric, max(model) AS model, max(penalty) AS penalty,
       max(mixture) AS mixture, max(tree_depth) AS tree_depth,
       max(cost_complexity) AS cost_complexity, max(min_n) AS min_n, max(mtry) AS mtry,
       max(learn_rate) AS learn_rate, max(hidden_units) AS hidden_units,
       count(estimate) AS n, avg(estimate) AS mean,
       CASE WHEN count(estimate) >= 2 THEN stddev_samp(estimate) / sqrt(count(estimate)) END
         AS std_err
FROM r GROUP BY run_id, candidate, metric
"""


def penalty_tuning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean held-out RMSE against penalty, one series per mixture and run."""
    res = results(spark, base_dir).where(
        (F.col("model") == "elastic_net") & (F.col("metric") == "rmse"))
    return (res.groupBy("run_id", "mixture", "penalty")
            .agg(F.count("estimate").alias("folds"), F.avg("estimate").alias("mean_rmse"))
            .orderBy("run_id", "mixture", "penalty"))


PENALTY_TUNING_CURVE_SQL = f"""
WITH r AS ({_DEDUP_SQL})
SELECT run_id, mixture, penalty, count(estimate) AS folds, avg(estimate) AS mean_rmse
FROM r WHERE model = 'elastic_net' AND metric = 'rmse'
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def _rmse_per_candidate(res: DataFrame) -> DataFrame:
    rmse = res.where(F.col("metric") == "rmse")
    return (rmse.groupBy("run_id", "candidate")
            .agg(*_candidate_fields(), F.count("estimate").alias("folds"),
                 F.avg("estimate").alias("mean_rmse"))
            .where(F.col("folds") > 0))


def select_best_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the candidate with the lowest mean RMSE (ties to the first name)."""
    per = _rmse_per_candidate(results(spark, base_dir))
    fields = ["model", "candidate", *PARAMS, "folds", "mean_rmse"]
    best = per.groupBy("run_id").agg(
        F.min_by(F.struct(*fields), F.struct("mean_rmse", "candidate")).alias("_b"))
    return best.select("run_id", *[F.col(f"_b.{f}").alias(f) for f in fields])


SELECT_BEST_CANDIDATE_SQL = f"""
WITH r AS ({_DEDUP_SQL}),
per AS (
  SELECT run_id, candidate, max(model) AS model, max(penalty) AS penalty,
         max(mixture) AS mixture, max(tree_depth) AS tree_depth,
         max(cost_complexity) AS cost_complexity, max(min_n) AS min_n, max(mtry) AS mtry,
         max(learn_rate) AS learn_rate, max(hidden_units) AS hidden_units,
         count(estimate) AS folds, avg(estimate) AS mean_rmse
  FROM r WHERE metric = 'rmse' GROUP BY 1, 2 HAVING count(estimate) > 0)
SELECT run_id, model, candidate, penalty, mixture, tree_depth, cost_complexity, min_n, mtry,
       learn_rate, hidden_units, folds, mean_rmse
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mean_rmse, candidate) AS rn
      FROM per) WHERE rn = 1
"""


def model_family_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best fully cross-validated candidate of each model family, ranked."""
    res = results(spark, base_dir)
    run_folds = res.groupBy("run_id").agg(F.countDistinct("fold").alias("_run_folds"))
    ok = res.where((F.col("metric") == "rmse") & F.col("estimate").isNotNull())
    per = ok.groupBy("run_id", "candidate").agg(
        F.max("model").alias("model"), F.countDistinct("fold").alias("_folds"),
        F.avg("estimate").alias("mean_rmse"))
    complete = (per.join(run_folds, "run_id")
                .where(F.col("_folds") == F.col("_run_folds")))
    best = complete.groupBy("model").agg(
        F.min_by(F.struct("run_id", "candidate", "mean_rmse"),
                 F.struct("mean_rmse", "run_id", "candidate")).alias("_b"),
        F.count(F.lit(1)).alias("candidates"))
    # One row per model family: the ranking window sorts a handful of rows.
    rank = F.rank().over(Window.orderBy(F.col("_b.mean_rmse")))
    return best.select("model", F.col("_b.run_id").alias("run_id"),
                       F.col("_b.candidate").alias("candidate"),
                       F.col("_b.mean_rmse").alias("best_rmse"), "candidates",
                       rank.cast("int").alias("rank"))


MODEL_FAMILY_LEADERBOARD_SQL = f"""
WITH r AS ({_DEDUP_SQL}),
run_folds AS (SELECT run_id, count(DISTINCT fold) AS nf FROM r GROUP BY 1),
per AS (
  SELECT run_id, candidate, max(model) AS model, count(DISTINCT fold) AS nf,
         avg(estimate) AS mean_rmse
  FROM r WHERE metric = 'rmse' AND estimate IS NOT NULL GROUP BY 1, 2),
complete AS (SELECT per.* FROM per JOIN run_folds USING (run_id) WHERE per.nf = run_folds.nf),
best AS (
  SELECT model, run_id, candidate, mean_rmse AS best_rmse,
         count(*) OVER (PARTITION BY model) AS candidates,
         row_number() OVER (PARTITION BY model ORDER BY mean_rmse, run_id, candidate) AS rn
  FROM complete)
SELECT model, run_id, candidate, best_rmse, candidates,
       CAST(rank() OVER (ORDER BY best_rmse) AS INTEGER) AS rank
FROM best WHERE rn = 1
"""


def tuning_run_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: expected versus present results, repeated rows, NULL estimates."""
    raw = tables.load(spark, base_dir, tables.CV_METRICS)
    per_raw = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows"))
    res = raw.dropDuplicates(RESULT_KEY)
    per = res.groupBy("run_id").agg(
        F.max("model").alias("model"),
        F.countDistinct("candidate").alias("candidates"),
        F.countDistinct("fold").alias("folds"),
        F.countDistinct("metric").alias("metrics"),
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("estimate").isNull(), 1)).alias("null_estimates"))
    expected = F.col("candidates") * F.col("folds") * F.col("metrics")
    return per.join(per_raw, "run_id").select(
        "run_id", "model", "candidates", "folds", "metrics", expected.alias("expected"),
        "present", (expected - F.col("present")).alias("missing"),
        (F.col("_rows") - F.col("present")).alias("repeated_rows"), "null_estimates",
        (expected == F.col("present")).alias("complete"))


TUNING_RUN_COMPLETENESS_SQL = """
WITH raw AS (SELECT run_id, count(*) AS n_rows FROM cv_metrics GROUP BY 1),
r AS (SELECT DISTINCT * FROM cv_metrics),
per AS (
  SELECT run_id, max(model) AS model, count(DISTINCT candidate) AS candidates,
         count(DISTINCT fold) AS folds, count(DISTINCT metric) AS metrics,
         count(*) AS present, count(*) FILTER (WHERE estimate IS NULL) AS null_estimates
  FROM r GROUP BY 1)
SELECT run_id, model, candidates, folds, metrics, candidates * folds * metrics AS expected,
       present, candidates * folds * metrics - present AS missing,
       n_rows - present AS repeated_rows, null_estimates,
       candidates * folds * metrics = present AS complete
FROM per JOIN raw USING (run_id)
"""
