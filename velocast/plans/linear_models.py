"""Linear, Poisson and penalised models of hourly rentals: coefficient
tables, residual profiles, forecasts and cross-validation.

Every fit runs on Gram statistics (``operators.gram``): the training rows
are reduced on the executors to small matrices, so the driver solves p-by-p
systems whatever the row count.  Training sets are written to the session's
checkpoint folder before iterative or multi-pass fits, which cuts their
lineage (the history deduplication shuffle runs once) and survives lost
executors.  Scoring is a projection of the fitted expressions over the
distinct requests: no shuffle beyond removing repeated requests.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions import calendar as cal
from velocast.functions import targets
from velocast.operators import crossval, gram, linear
from velocast.operators.design import Categorical, FittedRecipe, Recipe, fit_standardizer
from velocast.operators.resample import DEFAULT_SEED, fold_of, regression_metric_aggs
from velocast.plans import common, recipes
from velocast.session import materialize

# Fixed elastic-net presets: name -> (penalty, mixture).
ELASTIC_NET_PRESETS = {
    "A": (0.05, 0.5),
    "B": (0.06053913, 0.0),
    "C": (0.00056459, 1.0),
    "D": (0.001028867, 0.5),
    "E": (0.0015, 0.85),
}

COEF_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("estimate", T.DoubleType()), T.StructField("aliased", T.BooleanType())])

_prepared = common.prepared


def _log_train(spark: SparkSession, base_dir: str, recipe: Recipe) -> DataFrame:
    return _prepared(common.log_training(spark, base_dir, recipe))


def _columns(fitted: FittedRecipe) -> tuple[list[str], list[Column]]:
    terms = fitted.terms()
    return [n for n, _ in terms], [c for _, c in terms]


def _coef_frame(spark: SparkSession, fit: linear.LinearFit) -> DataFrame:
    rows = [(t, i + 1, est, al) for i, (t, est, al) in enumerate(fit.estimates())]
    return spark.createDataFrame(rows, COEF_SCHEMA)


# ------------------------------------------------------------------ OLS

def calendar_log_ols(spark: SparkSession, base_dir: str):
    recipe = recipes.calendar()
    train = _log_train(spark, base_dir, recipe)
    fitted = recipe.fit(train)
    fit = common.fit_linear(train, fitted, targets.log_target("count"))[0]
    return train, fitted, fit


def ols_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients of ln(count) on the calendar design; terms
    that are linear combinations of earlier ones are marked aliased."""
    _, _, fit = calendar_log_ols(spark, base_dir)
    return _coef_frame(spark, fit)


def calendar_ols_residual_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample residuals of the calendar log model by working day and hour."""
    train, fitted, fit = calendar_log_ols(spark, base_dir)
    _, cols = _columns(fitted)
    resid = targets.log_target("count") - fit.predict(cols)
    return (train.select("workingday", cal.hour("datetime").alias("hour"), resid.alias("_r"))
            .groupBy("workingday", "hour").agg(
                F.count(F.lit(1)).alias("rows"), F.avg("_r").alias("mean_residual"),
                F.sqrt(F.avg(F.col("_r") * F.col("_r"))).alias("rmse")))


# -------------------------------------------------------------- Poisson

def poisson_fit(train: DataFrame, fitted: FittedRecipe, y: str = "count",
                max_iter: int = 50, tol: float = 1e-9) -> linear.LinearFit:
    """Poisson log-link maximum likelihood by iteratively reweighted least
    squares; each iteration is one weighted Gram pass.  Iteration stops when
    no term's contribution to the linear predictor (coefficient change times
    the term's spread) moves by more than ``tol``.  Aliased terms are fixed
    from the unweighted design.  A fit that has not converged after
    ``max_iter`` passes is an error."""
    names, cols = _columns(fitted)
    shift = gram.centres(train, cols)
    yv = F.col(y).cast("double")
    st0 = gram.collect_grams(train, cols, yv, shift=shift)[0]
    _, _, cxx0, _, _ = linear.centred(st0)
    aliased = linear.alias_pattern(cxx0)
    # Spread of each term, so that a coefficient change is judged by how much
    # it moves the linear predictor.
    spread = np.sqrt(np.clip(np.diag(cxx0), 0.0, None) / max(st0.n, 1.0))
    eta = F.ln(yv + F.lit(0.1))
    fit = None
    for _ in range(max_iter):
        mu = F.exp(eta)
        z = eta + (yv - mu) / mu
        stats = gram.collect_grams(train, cols, z, weight=mu, shift=shift)[0]
        new = linear.ols(stats, names, np.asarray(shift), aliased=aliased)
        if fit is not None:
            moved = np.abs(np.where(aliased, 0.0, new.coef - fit.coef)) * spread
            if np.max(moved, initial=0.0) <= tol and abs(new.base - fit.base) <= tol:
                return new
        fit = new
        eta = fit.predict(cols)
    raise RuntimeError(f"the Poisson fit has not converged after {max_iter} passes")


def _poisson(spark: SparkSession, base_dir: str):
    recipe = recipes.raw()
    train = _prepared(common.complete(common.current(spark, base_dir), recipe))
    fitted = recipe.fit(train)
    return fitted, poisson_fit(train, fitted)


def poisson_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum-likelihood coefficients of a log-link Poisson model of count."""
    _, fit = _poisson(spark, base_dir)
    return _coef_frame(spark, fit)


def raw_poisson_forecast(spark: SparkSession, base_dir: str,
                         output: str | None = None) -> DataFrame:
    """Expected rentals exp(linear predictor) of every requested hour."""
    fitted, fit = _poisson(spark, base_dir)
    req = common.requests(spark, base_dir)
    out = common.forecast_table(req, F.exp(common.score(req, fitted, fit)))
    return common.maybe_write(out, output)


# ----------------------------------------------------- component forecast

def component_ols_forecast(spark: SparkSession, base_dir: str,
                           output: str | None = None) -> DataFrame:
    """Casual and registered rentals forecast separately on the offset-log
    scale, each inverted (offset removed once, floored at zero) and summed."""
    recipe = recipes.tree_year()
    cur = common.current(spark, base_dir)
    train = _prepared(cur.where(recipe.inputs_present() & F.col("casual").isNotNull()
                                & F.col("registered").isNotNull()))
    fitted = recipe.fit(train)
    fits = {c: common.fit_linear(train, fitted, targets.offset_log_target(c))[0]
            for c in ("casual", "registered")}
    req = common.requests(spark, base_dir)

    def part(c: str) -> Column:
        back = targets.inverse_target(common.score(req, fitted, fits[c]),
                                      targets.COMPONENT_OFFSET)
        return targets.clamp_zero(back)

    out = req.select("request_id", cal.format_time("datetime").alias("datetime"),
                     part("casual").alias("casual_pred"), part("registered").alias("registered_pred"))
    out = out.withColumn("count", F.col("casual_pred") + F.col("registered_pred"))
    if output:
        common.maybe_write(out.select("request_id", "datetime", "count"), output)
    return out


# ------------------------------------------------------ per-station models

def _station_solver(names: list[str], shift: np.ndarray, factor_terms: dict):
    def solve(key, stats, extras):
        import pandas as pd
        st = stats[(0,)]
        fit = linear.ols(st, names, shift)
        b = np.where(fit.aliased, 0.0, fit.coef)
        present = []
        for factor, levels in factor_terms.items():
            counts = {}
            rest = st.n
            for lv, j in levels:
                if j is not None:
                    counts[lv] = st.sx[j] + st.n * shift[j]
                    rest -= counts[lv]
            for lv, j in levels:
                c = rest if j is None else counts[lv]
                if c > 0.5:
                    present.append(f"{factor}={lv}")
        return pd.DataFrame({"station_id": [key[0]], "base": [float(fit.base)],
                             "coef": [b.tolist()], "center": [fit.center.tolist()],
                             "present": [present]})
    return solve


def per_station_log_ols_forecast(spark: SparkSession, base_dir: str,
                                 output: str | None = None) -> DataFrame:
    """One least-squares model of ln(count) per station, each scoring only its
    own station's requests.

    All stations share one term list; a level a station never saw is an
    all-zero column there, dropped as aliased, which leaves that station's
    fitted values equal to a fit on its own levels.  Stations' Gram matrices
    are summed by a shuffle keyed by station and solved in parallel tasks;
    the model table (one row per station) is joined to the requests by
    station id."""
    recipe = recipes.station()
    train = _log_train(spark, base_dir, recipe)
    fitted = recipe.fit(train)
    names, cols = _columns(fitted)
    shift = np.asarray(gram.centres(train, cols))
    factor_terms = {}
    j = 0
    for f in recipe.features:
        if isinstance(f, Categorical):
            lv = fitted.levels[f.name]
            entries = [(lv[0], None)]
            for level in lv[1:]:
                entries.append((level, j))
                j += 1
            factor_terms[f.name] = entries
        else:
            j += 1
    g = gram.gram_table(train, cols, targets.log_target("count"),
                        group=[F.col("station_id"), F.lit(0)], shift=shift.tolist())
    models = gram.solve_per_group(
        g, len(cols), ["_g0"], _station_solver(names, shift, factor_terms),
        "station_id bigint, base double, coef array<double>, center array<double>, "
        "present array<string>")
    models = materialize(models)
    req = common.requests(spark, base_dir)
    scored = req.join(models, "station_id", "left")
    pred = F.col("base")
    for i, c in enumerate(cols):
        pred = pred + F.get(F.col("coef"), i) * (c - F.get(F.col("center"), i))
    known = recipe.inputs_present() & F.col("base").isNotNull()
    for f in recipe.categoricals:
        token = F.concat(F.lit(f"{f.name}="), f.expr.cast("string"))
        known = known & F.array_contains(F.col("present"), token)
    out = common.forecast_table(scored, F.exp(F.when(known, pred)))
    return common.maybe_write(out, output)


# ------------------------------------------------------ dense / penalised

def _dense_train(spark: SparkSession, base_dir: str, recipe: Recipe) -> DataFrame:
    return _log_train(spark, base_dir, recipe)


def normalization_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training mean and sample standard deviation of the 40 dense terms."""
    recipe = recipes.dense()
    train = _dense_train(spark, base_dir, recipe)
    fitted = recipe.fit(train)
    std = fit_standardizer(train, fitted.terms())
    rows = [(n, i + 1, float(m), float(s), std.rows)
            for i, (n, m, s) in enumerate(zip(std.names, std.mean, std.sd))]
    schema = "term string, position int, mean double, sd double, rows bigint"
    return spark.createDataFrame(rows, schema)


def dense_design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised dense terms of every distinct request, one row per term."""
    recipe = recipes.dense()
    train = _dense_train(spark, base_dir, recipe)
    fitted = recipe.fit(train)
    terms = fitted.terms()
    std = fit_standardizer(train, terms)
    scaled = std.apply(terms)
    req = common.requests(spark, base_dir)
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("term"), e.cast("double").alias("value"))
                                for n, e in scaled])).alias("_c")
    return req.select("request_id", cells).select("request_id", "_c.term", "_c.value")


def _problem(train: DataFrame, fitted: FittedRecipe, group: Column | None = None):
    names, cols = _columns(fitted)
    shift = gram.centres(train, cols)
    stats = gram.collect_grams(train, cols, targets.log_target("count"), group=group, shift=shift)
    return names, cols, np.asarray(shift), stats


def _preset_fits(spark: SparkSession, base_dir: str):
    recipe = recipes.dense()
    train = _dense_train(spark, base_dir, recipe)
    fitted = recipe.fit(train)
    names, cols, shift, stats = _problem(train, fitted)
    pr = linear.standardise(stats[0], shift)
    keys = list(ELASTIC_NET_PRESETS)
    pens = np.array([ELASTIC_NET_PRESETS[k][0] for k in keys])
    mixes = np.array([ELASTIC_NET_PRESETS[k][1] for k in keys])
    slopes = linear.elastic_net_many([pr] * len(keys), pens, mixes)
    return fitted, names, cols, pr, dict(zip(keys, slopes))


def elastic_net_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and standardised slopes of the five fixed elastic-net presets."""
    _, names, _, pr, slopes = _preset_fits(spark, base_dir)
    rows = []
    for key, b in slopes.items():
        rows.append((key, "intercept", float(pr.ybar)))
        rows += [(key, n, float(v)) for n, v in zip(names, b)]
    return spark.createDataFrame(rows, "preset string, term string, estimate double")


def elastic_net_preset_forecasts(spark: SparkSession, base_dir: str,
                                 output: str | None = None) -> DataFrame:
    """exp of each preset's fitted log rentals for every distinct request."""
    fitted, names, cols, pr, slopes = _preset_fits(spark, base_dir)
    req = common.requests(spark, base_dir)
    known = fitted.known()
    per = [F.struct(F.lit(k).alias("preset"),
                    F.exp(F.when(known, linear.standard_fit(pr, b, names).predict(cols)))
                    .alias("count"))
           for k, b in slopes.items()]
    out = req.select("request_id", cal.format_time("datetime").alias("datetime"),
                     F.explode(F.array(*per)).alias("_p"))
    out = out.select("request_id", "_p.preset", "datetime", "_p.count")
    if output:
        common.maybe_write(out, output)
    return out


# ------------------------------------------------------- cross-validation

GRID_FOLDS = 10


def elastic_net_grid(levels: int = 10) -> list[tuple[float, float]]:
    """(penalty, mixture) pairs: penalties 10^-10..10^0 evenly spaced in log10,
    mixtures 0..1 evenly spaced; ordered by penalty, then mixture."""
    pens = 10.0 ** np.linspace(-10.0, 0.0, levels)
    mixes = np.linspace(0.0, 1.0, levels)
    return [(float(p), float(m)) for p in pens for m in mixes]


def _fold_setup(spark: SparkSession, base_dir: str, recipe: Recipe, v: int):
    train = _log_train(spark, base_dir, recipe)
    train = train.withColumn("fold", fold_of("rec_id", v, DEFAULT_SEED))
    fitted = recipe.fit(train)
    names, cols, shift, per_fold = _problem(train, fitted, group=F.col("fold"))
    fs = crossval.fold_stats(per_fold, len(cols))
    return train, fitted, names, cols, shift, fs


def _grid_fits(fs: crossval.FoldStats, shift, names, grid):
    folds = list(fs.folds)
    problems, pens, mixes, index = [], [], [], []
    for k in folds:
        pr = linear.standardise(fs.training(k), shift)
        for c, (lam, alpha) in enumerate(grid):
            problems.append(pr)
            pens.append(lam)
            mixes.append(alpha)
            index.append((k, c))
    slopes = linear.elastic_net_many(problems, np.array(pens), np.array(mixes))
    fits: dict[int, list] = {k: [None] * len(grid) for k in folds}
    for (k, c), pr, b in zip(index, problems, slopes):
        fits[k][c] = linear.standard_fit(pr, b, names)
    return fits


def _grid_metrics(spark: SparkSession, base_dir: str):
    recipe = recipes.dense_working_hour()
    train, fitted, names, cols, shift, fs = _fold_setup(spark, base_dir, recipe, GRID_FOLDS)
    grid = elastic_net_grid()
    fits = _grid_fits(fs, shift, names, grid)
    scorers = {k: crossval.scorer_from_fits(f) for k, f in fits.items()}
    sums = crossval.heldout_error_sums(train, cols, targets.log_target("count"),
                                       F.col("fold"), scorers)
    metrics = crossval.metrics_from_sums(sums)
    grid_df = spark.createDataFrame([(i, p, m) for i, (p, m) in enumerate(grid)],
                                    "candidate int, penalty double, mixture double")
    wide = metrics.join(F.broadcast(grid_df), "candidate")
    heldout = (crossval.heldout_candidate_predictions(
        train.select("*", targets.log_target("count").alias("label")),
        ["rec_id", "fold", "label"], cols, F.col("fold"), scorers)
        .select("rec_id", F.col("fold").cast("int").alias("fold"), "label",
                F.posexplode("_preds").alias("candidate", "prediction"))
        .join(F.broadcast(grid_df), "candidate"))
    return recipe, train, fitted, names, cols, shift, fs, grid, wide, heldout


def _long(wide: DataFrame, keys: list[str]) -> DataFrame:
    return wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("estimate"))
        for m in ("rmse", "mae", "rsq")])).alias("_m")).select(*keys, "_m.metric", "_m.estimate")


def elastic_net_grid_cv_metrics(spark: SparkSession, base_dir: str,
                                heldout_output: str | None = None) -> DataFrame:
    """RMSE, MAE and squared correlation of the 100-candidate elastic-net grid
    on each of ten key-derived folds, feature scaling refitted per fold.  With
    ``heldout_output``, every record's held-out prediction from every
    candidate is written there too, for stacking."""
    *_, wide, heldout = _grid_metrics(spark, base_dir)
    if heldout_output:
        heldout.write.parquet(heldout_output)
    return _long(wide, ["penalty", "mixture", "fold"])


def tuned_elastic_net_forecast(spark: SparkSession, base_dir: str,
                               output: str | None = None,
                               tuning_output: str | None = None) -> DataFrame:
    """Pick penalty and mixture by ten-fold RMSE, refit on all rows, forecast."""
    recipe, train, fitted, names, cols, shift, fs, grid, wide, _ = _grid_metrics(spark, base_dir)
    tuning = materialize(_long(wide, ["candidate", "penalty", "mixture", "fold"]))
    if tuning_output:
        tuning.write.parquet(tuning_output)
    means = (tuning.where(F.col("metric") == "rmse").groupBy("candidate", "penalty", "mixture")
             .agg(F.avg("estimate").alias("mean_rmse")))
    best = means.orderBy("mean_rmse", "penalty", "mixture").first()
    pr = linear.standardise(fs.total, shift)
    slope = linear.elastic_net_many([pr], np.array([best["penalty"]]),
                                    np.array([best["mixture"]]))[0]
    fit = linear.standard_fit(pr, slope, names)
    req = common.requests(spark, base_dir)
    out = common.forecast_table(req, F.exp(common.score(req, fitted, fit)))
    return common.maybe_write(out, output)


def _oof(spark: SparkSession, base_dir: str):
    """Calendar OLS fitted without each fold; rows of a fold with a level its
    training part lacks are left unscored."""
    recipe = recipes.calendar()
    train, fitted, names, cols, shift, fs = _fold_setup(spark, base_dir, recipe, GRID_FOLDS)
    factor_index = []
    j = 0
    for f in recipe.features:
        if isinstance(f, Categorical):
            lv = fitted.levels[f.name]
            factor_index.append((f, lv, list(range(j, j + len(lv) - 1))))
            j += len(lv) - 1
        else:
            j += 1
    unknown = F.lit(False)
    scorers = {}
    for k in fs.folds:
        st = fs.training(k)
        scorers[k] = crossval.scorer_from_fits([linear.ols(st, names, shift)])
        for f, lv, idx in factor_index:
            counts = [st.sx[i] + st.n * shift[i] for i in idx]
            missing = [lv[0]] if st.n - sum(counts) < 0.5 else []
            missing += [level for level, c in zip(lv[1:], counts) if c < 0.5]
            if missing:
                unknown = unknown | ((F.col("fold") == k) & f.expr.isin(*missing))
    rows = train.select("*", targets.log_target("count").alias("label"),
                        unknown.alias("_unknown"))
    scored = crossval.heldout_predictions(rows, ["rec_id", "fold", "label", "_unknown"], cols,
                                          F.col("fold"), scorers)
    return scored.select("rec_id", F.col("fold").cast("int").alias("fold"), "label",
                         F.when(~F.col("_unknown"), F.col("prediction")).alias("prediction"))


def ols_out_of_fold_predictions(spark: SparkSession, base_dir: str,
                                output: str | None = None) -> DataFrame:
    """Held-out prediction of every training record from the calendar OLS fitted
    without its fold; persisted to the checkpoint folder (or ``output``)."""
    out = _oof(spark, base_dir)
    if output:
        out.write.parquet(output)
        return spark.read.parquet(output)
    return materialize(out)


def ols_resample_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fold: rows, unscored rows, RMSE, MAE and squared correlation."""
    oof = _oof(spark, base_dir)
    m = oof.groupBy("fold").agg(
        F.count(F.lit(1)).alias("_all"), *regression_metric_aggs("label", "prediction"))
    return m.select("fold", F.col("_all").alias("rows"),
                    (F.col("_all") - F.col("rows")).alias("unscored"), "rmse", "mae", "rsq")


def penalty_path_cv(spark: SparkSession, base_dir: str,
                    mixtures: tuple[float, ...] = (0.0, 1.0, 0.5), n_lambda: int = 100,
                    min_ratio: float = 1e-4) -> DataFrame:
    """Cross-validated mean squared error along a data-driven penalty path.

    For each mixture the path runs from the smallest penalty that zeroes every
    slope on the whole training set (mixture 0 uses 0.001 in its place) down
    to ``min_ratio`` times it, log-spaced.  Ten key-derived folds; each fold's
    fit standardises by its own training part and its held-out squared error
    comes from the fold's Gram sums, so the whole path costs one pass over
    the rows.  ``is_min`` marks the penalty with the lowest mean error and
    ``is_1se`` the largest penalty within one standard error of it.
    """
    recipe = recipes.dense()
    _, _, names, cols, shift, fs = _fold_setup(spark, base_dir, recipe, GRID_FOLDS)
    full = linear.standardise(fs.total, shift)
    folds = list(fs.folds)
    out = []
    for alpha in mixtures:
        lam_max = float(np.max(np.abs(full.c)) / full.n / max(alpha, 1e-3))
        path = lam_max * min_ratio ** (np.arange(n_lambda) / (n_lambda - 1))
        problems, pens, mixes, index = [], [], [], []
        for k in folds:
            pr = linear.standardise(fs.training(k), shift)
            for i, lam in enumerate(path):
                problems.append(pr)
                pens.append(lam)
                mixes.append(alpha)
                index.append((k, i))
        slopes = linear.elastic_net_many(problems, np.array(pens), np.array(mixes))
        mse = np.zeros((len(folds), n_lambda))
        weights = np.array([fs.folds[k].n for k in folds])
        for (k, i), pr, b in zip(index, problems, slopes):
            fit = linear.standard_fit(pr, b, names)
            mse[folds.index(k), i] = linear.sse(fs.folds[k], fit, shift) / fs.folds[k].n
        cvm = weights @ mse / weights.sum()
        cvsd = np.sqrt((weights @ (mse - cvm) ** 2) / weights.sum() / (len(folds) - 1))
        i_min = int(np.where(cvm <= cvm.min())[0][0])
        limit = cvm[i_min] + cvsd[i_min]
        i_1se = int(np.where(cvm <= limit)[0][0])
        full_slopes = linear.elastic_net_many([full] * n_lambda, path, np.full(n_lambda, alpha))
        for i, lam in enumerate(path):
            out.append((float(alpha), i + 1, float(lam), len(folds), float(cvm[i]),
                        float(cvsd[i]), int(np.sum(np.abs(full_slopes[i]) > 0)),
                        i == i_min, i == i_1se))
    schema = ("mixture double, position int, penalty double, folds int, mean_mse double, "
              "std_err double, nonzero int, is_min boolean, is_1se boolean")
    return spark.createDataFrame(out, schema)


# ------------------------------------------------------ DuckDB statements

def _dense_terms_sql() -> list[tuple[str, str]]:
    """(term, DuckDB expression) of the 40 dense terms, in order: indicators of
    every level above the lowest, then the four measures.  DuckDB numbers
    weekdays from 0 (Sunday), so 1 is added."""
    w3 = "(CASE WHEN weather = 4 THEN 3 ELSE weather END)"
    terms = [(f"season_{k}", f"(season = {k})::DOUBLE") for k in range(2, 5)]
    terms += [("holiday_1", "(holiday = 1)::DOUBLE"), ("workingday_1", "(workingday = 1)::DOUBLE")]
    terms += [(f"weather_{k}", f"({w3} = {k})::DOUBLE") for k in (2, 3)]
    terms += [(f"weekday_{k}", f"(dayofweek(datetime) + 1 = {k})::DOUBLE") for k in range(2, 8)]
    terms += [(f"hour_{k}", f"(hour(datetime) = {k})::DOUBLE") for k in range(1, 24)]
    terms += [(m, f"CAST({m} AS DOUBLE)") for m in ("temp", "atemp", "humidity", "windspeed")]
    return terms


_DENSE_TRAIN_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, datetime
                                 ORDER BY loaded_at DESC, rec_id DESC) AS rn
    FROM hourly_rentals) WHERE rn = 1),
train AS (SELECT * FROM cur WHERE "count" > 0 AND weather IS NOT NULL AND temp IS NOT NULL
          AND atemp IS NOT NULL AND humidity IS NOT NULL AND windspeed IS NOT NULL)
"""

NORMALIZATION_STATS_SQL = _DENSE_TRAIN_SQL + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS term, {i + 1} AS position, avg({expr}) AS mean, "
    f"coalesce(stddev_samp({expr}), 0.0) AS sd, count(*) AS rows FROM train"
    for i, (name, expr) in enumerate(_dense_terms_sql()))

DENSE_DESIGN_MATRIX_SQL = (
    _DENSE_TRAIN_SQL
    + ", stats AS (SELECT "
    + ", ".join(f"avg({e}) AS m{i}, coalesce(stddev_samp({e}), 0.0) AS s{i}"
                for i, (_, e) in enumerate(_dense_terms_sql()))
    + " FROM train),\nreq AS (SELECT DISTINCT ON (request_id) * FROM hourly_requests)\n"
    + "\nUNION ALL\n".join(
        f"SELECT request_id, '{name}' AS term, CASE WHEN s{i} > 0 THEN ({e} - m{i}) / s{i} "
        f"WHEN {e} IS NOT NULL THEN 0.0 END AS value FROM req, stats"
        for i, (name, e) in enumerate(_dense_terms_sql())))


# --------------------------------------------------------------- backtest

BACKTEST_LAST_TRAIN_DAY = 14


def calendar_ols_day_backtest(spark: SparkSession, base_dir: str,
                              last_train_day: int = BACKTEST_LAST_TRAIN_DAY) -> DataFrame:
    """Out-of-time check of the calendar log model: fit on days 1 to
    ``last_train_day`` of each month, score the later labelled days, and
    compare with always predicting the training mean of ln(count).

    One row per scored period (``all`` and each season): rows, unscored rows
    (a level unseen in the training days), rmse, mae, rsq and the baseline
    rmse, all on the log scale."""
    recipe = recipes.calendar()
    rows = _log_train(spark, base_dir, recipe)
    day = F.dayofmonth("datetime")
    train = rows.where(day <= last_train_day)
    test = rows.where(day > last_train_day)
    fitted = recipe.fit(train)
    fit = common.fit_linear(train, fitted, targets.log_target("count"))[0]
    _, cols = _columns(fitted)
    mean_log = float(train.agg(F.avg(targets.log_target("count"))).first()[0])
    scored = test.select(
        F.col("season").cast("string").alias("season"),
        targets.log_target("count").alias("label"),
        F.when(fitted.known(), fit.predict(cols)).alias("prediction"))
    base_err = F.col("label") - F.lit(mean_log)
    aggs = [F.count(F.lit(1)).alias("_all"), *regression_metric_aggs("label", "prediction"),
            F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse")]
    period = F.concat(F.lit("season_"), F.col("season")).alias("period")
    per_season = scored.groupBy(period).agg(*aggs)
    overall = scored.agg(*aggs).select(F.lit("all").alias("period"), "*")
    out = overall.unionByName(per_season)
    return out.select("period", F.col("_all").alias("rows"),
                      (F.col("_all") - F.col("rows")).alias("unscored"),
                      "rmse", "mae", "rsq", "baseline_rmse")
