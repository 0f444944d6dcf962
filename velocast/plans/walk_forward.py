"""Forecasts of each month by what was known before it.

A record counts for a month if it had arrived before the month's first request
and no correction of it had. So it counts for a run of consecutive months. One
pass sums the cross-products of all records by the first and last month of that
run, and a month's training statistics are the sum over the runs that cover it.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.functions import targets
from velocast.operators import gram, linear
from velocast.operators.design import FittedRecipe
from velocast.plans import common, recipes
from velocast.session import materialize

#: How far a request may be from the training rows' linear dependencies, in
#: standard deviations of the dependent term (or its unit, if it is constant).
TOLERANCE = 1e-6


def not_after(cutoffs: list[dt.datetime], time: Column) -> Column:
    """How many of the ascending ``cutoffs`` are not after ``time``."""
    listed = F.array(*(F.lit(c).cast("timestamp_ntz") for c in cutoffs))
    return F.size(F.filter(listed, lambda c: c <= time))


def known_spans(rentals: DataFrame, cutoffs: list[dt.datetime]) -> DataFrame:
    """``rentals`` with the places of the ``cutoffs``, from ``first`` up to but not
    including ``end``, at which a record is the valid one of its station-hour.
    Records that no cutoff sees are left out."""
    versions = Window.partitionBy("station_id", "datetime").orderBy("loaded_at", "rec_id")
    replaced = F.lead("loaded_at").over(versions)
    return (rentals.withColumn("replaced", replaced)
            .withColumn("first", not_after(cutoffs, F.greatest("datetime", "loaded_at")))
            .withColumn("end", F.when(F.col("replaced").isNull(), len(cutoffs)).otherwise(not_after(cutoffs, F.col("replaced"))))
            .where(F.col("first") < F.col("end")).drop("replaced"))


class MonthFit:
    """A month's least-squares fit, and the linear dependencies among its
    training rows. Solutions agree on a request only if it obeys them too."""

    def __init__(self, stats: gram.GramStats, names: list[str]):
        fit = linear.ols(stats, names)
        mean, _, cross, _, _ = linear.centred(stats)
        kept, dependent = np.where(~fit.aliased)[0], np.where(fit.aliased)[0]
        self.base, self.mean, self.slopes = fit.base, mean, np.where(fit.aliased, 0.0, fit.coef)
        # Column i is dependent term i less its combination of kept terms: zero on all training rows.
        self.rules = np.zeros((len(names), len(dependent)))
        self.rules[dependent, range(len(dependent))] = 1.0
        if len(kept):
            size = np.sqrt(np.diag(cross)[kept])
            scaled = cross[np.ix_(kept, kept)] / np.outer(size, size)
            self.rules[kept] = -np.linalg.solve(scaled, cross[np.ix_(kept, dependent)] / size[:, None]) / size[:, None]
        spread = np.sqrt(np.maximum(np.diag(cross)[dependent], 0) / stats.n)
        self.allowed = TOLERANCE * np.maximum(spread, 1.0)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Fitted values of shifted rows; NaN where solutions disagree or a term is missing."""
        away = x - self.mean
        agreed = (np.abs(away @ self.rules) <= self.allowed).all(axis=1)
        return np.where(agreed, self.base + away @ self.slopes, np.nan)


def score(requests: DataFrame, keep: list[str], fitted: FittedRecipe, fits: dict[int, MonthFit], shift: np.ndarray) -> DataFrame:
    """``keep``, ``month`` and ``prediction`` by the fit of each request's ``month``."""
    columns, keep = [c for _, c in fitted.terms()], [*keep, "month"]
    p = len(columns)

    def run(batches):
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, p) - shift
            month, out = batch.column("month").to_numpy(), np.full(batch.num_rows, np.nan)
            for m in set(month.tolist()) & set(fits):
                out[month == m] = fits[m].predict(x[month == m])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(out, from_pandas=True)],
                                             names=[*keep, "prediction"])

    # A level that no training row of any month has would look like the first level.
    sent = requests.select(*keep, F.array(*(F.when(fitted.known(), c) for c in columns)).alias("x"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sent.schema if f.name in keep)
    return sent.mapInArrow(run, f"{schema}, prediction double")


def monthly_walk_forward_forecast(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """exp of least squares of ln(count) on the calendar features, fitted anew
    for each calendar month with requests.

    ``cutoff`` is the month's earliest requested hour, and ``training_rows`` the
    number of records that were known before it. A forecast is NULL for a missing
    predictor, a level unseen by then, or where least squares leaves it open."""
    recipe, label = recipes.calendar(), targets.log_target("count")
    requests = common.requests(spark, base_dir).withColumn("of_month", F.date_trunc("month", "datetime"))
    cutoffs = [r[0] for r in requests.groupBy("of_month").agg(F.min("datetime").alias("cutoff"))
               .select("cutoff").orderBy("cutoff").collect()]  # one row per month
    known = known_spans(common.rentals(spark, base_dir).select(*common.TRAIN_COLUMNS, "loaded_at"), cutoffs)
    train = materialize(common.complete(known.where(targets.positive("count")), recipe)
                        .select("count", "first", "end", *common.PREDICTOR_INPUTS))
    fitted = recipe.fit(train)
    names, columns = [n for n, _ in fitted.terms()], [c for _, c in fitted.terms()]
    shift = np.array(gram.centres(train, columns))
    spans = gram.collect_grams(train, columns, label, group=[F.col("first"), F.col("end")], shift=shift)
    fits, sizes = {}, []
    for month in range(len(cutoffs)):
        stats = sum((s for (first, end), s in spans.items() if first <= month < end), gram.GramStats.zero(len(columns)))
        sizes.append(round(stats.n))
        if stats.n:
            fits[month] = MonthFit(stats, names)
    months = spark.createDataFrame([*zip(range(len(cutoffs)), cutoffs, sizes)],
                                   "month int, cutoff timestamp_ntz, training_rows long")
    placed = requests.withColumn("month", not_after(cutoffs, F.col("datetime")) - 1)
    scored = score(placed, ["request_id", "datetime"], fitted, fits, shift).join(F.broadcast(months), "month")
    out = scored.select("request_id", cal.format_time("datetime").alias("datetime"), "cutoff", "training_rows",
                        F.exp("prediction").alias("count"))
    common.maybe_write(out.select("request_id", "datetime", "count"), output)
    return out
