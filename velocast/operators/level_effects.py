"""Least squares with one category of any number of levels.

Such a category gets no columns of its own. Each level's effect is what the
level's mean label leaves after the shared terms, so the shared slopes follow
from cross-products within levels. These are the cross-products of all rows
less those of the level means, weighted by rows. The means and effects stay a
table, one row per level; only matrices of the shared terms reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.operators import gram, linear
from velocast.session import materialize


@dataclass
class LevelFit:
    """``effect`` of a row's level plus the slopes of the shared terms."""

    slopes: linear.LinearFit
    #: The level's column and ``effect``, one row per level seen in training.
    effects: DataFrame
    level: str

    def score(self, df: DataFrame, columns: list[Column], name: str = "prediction") -> DataFrame:
        """``df`` plus the fitted value, NULL for an unseen level or a NULL term."""
        shared = df.withColumn(name, self.slopes.predict(columns))
        return (shared.join(self.effects, self.level, "left")
                .withColumn(name, F.col("effect") + F.col(name)).drop("effect"))


def fit(rows: DataFrame, level: str, terms: list[tuple[str, Column]], label: Column) -> LevelFit:
    """Least squares of ``label`` on ``terms`` and one effect per value of
    ``level``. Terms that don't vary within levels, or depend on earlier ones
    there, get no slope. ``rows`` are read three times and should be a written table."""
    names, columns = [n for n, _ in terms], [c for _, c in terms]
    shift = np.array(gram.centres(rows, columns))
    means = materialize(rows.groupBy(level).agg(
        F.count("*").alias("rows"), F.avg(label).alias("label"),
        *(F.avg(c - F.lit(float(m))).alias(f"mean_{i}") for i, (c, m) in enumerate(zip(columns, shift)))))
    of_level = [F.col(f"mean_{i}") for i in range(len(columns))]
    zero = gram.GramStats.zero(len(columns))
    total = gram.collect_grams(rows, columns, label, shift=shift).get(0, zero)
    within = total - gram.collect_grams(means, of_level, F.col("label"), weight=F.col("rows")).get(0, zero)
    # Without variation within levels, only rounding is left of a term.
    flat = np.diag(within.sxx) <= linear.ALIAS_TOL * np.diag(total.sxx)
    within.sxx[flat] = within.sxx[:, flat] = 0.0
    p = len(columns)
    centred = gram.GramStats(max(total.n, 1.0), np.zeros(p), within.sxx, within.sxy, 0.0, within.syy)
    slopes = linear.ols(centred, names, shift)
    effect = F.col("label")
    for column, slope in zip(of_level, slopes.coef):
        if slope:
            effect = effect - F.lit(float(slope)) * column
    return LevelFit(slopes, means.select(level, effect.alias("effect")), level)
