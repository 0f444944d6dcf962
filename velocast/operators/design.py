"""Feature recipes: ordered categorical and numeric features, fitted on
training rows and replayed unchanged on any other table.

A categorical feature expands to one 0/1 indicator per level other than the
lowest (levels sorted in numeric order, so hour 2 precedes hour 10).  Fitted
state is small: the level lists, plus per-term means and standard deviations
for recipes that standardise.  Every term is a built-in column expression, so
applying a recipe is a projection with no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without ``names``; an unknown name is an error, since a typo
    would otherwise leave a leaking column in place silently."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*names)


@dataclass(frozen=True)
class Categorical:
    name: str
    expr: Column


@dataclass(frozen=True)
class Numeric:
    name: str
    expr: Column


Feature = Categorical | Numeric


@dataclass
class Recipe:
    """Ordered features; terms are expanded in this order."""

    features: list[Feature]

    @property
    def categoricals(self) -> list[Categorical]:
        return [f for f in self.features if isinstance(f, Categorical)]

    @property
    def numerics(self) -> list[Numeric]:
        return [f for f in self.features if isinstance(f, Numeric)]

    def inputs_present(self) -> Column:
        """True when no feature input is NULL."""
        cond = F.lit(True)
        for f in self.features:
            cond = cond & f.expr.isNotNull()
        return cond

    def fit(self, train: DataFrame) -> "FittedRecipe":
        levels = fit_levels(train, {c.name: c.expr for c in self.categoricals})
        return FittedRecipe(self, levels)


def level_table(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(column_name, level, rows) for every non-NULL level of each column.

    All columns are stacked into one (name, value) pair per row and counted
    in a single grouped aggregate, so only the level counts are shuffled.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), expr.cast("bigint").alias("level"))
        for name, expr in columns.items()
    ])).alias("_s")).select("_s.*")
    return (stacked.where(F.col("level").isNotNull())
            .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows")))


def fit_levels(df: DataFrame, columns: dict[str, Column]) -> dict[str, list[int]]:
    if not columns:
        return {}
    levels: dict[str, list[int]] = {name: [] for name in columns}
    for r in level_table(df, columns).select("column_name", "level").collect():
        levels[r["column_name"]].append(int(r["level"]))
    return {k: sorted(v) for k, v in levels.items()}


@dataclass
class FittedRecipe:
    recipe: Recipe
    levels: dict[str, list[int]]

    def term_names(self) -> list[str]:
        return [name for name, _ in self.terms()]

    def terms(self) -> list[tuple[str, Column]]:
        """(term, double column); indicator terms are NULL when their input is."""
        out: list[tuple[str, Column]] = []
        for f in self.recipe.features:
            if isinstance(f, Categorical):
                for lv in self.levels[f.name][1:]:
                    out.append((f"{f.name}_{lv}", (f.expr == F.lit(lv)).cast("double")))
            else:
                out.append((f.name, f.expr.cast("double")))
        return out

    def known(self) -> Column:
        """True when every input is present and every level was seen in training."""
        cond = self.recipe.inputs_present()
        for c in self.recipe.categoricals:
            lv = self.levels[c.name]
            cond = cond & (c.expr.isin(*lv) if lv else F.lit(False))
        return cond


@dataclass
class Standardizer:
    """Per-term centre and scale; a constant term (sd 0) maps to 0.0."""

    names: list[str]
    mean: list[float]
    sd: list[float]
    rows: int = 0
    extra: dict = field(default_factory=dict)

    def apply(self, terms: list[tuple[str, Column]]) -> list[tuple[str, Column]]:
        out = []
        for (name, expr), m, s in zip(terms, self.mean, self.sd):
            if s and s > 0:
                out.append((name, (expr - F.lit(m)) / F.lit(s)))
            else:
                out.append((name, F.when(expr.isNotNull(), F.lit(0.0))))
        return out


def fit_standardizer(train: DataFrame, terms: list[tuple[str, Column]]) -> Standardizer:
    """Training mean and sample standard deviation of each term, one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, (_, expr) in enumerate(terms):
        aggs.append(F.avg(expr).alias(f"m{i}"))
        aggs.append(F.stddev_samp(expr).alias(f"s{i}"))
    row = train.agg(*aggs).collect()[0]
    means = [_finite(row[f"m{i}"]) for i in range(len(terms))]
    sds = [_finite(row[f"s{i}"]) for i in range(len(terms))]
    return Standardizer([n for n, _ in terms], means, sds, int(row["_n"]))


def _finite(v) -> float:
    """NULL or NaN (a single row or no rows) count as 0.0."""
    if v is None:
        return 0.0
    v = float(v)
    return v if v == v else 0.0
