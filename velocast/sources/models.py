"""Fitted models as small files, so that a restarted job scores as before."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from velocast.operators.design import FittedRecipe, Recipe
from velocast.operators.linear import LinearFit


def save_linear(spark: SparkSession, path: str, fitted: FittedRecipe, fit: LinearFit) -> None:
    """Write the levels and coefficients as one line of JSON in the new folder ``path``."""
    state = {"levels": fitted.levels, "terms": fit.terms, "coef": fit.coef.tolist(), "aliased": fit.aliased.tolist(),
             "center": np.asarray(fit.center).tolist(), "base": fit.base}
    spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.mode("append").text(path)


def load_linear(spark: SparkSession, path: str, recipe: Recipe) -> tuple[FittedRecipe, LinearFit] | None:
    """The model saved in ``path``, or None where there is none yet. ``recipe``
    must be the one it was fitted with; other terms are an error."""
    try:
        line = spark.read.text(path).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if line is None:  # a write that ended early
        return None
    state = json.loads(line[0])
    fitted = FittedRecipe(recipe, state["levels"])
    if set(state["levels"]) != {c.name for c in recipe.categoricals} or fitted.term_names() != state["terms"]:
        raise ValueError(f"the model in {path} was fitted with other features")
    return fitted, LinearFit(state["terms"], np.array(state["coef"]), np.array(state["aliased"], dtype=bool),
                             np.array(state["center"]), state["base"])


def saved_linear(spark: SparkSession, path: str, recipe: Recipe,
                 fit: Callable[[], tuple[FittedRecipe, LinearFit]]) -> tuple[FittedRecipe, LinearFit]:
    """The model in ``path``. Only where there is none, ``fit`` is called and its result saved."""
    found = load_linear(spark, path, recipe)
    if found is None:
        found = fit()
        save_linear(spark, path, *found)
    return found
