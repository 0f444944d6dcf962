"""Casual and registered rentals forecast by models of their own, then added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions import calendar as cal
from velocast.functions import targets
from velocast.operators.design import Recipe
from velocast.plans import common, network_models, recipes, tree_ensembles

COMPONENTS = ("casual", "registered")
#: The learners and the parameters that they take where the caller gives none.
LEARNERS = {
    "random_forest": (tree_ensembles.forest_predictions, {"mtry": 5, "min_n": 10, "n_trees": 100}),
    "boosted_trees": (tree_ensembles.boosted_predictions, {"mtry": 10, "min_n": 10, "rounds": 100, "learn_rate": 0.1}),
    "mlp": (network_models.network_predictions, {"hidden_units": 5, "penalty": 1e-3}),
}


def component_predictions(current: DataFrame, score: DataFrame, recipe: Recipe, key: str, component: str,
                          learner: str, **parameters) -> DataFrame:
    """``key`` and ``prediction`` of the offset log of ``component``, from the
    rentals in which it is known, whatever the other component is."""
    predict, defaults = LEARNERS[learner]
    train = common.prepared(common.complete(current, recipe).where(F.col(component) >= 0))
    return predict(train, score, recipe, key, label=targets.offset_log_target(component), **defaults | parameters)


def component_learner_forecast(spark: SparkSession, base_dir: str, learner: str = "random_forest",
                               output: str | None = None, **parameters) -> DataFrame:
    """``casual_pred``, ``registered_pred`` and their sum ``count`` for every
    requested hour. ``learner`` is a key of ``LEARNERS``, and ``parameters`` replace
    its own. All three are NULL for a missing predictor or an unseen level."""
    recipe = recipes.tree_year()
    current, requests = common.current(spark, base_dir), common.requests(spark, base_dir)
    out = requests.select("request_id", cal.format_time("datetime").alias("datetime"))
    for component in COMPONENTS:
        found = component_predictions(current, requests, recipe, "request_id", component, learner, **parameters)
        back = targets.clamp_zero(targets.inverse_target("prediction", targets.COMPONENT_OFFSET))
        out = out.join(found.select("request_id", back.alias(f"{component}_pred")), "request_id")
    missing = F.col("casual_pred").isNull() | F.col("registered_pred").isNull()
    out = out.withColumns({f"{c}_pred": F.when(~missing, F.col(f"{c}_pred")) for c in COMPONENTS})
    out = out.withColumn("count", F.col("casual_pred") + F.col("registered_pred"))
    common.maybe_write(out.select("request_id", "datetime", "count"), output)
    return out
