"""Podium probability prediction from pre-race features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, exp, expr, lit, when

from pitlake.analytics.outcomes import with_recent_form
from pitlake.functions.outcomes import is_podium
from pitlake.racing import ENTRY_KEY, RESULTS
from pitlake.sources.archive import Archive
from pitlake.storage.scratch import materialize, save_with_metrics
from pitlake.storage.sizing import sized_for

# Every feature is in the range [0, 1]. Form is the recent podium rate; a pit-lane start has no grid position.
_FEATURES = {
    "grid_inverse": "if(grid_position > 0, 1 / grid_position, 0)",
    "grid_depth": "if(grid_position > 0, least(ln(grid_position) / 4, 1), 0)",
    "pit_lane": "int(coalesce(grid_position <= 0, false))",
    "grid_unknown": "int(grid_position IS NULL)",
    "driver_form": "coalesce(driver_form, 0)",
    "driver_debut": "int(driver_form IS NULL)",
    "constructor_form": "coalesce(constructor_form, 0)",
    "constructor_debut": "int(constructor_form IS NULL)",
}


def build_podium_features(entries: DataFrame) -> DataFrame:
    """Return each entry's key and ``is_podium``, with features from its grid position and earlier races only."""
    with_form = with_recent_form(entries, lambda: expr("avg(int(is_podium))"))
    features = (f"double({sql}) AS {name}" for name, sql in _FEATURES.items())
    return with_form.selectExpr(*ENTRY_KEY, "is_podium", *features)


def fit_podium_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over the feature columns.

    ``examples`` is the output of ``build_podium_features`` with an added ``weight`` column.
    """
    podium_weight, total_weight = examples.selectExpr(
        "sum(if(is_podium, weight, 0))", "sum(weight)"
    ).first()
    if not total_weight:
        return lit(0.5)
    if podium_weight in (0, total_weight):
        return lit(podium_weight / total_weight)
    features = array_to_vector(array(*_FEATURES)).alias("features")
    training = examples.select(features, expr("double(is_podium) AS label"), "weight")
    model = LogisticRegression(
        weightCol="weight", regParam=1e-4, tol=1e-4, maxIter=50
    ).fit(training)
    log_odds = sum(
        (col(name) * float(coef) for name, coef in zip(_FEATURES, model.coefficients)),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))


def predict_latest_season(results: DataFrame) -> DataFrame:
    """Predict ``podium_probability`` for each entry of the latest season, training on all earlier seasons."""
    labelled = results.select(
        *ENTRY_KEY,
        "grid_position",
        coalesce(is_podium(), lit(False)).alias("is_podium"),
    )
    entries, (latest_season,) = save_with_metrics(labelled, "max(season)")
    # Only the entries to be scored keep their key, so identical training examples aggregate into one weighted row.
    scored_key = (
        when(col("season") == latest_season, col(name)).alias(name)
        for name in ENTRY_KEY
    )
    examples = (
        build_podium_features(entries)
        .groupBy(*scored_key, "is_podium", *_FEATURES)
        .agg(count("*").alias("weight"))
    )
    with sized_for(entries):
        examples = materialize(examples)
    probability = fit_podium_model(examples.filter("season IS NULL"))
    return examples.filter("season IS NOT NULL").select(
        *ENTRY_KEY, "is_podium", probability.alias("podium_probability")
    )


def podium_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest season's entries with a model trained on the earlier seasons."""
    return predict_latest_season(
        Archive(spark, data_dir).current(RESULTS, "grid_position", "final_position")
    )
