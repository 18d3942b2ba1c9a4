"""Small linear models, fitted with Spark, stored as weights and applied as column expressions."""

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.sources.literals import create_literal_df
from rosterlake.sources.scratch import materialize_with_metric
from rosterlake.warehouse import Warehouse

Features = Mapping[str, Column]
Weights = dict[str, float]

INTERCEPT = "intercept"


def log_odds(
    positives: Column, total: Column, prior: float, prior_count: float
) -> Column:
    """Return a group's log odds, smoothed towards `prior` by `prior_count` pseudo-observations."""
    rate = (F.zeroifnull(positives) + prior * prior_count) / (
        F.zeroifnull(total) + prior_count
    )
    return F.log(rate / (1 - rate))


def overall_rate(group_counts: DataFrame, positives_col: str, total_col: str) -> float:
    """Return the Laplace-smoothed overall rate, strictly between 0 and 1 even for empty input."""
    positives, total = group_counts.select(
        F.sum(positives_col), F.sum(total_col)
    ).first()
    return ((positives or 0) + 1) / ((total or 0) + 2)


def fit_logistic(training_df: DataFrame, features: Features, label_col: str) -> Weights:
    """Fit a logistic regression on a boolean label; intercept-only if either class is missing."""
    feature_array = F.array(*features.values()).cast("array<double>").alias("features")
    examples, (positives, total) = materialize_with_metric(
        training_df.select(
            feature_array, F.col(label_col).cast("double").alias("label")
        ),
        F.struct(F.count_if(F.col("label") == 1), F.count("*")),
    )
    if positives in (0, total):
        intercept = float(np.log((positives + 1) / (total - positives + 1)))
        return dict.fromkeys(features, 0.0) | {INTERCEPT: intercept}
    vectorized_df = examples.withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(vectorized_df)
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return weights | {INTERCEPT: model.intercept}


def fit_least_squares(
    training_df: DataFrame, features: Features, target: Column
) -> Weights:
    """Fit least squares without an intercept, building the normal equations in a single pass.

    If the system is underdetermined, as with empty input, return the minimum-norm solution.
    """
    columns = [column.cast("double") for column in (*features.values(), target)]
    product_sums = [
        F.array([F.zeroifnull(F.sum(a * b)) for b in columns]) for a in columns[:-1]
    ]
    augmented_matrix = np.array(training_df.select(product_sums).first())
    solution = np.linalg.lstsq(
        augmented_matrix[:, :-1], augmented_matrix[:, -1], rcond=1e-10
    )[0]
    return dict(zip(features, solution.tolist(), strict=True))


def store_weights(warehouse: Warehouse, model_name: str, weights: Weights) -> None:
    """Overwrite the stored weights of a model."""
    df = create_literal_df(
        warehouse.spark, list(weights.items()), "term string, weight double"
    )
    warehouse.publish(f"{model_name}_weights", df)


def load_weights(warehouse: Warehouse, model_name: str) -> Weights:
    """Load a model's weights, stored as one row per term."""
    return dict(
        warehouse.table(f"{model_name}_weights", "term string, weight double")
        .read()
        .collect()
    )


def weighted_sum(weights: Weights, features: Features) -> Column:
    """Return the linear predictor: the weighted sum of the features plus any intercept."""
    terms = (weights[name] * feature for name, feature in features.items())
    return sum(terms, F.lit(weights.get(INTERCEPT, 0.0)))


def probability(weights: Weights, features: Features) -> Column:
    """Return the probability predicted by a logistic model."""
    return 1 / (1 + F.exp(-weighted_sum(weights, features)))
