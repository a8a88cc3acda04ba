"""Linear models over scalar feature columns. Scoring uses column expressions, so it runs entirely in the JVM."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of trailing months that every forecast and classifier excludes from training and is scored on.
HELD_OUT_MONTHS = 3


def feature_vector(feature_cols: Iterable[str]) -> Column:
    """Assemble the given columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(F.array(*feature_cols)).alias("features")


def linear_score(
    feature_cols: Iterable[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of the given columns plus the intercept."""
    return sum(
        (F.col(name) * float(weight) for name, weight in zip(feature_cols, weights)),
        F.lit(intercept),
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> np.ndarray:
    """Fit an L2-regularized logistic regression on a small number of features and return its weights.

    The objective is the total log loss plus half the sum of squared weights. Newton's method runs one aggregation
    per iteration and converges in about five, whereas MLlib's L-BFGS needs dozens of passes for the same precision.
    The step is halved whenever it increases the loss.
    """
    n_features = len(feature_cols)
    triu_idx = np.triu_indices(n_features)
    agg_exprs = [
        f"sum(greatest(score, 0) + log1p(exp(-abs(score))) - score * int({label_col}))",
        *(f"sum((chance - int({label_col})) * {name})" for name in feature_cols),
        *(
            f"sum(chance * (1 - chance) * {feature_cols[i]} * {feature_cols[j]})"
            for i, j in zip(*triu_idx)
        ),
    ]
    weights = np.zeros(n_features)
    step = np.zeros(n_features)
    best_loss = np.inf
    while True:
        candidate = weights - step
        scored_df = df.withColumn(
            "score", linear_score(feature_cols, candidate)
        ).withColumn("chance", logistic(F.col("score")))
        totals = np.array(
            [total or 0.0 for total in scored_df.selectExpr(*agg_exprs).first()]
        )
        loss = totals[0] + candidate @ candidate / 2
        if loss > best_loss * (1 + 1e-12):
            step = step / 2
        else:
            hessian = np.zeros((n_features, n_features))
            hessian[triu_idx] = hessian.T[triu_idx] = totals[1 + n_features :]
            weights, best_loss = candidate, loss
            step = np.linalg.solve(
                hessian + np.eye(n_features), totals[1 : 1 + n_features] + weights
            )
        if np.abs(step).max() < 1e-6:
            return weights - step
