"""Logistic regression trained with MLlib and applied as a plain column expression."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlake.concurrency import run_concurrently

_REGULARISATION = 0.02
_TOLERANCE = 1e-4


def fit_probability(examples: DataFrame, label: str, features: Sequence[str]) -> Column:
    """Fit a logistic regression and return an expression for the probability of the boolean `label`.

    The `features` columns must be non-null. If either class is missing from `examples`, return the
    Laplace-smoothed base rate instead.
    """
    num_examples, num_positive = examples.agg(F.count("*"), F.count_if(label)).first()
    if num_positive in (0, num_examples):
        return F.lit((num_positive + 1) / (num_examples + 2))
    training_set = examples.select(
        F.col(label).cast("double").alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    model = LogisticRegression(regParam=_REGULARISATION, tol=_TOLERANCE).fit(
        training_set
    )
    terms = [
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(features, model.coefficients.toArray())
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")


def cross_fitted_probability(
    examples: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    num_folds: int = 4,
) -> Column:
    """Like `fit_probability`, but out-of-fold: each row is scored by a model trained without its `key`."""
    fold = F.pmod(F.xxhash64(key), F.lit(num_folds)).cast("int")
    training_sets = (examples.filter(fold != held_out) for held_out in range(num_folds))
    fit_tasks = (
        functools.partial(fit_probability, training_set, label, features)
        for training_set in training_sets
    )
    return F.get(F.array(*run_concurrently(*fit_tasks)), fold)
