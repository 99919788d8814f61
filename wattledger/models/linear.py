"""Fit linear models on the executors and apply them as plain column expressions.

A fitted model has only a few dozen coefficients. As an expression it runs in generated code without building vectors.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, exp, lit

from wattledger.sources.scratch import cached
from wattledger.sources.shipping import register_pickle_by_value

# Variance below this fraction of a column's mean square is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


def _select_as_doubles(
    df: DataFrame, label: Column, features: Mapping[str, Column]
) -> DataFrame:
    return df.select(
        *(
            column.cast("double").alias(name)
            for name, column in {"label": label, **features}.items()
        )
    )


def _assemble_features(
    df: DataFrame, label: Column, features: Mapping[str, Column]
) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(_select_as_doubles(df, label, features)).select(
        "label", "features"
    )


def _weighted_sum(
    weights: np.ndarray, intercept: float, features: Mapping[str, Column]
) -> Column:
    terms = zip(weights.tolist(), features.values(), strict=True)
    return sum(
        (weight * feature.cast("double") for weight, feature in terms),
        lit(float(intercept)),
    )


def _partition_gram_matrix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the flattened Gram matrix of a partition's columns, with an intercept column prepended."""
    gram = None
    for batch in batches:
        matrix = np.array(
            [np.ones(len(batch)), *(column.to_numpy() for column in batch.columns)]
        )
        gram = matrix @ matrix.T + (0.0 if gram is None else gram)
    if gram is not None:
        yield pa.record_batch({"gram": [gram.ravel()]})


def fit_ridge_regression(
    df: DataFrame, label: Column, features: Mapping[str, Column], ridge: float = 0.002
) -> Column:
    """Fit a ridge regression of ``label`` on the features and return the prediction column, or 0 for empty input.

    The input is scanned once and not cached: each task aggregates its partition into one small matrix. The penalty
    matches Spark ML's ``LinearRegression``, applied to standardised features and label.
    """
    register_pickle_by_value()
    grams = _select_as_doubles(df, label, features).mapInArrow(
        _partition_gram_matrix, "gram array<double>"
    )
    totals = (
        grams.groupBy(array_size("gram"))
        .agg(Summarizer.sum(array_to_vector("gram")).alias("gram"))
        .collect()
    )
    if not totals:
        return lit(0.0)
    gram = totals[0].gram.toArray().reshape(len(features) + 2, -1)
    means = gram[0, 1:] / gram[0, 0]
    second_moments = gram[1:, 1:] / gram[0, 0]
    covariance = second_moments - np.outer(means, means)
    variance = covariance.diagonal()
    has_variance = variance > _ROUNDING_TOLERANCE * second_moments.diagonal()
    weights = np.zeros(len(means))
    if has_variance[0]:
        active = np.flatnonzero(has_variance)[1:]
        penalty = np.diag(ridge * variance[active] / np.sqrt(variance[0]))
        weights[active] = np.linalg.lstsq(
            covariance[np.ix_(active, active)] + penalty, covariance[active, 0]
        )[0]
    return _weighted_sum(weights[1:], means[0] - weights @ means, features)


def fit_logistic_regression(
    df: DataFrame, label: Column, features: Mapping[str, Column], ridge: float = 0.001
) -> Column:
    """Fit a logistic regression of ``label`` and return the probability column, or 0.5 for empty input."""
    with cached(_assemble_features(df, label, features)) as train_df:
        if not train_df.count():
            return lit(0.5)
        model = LogisticRegression(
            family="binomial", regParam=ridge, maxIter=50, tol=1e-4
        ).fit(train_df)
    return 1 / (
        1 + exp(-_weighted_sum(model.coefficients.toArray(), model.intercept, features))
    )
