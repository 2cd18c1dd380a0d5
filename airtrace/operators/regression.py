"""Least squares over any number of rows in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def fit_linear(
    df: DataFrame,
    target: Column,
    features: Sequence[Column],
    sample_weight: Column | float = 1.0,
) -> Column:
    """Fit ``target`` to ``features`` by weighted least squares and return the prediction column.

    Spark aggregates the normal equations, so only that small matrix is collected to the driver.
    Empty input or collinear features yield the minimum-norm solution rather than an error.
    """
    sum_exprs = [
        F.sum(a * b * sample_weight) for a in features for b in (*features, target)
    ]
    totals = np.array([total or 0.0 for total in df.agg(*sum_exprs).first()])
    equations = totals.reshape(len(features), -1)
    coefs = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)[0]
    return sum(
        (feature * float(coef) for feature, coef in zip(features, coefs)), lit(0.0)
    )
