"""Linear regression pipelines: feature assembly and least squares as one model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression

from quarry.ml.classify import assemble


def regression_pipeline(features: Sequence[str], label_col: str, prediction_col: str = "prediction") -> Pipeline:
    """Unpenalised least squares with an intercept, solved from sums that one pass over the rows adds up.

    Features may depend on each other; the estimates are then still the least-squares ones.
    """
    regression = LinearRegression(
        featuresCol="features", labelCol=label_col, predictionCol=prediction_col, regParam=0.0, solver="normal", maxIter=1000, tol=1e-12
    )
    return Pipeline(stages=[assemble(features), regression])
