"""Binary classification pipelines: category index, feature vector, logistic regression.

Everything here is MLlib: fitting aggregates gradients over the executors,
and scoring is a lazy transform, so models train and score on tables of any
size. Category indexes are numbers used as plain features (not one-hot).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Convergence settings close enough to the exact maximum-likelihood point for
# coefficients and probabilities to agree with it to well under 0.1%. Standardised
# features converge in tens of passes; ``fit`` fails if this many do not suffice.
MAX_ITER = 1000
TOL = 1e-10


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in a floating-point column."""
    return df.dropna(how="any")


def category_index(input_col: str, output_col: str) -> StringIndexer:
    """Numbers categories 0.0, 1.0, ... by falling frequency, ties by text; NULL or unseen values fail."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc",
                         handleInvalid="error")


def assemble(feature_cols: Sequence[str], output_col: str = "features") -> VectorAssembler:
    """Packs numeric columns into one vector, in the given order."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=output_col, handleInvalid="error")


def logistic(label_col: str, features_col: str = "features", max_iter: int = MAX_ITER) -> LogisticRegression:
    """Unpenalised logistic regression with an intercept."""
    return LogisticRegression(featuresCol=features_col, labelCol=label_col, regParam=0.0, elasticNetParam=0.0,
                              fitIntercept=True, maxIter=max_iter, tol=TOL)


def classifier_pipeline(
    numeric: Sequence[str], label_col: str, categorical: Sequence[str] = (), index_suffix: str = "Index"
) -> Pipeline:
    """Category indexes, feature assembly and the classifier as one fit-able model.

    Features are the numeric columns followed by each categorical column's index.
    """
    indexers = [category_index(c, f"{c}{index_suffix}") for c in categorical]
    features = [*numeric, *[f"{c}{index_suffix}" for c in categorical]]
    return Pipeline(stages=[*indexers, assemble(features), logistic(label_col)])


def fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit ``pipeline``; raise an error if its classifier stopped before it converged."""
    model = pipeline.fit(rows)
    classifier = model.stages[-1]
    if classifier.summary.totalIterations >= classifier.getMaxIter():
        raise RuntimeError(f"the fit did not converge in {classifier.getMaxIter()} iterations")
    return model


def positive_probability(probability_col: str = "probability") -> Column:
    """Probability of class 1 from MLlib's probability vector."""
    return vector_to_array(F.col(probability_col))[1]


def coefficients(model: PipelineModel) -> tuple[float, list[float]]:
    """Intercept and coefficients (original feature scale) of the pipeline's classifier."""
    lr = model.stages[-1]
    return float(lr.intercept), [float(c) for c in lr.coefficients]
