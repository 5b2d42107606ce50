"""Score rows with a logistic regression fitted on a training subset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.sources.workspace import held


def fit_score_expression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return the probability of ``label_col`` as a column expression.

    The ``feature_cols`` must not contain nulls. The result is a plain column, so scoring needs no
    model on the executors. Unless the training data contains both classes, no model is fitted and
    every row gets the same score.
    """
    examples = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    examples = examples.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    with held(examples) as (examples, num_examples):
        num_positive = examples.filter(F.col("label") == 1).count()
        if num_positive in (0, num_examples):
            return F.lit((num_positive + 1) / (num_examples + 2))
        # With so few features, Newton's method needs far fewer data passes than gradient methods.
        model = GeneralizedLinearRegression(family="binomial", regParam=0.01).fit(
            examples
        )
    # Round for reproducible scores: sums across partitions vary in their last digits between runs.
    margin = F.lit(round(model.intercept, 6))
    for name, weight in zip(feature_cols, model.coefficients.toArray().tolist()):
        margin += F.col(name) * round(weight, 6)
    return F.round(1 / (1 + F.exp(-margin)), 9)
