"""Fit MLlib models on the training rows of a DataFrame and score all of its rows."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partial gradients are summed in task completion order. Rounding hides the floating-point noise.
_SCORE_DIGITS = 6


def with_probability(
    df: DataFrame, label_col: str, is_training: Column, output_col: str, penalty: float
) -> DataFrame:
    """Add `output_col`, the probability that `label_col` is true given the `features` array.

    Falls back to the smoothed base rate unless the training set contains both classes.
    """
    train_df = df.filter(is_training).select(
        _feature_vector(), F.col(label_col).cast("double").alias("label")
    )
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            output_col, F.lit((num_positives + 1) / (num_examples + 2))
        )

    model = LogisticRegression(regParam=penalty, maxIter=50, tol=1e-4).fit(train_df)
    probability = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DIGITS)
    scored_df = model.transform(df.withColumn("features", _feature_vector()))
    return scored_df.select(*df.columns, probability.alias(output_col))


def with_prediction(
    df: DataFrame, label: Column, is_training: Column, output_col: str, fallback: Column
) -> DataFrame:
    """Add `output_col`, a ridge regression prediction of `label` from the `features` array.

    Uses `fallback` if the training set is empty or its labels are constant.
    """
    train_df = df.filter(is_training).select(_feature_vector(), label.alias("label"))
    if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
        return df.withColumn(output_col, fallback)

    model = LinearRegression(
        solver="normal", regParam=0.01, predictionCol=output_col
    ).fit(train_df)
    return model.transform(df.withColumn("features", _feature_vector()))


def _feature_vector() -> Column:
    return array_to_vector(F.col("features")).alias("features")
