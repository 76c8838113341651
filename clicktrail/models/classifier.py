"""Shared helpers for logistic regression on categorical features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, pmod, transform

from clicktrail.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR
from clicktrail.runtime import materialize

# Feature hashing keeps the model size fixed at any cardinality and handles null and unseen values.
NUM_HASHED_FEATURES = 2**13

# Summation order across tasks affects a score's last digits; this many decimals are stable.
SCORE_DECIMALS = 6


def build_weighted_examples(
    examples: DataFrame, label_col: str, classes: list
) -> DataFrame:
    """Deduplicate examples into rows with a `weight`, so training time does not grow with traffic.

    Applies Laplace smoothing by adding one example with null features for each of the `classes`,
    so that training still works on sparse or single-class data.
    """
    single_row_df = examples.sparkSession.range(1, numPartitions=1)
    prior_df = single_row_df.select(explode(lit(classes)).alias(label_col))
    smoothed_df = examples.unionByName(prior_df, allowMissingColumns=True)
    return materialize(
        smoothed_df.groupBy(examples.columns).agg(count("*").alias("weight"))
    )


def build_logistic_regression(
    weighted_df: DataFrame, l2_penalty: float
) -> LogisticRegression:
    """Configure a logistic regression on `label` for the output of `build_weighted_examples`.

    `l2_penalty` is the precision of a zero-mean Gaussian prior on each coefficient. It shrinks the
    effects of rare values, and its influence decreases as the number of examples grows.
    """
    (num_examples,) = weighted_df.agg(F.sum("weight")).first()
    return LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / num_examples,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )


def fit_classifier(
    weighted_df: DataFrame,
    feature_cols: Sequence[str],
    l2_penalty: float,
    *preprocessors: Transformer
) -> PipelineModel:
    """Fit a classifier on string `feature_cols`. The `preprocessors` may compute its `label`."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return Pipeline(
        stages=[
            *preprocessors,
            hasher,
            build_logistic_regression(weighted_df, l2_penalty),
        ]
    ).fit(weighted_df)


def class_probabilities() -> Column:
    """Return the rounded class probabilities from a fitted classifier's output as an array."""
    return transform(
        vector_to_array(col("probability")), lambda p: F.round(p, SCORE_DECIMALS)
    )


def start_hour() -> Column:
    """Return the UTC hour of day in which a session started."""
    return floor(pmod("start_second", lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR)
