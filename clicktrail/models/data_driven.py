"""Data-driven attribution: credit each channel by its lift in conversion probability.

A logistic regression classifies journeys as converted or abandoned from their channels, following
Shao and Li, "Data-driven multi-touch attribution models" (2011). A channel's lift in a journey is
the predicted probability with it minus the probability without it, and each conversion is split in
proportion to lift. The data are observational, so lift measures association, not causation.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    flatten,
    greatest,
    lit,
    sort_array,
    try_divide,
    when,
)

from clicktrail.functions.aggregates import sum_or_zero
from clicktrail.functions.labels import medium_of
from clicktrail.models.classifier import (
    build_weighted_examples,
    build_logistic_regression,
)
from clicktrail.operators.journeys import JOURNEY_KEY, aggregate_journey_channels
from clicktrail.runtime import materialize

L2_PENALTY = 5.0

# Signals are hashed into this many buckets, so even rare signals are never dropped.
NUM_HASHED_SIGNALS = 2**16

_ANY_CHANNEL = "met any"


def build_journey_signals(steps: DataFrame) -> DataFrame:
    """Return `aggregate_journey_channels` rows with `signals` for converted and abandoned journeys.

    A signal indicates that a channel appeared in the journey, appeared repeatedly or was the last
    touch. Each is also emitted for the medium and for any channel, pooling low-volume channels.
    """
    roles = {"met": lit(True), "repeated": col("steps") > 1, "closed": col("closes")}
    scopes = {
        "channel ": col("channel"),
        "medium ": medium_of("channel"),
        "any": lit(""),
    }
    signals = (
        when(condition, concat(lit(f"{role} {scope}"), scope_value))
        for role, condition in roles.items()
        for scope, scope_value in scopes.items()
    )
    return aggregate_journey_channels(steps).select(
        *JOURNEY_KEY,
        "channel",
        "closes",
        "bought",
        "journey_revenue",
        array_compact(array(*signals)).alias("signals"),
    )


def train_journey_model(exposures_df: DataFrame) -> PipelineModel:
    """Fit conversion on `build_journey_signals`. Non-negative weights prevent negative credit."""
    journeys_df = exposures_df.groupBy(JOURNEY_KEY).agg(
        sort_array(flatten(collect_list("signals"))).alias("signals"),
        F.max("bought").cast("double").alias("label"),
    )
    journeys_df = build_weighted_examples(
        journeys_df.drop(*JOURNEY_KEY), "label", [0.0, 1.0]
    ).withColumn("signals", coalesce("signals", lit([_ANY_CHANNEL])))
    hasher = HashingTF(
        inputCol="signals", outputCol="features", numFeatures=NUM_HASHED_SIGNALS
    )
    regression = build_logistic_regression(journeys_df, L2_PENALTY)
    regression.setLowerBoundsOnCoefficients(
        Matrices.dense(1, NUM_HASHED_SIGNALS, [0] * NUM_HASHED_SIGNALS)
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(journeys_df))])


def with_lift(exposures_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the journey's `buy_chance` and the channel's `lift` to `build_journey_signals` rows."""
    # The model is linear in log-odds, so each channel's effect can be scored independently.
    intercept = model.stages[-1].intercept
    effect = greatest(vector_to_array(col("rawPrediction"))[1] - intercept, lit(0.0))
    log_odds = intercept + F.sum("effect").over(Window.partitionBy(JOURNEY_KEY))
    return (
        model.transform(exposures_df)
        .withColumn("effect", effect)
        .select(
            *exposures_df.columns,
            _sigmoid(log_odds).alias("buy_chance"),
            (_sigmoid(log_odds) - _sigmoid(log_odds - col("effect"))).alias("lift"),
        )
    )


def compute_data_driven_credit(steps: DataFrame) -> DataFrame:
    """Train on `build_journey_steps`, including abandoned journeys, and attribute sales by channel.

    Credited journeys and revenue sum to the totals for converted journeys. If no channel in a
    journey has any lift, credit is split equally. `last_click_revenue` is included for comparison.
    """
    exposures_df = materialize(build_journey_signals(steps))
    journey_window = Window.partitionBy(JOURNEY_KEY)
    lift_share = try_divide("lift", F.sum("lift").over(journey_window))
    converted = col("bought")
    share = col("share")
    revenue = col("journey_revenue")
    return (
        with_lift(exposures_df, train_journey_model(exposures_df))
        .withColumn(
            "share",
            when(converted, coalesce(lift_share, 1 / count("*").over(journey_window))),
        )
        .groupBy("channel")
        .agg(
            count("*").alias("journeys"),
            count_if(converted).alias("buying_journeys"),
            avg("lift").alias("mean_lift"),
            sum_or_zero(share).alias("credited_journeys"),
            sum_or_zero(share * revenue).alias("credited_revenue"),
            sum_or_zero(when(converted & col("closes"), revenue)).alias(
                "last_click_revenue"
            ),
        )
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
