"""Queries based on probabilistic sketches and statistical models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktrail.analysis import sketches
from clicktrail.analysis.trends import count_daily_sessions
from clicktrail.columns import SESSION
from clicktrail.models import medium, propensity
from clicktrail.models.data_driven import compute_data_driven_credit
from clicktrail.models.forecast import SEASONALITY_WEEKS, forecast_sessions
from clicktrail.models.markov import compute_markov_credit
from clicktrail.models.media_mix import estimate_media_mix
from clicktrail.queries import inputs
from clicktrail.runtime import materialize, create_scratch_dir

FIRST_SCORED_DATE = date(2025, 12, 15)
LAST_KNOWN_DATE = date(2026, 1, 3)


def approx_rolling_channel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day and 30-day distinct users per channel from stored daily sketches."""
    sketch_store = sketches.AudienceSketches(
        spark, create_scratch_dir(spark, "audiences")
    )
    sketch_store.update(inputs.facts(spark, data_dir))
    return sketch_store.rolling_users()


def approx_journey_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of order value and time to purchase per final channel."""
    return sketches.estimate_journey_quantiles(inputs.steps(spark, data_dir))


def approx_channel_overlap(
    spark: SparkSession, data_dir: str, channels: int = 20
) -> DataFrame:
    """Estimate the device overlap between each pair of the largest channels."""
    return sketches.estimate_channel_overlap(inputs.facts(spark, data_dir), channels)


def approx_heavy_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs on at least 0.1% of events, e.g. bots, fallback device IDs and placeholder users."""
    return sketches.find_heavy_hitter_ids(inputs.read_raw_events(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute credit to each channel by its removal effect on conversion probability."""
    return compute_markov_credit(inputs.steps(spark, data_dir, with_abandoned=True))


def data_driven_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate revenue to channels by the lift learned from converted and abandoned journeys."""
    return compute_data_driven_credit(
        inputs.steps(spark, data_dir, with_abandoned=True)
    )


def media_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paid channels' incremental revenue, adstock and saturation from spend and sales."""
    return estimate_media_mix(
        inputs.facts(spark, data_dir), inputs.spend(spark, data_dir)
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_DATE
) -> DataFrame:
    """Train on sessions before `score_from` and predict purchase probability for the rest."""
    examples = propensity.build_propensity_examples(inputs.treated(spark, data_dir))
    training_df, scoring_df = _split_by_date(examples, score_from)
    model_path = f"{create_scratch_dir(spark, 'propensity')}/model"
    propensity.train_propensity_model(training_df, model_path)
    predictions = propensity.score_propensity(scoring_df, model_path)
    return predictions.select(*SESSION, "channel", "purchased", "probability")


def infer_untagged_medium(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_DATE
) -> DataFrame:
    """Predict each session's medium from `score_from` on, training on earlier tagged sessions."""
    training_df, scoring_df = _split_by_date(
        medium.build_medium_examples(inputs.treated(spark, data_dir)), score_from
    )
    model_path = f"{create_scratch_dir(spark, 'medium')}/model"
    medium.train_medium(training_df, model_path)
    predictions = medium.predict_medium(scoring_df, model_path)
    return predictions.select(
        *SESSION, "known_medium", "predicted_medium", "confidence"
    )


def channel_sessions_forecast(
    spark: SparkSession,
    data_dir: str,
    last_known: date = LAST_KNOWN_DATE,
    rhythm_weeks: int = SEASONALITY_WEEKS,
) -> DataFrame:
    """Forecast each channel's sessions one week ahead, alongside actuals and a naive baseline."""
    daily_sessions = count_daily_sessions(inputs.facts(spark, data_dir))
    return forecast_sessions(daily_sessions, last_known, rhythm_weeks=rhythm_weeks)


def _split_by_date(
    examples: DataFrame, score_from: date
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples)
    is_training = col("event_date") < score_from
    return examples.filter(is_training), examples.filter(~is_training)
