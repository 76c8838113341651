"""Purchase propensity model, using only features available at session start."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, isnotnull, least, lit, log2, lower, when

from clicktrail.columns import DEVICE, SESSION
from clicktrail.functions.aggregates import value_at_start
from clicktrail.functions.dates import SECONDS_PER_DAY
from clicktrail.models.classifier import (
    class_probabilities,
    build_weighted_examples,
    fit_classifier,
    start_hour,
)
from clicktrail.operators.timeline import (
    WindowFrame,
    Timeline,
    running_max,
    running_sum,
)
from clicktrail.plans.session_facts import session_facts

L2_PENALTY = 20.0

FEATURES = (
    "channel",
    "basis",
    "entry_platform",
    "entry_device",
    "entry_content",
    "signed_in",
    "hour",
    "visit_history",
    "purchase_history",
    "days_away",
)


def build_propensity_examples(treated_events: DataFrame) -> DataFrame:
    """Return one row per session with `FEATURES` and the `purchased` label.

    Features are derived only from the session's channel, its first events and earlier sessions on
    the same device.
    """
    facts = session_facts(
        treated_events,
        entry_platform=value_at_start(lower("platform")),
        entry_device=value_at_start(lower("device_category")),
        entry_content=value_at_start(col("ep_content_group")),
        entry_user=value_at_start(col("user_id")),
    )
    start = col("start_second")
    purchased = col("purchases") > 0
    history_aggs = {
        "earlier_visits": running_sum(lit(1), WindowFrame.EARLIER_TIMES),
        "earlier_sales": running_sum(purchased.cast("int"), WindowFrame.EARLIER_TIMES),
        "previous_start": running_max(start, WindowFrame.EARLIER_TIMES),
    }
    derived_columns = {
        "signed_in": isnotnull("entry_user"),
        "hour": start_hour(),
        "visit_history": _log2_bucket(col("earlier_visits")),
        "purchase_history": _log2_bucket(col("earlier_sales")),
        "days_away": _log2_bucket((start - col("previous_start")) / SECONDS_PER_DAY),
        "purchased": purchased,
    }
    return (
        Timeline([DEVICE], "start_second", ["session_key"])
        .scan(facts, history_aggs)
        .withColumns(derived_columns)
        .select(
            *SESSION,
            "event_date",
            "purchased",
            *(col(c).cast("string") for c in FEATURES)
        )
    )


def train_propensity_model(examples: DataFrame, path: str) -> None:
    """Train on `build_propensity_examples` output and save to `path`, which must not exist."""
    labelled = examples.select(
        *FEATURES, col("purchased").cast("double").alias("label")
    )
    fit_classifier(
        build_weighted_examples(labelled, "label", [0.0, 1.0]), FEATURES, L2_PENALTY
    ).save(path)


def score_propensity(examples: DataFrame, path: str) -> DataFrame:
    """Add the purchase `probability` predicted by the model saved at `path`."""
    scored = PipelineModel.load(path).transform(examples)
    return scored.select(
        *examples.columns, class_probabilities()[1].alias("probability")
    )


def _log2_bucket(value: Column, max_bucket: int = 5) -> Column:
    """Bucket values by powers of two, capped so large values never create unseen categories."""
    return when(value.isNotNull(), least(floor(log2(value + 1)), lit(max_bucket)))
