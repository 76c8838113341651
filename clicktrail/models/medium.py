"""Predict the medium of untagged sessions with a classifier trained on tagged sessions.

The model is naive Bayes, trained with count aggregations and scored with joins. Classes are stored
as table rows, so there is no limit on the number of distinct media.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    regexp_replace,
    struct,
    substring_index,
    to_json,
)

from clicktrail.columns import SESSION
from clicktrail.functions.aggregates import earliest_value
from clicktrail.functions.labels import medium_of
from clicktrail.functions.urls import strip_query
from clicktrail.models.classifier import SCORE_DECIMALS, start_hour
from clicktrail.operators.relational import look_up, filter_by_matching_keys
from clicktrail.plans.session_facts import label_valid_events, aggregate_session_totals
from clicktrail.runtime import materialize

# Pseudo-count of sessions that smooths each medium towards the pooled feature distribution.
SMOOTHING_SESSIONS = 30.0

# Each feature is conditioned on the preceding ones in its hierarchy. Only the hierarchies are
# assumed to be independent, so that a page and its section are not double-counted as evidence.
FEATURE_HIERARCHIES = (
    ("platform", "device_category", "operating_system"),
    ("hour",),
    ("section", "page"),
)
FEATURES = tuple(feature for hierarchy in FEATURE_HIERARCHIES for feature in hierarchy)

_PRIOR_TERM = "prior"


def build_medium_examples(treated_events: DataFrame) -> DataFrame:
    """Return one row per session with `FEATURES` and the `known_medium` of its entry touch, if any.

    Features exclude traffic sources, click IDs, referrers and query strings, because untagged
    sessions lack them.
    """
    page_path = regexp_replace(
        strip_query(col("ep_page_location")), "^[a-zA-Z]+://[^/]*", ""
    )
    events_df = label_valid_events(treated_events).withColumn(
        "page", coalesce(page_path, "ep_firebase_screen")
    )
    first_non_null_cols = ("device_category", "operating_system", "page")
    sessions_df = aggregate_session_totals(
        events_df, **{name: earliest_value(col(name)) for name in first_non_null_cols}
    )
    derived_cols = {
        "known_medium": medium_of("entry_touch"),
        "hour": start_hour().cast("string"),
        "section": substring_index("page", "/", 2),
    }
    return sessions_df.withColumns(derived_cols).select(
        *SESSION, "event_date", "known_medium", *FEATURES
    )


def train_medium(examples: DataFrame, path: str) -> None:
    """Fit on the tagged rows of `build_medium_examples` and save to `path`, which must not exist.

    The model is a table of `term`, `medium` and `weight`. A medium's log-probability is the sum of
    its weights for a session's terms, up to a constant. Unseen (term, medium) pairs have weight 0.
    """
    tagged_df = examples.filter(isnotnull("known_medium"))
    terms_df = tagged_df.select(
        col("known_medium").alias("medium"), inline(_build_feature_terms())
    )
    counts_df = materialize(terms_df.groupBy("medium", "context", "value").count())

    def sum_counts(*group_cols: str) -> DataFrame:
        return counts_df.groupBy(*group_cols).agg(
            F.sum("count").alias(f"{group_cols[0]}_count")
        )

    pooled_df = look_up(
        look_up(counts_df, sum_counts("value"), "value"),
        sum_counts("context"),
        "context",
    )
    pseudo_count = SMOOTHING_SESSIONS * col("value_count") / col("context_count")
    value_weights_df = pooled_df.select(
        "value", "medium", log1p(col("count") / pseudo_count)
    )
    context_weight = -log1p(col("context_count") / SMOOTHING_SESSIONS)
    context_weights_df = sum_counts("context", "medium").select(
        "context", "medium", context_weight
    )
    priors_df = sum_counts("medium").select(
        lit(_PRIOR_TERM), "medium", log("medium_count")
    )
    value_weights_df.union(context_weights_df).union(priors_df).toDF(
        "term", "medium", "weight"
    ).write.parquet(path)


def predict_medium(examples: DataFrame, path: str) -> DataFrame:
    """Add `predicted_medium` and its `confidence`; both are null if the model had no training data.

    Each distinct feature combination is scored once. Values unseen during training are ignored.
    """
    model_df = examples.sparkSession.read.parquet(path)
    distinct_features_df = examples.select(*FEATURES).distinct()
    vocabulary_df = model_df.select(col("term").alias("value"))
    matched_df = filter_by_matching_keys(
        distinct_features_df.select("*", inline(_build_feature_terms())),
        vocabulary_df,
        "value",
    )
    terms_df = matched_df.select(
        *FEATURES, explode(array("context", "value")).alias("term")
    )

    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    score = F.sum(col("weight").cast("decimal(18, 12)")).cast("double").alias("score")
    weighted_df = terms_df.union(
        distinct_features_df.withColumn("term", lit(_PRIOR_TERM))
    ).join(model_df, "term")
    scores_df = weighted_df.groupBy(*FEATURES, "medium").agg(score)
    confidence = F.round(exp(F.max("score")) / F.sum(exp("score")), SCORE_DECIMALS)
    predictions_df = scores_df.groupBy(*FEATURES).agg(
        F.min(struct(-col("score"), "medium"))["medium"].alias("predicted_medium"),
        confidence.alias("confidence"),
    )
    return look_up(examples, predictions_df, *FEATURES)


def _build_feature_terms() -> Column:
    """Build each feature's `context` term (parent values) and `value` term (those plus its own)."""

    def build_term(kind: str, feature: str, value_cols: tuple[str, ...]) -> Column:
        return to_json(array(lit(kind), lit(feature), *value_cols)).alias(kind)

    return array(
        *(
            struct(
                build_term("context", feature, hierarchy[:level]),
                build_term("value", feature, hierarchy[: level + 1]),
            )
            for hierarchy in FEATURE_HIERARCHIES
            for level, feature in enumerate(hierarchy)
        )
    )
