"""Validate models against brute-force solutions, holdout data and known synthetic effects."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from clicktrail.models import data_driven, medium, propensity
from clicktrail.models.forecast import forecast_sessions
from clicktrail.models.markov import compute_markov_credit
from clicktrail.models.media_mix import estimate_media_mix
from clicktrail.queries import estimates, inputs, inputs_sql, maintenance_sql
from tests.builders import DAY, T, purchase, treated, values, visit
from tests.comparison import assert_same_rows, run_sql

TRANSITION_SCHEMA = (
    "channel string, next_channel string, closes boolean, bought boolean"
)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - num_positive * (num_positive + 1) / 2)
        / num_positive
        / num_negative
    )


def solve_conversion_probability(
    steps_pdf: pd.DataFrame, removed_channel: str | None = None
) -> float:
    """Compute the conversion probability by matrix inversion, optionally removing one channel."""
    states = ["<start>", "<buy>", "<quit>", *steps_pdf.channel.unique()]
    transition_counts = np.zeros((len(states), len(states)))
    for _, journey in steps_pdf.sort_values("step_number").groupby(
        ["user_pseudo_id", "journey"]
    ):
        path = [
            0,
            *map(states.index, journey.channel),
            1 if journey.bought.all() else 2,
        ]
        np.add.at(transition_counts, (path[:-1], path[1:]), 1)
    transition_probs = transition_counts / np.maximum(
        transition_counts.sum(axis=1, keepdims=True), 1
    )
    if removed_channel is not None:
        transition_probs[states.index(removed_channel)] = 0
    return np.linalg.inv(np.eye(len(states)) - transition_probs)[0, 1]


@pytest.mark.parametrize("block_states", [256, 8])
def test_markov_matches_brute_force_removal_effects(spark, dirty_dir, block_states):
    steps_pdf = run_sql(inputs_sql.build_query("FROM all_steps"), dirty_dir).to_pandas()
    baseline = solve_conversion_probability(steps_pdf)
    removal_effects = {
        channel: baseline - solve_conversion_probability(steps_pdf, channel)
        for channel in steps_pdf.channel.unique()
    }
    conversions = (steps_pdf.bought & (steps_pdf.step_number == 1)).sum()

    steps_df = inputs.steps(spark, dirty_dir, with_abandoned=True)
    rows = compute_markov_credit(steps_df, block_states).collect()
    assert sorted(row.channel for row in rows) == sorted(removal_effects)
    for channel, *metrics in rows:
        credit = conversions * removal_effects[channel] / sum(removal_effects.values())
        assert metrics == pytest.approx(
            [baseline, baseline - removal_effects[channel], credit], abs=1e-9
        )


def test_markov_scales_to_thousands_of_channels(spark):
    rng = np.random.default_rng(1)
    num_channels = 3000
    rows = []
    weights = 1 / np.arange(1, num_channels + 1)
    for first_channel in range(num_channels):
        path = [
            first_channel,
            *rng.choice(num_channels, 2, p=weights / weights.sum()).tolist(),
            None,
        ]
        rows += [
            (a, b, b is None, first_channel % 5 == 0) for a, b in zip(path, path[1:])
        ]
    transition_counts = np.zeros((num_channels, num_channels + 2))
    for source, target, is_last_step, converted in rows:
        transition_counts[
            source, num_channels + converted if is_last_step else target
        ] += 1
    transition_probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    expected_visits = np.linalg.inv(
        np.eye(num_channels) - transition_probs[:, :num_channels]
    )
    removal_effects = (
        expected_visits.mean(axis=0)
        / expected_visits.diagonal()
        * (expected_visits @ transition_probs[:, -1])
    )

    steps_df = spark.createDataFrame(rows, TRANSITION_SCHEMA)
    actual = {
        int(row.channel): row.probability_without
        for row in compute_markov_credit(steps_df).collect()
    }
    assert actual == pytest.approx(dict(enumerate(0.2 - removal_effects)), abs=1e-12)


def test_markov_assigns_exactly_zero_credit_to_non_converting_channel(spark):
    rows = [
        ("a", "b", False, False),
        ("b", "b", False, False),
        ("b", None, True, False),
    ]
    steps_df = spark.createDataFrame(
        [*rows, ("a", None, True, True)], TRANSITION_SCHEMA
    )
    assert sorted(compute_markov_credit(steps_df).collect()) == [
        ("a", 0.5, 0.0, 1.0),
        ("b", 0.5, 0.5, 0.0),
    ]


def test_propensity_auc_and_calibration_on_holdout_sessions(spark, large_sample_dir):
    scored_pdf = estimates.purchase_propensity(spark, large_sample_dir).toPandas()
    assert area_under_curve(scored_pdf.probability, scored_pdf.purchased) > 0.6
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.purchased.mean(), rel=0.15
    )


def test_propensity_features_do_not_leak_data_after_first_event(spark):
    initial_events = [visit(T - DAY), visit(T, platform=None)]
    later_events = [
        purchase(T + 1, T, touch="a / a", user="u"),
        purchase(T, 5),
        visit(T + 9),
    ]

    def build_features(rows):
        examples_df = propensity.build_propensity_examples(treated(spark, rows))
        return examples_df.where(col("session_key") == T).select(*propensity.FEATURES)

    assert_same_rows(
        build_features(initial_events + later_events), build_features(initial_events)
    )


def test_medium_model_beats_majority_class_on_holdout_sessions(spark, large_sample_dir):
    tagged_pdf = (
        estimates.infer_untagged_medium(spark, large_sample_dir).toPandas().dropna()
    )
    accuracy = (tagged_pdf.predicted_medium == tagged_pdf.known_medium).mean()
    assert accuracy > tagged_pdf.known_medium.value_counts(normalize=True).max() + 0.1
    assert tagged_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_medium_model_supports_hundreds_of_classes(spark, tmp_path):
    rows = [
        visit(
            T + offset,
            f"source / medium {n}",
            device=str(n),
            url=f"https://shop.example/p/{n}",
        )
        for n in range(300)
        for offset in range(1 + n % 7)
    ]
    examples_df = spark.createDataFrame(
        medium.build_medium_examples(treated(spark, rows)).toArrow()
    )
    medium.train_medium(examples_df, f"{tmp_path}/model")
    predictions_pdf = medium.predict_medium(examples_df, f"{tmp_path}/model").toPandas()
    assert len(predictions_pdf) == len(rows)
    assert predictions_pdf.predicted_medium.equals(predictions_pdf.known_medium)


@pytest.mark.parametrize(("touch", "expected"), [(None, None), ("a / mail", "mail")])
def test_medium_model_handles_zero_or_one_class(spark, tmp_path, touch, expected):
    examples = medium.build_medium_examples(treated(spark, [visit(T, touch)])).toArrow()
    examples = spark.createDataFrame(examples)
    model_path = str(tmp_path / "model")
    medium.train_medium(examples, model_path)
    (row,) = medium.predict_medium(examples, model_path).collect()
    assert row.predicted_medium == expected
    assert (row.confidence is None) if expected is None else (row.confidence > 0.5)


@pytest.mark.parametrize(
    "query", [estimates.purchase_propensity, estimates.infer_untagged_medium]
)
def test_scoring_is_complete_and_deterministic_on_dirty_data(spark, dirty_dir, query):
    facts_pdf = run_sql(maintenance_sql.SESSION_FACTS, dirty_dir).to_pandas()
    scored = query(spark, dirty_dir).toArrow()
    assert (
        scored.num_rows == (facts_pdf.event_date >= estimates.FIRST_SCORED_DATE).sum()
    )
    assert all(0 <= probability <= 1 for probability in scored.columns[-1].to_pylist())
    assert_same_rows(query(spark, dirty_dir), scored)


def test_forecast_beats_baseline_on_holdout_week(spark, large_sample_dir):
    holdout_pdf = estimates.channel_sessions_forecast(
        spark, large_sample_dir
    ).toPandas()
    errors_pdf = holdout_pdf[["predicted_sessions", "baseline_sessions"]].sub(
        holdout_pdf.actual_sessions, axis=0
    )
    assert (
        errors_pdf.predicted_sessions.abs().sum()
        < 0.8 * errors_pdf.baseline_sessions.abs().sum()
    )


def test_forecast_preserves_weekly_seasonality_despite_spike_and_outage(spark):
    sunday = date(2025, 11, 30)
    weekly_pattern = [1000, 900, 800, 700, 600, 300, 200]
    days = [sunday - timedelta(days_ago) for days_ago in range(56) if days_ago != 2]
    rows = [
        ("big", day, weekly_pattern[day.weekday()] * (9 if day.day == 26 else 1))
        for day in days
    ]
    rows += [("once", date(2025, 1, 1), 1), ("future", sunday + timedelta(1), 10**6)]
    daily_df = spark.createDataFrame(
        rows, "channel string, event_date date, sessions long"
    )

    forecast = (
        forecast_sessions(daily_df, sunday)
        .orderBy("channel", "forecast_date")
        .collect()
    )
    assert [row.predicted_sessions for row in forecast] == pytest.approx(
        weekly_pattern + [0] * 7, rel=0.01
    )


def test_data_driven_credit_favors_channel_with_conversion_lift(spark):
    rng, rows = random.Random(5), []
    for journey_id in range(4000):
        channels = [name for name in ("strong / x", "idle / y") if rng.random() < 0.5]
        converted = rng.random() < (0.5 if "strong / x" in channels else 0.1)
        for step, channel in enumerate([*channels, "closer / z"]):
            rows.append(
                (
                    "d",
                    journey_id,
                    step,
                    step,
                    0,
                    channel,
                    step == len(channels),
                    converted,
                    2.0,
                )
            )
    columns = "user_pseudo_id closing_key session_key start_second seconds_before channel closes"
    steps_df = spark.createDataFrame(
        rows, [*columns.split(), "bought", "journey_revenue"]
    )

    credit_pdf = (
        data_driven.compute_data_driven_credit(steps_df).toPandas().set_index("channel")
    )
    assert credit_pdf.mean_lift["strong / x"] == pytest.approx(0.4, abs=0.05)
    assert credit_pdf.mean_lift["idle / y"] == pytest.approx(0, abs=0.03)
    assert credit_pdf.credited_revenue.idxmax() == "strong / x"
    assert credit_pdf.last_click_revenue["strong / x"] == 0


def test_data_driven_model_learns_from_long_tail_channels(spark):
    steps_df = spark.range(30_000).selectExpr(
        "'d' AS user_pseudo_id",
        *(f"id AS {name}" for name in ("closing_key", "session_key", "start_second")),
        "0 AS seconds_before",
        "concat(id % 10000, ' / x') AS channel",
        "true AS closes",
        "id % 2 = 0 AS bought",
        "1.0D AS journey_revenue",
    )
    exposures_df = data_driven.build_journey_signals(steps_df).cache()
    model = data_driven.train_journey_model(exposures_df)
    scored_pdf = (
        data_driven.with_lift(exposures_df, model)
        .select("bought", "buy_chance")
        .toPandas()
    )
    assert (
        scored_pdf.buy_chance[scored_pdf.bought].min()
        > scored_pdf.buy_chance.min() + 0.01
    )


def test_data_driven_credit_reconciles_with_totals_on_dirty_data(spark, dirty_dir):
    facts_pdf = run_sql(maintenance_sql.SESSION_FACTS, dirty_dir).to_pandas()
    conversions_pdf = facts_pdf[facts_pdf.purchases > 0]
    credit_pdf = estimates.data_driven_attribution(spark, dirty_dir).toPandas()
    assert credit_pdf.credited_journeys.min() >= 0
    assert credit_pdf.credited_journeys.sum() == pytest.approx(len(conversions_pdf))
    assert credit_pdf.credited_revenue.sum() == pytest.approx(
        conversions_pdf.revenue.sum()
    )


def test_media_mix_recovers_known_effect_and_controls_for_demand(spark):
    rng = np.random.default_rng(7)
    days = pd.date_range("2025-01-01", periods=364).date
    demand = rng.integers(5, 30, len(days))
    radio_spend = 300.0 * (rng.random(len(days)) < 0.3)
    adstock = (
        pd.Series([0, *radio_spend]).ewm(alpha=0.4, adjust=False).mean().to_numpy()[1:]
    )
    true_effect = 1500 * adstock / (adstock + radio_spend.mean())
    revenue = 100 * demand + true_effect + rng.normal(0, 30, len(days))

    daily_pdf = pd.DataFrame({"event_date": days, "revenue": revenue / demand})
    facts_pdf = daily_pdf.loc[daily_pdf.index.repeat(demand)]
    facts_pdf = facts_pdf.assign(channel="search", entry_touch="x / organic")
    wide_spend_pdf = pd.DataFrame(
        {"event_date": days, "radio": radio_spend, "search": 10.0 * demand}
    )
    spend_pdf = wide_spend_pdf.melt(
        "event_date", var_name="channel", value_name="spend"
    )
    result_df = estimate_media_mix(
        spark.createDataFrame(facts_pdf), spark.createDataFrame(spend_pdf), resamples=10
    )

    radio_row, search_row = result_df.orderBy("channel").collect()
    assert radio_row.incremental_revenue == pytest.approx(true_effect.sum(), rel=0.05)
    assert (radio_row.carry_over, radio_row.half_saturation_spend) == pytest.approx(
        (0.6, radio_spend.mean())
    )
    assert radio_row.holdout_r2 > 0.95
    assert radio_row.last_click_revenue == 0
    assert search_row.incremental_revenue < 0.01 * search_row.last_click_revenue

    with_outlier_pdf = pd.concat(
        [facts_pdf, facts_pdf[:1].assign(event_date=date(2015, 1, 1), revenue=0.0)]
    )
    refit_df = estimate_media_mix(
        spark.createDataFrame(with_outlier_pdf),
        spark.createDataFrame(spend_pdf),
        resamples=10,
    )
    assert_same_rows(refit_df, result_df)


def test_media_mix_intervals_are_bounded_on_dirty_data(spark, dirty_dir):
    total_revenue = sum(
        run_sql(maintenance_sql.SESSION_FACTS, dirty_dir)["revenue"].to_pylist()
    )
    result_df = estimates.media_mix_model(spark, dirty_dir)
    rows = values(
        result_df, "channel", "incremental_low", "incremental_high", by="channel"
    )
    assert [channel for channel, _, _ in rows] == [
        "(unknown)",
        "google / cpc",
        "radio / audio",
    ]
    assert all(0 <= low <= high <= total_revenue for _, low, high in rows)
