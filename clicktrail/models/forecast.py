"""Daily session forecasts per channel.

Most channels have too little traffic to estimate weekly seasonality, so the forecast is top-down:
the shop's total is a recent level times a weekday factor, allocated by each channel's recent share.
The level and factors are medians, which makes them robust to a single sales spike or outage.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from clicktrail.analysis.trends import BASELINE_DAYS
from clicktrail.functions.aggregates import sum_or_zero

SEASONALITY_WEEKS = 8
SHARE_HALF_LIFE_DAYS = 14


def forecast_sessions(
    daily_df: DataFrame,
    cutoff_date: date,
    horizon_days: int = 7,
    rhythm_weeks: int = SEASONALITY_WEEKS,
) -> DataFrame:
    """Forecast `count_daily_sessions` after `cutoff_date`, using only history through that date.

    Returns `predicted_sessions`, `actual_sessions` (0 if missing from `daily_df`) and
    `baseline_sessions`, the trailing four-week mean that the forecast should outperform.
    Weekday factors and channel shares are estimated from the last `rhythm_weeks` weeks.
    """
    age, sessions = col("age"), col("sessions")
    history_df = daily_df.withColumn(
        "age", datediff(lit(cutoff_date), "event_date")
    ).filter(age >= 0)
    in_lookback = age < 7 * rhythm_weeks
    totals_by_age = dict(
        history_df.filter(in_lookback).groupBy(age).agg(F.sum(sessions)).collect()
    )

    decay = 0.5 ** (1 / SHARE_HALF_LIFE_DAYS)
    weighted_total = sum(
        total * decay**age_days for age_days, total in totals_by_age.items()
    )
    weighted_sessions = sum_or_zero(when(in_lookback, sessions * F.pow(decay, age)))
    channels_df = history_df.groupBy("channel").agg(
        (weighted_sessions / (weighted_total or 1)).alias("share"),
        (sum_or_zero(when(age < BASELINE_DAYS, sessions)) / BASELINE_DAYS).alias(
            "baseline"
        ),
    )

    next_week_totals = _forecast_next_week_totals(totals_by_age, rhythm_weeks)
    forecast_dates = [
        cutoff_date + timedelta(offset + 1) for offset in range(horizon_days)
    ]
    totals_by_date = map_from_arrays(
        lit(forecast_dates), lit([next_week_totals[i % 7] for i in range(horizon_days)])
    )
    return (
        channels_df.select("*", explode(totals_by_date).alias("event_date", "total"))
        .join(daily_df, ["channel", "event_date"], "left")
        .select(
            "channel",
            col("event_date").alias("forecast_date"),
            zeroifnull(sessions).alias("actual_sessions"),
            col("baseline").alias("baseline_sessions"),
            (col("share") * col("total")).alias("predicted_sessions"),
        )
    )


def _forecast_next_week_totals(
    totals_by_age: dict[int, int], rhythm_weeks: int
) -> list[float]:
    """Forecast total sessions across all channels for each of the next seven days."""
    ages = range(7 * rhythm_weeks - 1, -1, -1)
    sessions_by_week = np.array(
        [totals_by_age.get(age, 0) for age in ages], float
    ).reshape(-1, 7)
    # Add-one smoothing keeps the factors finite and close to 1 for weeks with almost no traffic.
    smoothed = sessions_by_week + 1
    weekday_factors = np.median(
        smoothed / np.median(smoothed, axis=1, keepdims=True), axis=0
    )
    return (
        np.median(sessions_by_week[-1] / weekday_factors) * weekday_factors
    ).tolist()
