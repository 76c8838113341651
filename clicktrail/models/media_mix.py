"""Media mix model: estimate each paid channel's incremental revenue without click tracking.

Daily revenue is a baseline plus a saturating function of each channel's adstocked spend, as in
Jin et al., "Bayesian Methods for Media Mix Modeling with Carryover and Shape Effects" (2017).
Budgets tend to follow demand, so the baseline controls for it using organic search visits.

Spark aggregates sessions and costs to one row per day and paid channel, then fits the model to
bootstrap resamples of the weeks in parallel. The spread across fits measures the uncertainty of the
estimates: the effects of channels with collinear spend cannot be separated.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    median,
    percentile,
    sequence,
    try_divide,
    when,
)

from clicktrail.functions.aggregates import sum_or_zero
from clicktrail.functions.dates import DateRange
from clicktrail.functions.labels import medium_of
from clicktrail.models import response_curves
from clicktrail.runtime import materialize

# Pickle the fitting code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(response_curves)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOOTSTRAP_RESAMPLES = 40

# Hold out every Nth week for validation, rotating the offset with each resample.
HOLDOUT_INTERVAL = 5

_ESTIMATE_SCHEMA = """
    channel string, incremental_revenue double, carry_over double,
    half_saturation_spend double, holdout_r2 double
"""


def estimate_media_mix(
    facts: DataFrame,
    spend: DataFrame,
    resamples: int = BOOTSTRAP_RESAMPLES,
    period: DateRange | None = None,
) -> DataFrame:
    """Return estimates and `last_click_revenue` for each channel in `compute_daily_spend`.

    Only days in `period` are used. It defaults to the cost feed's date range, because spend outside
    that range is unknown rather than zero. Days with neither sessions nor costs are also excluded.

    * `incremental_revenue`: the median across resamples, with the 5th and 95th percentiles as
      `incremental_low` and `incremental_high`. `incremental_return` divides it by `spend`.
    * `carry_over`: the fraction of an effect that persists into the next day.
    * `half_saturation_spend`: the daily spend that yields half of the channel's maximum effect.
      Like `carry_over`, it is null if no effect was found.
    * `holdout_r2`: the fraction of revenue variance that the full model explains on holdout weeks.
    """
    from_organic_search = (
        (medium_of("entry_touch") == "organic").cast("long").alias("demand")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("spend", "revenue", "demand")]
    daily_df = materialize(
        facts.select("event_date", "channel", "revenue", from_organic_search)
        .unionByName(spend, allowMissingColumns=True)
        .groupBy("event_date", "channel")
        .agg(*sum_exprs)
    )
    spend_period_df = daily_df.where(isnotnull("spend")).agg(
        F.min("event_date"), F.max("event_date")
    )
    daily_df = daily_df.where(
        period.covers()
        if period
        else col("event_date").between(*spend_period_df.first())
    )
    paid_channel = when(isnotnull("spend"), col("channel")).alias("channel")
    incremental_revenue = col("incremental_revenue")
    estimates_df = (
        daily_df.groupBy("event_date", paid_channel)
        .agg(*sum_exprs)
        .withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .repartition(
            min(resamples, facts.sparkSession.sparkContext.defaultParallelism),
            "resample",
        )
        .groupBy("resample")
        .applyInPandas(_fit_resample, _ESTIMATE_SCHEMA)
        .groupBy("channel")
        .agg(
            median(incremental_revenue).alias("incremental_revenue"),
            percentile(incremental_revenue, 0.05).alias("incremental_low"),
            percentile(incremental_revenue, 0.95).alias("incremental_high"),
            *(
                median(when(incremental_revenue > 0, col(name))).alias(name)
                for name in ("carry_over", "half_saturation_spend")
            ),
            median("holdout_r2").alias("holdout_r2"),
        )
    )
    totals_df = daily_df.groupBy("channel").agg(
        F.sum("spend").alias("spend"),
        sum_or_zero("revenue").alias("last_click_revenue"),
    )
    return totals_df.join(estimates_df, "channel").withColumn(
        "incremental_return", try_divide(incremental_revenue, "spend")
    )


def _fit_resample(rows: pd.DataFrame) -> pd.DataFrame:
    """Fit the daily series with random per-week bootstrap weights, seeded by the resample ID."""
    resample_id = int(rows["resample"].iloc[0])
    daily_totals = rows.groupby("event_date")[["demand", "revenue"]].sum()
    dates, (demand, revenue) = daily_totals.index, daily_totals.to_numpy(float).T
    paid_rows = rows.dropna(subset="channel")
    spend = paid_rows.pivot(index="event_date", columns="channel", values="spend")
    spend = spend.reindex(dates).fillna(0).clip(lower=0)

    week_index = np.arange(len(dates)) // 7
    is_holdout = (week_index + resample_id) % HOLDOUT_INTERVAL == 0
    weights = (
        np.random.default_rng(resample_id).exponential(size=week_index[-1] + 1)[
            week_index
        ]
        * ~is_holdout
    )
    fit = response_curves.fit_response_curves(
        spend.to_numpy(float), demand, revenue, weights
    )

    variance = revenue[is_holdout].var() if is_holdout.any() else 0
    r2 = (
        1 - np.mean((revenue - fit.predicted)[is_holdout] ** 2) / variance
        if variance
        else np.nan
    )
    return pd.DataFrame(
        {
            "channel": spend.columns,
            "incremental_revenue": fit.incremental_revenue,
            "carry_over": fit.carry_over,
            "half_saturation_spend": fit.half_saturation,
            "holdout_r2": r2,
        }
    )
