"""Customer journeys: the sessions on a device that lead up to a purchase.

Each converting session closes a journey. Its steps are the device's sessions since the previous
purchase that started within the lookback window, each labelled with its own last touch. Sessions
after a device's last purchase likewise form one abandoned (non-converting) journey.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from clicktrail.columns import DEVICE, SESSION
from clicktrail.functions.dates import SECONDS_PER_DAY
from clicktrail.functions.labels import coalesce_to_direct
from clicktrail.operators.last_click import LOOKBACK_DAYS
from clicktrail.operators.timeline import (
    WindowFrame,
    Timeline,
    running_max,
    running_min,
    running_sum,
)

JOURNEY_KEY = [DEVICE, "closing_key"]

DECAY_HALF_LIFE_DAYS = 7


def build_journey_steps(
    sessions: DataFrame,
    with_abandoned: bool = False,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build one row per journey step from the output of `aggregate_session_totals`.

    Non-converting journeys are included only if `with_abandoned` is set. `closing_key` is the key
    of the journey's last session, and `seconds_before` is the time until that session starts.
    `next_channel` is null on the last step.
    """
    channel = coalesce_to_direct("last_touch").alias("channel")
    session = struct("start_second", "session_key", "revenue")
    lookahead_aggs = {
        "next_sale": running_min(
            when(col("purchases") > 0, session), WindowFrame.THROUGH_THIS_ROW
        ),
        "final_visit": running_max(session, WindowFrame.THROUGH_THIS_ROW),
        "next_visit": running_min(
            struct("start_second", "session_key", channel), WindowFrame.EARLIER_ROWS
        ),
    }
    timeline = Timeline([DEVICE], "start_second", ["session_key"], backward=True)

    closing_session = (
        coalesce("next_sale", "final_visit") if with_abandoned else col("next_sale")
    )
    is_last_step = closing_session["session_key"] == col("session_key")
    steps = timeline.scan(sessions, lookahead_aggs).select(
        *SESSION,
        "start_second",
        channel,
        closing_session["session_key"].alias("closing_key"),
        is_last_step.alias("closes"),
        (closing_session["start_second"] - col("start_second")).alias("seconds_before"),
        when(~is_last_step, col("next_visit.channel")).alias("next_channel"),
        isnotnull("next_sale").alias("bought"),
        closing_session["revenue"].alias("journey_revenue"),
    )
    return steps.filter(col("seconds_before") <= lookback_days * SECONDS_PER_DAY)


def add_step_numbers(steps: DataFrame) -> DataFrame:
    """Add each step's 1-based `step_number` and its journey's `step_count`."""
    counts = {
        "step_number": running_sum(lit(1), WindowFrame.THROUGH_THIS_ROW),
        "step_count": running_sum(lit(1), WindowFrame.ALL_ROWS),
    }
    return Timeline(JOURNEY_KEY, "start_second", ["session_key"]).scan(steps, counts)


def aggregate_journey_channels(
    steps: DataFrame, half_life_days: float = DECAY_HALF_LIFE_DAYS
) -> DataFrame:
    """Aggregate steps to one row per journey and channel, the grain that most models need.

    `steps` counts the channel's steps, and `decayed_steps` halves each step's weight for every
    half-life before the journey closed. `opens` and `closes` flag the channels of the first and
    last steps. A journey of any length has at most one row per channel, so windows partitioned by
    journey stay small.
    """
    decay = F.pow(0.5, col("seconds_before") / (half_life_days * SECONDS_PER_DAY))
    first_step = col("first_step")
    return (
        steps.groupBy(*JOURNEY_KEY, "channel")
        .agg(
            count("*").alias("steps"),
            F.sum(decay).alias("decayed_steps"),
            F.min(struct("start_second", "session_key")).alias("first_step"),
            *(
                F.max(name).alias(name)
                for name in ("closes", "bought", "journey_revenue")
            ),
        )
        .withColumn(
            "opens",
            first_step == F.min(first_step).over(Window.partitionBy(JOURNEY_KEY)),
        )
        .drop("first_step")
    )
