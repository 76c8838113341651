"""Markov attribution: credit each channel by its removal effect on conversion probability.

Journeys are modelled as a first-order Markov chain over channels, as in Anderl et al., "Mapping the
customer journey" (2016). Removing a channel loses exactly the paths that visit it and then convert:

    loss = visits per journey / visits per journey that reaches it * conversion probability from it

No simulation is needed, and the chain is solved once rather than once per channel. Only two entries
of the fundamental matrix are required per channel: `returns`, the expected number of visits when
starting from that channel, and `buy_chance`, its conversion probability.

Channel labels are free text, so their cardinality is unbounded. The chain is kept as a DataFrame of
transitions throughout, and `state_reduction` uses the same algorithm at any scale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from clicktrail.functions.aggregates import sum_or_zero
from clicktrail.models.state_reduction import STATES_PER_BLOCK, compute_return_visits
from clicktrail.operators.relational import look_up
from clicktrail.runtime import materialize

# Channel states are prefixed so that no label can collide with the conversion state.
_CHANNEL, _BUY = "channel ", "buy"


def compute_markov_credit(
    steps: DataFrame, states_per_block: int = STATES_PER_BLOCK
) -> DataFrame:
    """Compute channel removal effects and credit from `build_journey_steps`, converted or not."""
    is_last_touch = col("closes")
    source, target = (
        concat(lit(_CHANNEL), col_name) for col_name in ("channel", "next_channel")
    )
    transitions_df = materialize(
        steps.groupBy(
            source.alias("source"), coalesce(target, lit(_BUY)).alias("target")
        ).agg(
            count("*").alias("moves"),
            count_if(is_last_touch).alias("endings"),
            count_if(is_last_touch & col("bought")).alias("sales"),
        )
    )
    num_journeys, num_conversions = transitions_df.agg(
        sum_or_zero("endings"), sum_or_zero("sales")
    ).first()
    visits_df = transitions_df.groupBy("source").agg(F.sum("moves").alias("visits"))

    loss = col("visits") / num_journeys / col("returns") * col("buy_chance")
    solution_df = visits_df.join(
        _solve_markov_chain(transitions_df, visits_df, states_per_block), "source"
    )
    losses_df = materialize(solution_df.withColumn("loss", loss))
    (total_loss,) = losses_df.agg(sum_or_zero("loss")).first()
    base_probability = try_divide(lit(num_conversions), lit(num_journeys))
    return losses_df.select(
        substr("source", lit(len(_CHANNEL) + 1)).alias("channel"),
        base_probability.alias("base_probability"),
        greatest(base_probability - col("loss"), lit(0.0)).alias("probability_without"),
        (num_conversions * zeroifnull(try_divide("loss", lit(total_loss)))).alias(
            "credited_journeys"
        ),
    )


def _solve_markov_chain(
    transitions_df: DataFrame, visits_df: DataFrame, states_per_block: int
) -> DataFrame:
    """Compute `returns` and `buy_chance` for each channel state, keyed by `source`."""
    source, target = col("source"), col("target")
    probability = when(target == _BUY, col("sales")).otherwise(col("moves")) / col(
        "visits"
    )
    chain_df = look_up(transitions_df, visits_df, "source").select(
        source, target, probability.alias("weight")
    )
    # A path converts at most once, so conversion probability equals expected visits to that state.
    query_edges_df = visits_df.select(
        explode(array(source, lit(_BUY))), source, lit(0.0)
    )
    edges_df = (
        chain_df.union(query_edges_df)
        .groupBy(source, target)
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        compute_return_visits(edges_df, states_per_block)
        .groupBy(target)
        .agg(
            F.max(when(source == target, col("visits"))).alias("returns"),
            F.max(when(source == _BUY, col("visits"))).alias("buy_chance"),
        )
        .withColumnRenamed("target", "source")
    )
