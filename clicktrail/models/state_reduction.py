"""Exact expected visit counts in a large, sparse Markov chain, using block state elimination.

Each round eliminates non-adjacent blocks of states, lowest degree first, and replaces them with
bypass transitions between their neighbours. Each task inverts one block of bounded size. A backward
pass then applies the equations of Takahashi, Fagan and Chen (1973), which need entries of the
fundamental matrix only where the reduced chain has a transition. The full matrix is never
materialized, and any number of states adjacent only to a few hubs are eliminated in round one.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from clicktrail.operators.relational import look_up
from clicktrail.runtime import write_and_reread

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATES_PER_BLOCK = 256

# Path probabilities below this threshold are negligible at double precision.
_CONVERGENCE_TOLERANCE = 1e-17
_TRANSITION_KEY = ["source", "target"]
_BYPASS_SCHEMA = "source string, target string, weight double, block bigint"


def compute_return_visits(
    chain: DataFrame, states_per_block: int = STATES_PER_BLOCK
) -> DataFrame:
    """For each transition, compute the expected `visits` to `source` when starting from `target`.

    Args:
        chain: Distinct transitions between named states, with their probability as `weight`. Every
            walk must eventually terminate. To query any other pair, add a transition of weight 0.
        states_per_block: Approximate number of states eliminated per task. Does not affect results.
    """
    rounds = []
    requested = chain = write_and_reread(chain.select(*_TRANSITION_KEY, "weight"))
    while not rounds or not chain.isEmpty():
        transitions = write_and_reread(
            _assign_blocks(chain, states_per_block, seed=len(rounds))
        )
        blocks = transitions.where(isnotnull("block")).groupBy("block")
        bypasses = write_and_reread(
            blocks.applyInPandas(_compute_bypass_transitions, _BYPASS_SCHEMA)
        )
        rounds.append((blocks, bypasses))
        remaining = (
            transitions.where(isnull("block")).select(bypasses.columns).union(bypasses)
        )
        chain = write_and_reread(
            remaining.groupBy(_TRANSITION_KEY).agg(F.sum("weight").alias("weight"))
        )

    visits = chain.withColumnRenamed("weight", "visits")
    for blocks, bypasses in reversed(rounds):
        bypass_visits = look_up(bypasses, visits, *_TRANSITION_KEY).groupBy("block")
        block_visits = blocks.cogroup(bypass_visits).applyInPandas(
            _compute_block_visits, visits.schema
        )
        visits = visits.union(write_and_reread(block_visits))
    return visits.join(requested, _TRANSITION_KEY, "semi")


def _assign_blocks(chain: DataFrame, states_per_block: int, seed: int) -> DataFrame:
    """Add the `block` that each transition is eliminated with in this round, if any.

    States are ordered by degree and split into blocks. A state with a neighbour in an earlier block
    is deferred to a later round, so the first block is always eliminated in full.
    """
    endpoints = chain.select(explode(array(*_TRANSITION_KEY)).alias("state"))
    degrees = endpoints.groupBy("state").agg(count("*").alias("degree"))
    # The unpartitioned window is small: distinct degrees < 2 * sqrt(number of transitions).
    offset = F.sum("count").over(Window.orderBy("degree")) - col("count")
    degree_ranges = degrees.groupBy("degree").count().withColumn("before", offset)
    position = col("before") + pmod(xxhash64("state", lit(seed)), "count")
    block = floor(position / states_per_block).alias("block")
    blocks = write_and_reread(
        look_up(degrees, degree_ranges, "degree").select("state", block)
    )

    src_block = col("source_block")
    dst_block = col("target_block")
    later_state = when(src_block > dst_block, col("source")).when(
        dst_block > src_block, col("target")
    )
    deferred = (
        _join_endpoint_blocks(chain, blocks)
        .select(later_state.alias("state"))
        .distinct()
    )
    assigned = _join_endpoint_blocks(chain, blocks.join(deferred, "state", "anti"))
    return assigned.select(
        *chain.columns,
        coalesce(src_block, dst_block).alias("block"),
        src_block.isNull().alias("enters"),
        dst_block.isNull().alias("exits"),
    )


def _join_endpoint_blocks(chain: DataFrame, blocks: DataFrame) -> DataFrame:
    for endpoint in _TRANSITION_KEY:
        chain = look_up(chain, blocks.toDF(endpoint, f"{endpoint}_block"), endpoint)
    return chain


class _BlockMatrix:
    """Matrix layout of a block's transitions, with `sources` as rows and `targets` as columns.

    Both indexes list the block's `size` internal states first, followed by their neighbours.
    """

    def __init__(self, moves: pd.DataFrame):
        internal = sorted({*moves.source[~moves.enters], *moves.target[~moves.exits]})
        self.size = len(internal)
        self.sources = pd.Index([*internal, *sorted(set(moves.source[moves.enters]))])
        self.targets = pd.Index([*internal, *sorted(set(moves.target[moves.exits]))])

    def places(self, moves: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return self.sources.get_indexer(moves.source), self.targets.get_indexer(
            moves.target
        )

    def matrix(self, moves: pd.DataFrame, values) -> np.ndarray:
        matrix = np.zeros((len(self.sources), len(self.targets)))
        matrix[self.places(moves)] = values
        return matrix

    def parts(
        self, moves: pd.DataFrame, values
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the submatrices of incoming, internal and outgoing transitions."""
        matrix = self.matrix(moves, values)
        internal = slice(self.size)
        external = slice(self.size, None)
        return (
            matrix[external, internal],
            matrix[internal, internal],
            matrix[internal, external],
        )


def _compute_bypass_transitions(moves: pd.DataFrame) -> pd.DataFrame:
    """Return a transition for each pair of neighbours the block connects, even at weight 0."""
    block = _BlockMatrix(moves)
    incoming, internal, outgoing = block.parts(moves, moves.weight)
    weights = incoming @ _compute_fundamental_matrix(internal) @ outgoing
    incoming, internal, outgoing = block.parts(moves, 1)
    reachable = internal + np.eye(block.size)
    for _ in range(block.size.bit_length()):
        reachable = np.sign(reachable @ reachable)
    rows, columns = np.nonzero(incoming @ reachable @ outgoing)
    return pd.DataFrame(
        {
            "source": block.sources[block.size + rows],
            "target": block.targets[block.size + columns],
            "weight": weights[rows, columns],
            "block": moves.block.iloc[0],
        }
    )


def _compute_block_visits(moves: pd.DataFrame, detours: pd.DataFrame) -> pd.DataFrame:
    """Compute `visits` for a block's transitions from those of its bypass transitions."""
    block = _BlockMatrix(moves)
    incoming, internal, outgoing = block.parts(moves, moves.weight)
    fundamental = _compute_fundamental_matrix(internal)
    entries = incoming @ fundamental
    exits = fundamental @ outgoing
    external = block.matrix(detours, detours.visits)[block.size :, block.size :].T
    visits = np.block(
        [
            [fundamental + exits @ external @ entries, exits @ external],
            [external @ entries, external],
        ]
    )
    return moves[_TRANSITION_KEY].assign(visits=visits.T[block.places(moves)])


def _compute_fundamental_matrix(internal: np.ndarray) -> np.ndarray:
    """Compute the expected visits between a block's states before the walk exits the block.

    Sums the Neumann series by repeated squaring. This avoids subtraction, so entries for
    unreachable states stay exactly 0.
    """
    fundamental = np.eye(len(internal))
    power = internal
    while power.max() > _CONVERGENCE_TOLERANCE:
        fundamental = fundamental + power @ fundamental
        power = power @ power
    return fundamental
