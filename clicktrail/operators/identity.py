"""Identity resolution: linking devices and signed-in users to a common person id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    posexplode,
    when,
)

from clicktrail.columns import DEVICE
from clicktrail.functions.aggregates import sum_or_zero
from clicktrail.operators.relational import look_up
from clicktrail.runtime import write_and_reread

# Placeholder user ids that misconfigured tags send for visitors who are not signed in.
PLACEHOLDER_USERS = ("", "undefined")


def resolve_identities(
    events: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_USERS
) -> DataFrame:
    """Return one row per device with its person, linking devices transitively by shared user ids.

    `person_id` is the person's minimum device id. `person_devices` and `person_users` count the
    person's device ids and user ids.
    """
    user_id = when(~col("user_id").isin(*placeholders), col("user_id")).alias("user_id")
    device_users = write_and_reread(
        events.filter(isnotnull(DEVICE)).select(DEVICE, user_id).distinct()
    )
    sign_ins = device_users.filter(isnotnull("user_id"))

    # Represent users by their minimum device id. The many single-device users drop out here.
    canonical_devices = sign_ins.groupBy("user_id").agg(F.min(DEVICE).alias("home"))
    edges = look_up(sign_ins, canonical_devices, "user_id").select(DEVICE, "home")
    roots = connected_components(edges).toDF(DEVICE, "root")

    identities = look_up(device_users.select(DEVICE).distinct(), roots, DEVICE).select(
        DEVICE, coalesce("root", DEVICE).alias("person_id")
    )
    user_counts = canonical_devices.groupBy(col("home").alias(DEVICE)).count()
    id_counts = (
        identities.join(user_counts, DEVICE, "left")
        .groupBy("person_id")
        .agg(
            count("*").alias("person_devices"),
            sum_or_zero("count").alias("person_users"),
        )
    )
    return look_up(identities, id_counts, "person_id")


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to `root`, its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). A path of length n takes about log(n) iterations. Each step is a
    min aggregation and a join, so a high-degree node's neighbours are never collected in one task.
    """
    edges = _distinct_edges(raw_edges)
    while not _is_star_forest(edges):
        edges = _distinct_edges(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    src, dst = map(col, edges.columns)
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return write_and_reread(edges.filter(src != dst).select(*endpoints).distinct())


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    return look_up(edges, min_neighbours, endpoint)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    low = coalesce("lowest", "low").alias("low")
    return _with_min_neighbour(edges, "low").select("high", low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _with_min_neighbour(edges, "high").select(high.alias("high"), "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
