"""Candidate pruning for similarity joins, with no pairwise comparisons and no false negatives.

Implements the prefix and positional filters from Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). Each text's k-mers are sorted in a global order, rarest first. Two
texts can only match from their first shared k-mer onwards, so it must fall in the prefix of both.
Boilerplate is frequent and sorts last, so texts that share nothing else are never paired.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    log,
    row_number,
    sequence,
    size,
    struct,
)

from clicktrail.llm.frames import checkpoint_to_storage
from clicktrail.llm.order_minhash import ROUNDING_TOLERANCE, OrderMinHash
from clicktrail.llm.workers import make_scalar_udf
from clicktrail.operators.relational import look_up, filter_by_matching_keys

# Growth factor between the geometric length buckets used in the join key.
LENGTH_BUCKET_RATIO = 1.03


def find_cross_cluster_candidates(
    nodes: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return pairs of `nodes` that belong to different clusters and might be similar.

    Only the smaller cluster probes for matches, so members of a large cluster of near duplicates
    are never paired with each other.

    Args:
        nodes: Each `node` with the `root` of its current cluster.
        texts: The `text` for each node. May include additional nodes.
    """
    cluster_sizes = nodes.groupBy("root").count()
    ranks = look_up(nodes, cluster_sizes, "root").select(
        "node", struct("count", "root").alias("rank")
    )
    prefix_kmers = _extract_prefix_kmers(
        filter_by_matching_keys(texts, nodes, "node"), method
    )
    prefix_index = checkpoint_to_storage(look_up(prefix_kmers, ranks, "node"))

    kmer_stats = prefix_index.groupBy("kmer").agg(
        F.max("rank").alias("top_rank"), F.min("length").alias("shortest")
    )
    min_length = greatest("shortest", _min_candidate_length(method))
    probe_df = (
        look_up(prefix_index, kmer_stats, "kmer")
        .filter((col("rank") < col("top_rank")) & (min_length <= col("reach")))
        .withColumn(
            "range",
            explode(sequence(_length_bucket(min_length), _length_bucket("reach"))),
        )
        .alias("one")
    )
    target_df = prefix_index.withColumn("range", _length_bucket("length")).alias(
        "other"
    )
    candidate_pairs = probe_df.join(target_df, ["kmer", "range"]).filter(
        "one.rank < other.rank AND other.length <= one.reach AND one.length <= other.reach"
    )
    return candidate_pairs.select(col("one.node").alias("one"), "other.node").distinct()


def _extract_prefix_kmers(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each text's prefix: the k-mers that could be the first shared with a similar text.

    `reach` is the maximum candidate length at which the k-mers from that position onwards can still
    meet the threshold.
    """
    kmers_udf = make_scalar_udf(
        texts.sparkSession,
        lambda text: method.labelled_kmers(text).view("i8"),
        "array<long>",
    )
    kmer_arrays = checkpoint_to_storage(
        texts.select("node", kmers_udf("text").alias("kmers"))
    )
    kmers = kmer_arrays.withColumn("length", size("kmers")).select(
        "node", "length", explode("kmers").alias("kmer")
    )
    kmer_counts = kmers.groupBy("kmer").count().filter(col("count") > 1)
    shared_kmers = look_up(kmers, kmer_counts, "kmer").filter(isnotnull("count"))

    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "kmer")
    )
    max_length = floor((suffix_length + ROUNDING_TOLERANCE) / method.match_share) - col(
        "length"
    )
    with_max_length = shared_kmers.select(
        "node", "length", "kmer", max_length.alias("reach")
    )
    return with_max_length.filter(col("reach") >= _min_candidate_length(method))


def _min_candidate_length(method: OrderMinHash) -> Column:
    return ceil(col("length") * method.threshold - ROUNDING_TOLERANCE)


def _length_bucket(length: Column | str) -> Column:
    return floor(log(LENGTH_BUCKET_RATIO, length))
