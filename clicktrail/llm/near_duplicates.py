"""Near-duplicate clustering with Order MinHash candidates and banded alignment verification.

LSH buckets are never expanded into all pairs or collected in a single task:

1. Each member is aligned with the bucket's pivot, the text with the highest centrality. This links
   a cluster of near duplicates with roughly one alignment per member.
2. If a bucket's non-pivot members still span several clusters, two of them may be similar even
   though the pivot does not connect them. A lossless filter (`prefix_filter`) prunes the pairs that
   cannot match, and the remaining candidates are aligned too.

The result matches an all-pairs alignment within every bucket. Identical texts share one graph node,
and intermediate results are checkpointed to shared storage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from clicktrail.functions.aggregates import nulls_last_sort_key
from clicktrail.llm.frames import (
    get_input_aliases,
    restore_input_columns,
    alias_input_columns,
    checkpoint_to_storage,
    tiebreak,
)
from clicktrail.llm.order_minhash import OrderMinHash
from clicktrail.llm.prefix_filter import find_cross_cluster_candidates
from clicktrail.llm.text import sanitize_utf8, text_bytes
from clicktrail.llm.workers import make_scalar_udf
from clicktrail.operators.identity import connected_components
from clicktrail.operators.relational import look_up, filter_by_matching_keys


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `kept` for each row, dropping other columns.

    A cluster is a connected component of the text similarity graph. `class_id` is its minimum
    `doc_id`, and is null only if all its ids are null. Exactly one row with that id is marked as
    kept, even with duplicate rows. Texts are compared in full. A text shorter than a k-mer matches
    only texts with the same words, so null, empty and blank texts form one cluster.
    """
    return _assign_clusters(docs, method).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one unchanged row per cluster, breaking ties on id and text by the other columns."""
    representatives = checkpoint_to_storage(
        _assign_clusters(docs, method)
        .filter("kept")
        .select("doc_id", "node", "class_size")
    )
    joined_df = look_up(
        alias_input_columns(docs, doc_id=col("doc_id"), node=_text_hash()),
        representatives,
        "doc_id",
        "node",
    )

    columns = get_input_aliases(docs)
    cluster_size = col("class_size")
    first_row = min_by(struct(*columns), tiebreak(*columns)).alias("first")
    deduplicated_df = (
        joined_df.filter(cluster_size > 1)
        .groupBy("node")
        .agg(first_row)
        .select("first.*")
    )
    return restore_input_columns(
        joined_df.filter(cluster_size == 1).select(columns).union(deduplicated_df), docs
    )


def _text_hash() -> Column:
    """Return the text's SHA-256 hash, truncated to 128 bits."""
    return unhex(substring(sha2(text_bytes(), 256), 1, 32))


def _assign_clusters(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    hashed_df = docs.select(
        "doc_id", _text_hash().alias("node"), sanitize_utf8().alias("text")
    )
    sketches = checkpoint_to_storage(_compute_sketches(hashed_df, method))
    members = checkpoint_to_storage(
        _with_pivots(checkpoint_to_storage(_find_shared_buckets(sketches)))
    )
    texts = checkpoint_to_storage(
        filter_by_matching_keys(
            hashed_df.select("node", "text"), members, "node"
        ).distinct()
    )

    non_pivots = members.filter(col("node") != col("pivot"))
    pivot_pairs = non_pivots.select("node", "pivot").distinct()
    roots = connected_components(_similar_pairs(pivot_pairs, texts, method))

    unresolved_nodes = checkpoint_to_storage(_find_unresolved_nodes(non_pivots, roots))
    candidate_pairs = find_cross_cluster_candidates(unresolved_nodes, texts, method)
    roots = connected_components(
        roots.union(_similar_pairs(candidate_pairs, texts, method))
    )
    return _select_representatives(
        _with_root(sketches.select("doc_id", "node", "row"), roots)
    )


def _compute_sketches(df: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_text(text: str) -> tuple:
        labelled_kmers = method.labelled_kmers(text)
        return len(labelled_kmers), method.buckets(labelled_kmers).view("i8")

    sketch_udf = make_scalar_udf(
        df.sparkSession, sketch_text, "length long, buckets array<long>"
    )
    sketches = df.select("doc_id", "node", sketch_udf("text").alias("sketch"))
    row_id = monotonically_increasing_id().alias("row")
    return sketches.select("doc_id", "node", "sketch.*", row_id)


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of multi-text buckets, with `centrality` as the sum of their bucket sizes."""
    distinct_sketches = sketches.select("node", "length", "buckets").distinct()
    members = distinct_sketches.select(
        "node", "length", explode("buckets").alias("bucket")
    )
    bucket_sizes = members.groupBy("bucket").count().filter(col("count") > 1)
    shared_buckets = look_up(members, bucket_sizes, "bucket").filter(isnotnull("count"))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return shared_buckets.select(
        "bucket", "node", "length", centrality.alias("centrality")
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    most_central_node = F.max(struct("centrality", -col("length"), "node"))["node"]
    pivots = members.groupBy("bucket").agg(most_central_node.alias("pivot"))
    return look_up(members.select("bucket", "node"), pivots, "bucket")


def _similar_pairs(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return node pairs that meet the similarity threshold. The second node may be a skewed key."""
    # Force a sort-merge join: near duplicates compress so well that their size on disk badly
    # underestimates the size of a broadcast.
    texts = texts.hint("merge")
    with_left_text = look_up(
        pairs.toDF("one", "other"), texts.toDF("one", "text"), "one"
    )
    with_both_texts = look_up(
        with_left_text, texts.toDF("other", "other_text"), "other"
    )
    are_similar_udf = make_scalar_udf(pairs.sparkSession, method.are_similar, "boolean")
    return checkpoint_to_storage(
        with_both_texts.filter(are_similar_udf("text", "other_text")).select(
            "one", "other"
        )
    )


def _find_unresolved_nodes(non_pivots: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `node` and `root` for texts sharing a bucket with a non-pivot from another cluster."""
    clustered_df = _with_root(non_pivots.select("bucket", "node"), roots)
    buckets = clustered_df.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("mixed")
    )
    return (
        filter_by_matching_keys(clustered_df, buckets.filter("mixed"), "bucket")
        .select("node", "root")
        .distinct()
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return look_up(df, roots, "node").withColumn("root", coalesce("root", "node"))


def _select_representatives(df: DataFrame) -> DataFrame:
    representative = F.min(nulls_last_sort_key("doc_id", "node", "row"))
    clusters = df.groupBy("root").agg(
        representative["doc_id"].alias("class_id"),
        representative["row"].alias("kept_row"),
        count("*").alias("class_size"),
    )
    return look_up(df, clusters, "root").withColumn(
        "kept", col("row") == col("kept_row")
    )
