"""Predefined jobs that run on a corpus directory with production settings.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`) and, for toxicity,
`labels.parquet` (`doc_id`, `toxic`). Each job returns one row per document. Large values are
returned as digests so that runs can be compared cheaply.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from clicktrail.llm.exact_duplicates import mark_exact_copies
from clicktrail.llm.frames import checkpoint_to_storage
from clicktrail.llm.licenses import extract_license_labels, scan_licenses
from clicktrail.llm.mixing import plan_mix
from clicktrail.llm.near_duplicates import cluster_near_duplicates
from clicktrail.llm.piece_encoding import decode_pieces, encode_pieces
from clicktrail.llm.quality import COUNT_COLUMNS, VERDICT_COLUMNS, assess_quality
from clicktrail.llm.sharding import assign_slots, plan_resharding
from clicktrail.llm.text import text_bytes
from clicktrail.llm.token_counts import count_tokens
from clicktrail.llm.toxicity import fit_toxicity, score_toxicity
from clicktrail.llm.workers import make_arrow_udf
from clicktrail.sources.export import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}
FOLDS, HELD_OUT_FOLD = 4, 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    is_held_out = fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    model = fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out, "score", "predicted"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_corpus(spark, data_dir)
    return count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        _byte_count().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distances from reference prose, and `kept` flag."""
    return assess_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *COUNT_COLUMNS, *VERDICT_COLUMNS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate clusters and flag the one to keep in each."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the word positions of unambiguous matches."""
    base_matches = F.filter("matches", lambda match: match["base"])
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        array_join(extract_license_labels(base_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    flagged_df = mark_exact_copies(
        docs.withColumn("text_sha256", sha2(text_bytes(), 256))
    )
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shard_layout(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and its target shard if one more shard were added."""
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (_byte_count() + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return plan_resharding(
        assign_slots(checkpoint_to_storage(records), num_shards), num_shards + 1
    ).drop("moves")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model_file = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = encode_pieces(
        read_corpus(spark, data_dir).select("doc_id", "text"), model_file
    )
    return decode_pieces(encoded_df, model_file).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        ids_digest(spark, "ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix_plan = plan_mix(read_corpus(spark, data_dir), **MIX_CONFIG)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def ids_digest(spark: SparkSession, ids_col: str) -> Column:
    """Return the SHA-256 hex digest of token ids packed as little-endian 32-bit integers."""

    def digest_batch(batch: pa.Array) -> pa.Array:
        packed_ids = (row.values.to_numpy().astype("<u4") for row in batch)
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in packed_ids], pa.string()
        )

    return make_arrow_udf(spark, digest_batch, "string")(ids_col)


def _byte_count() -> Column:
    return length(text_bytes()).cast("long")
