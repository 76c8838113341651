"""Convert raw documents to token IDs: filter, deduplicate, mix and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Null text is treated as empty and dropped by the quality filter; nulls in other columns pass
through. Duplicate rows are reduced to one, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from clicktrail.llm.exact_duplicates import drop_exact_copies
from clicktrail.llm.frames import checkpoint_to_storage
from clicktrail.llm.mixing import mix_sources
from clicktrail.llm.near_duplicates import drop_near_duplicates
from clicktrail.llm.piece_encoding import encode_pieces
from clicktrail.llm.quality import drop_low_quality
from clicktrail.llm.queries import (
    MIX_CONFIG,
    PIECE_MODEL,
    read_corpus,
    resolve_tokenizer_path,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are too repetitive or do not resemble prose."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ID."""
    return drop_exact_copies(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_sources(docs, **MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece, returning `doc_id`, `n_tokens` and `ids`."""
    encoded_df = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
