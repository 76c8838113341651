"""Map-side SentencePiece encoding and decoding."""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from clicktrail.llm.frames import (
    compute_once,
    restore_input_columns,
    alias_input_columns,
)
from clicktrail.llm.prefix_table import PrefixTableEncoder
from clicktrail.llm.text import sanitize_utf8
from clicktrail.llm.workers import make_arrow_udf


def encode_pieces(
    docs: DataFrame, model_file: str, begin_and_end: bool = True
) -> DataFrame:
    """Add `ids`, the full text's token ids, matching `sentencepiece` with sampling disabled.

    Null and empty texts get only the BOS and EOS ids. Merges with equal scores are applied leftmost
    first. Rows are encoded independently, so duplicate rows and nulls in other columns do not
    affect the result.

    Args:
        model_file: Path on the submitting machine to a BPE model with byte fallback.
        begin_and_end: Whether to wrap each text in the model's BOS and EOS ids.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(
        _build_validated_encoder(Path(model_file).read_bytes())
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder = broadcast_encoder.value
        ids, offsets = encoder.encode(texts.to_pylist())
        if begin_and_end:
            bos_eos_ids = np.tile(
                [encoder.model.bos_id(), encoder.model.eos_id()], len(texts)
            )
            ids = np.insert(ids, offsets.repeat(2)[1:-1], bos_eos_ids)
            offsets = offsets + 2 * np.arange(len(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    encode_udf = make_arrow_udf(spark, encode_batch, "array<int>")
    encoded_df = compute_once(
        alias_input_columns(docs, text=sanitize_utf8()), ids=encode_udf("text")
    )
    return restore_input_columns(encoded_df, docs, "ids")


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Add `decoded`, the text decoded from `ids`, or an empty string if `ids` is null or empty.

    A round trip returns the text as normalized by the model. A literal U+2581 decodes to a space.
    """
    spark = encoded_df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        SentencePieceProcessor(model_file=model_file)
    )

    def decode_batch(batch: pa.Array) -> pa.Array:
        id_lists = (
            ids.values.drop_null().to_numpy().tolist() if ids.is_valid else []
            for ids in batch
        )
        return pa.array(
            [broadcast_model.value.decode(ids) if ids else "" for ids in id_lists],
            pa.string(),
        )

    decode_udf = make_arrow_udf(spark, decode_batch, "string")
    return restore_input_columns(
        alias_input_columns(encoded_df, decoded=decode_udf(col("ids"))),
        encoded_df,
        "decoded",
    )


@lru_cache(1)
def _build_validated_encoder(model_bytes: bytes) -> PrefixTableEncoder:
    """Build an encoder and check it against `sentencepiece` on the model's own vocabulary.

    This rejects unigram models and user-defined symbols, which encode their pieces differently.
    """
    encoder = PrefixTableEncoder(model_bytes)
    vocab_text = "".join(encoder.ids)
    if encoder.encode([vocab_text])[0].tolist() != encoder.model.encode(vocab_text):
        raise ValueError("The SentencePiece model is not a plain BPE model.")
    return encoder
