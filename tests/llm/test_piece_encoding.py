import hashlib
import random
import struct
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clicktrail.llm.piece_encoding import decode_pieces, encode_pieces
from clicktrail.llm.prefix_table import PrefixTableEncoder
from clicktrail.llm.queries import piece_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def library(piece_model_file):
    return SentencePieceProcessor(model_file=piece_model_file)


@pytest.fixture(scope="module")
def encoder(piece_model_file):
    return PrefixTableEncoder(Path(piece_model_file).read_bytes())


def encode_each(encoder, texts):
    ids, offsets = encoder.encode(texts)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n\r-=*.aehnrst"), max_size=4))
def test_encoding_matches_sentencepiece_for_arbitrary_text(library, encoder, texts):
    assert encode_each(encoder, texts) == list(map(library.encode, texts))


def test_tied_merges_and_concatenated_pieces_match_sentencepiece(library, encoder):
    rng, pieces = random.Random(1), list(encoder.ids)
    texts = [
        f"a{symbol * count}{suffix}"
        for symbol in " -=.a"
        for count in range(70)
        for suffix in " b"
    ]
    texts += ["".join(rng.choices(pieces, k=4)).replace("▁", "") for _ in range(5000)]
    assert encode_each(encoder, texts) == library.encode(texts)


def test_edge_case_and_very_long_texts_round_trip(spark, library, piece_model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 100_000),
        "the" * 100_000,
        " " * 10_000,
    ]
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, texts), piece_model_file), piece_model_file
    )
    for text, row in zip(
        texts, sorted(decoded_df.collect(), key=lambda row: row.doc_id)
    ):
        assert row.ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert row.decoded == library.decode(row.ids) == (text or "").replace("▁", " ")


def test_empty_text_has_no_ids_without_bos_and_eos(spark, library, piece_model_file):
    encoded_df = encode_pieces(
        documents(spark, [None, "hi", ""]), piece_model_file, begin_and_end=False
    )
    assert collect_by_doc_id(encoded_df, "ids") == [[], library.encode("hi"), []]
    missing_ids_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None])], "doc_id long, ids array<int>"
    )
    assert collect_by_doc_id(
        decode_pieces(missing_ids_df, piece_model_file), "decoded"
    ) == ["", "", ""]


def test_sample_digests_match_sentencepiece(spark, library, sample_dir):
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    rows = piece_round_trip(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *actual in rows:
        ids = library.encode(texts[doc_id], add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        assert actual == [
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]
