from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktrail.llm.length_table import TokenLengthTable
from clicktrail.llm.pre_tokens import ByteLevelTokenizer
from clicktrail.llm.queries import token_counts, resolve_tokenizer_path
from clicktrail.llm.token_counts import count_tokens, build_token_length_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"'' \n\tstmd1!é ", "re", "ll", "ve"])
).map("".join)


@pytest.fixture(scope="module")
def library(byte_tokenizer_file):
    return Tokenizer.from_file(byte_tokenizer_file)


@pytest.fixture(scope="module")
def splitter(byte_tokenizer_file):
    return ByteLevelTokenizer(Path(byte_tokenizer_file).read_text(encoding="utf-8"))


def reference_token_counts(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=4))
def test_pre_tokens_match_reference_tokenizer(library, splitter, texts):
    pre_tokens, offsets, _ = splitter.split(texts)
    for text, lower, upper in zip(texts, offsets, offsets[1:]):
        spans = library.pre_tokenizer.pre_tokenize_str(text)
        assert pre_tokens[lower:upper].to_pylist() == [
            text[start:end] for _, (start, end) in spans
        ]


@pytest.mark.parametrize("entries", [0, 20, 10_000])
def test_token_counts_are_exact_for_any_table_size(
    spark, library, byte_tokenizer_file, entries
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 50_000),
        "ab" * 20_000,
        " " * 5000 + "x",
    ]
    docs_df = documents(spark, texts)
    length_table = build_token_length_table(docs_df, byte_tokenizer_file, entries)
    counts_df = count_tokens(docs_df, byte_tokenizer_file, length_table)
    assert len(length_table) <= entries
    assert length_table.look_up(pa.array([" the"])) == (entries > 0)
    assert collect_by_doc_id(counts_df, "n_tokens") == reference_token_counts(
        library, texts
    )


def test_length_table_lookup_requires_exact_key_match():
    keys = [f"word{n}" for n in range(1000)] + ["a", "a\0", "x" * 15]
    lengths = [n % 255 + 1 for n in range(len(keys))]
    length_table = TokenLengthTable(pa.array(keys), lengths)
    assert length_table.look_up(pa.array(keys)).tolist() == lengths
    assert not length_table.look_up(
        pa.array(["", "a\0\0", "x" * 16, "x" * 271, "word1000"])
    ).any()


def test_sample_token_counts_are_exact_without_shuffle(
    spark, library, sample_dir, capsys
):
    counts_df = token_counts(spark, sample_dir)
    counts_pdf = counts_df.toPandas().merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet")
    )
    assert counts_pdf.n_tokens.tolist() == reference_token_counts(
        library, counts_pdf.text
    )
    assert counts_pdf.n_bytes.tolist() == [
        len(text.encode()) for text in counts_pdf.text
    ]
    assert counts_pdf.over_limit.equals(counts_pdf.n_tokens > 1024)
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))
