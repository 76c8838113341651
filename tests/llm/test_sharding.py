import zlib

import numpy as np
import pandas as pd
import pytest

from clicktrail.llm.queries import shard_layout
from clicktrail.llm.sharding import assign_shards, assign_slots, jump_hash, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents

KEYS = np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(pdf: pd.DataFrame) -> None:
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 40, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(shards):
    expected = [reference_jump_hash(key, shards) for key in KEYS[:500].tolist()]
    assert jump_hash(KEYS[:500], shards).tolist() == expected


def test_jump_hash_is_balanced_and_moves_minimal_keys_on_resize():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 50)
    assert np.bincount(before) == pytest.approx(len(KEYS) / 40, rel=0.1)
    assert after[before != after].min() == 40
    assert np.mean(before != after) == pytest.approx(10 / 50, abs=0.005)


def test_shard_layout_on_sample_data(spark, sample_dir):
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    layout_pdf = (
        shard_layout(spark, sample_dir).toPandas().merge(docs_pdf, validate="1:1")
    )
    assert len(layout_pdf) == len(docs_pdf)
    assert set(layout_pdf.shard) == set(range(40))
    assert set(layout_pdf.grown_shard[layout_pdf.grown_shard != layout_pdf.shard]) == {
        40
    }
    assert layout_pdf["size"].tolist() == [
        len(text.encode()) + 16 for text in layout_pdf.text
    ]
    assert layout_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in layout_pdf.text
    ]
    assert_contiguous_slots(layout_pdf)


def test_write_shards_ignores_row_order_and_keeps_duplicate_and_null_keys(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "x" * 1_000_000, *["same"] * 300]
    docs_df = documents(
        spark, texts, doc_id=[*range(len(texts) - 200), *[7, None] * 100]
    )
    write_shards(docs_df, f"{tmp_path}/shards", 5)
    slots_df = assign_slots(docs_df.repartition(7), 5)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(slots_df.columns), slots_df
    )
    assert slots_df.count() == len(texts)
    assert_contiguous_slots(slots_df.toPandas())


def test_shard_assignment_depends_only_on_key(spark):
    df = documents(spark, ["a", "b"] * 20)
    assert (
        len(set(collect_by_doc_id(assign_shards(df, 1000, key="text"), "shard"))) == 2
    )
    by_name_df = assign_shards(
        df.selectExpr("string(doc_id) AS name", "doc_id"), 9, "name"
    )
    assert collect_by_doc_id(by_name_df, "shard") == collect_by_doc_id(
        assign_shards(df, 9), "shard"
    )
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(df, 0)
