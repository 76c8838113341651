from collections import Counter

from sentencepiece import SentencePieceProcessor

from clicktrail.llm.frames import checkpoint_to_storage
from corpus_pipeline import STAGES, run
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns


def test_each_stage_transforms_previous_stage_output(spark, piece_model_file):
    clean_texts = [generate_prose(seed) for seed in range(40)] + [
        generate_prose(40, 30_000)
    ]
    # Synthetic bad rows, in order: empty, null, all caps, exact duplicate, near-duplicate,
    # duplicate row.
    texts = [
        *clean_texts,
        "",
        None,
        generate_prose(50).upper(),
        clean_texts[0],
        f"{clean_texts[1]} More.",
        clean_texts[2],
    ]
    ids = [*range(len(texts) - 1), 2]
    sources = [("a", "b", None)[doc_id % 3] for doc_id in ids]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids, source=sources), "kept size copies ids node"
    )

    input_dtypes, id_counts_by_stage = docs.dtypes, []
    for _, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint_to_storage(stage(spark, docs, ""))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    quality_filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage
    assert quality_filtered == Counter([*range(41), 44, 45, 2])
    assert exact_deduped == Counter([*range(1, 41), 44, 45])
    assert near_deduped == Counter([*range(1, 41), 44])
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}
    assert encoded == mixed
    tokenizer = SentencePieceProcessor(model_file=piece_model_file)
    assert all(tokenizer.decode(row.ids) == texts[row.doc_id] for row in docs.collect())


def test_output_is_empty_when_all_documents_are_low_quality(spark, tmp_path):
    low_quality_docs = documents(
        spark, [None, "Too short."], doc_id=[None, 1], lang=[None] * 2
    )
    low_quality_docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (["doc_id", "n_tokens", "ids"], 0)
