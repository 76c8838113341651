"""Test every operator on empty tables, nulls, duplicate rows and conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clicktrail.llm.exact_duplicates import drop_exact_copies, mark_exact_copies
from clicktrail.llm.licenses import scan_licenses
from clicktrail.llm.mixing import mix_sources, plan_mix
from clicktrail.llm.near_duplicates import drop_near_duplicates
from clicktrail.llm.piece_encoding import decode_pieces, encode_pieces
from clicktrail.llm.quality import assess_quality, drop_low_quality
from clicktrail.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, resolve_tokenizer_path
from clicktrail.llm.sharding import assign_slots, plan_resharding
from clicktrail.llm.token_counts import count_tokens
from clicktrail.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns

INTERNAL_COLUMN_NAMES = """
    row group digit count node root words tokens features scan draw order rank weight epochs
    settled tiebreak _range _place _key_source col first
"""


def toxicity(docs):
    return score_toxicity(
        docs, fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 toxic"))
    )


def round_trip(docs):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    return decode_pieces(encode_pieces(docs, model_path), model_path)


def tokens(docs):
    return count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER))


# Name -> (operator, expected row count for the six input rows below, output columns to check).
OPERATORS = {
    "toxicity": (toxicity, 6, "score predicted"),
    "tokens": (tokens, 6, "n_tokens"),
    "assess_quality": (assess_quality, 6, "n_words kept base_failed"),
    "drop_low_quality": (drop_low_quality, 4, ""),
    "drop_near_duplicates": (drop_near_duplicates, 3, ""),
    "licenses": (scan_licenses, 6, "n_words matches labels score"),
    "mark_exact_copies": (mark_exact_copies, 6, "keep_id group_size kept"),
    "drop_exact_copies": (drop_exact_copies, 3, ""),
    "shards": (
        lambda docs: plan_resharding(assign_slots(docs, 3), 4),
        6,
        "shard slot moves",
    ),
    "round_trip": (round_trip, 6, "ids decoded"),
    "plan_mix": (lambda docs: plan_mix(docs, [1]), 6, "size target copies taken"),
    "mix_sources": (lambda docs: mix_sources(docs, [1], budget=2), 12, ""),
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run selected operators on edge-case and empty input, concurrently since planning is slow."""
    edge_case_docs = documents(
        spark,
        [
            generate_prose(1),
            generate_prose(1),
            generate_prose(1),
            generate_prose(2),
            None,
            "",
        ],
        doc_id=[1, 1, 2, None, None, 3],
        lang=["en", "en", None, "en", None, "en"],
        source=["web", "web", "web", None, None, "web"],
    )

    def run_operator(name, docs):
        operator, _, output_columns = OPERATORS[name]
        result = operator(
            with_conflicting_columns(
                docs, f"{INTERNAL_COLUMN_NAMES} {output_columns.upper()}"
            )
        )
        return result.dtypes, result.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: [
                pool.submit(run_operator, name, docs)
                for docs in (edge_case_docs, edge_case_docs.limit(0))
            ]
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_and_empty_tables(outcomes, name):
    _, expected_count, output_columns = OPERATORS[name]
    (dtypes, rows), empty_result = (future.result() for future in outcomes[name])
    assert empty_result == (dtypes, [])
    assert len(rows) == expected_count
    assert len({column.lower() for column, _ in dtypes}) == len(dtypes)
    for row in rows:
        assert {
            row[column] for column in [*INTERNAL_COLUMN_NAMES.split(), "_input_0"]
        } == {"theirs"}
        assert row["a.b `c`"] == {"key": 1}
        assert "theirs" not in [row[column] for column in output_columns.split()]
