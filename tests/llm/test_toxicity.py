"""Toxicity model tests. All abusive and neutral sentences are synthetic test data."""

import zlib

import pandas as pd
import pytest

from clicktrail.llm.queries import toxicity_scores
from clicktrail.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import collect_by_doc_id, documents, generate_prose

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels with one identity term only in toxic text and another never."""
    insults = ["idiot", "moron", "loser", "creep", "fool"]
    texts = [f"{generate_prose(n, 10)} That gay {insults[n % 5]}." for n in range(60)]
    texts += [f"{generate_prose(n, 10)} That {insults[n % 5]}." for n in range(60, 70)]
    texts += [
        f"{generate_prose(n, 10)} That {'straight' * (n % 2)} teacher."
        for n in range(70, 300)
    ]
    labels = [(n, int(n < 70)) for n in range(300)]
    return documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)


def test_counterfactual_penalty_removes_identity_bias_and_still_detects_abuse(
    spark, biased
):
    texts = [
        "My gay neighbour.",
        "My straight neighbour.",
        "You gay idiot.",
        "You straight idiot.",
    ]

    def fit_and_score(penalty_weight):
        model = fit_toxicity(
            *biased, TrainingConfig(counterfactual_weight=penalty_weight)
        )
        return collect_by_doc_id(
            score_toxicity(documents(spark, texts), model), "score"
        )

    baseline_scores = fit_and_score(0)
    debiased_scores = fit_and_score(1)
    assert baseline_scores[0] > 0.3 > baseline_scores[1]
    assert max(debiased_scores[:2]) < 0.05 < 0.8 < min(debiased_scores[2:])
    assert debiased_scores[0::2] == pytest.approx(debiased_scores[1::2], abs=0.01)


def test_counterfactuals_swap_one_identity_term_in_one_sentence(spark):
    docs_df = documents(spark, ["Nothing here. A Girl and a girl met men!"])
    pairs = generate_counterfactuals(docs_df, ["girl boy child", "women men"]).collect()
    assert sorted((" ".join(row.swapped), row.share) for row in pairs) == [
        ("a boy and a boy met men", 0.5),
        ("a child and a child met men", 0.5),
        ("a girl and a girl met women", 1.0),
    ]


def test_scores_full_text_and_uses_intercept_for_empty_text(spark):
    model = ToxicityModel({"idiot": 3.0, "idio-": 3.0}, bias=-4.0)
    texts = [None, "", "IDIOT!", generate_prose(1, 200_000) + " idiot", "idiots"]
    scored_df = score_toxicity(documents(spark, texts), model)
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(
        [0.018, 0.018, 0.881, 0.881, 0.269], abs=0.001
    )
    assert collect_by_doc_id(scored_df, "predicted") == [0, 0, 1, 1, 0]


def test_training_sample_ignores_invalid_labels_duplicates_and_row_order(spark, biased):
    docs_df, labels_df = biased
    invalid_labels = [(None, 1), (5, None), *((n, 1) for n in range(1000, 2000))]
    noisy_df = labels_df.union(labels_df).union(
        spark.createDataFrame(invalid_labels, LABEL_SCHEMA)
    )
    config = TrainingConfig(max_examples=150)
    model = fit_toxicity(docs_df, labels_df, config)
    assert model.weights
    assert (
        fit_toxicity(docs_df.union(docs_df).repartition(5), noisy_df, config) == model
    )


def test_predicts_holdout_accurately_without_label_leakage(
    spark, large_sample_dir, tmp_path
):
    labels_pdf = pd.read_parquet(f"{large_sample_dir}/labels.parquet")
    is_holdout = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2
    )
    flipped_pdf = labels_pdf.assign(
        toxic=labels_pdf.toxic.where(~is_holdout, 1 - labels_pdf.toxic)
    )
    flipped_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")

    scored_pdf = toxicity_scores(spark, str(tmp_path)).toPandas().merge(labels_pdf)
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    assert set(holdout_pdf.doc_id) == set(labels_pdf.doc_id[is_holdout])
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.8
    assert holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() < 0.01
