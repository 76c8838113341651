"""Tests for quality filtering. The spam and navigation menu texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex

from clicktrail.llm.language_references import BUILT_IN_REFERENCES, CHARACTER_PATTERNS
from clicktrail.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    assess_quality,
    fit_references,
)
from clicktrail.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_word,
    generate_prose,
)


def brute_force_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def distance(counts: list[int], reference_probs: list[float]) -> float:
    def entropy(p):
        return -sum(x * np.log2(x) for x in p if x)

    p = np.array(counts) / sum(counts)
    q = np.array(reference_probs)
    return (entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2) ** 0.5


def generate_keywords(count: int, separator: str = " ") -> str:
    rng = random.Random(count)
    return separator.join(generate_word(rng) for _ in range(count))


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#<é  \n\n\r", k=rng.randrange(400))) for _ in range(200)
    ]
    passage = generate_keywords(25)
    boundary_texts = [
        generate_keywords(49),
        generate_keywords(50),
        f"{passage} {passage} {generate_keywords(50)}",
        "a b c a b c",
        "a a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        generate_prose(1, 100_000),
        "x " * 100_000,
        "y" * 500_000,
    ]
    counts_df = assess_quality(documents(spark, texts)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    expected = [(n, *brute_force_counts(text or "")) for n, text in enumerate(texts)]
    assert sorted(counts_df.collect()) == expected


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many trigrams, about fifteen pairs collide on the hash bits used for sorting.
    numbers = " ".join(map(str, range(500_000)))
    assert collect_by_doc_id(
        assess_quality(documents(spark, [numbers])), "n_repeat_words"
    ) == [0]


def test_jensen_shannon_distances_match_brute_force(spark):
    text = generate_prose(1) + " 42 + ÉÉ"
    english = BUILT_IN_REFERENCES[0]
    row = assess_quality(documents(spark, [text])).first()

    patterns = " ", *CHARACTER_PATTERNS.values()
    char_class_counts = [
        len("".join(regex.findall(pattern, text, regex.V1))) for pattern in patterns
    ]
    char_distance = distance(
        [*char_class_counts, len(text) - sum(char_class_counts)],
        [*english.characters.values()],
    )
    tokens = regex.findall(r"\p{L}+", text.lower())
    word_probs = [*english.words.values()]
    word_counts = list(map(tokens.count, english.words))
    word_distance = distance(
        [*word_counts, len(tokens) - sum(word_counts)],
        [*word_probs, 1 - sum(word_probs)],
    )
    assert row.nearest_lang == "en"
    assert (row.character_distance, row.word_distance) == pytest.approx(
        (char_distance, word_distance)
    )


def test_rejects_low_quality_text_keeps_prose_and_skips_inapplicable_checks(spark):
    cases = [
        (generate_prose(1), "en", True),
        (generate_prose(2, 50), "en", True),
        (generate_prose(3), "de", True),
        (generate_prose(4).upper(), "en", False),
        (generate_prose(5).replace(" ", "### "), None, False),
        (" ".join(map(str, range(1000, 1200))), "en", False),
        (generate_keywords(100, " | "), "en", False),
        (generate_keywords(400), "en", False),
        (generate_keywords(400), "fi", True),
        (generate_keywords(400), None, True),
        ("Too short.", "en", False),
        (None, None, False),
    ]
    texts, langs, expected = zip(*cases)
    rows = (
        assess_quality(documents(spark, texts, lang=langs)).orderBy("doc_id").collect()
    )
    assert tuple(row.kept for row in rows) == expected
    assert [row.base_failed for row in rows] == [False] * 10 + [True] * 2
    assert (rows[-2].character_distance, rows[-2].word_distance) == (None, None)


def test_fitted_references_support_new_language(spark):
    def generate_reversed_prose(seed):
        return generate_prose(seed, 300)[::-1].replace(" a ", " o ")

    training_docs = documents(
        spark,
        [*map(generate_reversed_prose, range(20)), "x"],
        lang=["rev"] * 20 + [None],
    )
    (reference,) = fit_references(training_docs, words=10)
    assert next(iter(reference.words)) == "eht"
    assert sum(reference.characters.values()) == pytest.approx(1)

    docs = documents(
        spark, [generate_reversed_prose(99), generate_keywords(900)], lang=["rev"] * 2
    )
    assessed_df = assess_quality(docs, QualityRules(references=[reference]))
    assert collect_by_doc_id(assessed_df, "kept") == [True, False]


def test_detects_labelled_low_quality_docs_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    quality_df = quality_verdicts(spark, sample_dir)
    labelled_pdf = quality_df.toPandas().merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert labelled_pdf.kept[
        (labelled_pdf.quality == 1) & ~labelled_pdf.base_failed
    ].all()
    assert labelled_pdf.kept[labelled_pdf.quality == 0].mean() < 0.1
    quality_df.explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
