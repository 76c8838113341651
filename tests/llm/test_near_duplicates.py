"""Tests for near-duplicate detection, using synthetic edited and reordered documents."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm import near_duplicates
from clicktrail.llm.near_duplicates import cluster_near_duplicates
from clicktrail.llm.order_minhash import OrderMinHash, has_alignment
from clicktrail.llm.prefix_filter import find_cross_cluster_candidates
from tests.llm.corpus import collect_by_doc_id, documents, generate_word, generate_prose

METHOD = OrderMinHash()


def lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for a in left:
        previous_row, row = row, [0]
        for j, b in enumerate(right):
            row.append(max(previous_row[j] + (a == b), previous_row[j + 1], row[-1]))
    return row[-1]


def brute_force_similar_pairs(texts: list[str]) -> list[tuple[int, int]]:
    words = [text.lower().split() for text in texts]
    kmers = [[tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))] for w in words]
    kmer_counts = list(map(Counter, kmers))

    def are_similar(a, b):
        min_overlap = 4 * (len(kmers[a]) + len(kmers[b])) / 9
        is_candidate = (kmer_counts[a] & kmer_counts[b]).total() >= min_overlap
        return is_candidate and lcs_length(kmers[a], kmers[b]) >= min_overlap

    return [pair for pair in combinations(range(len(texts)), 2) if are_similar(*pair)]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = rng.choice(
            [[], ["the"], [generate_word(rng)]]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def family_trees():
    """Build edit chains straddling the similarity threshold, plus texts sharing only a passage."""
    rng = random.Random(4)
    texts = [generate_prose(seed, 110) for seed in range(4)]
    for _ in range(200):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(1, 5), rng))
    return texts + [
        f"{generate_prose(9, 100)} {generate_prose(seed, 5 + seed % 25)}"
        for seed in range(100, 150)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 5), min_size=1, max_size=60)] * 2)
def test_banded_alignment_matches_full_alignment(left, right):
    expected_length = lcs_length(left, right)
    assert has_alignment(np.array(left), np.array(right), expected_length)
    assert not has_alignment(np.array(left), np.array(right), expected_length + 1)


def test_alignment_band_widens_for_moved_passage():
    sequence = np.arange(2000)
    assert has_alignment(sequence, np.roll(sequence, 300), 1700)
    assert not has_alignment(sequence, np.roll(sequence, 300), 1701)


def test_sketches_are_sensitive_to_order_and_repetition():
    def compute_collision_rate(left, right):
        return np.mean(
            np.equal(*(METHOD.buckets(METHOD.labelled_kmers(t)) for t in (left, right)))
        )

    passages = [generate_prose(seed, 500) for seed in range(10)]
    text = " ".join(passages)
    assert (
        compute_collision_rate(text, apply_random_edits(text, 9, random.Random(1)))
        > 0.75
    )
    assert compute_collision_rate(text, " ".join(reversed(passages))) < 0.1
    assert compute_collision_rate(f"{passages[0]} " * 2, f"{passages[0]} " * 10) < 0.1


def test_similarity_threshold_is_inclusive():
    words = generate_prose(1, 104).split()
    assert METHOD.are_similar(" ".join(words), " ".join(words[:84]))
    assert not METHOD.are_similar(" ".join(words), " ".join(words[:83]))


def test_clusters_match_brute_force(spark, family_trees):
    expected = list(range(len(family_trees)))
    for left, right in brute_force_similar_pairs(family_trees):
        min_label, max_label = sorted((expected[left], expected[right]))
        expected = [min_label if label == max_label else label for label in expected]
    assert 20 < len(set(expected)) < 150
    assert (
        collect_by_doc_id(
            cluster_near_duplicates(documents(spark, family_trees)), "class_id"
        )
        == expected
    )


def test_prefix_filter_has_full_recall_and_few_false_positives(spark, family_trees):
    texts = documents(spark, family_trees).selectExpr("doc_id AS node", "text")
    nodes = texts.selectExpr("node", "node AS root")
    candidate_pairs = {
        tuple(sorted(pair))
        for pair in find_cross_cluster_candidates(nodes, texts, METHOD).collect()
    }
    similar_pairs = set(brute_force_similar_pairs(family_trees))
    assert similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 5 * len(similar_pairs)


def test_alignment_count_is_linear_for_skewed_groups(spark, monkeypatch):
    pair_counts = []
    original_similar_pairs = near_duplicates._similar_pairs

    def similar_pairs_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_similar_pairs", similar_pairs_spy)
    rng = random.Random(2)
    original = generate_prose(1)
    boilerplate = generate_prose(2, 80)
    texts = [original] * 1000 + [
        apply_random_edits(original, 1, rng) for _ in range(1000)
    ]
    texts += [f"{boilerplate} {generate_prose(seed, 20)}" for seed in range(1000, 2000)]
    cluster_ids = collect_by_doc_id(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    )
    assert cluster_ids == [0] * 2000 + list(range(2000, 3000))
    assert sum(pair_counts) < 2 * len(texts)


def test_clusters_short_blank_long_and_duplicate_documents(spark):
    long_text = generate_prose(1, 100_000)
    cases = [
        (None, None, 1),
        (1, " \n", 1),
        (2, "", 1),
        (3, "Two words", 3),
        (3, "Two words", 3),
        (4, "two\tWORDS", 3),
        (5, "two words more", 5),
        (6, long_text, 6),
        (7, apply_random_edits(long_text, 500, random.Random(1)), 6),
        (8, long_text[: len(long_text) // 2] + generate_prose(2, 50_000), 8),
    ]
    ids, texts, _ = zip(*cases)
    rows = cluster_near_duplicates(documents(spark, texts, doc_id=ids)).collect()
    assert Counter(row[:2] for row in rows) == Counter(case[::2] for case in cases)
    representatives = sorted((row.doc_id, row.class_size) for row in rows if row.kept)
    assert representatives == [(1, 3), (3, 3), (5, 1), (6, 2), (8, 1)]
