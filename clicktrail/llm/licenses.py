"""Detect license notices using a positional inverted index of their rarest words.

One pass over the corpus computes the inverse document frequency (IDF) of every template word. The
index stores only the highest-IDF words of each key phrase, with their offsets, so a single set
intersection rules out most texts. When an indexed word occurs, each posting implies a candidate
start position for its phrase. Positions on which a phrase's postings agree are verified word for
word.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    explode,
    lit,
)

from clicktrail.llm.frames import (
    compute_once,
    restore_input_columns,
    alias_input_columns,
)
from clicktrail.llm.license_templates import TEMPLATES, LicenseTemplate
from clicktrail.llm.text import text_bytes
from clicktrail.llm.workers import make_scalar_udf

RARE_WORDS_PER_PHRASE = 3
# Maximum distance, in words, between part of a notice and its expected position.
POSITION_TOLERANCE = 8
MIN_SCORE = 0.5

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class LicenseMatch(NamedTuple):
    """A matched notice, with the word offset of its first key phrase and its match score."""

    word: int
    label: str
    base: bool
    score: float


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan each full text and add `n_words`, `matches` (every `LicenseMatch`), `labels` and `score`.

    Words are sequences of ASCII letters, digits and non-ASCII characters, indexed from 0. Matching
    is ASCII case-insensitive. A match's score is the IDF-weighted fraction of template words found
    near their expected positions. `labels` are distinct and sorted, and `score` is the highest
    match score. Texts with no notice, including null and empty texts, have no labels and score 0.
    Duplicate rows each count towards the IDF and get identical results.
    """
    index = LicenseIndex(templates, compute_idf(docs, templates))

    def scan_text(text: bytes) -> tuple:
        words = tokenize_license_text(text)
        return len(words), index.matches(words)

    match_schema = "struct<word long, label string, base boolean, score double>"
    scan_udf = make_scalar_udf(
        docs.sparkSession, scan_text, f"n_words long, matches array<{match_schema}>"
    )
    matches_df = compute_once(
        alias_input_columns(docs, text=text_bytes()), scan=scan_udf("text")
    ).select("*", "scan.*")
    max_score = coalesce(array_max("matches.score"), lit(0.0))
    scanned_df = matches_df.withColumns(
        {"labels": extract_license_labels(col("matches")), "score": max_score}
    )
    return restore_input_columns(
        scanned_df, docs, "n_words", "matches", "labels", "score"
    )


def extract_license_labels(matches: Column) -> Column:
    return array_sort(array_distinct(matches["label"]))


def tokenize_license_text(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[bytes, float]:
    """Compute the IDF of each template word across all documents."""
    vocabulary = {
        word
        for template in templates
        for word in tokenize_license_text(template.wording.encode())
    }

    def extract_vocabulary_words(text: bytes) -> list[bytes]:
        return list(vocabulary.intersection(tokenize_license_text(text)))

    extract_udf = make_scalar_udf(
        docs.sparkSession, extract_vocabulary_words, "array<binary>"
    )
    # Append an empty sentinel word to every document, so its count is the total document count.
    words_df = docs.select(
        explode(array_append(extract_udf(text_bytes()), b"")).alias("word")
    )
    doc_counts = Counter(
        {bytes(word): n for word, n in words_df.groupBy("word").count().collect()}
    )
    return {
        word: 1 + math.log((1 + doc_counts[b""]) / (1 + doc_counts[word]))
        for word in vocabulary
    }


class LicenseIndex:
    """Inverted index from rare words to (template, key phrase, offset in phrase) postings."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], idf: Mapping[bytes, float]
    ):
        self._templates, self._idf = templates, idf
        self._layouts = [_parse_template(template) for template in templates]
        self._postings = defaultdict(list)
        for template_id, (words, phrases) in enumerate(self._layouts):
            for phrase in phrases:
                for position in sorted(phrase, key=lambda i: -idf[words[i]])[
                    :RARE_WORDS_PER_PHRASE
                ]:
                    self._postings[words[position]].append(
                        (template_id, phrase, position - phrase.start)
                    )

    def matches(self, words: list[bytes]) -> list[LicenseMatch]:
        """Return matches that have all of a template's key phrases and reach `MIN_SCORE`."""
        phrase_hits = self._key_phrases(words)
        matches = []
        for template_id, phrase, start in phrase_hits:
            template_words, (first_phrase, *other_phrases) = self._layouts[template_id]
            notice_start = start - first_phrase.start
            if phrase == first_phrase and all(
                any(
                    (template_id, other, position) in phrase_hits
                    for position in _nearby_positions(notice_start + other.start)
                )
                for other in other_phrases
            ):
                label, _, base = self._templates[template_id]
                matches.append(
                    LicenseMatch(
                        start,
                        label,
                        base,
                        self._score(template_words, words, notice_start),
                    )
                )
        return sorted(match for match in matches if match.score >= MIN_SCORE)

    def _key_phrases(self, words: list[bytes]) -> set[tuple[int, range, int]]:
        """Return the template ID, phrase and start position of every key phrase in `words`."""
        rare_words = self._postings.keys() & words
        posting_counts = Counter(
            posting[:2] for word in rare_words for posting in self._postings[word]
        )
        candidates = {
            key
            for key, count in posting_counts.items()
            if count == _count_postings(key[1])
        }
        if not candidates:
            return set()

        postings = {
            word: [p for p in self._postings[word] if p[:2] in candidates]
            for word in rare_words
        }
        votes = Counter(
            (template_id, phrase, position - offset)
            for position, word in enumerate(words)
            for template_id, phrase, offset in postings.get(word, ())
        )
        return {
            (template_id, phrase, start)
            for (template_id, phrase, start), count in votes.items()
            if count == _count_postings(phrase)
            and words[max(0, start) : start + len(phrase)]
            == self._layouts[template_id][0][phrase.start : phrase.stop]
        }

    def _score(
        self, template_words: list[bytes], words: list[bytes], notice_start: int
    ) -> float:
        matched_words = [
            word
            for position, word in enumerate(template_words, notice_start)
            if word
            in words[
                _nearby_positions(position).start : _nearby_positions(position).stop
            ]
        ]
        return sum(map(self._idf.get, matched_words)) / sum(
            map(self._idf.get, template_words)
        )


def _parse_template(template: LicenseTemplate) -> tuple[list[bytes], list[range]]:
    """Return a template's words and the index ranges of its key phrases."""
    words, spans = [], []
    for segment in template.stretches():
        start = len(words)
        words += tokenize_license_text(segment.encode())
        spans.append(range(start, len(words)))
    if not (phrases := spans[1::2]) or not all(phrases):
        raise ValueError(
            f"The template for {template.label} needs key phrases in square brackets."
        )
    return words, phrases


def _count_postings(phrase: range) -> int:
    return min(len(phrase), RARE_WORDS_PER_PHRASE)


def _nearby_positions(position: int) -> range:
    return range(
        max(0, position - POSITION_TOLERANCE), max(0, position + POSITION_TOLERANCE + 1)
    )
