"""Byte-level BPE pre-tokenization: splitting text into strings that are encoded independently."""

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clicktrail.llm.characters import NUM_CODE_POINTS, CodePointBatch

UNSEEN, LETTER, DIGIT, OTHER, SPACE = range(5)
# Suffixes that the byte-level pre-tokenizer keeps attached to a leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# These two limits bound cache memory per worker. Longer pre-tokens bypass the cache.
CACHE_ENTRIES = 2**19
MAX_CACHED_LENGTH = 48


class PreTokens(NamedTuple):
    """Flattened pre-tokens for a batch, with per-text offsets and special token counts."""

    strings: pa.LargeStringArray
    bounds: np.ndarray
    specials: np.ndarray


class ByteLevelTokenizer:
    """Batch pre-tokenizer that caches the token count of each pre-token.

    Broadcast the instance so that each worker builds it once and reuses its cache across tasks.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._special = _compile_special_token_pattern(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._kinds = np.full(NUM_CODE_POINTS, UNSEEN, np.uint8)
        self._cached_length = lru_cache(CACHE_ENTRIES)(self.encoded_length)

    def __reduce__(self):
        return type(self), (self._definition,)

    def encoded_length(self, pre_token: str) -> int:
        return len(self._tokenizer.encode(pre_token, add_special_tokens=False))

    def cached_lengths(self, pre_tokens: Sequence[str]) -> list[int]:
        cached_len = self._cached_length
        uncached_len = self.encoded_length
        return [
            (
                cached_len(token)
                if len(token) <= MAX_CACHED_LENGTH
                else uncached_len(token)
            )
            for token in pre_tokens
        ]

    def split(self, texts: Sequence[str]) -> PreTokens:
        segments_by_text = [
            self._special.split(text) if self._special else [text] for text in texts
        ]
        segment_counts = np.array([0, *map(len, segments_by_text)])
        characters = CodePointBatch(
            [segment for segments in segments_by_text for segment in segments]
        )
        strings, offsets = characters.cut(self._cuts(characters))
        return PreTokens(
            strings, offsets[segment_counts.cumsum()], segment_counts[1:] - 1
        )

    def _cuts(self, characters: CodePointBatch) -> np.ndarray:
        """Mark splits where the character class changes, keeping one leading space with a run."""
        code_points = characters.codes
        is_boundary = characters.edges()
        char_classes = self._kinds_of(code_points)
        split_mask = is_boundary.copy()
        split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_last_space = (
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[1:-1]
        )
        split_mask[:-2] |= is_last_space
        split_mask[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & split_mask[:-1])
        for suffix in CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_boundary[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(letter)]
            split_mask[starts + 1] = False
            split_mask[starts + 1 + len(suffix)] = True
        return split_mask

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[code_points]
        if char_classes.all():
            return char_classes
        for code_point in np.unique(code_points[char_classes == UNSEEN]):
            self._kinds[code_point] = self._ask_kind(chr(code_point))
        return self._kinds[code_points]

    def _ask_kind(self, character: str) -> int:
        """Classify a character via the tokenizer, as its Unicode version may not match Python's."""
        for char_class, example in ((LETTER, "a"), (DIGIT, "1"), (OTHER, "!")):
            if (
                len(self._tokenizer.pre_tokenizer.pre_tokenize_str(example + character))
                == 1
            ):
                return char_class
        return SPACE


def _compile_special_token_pattern(config: dict) -> re.Pattern | None:
    """Validate the tokenizer config and return a regex matching its added tokens, if any."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Token counts need a plain byte-level BPE tokenizer without a normalizer."
        )
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return re.compile("|".join(map(re.escape, longest_first))) if added_tokens else None
