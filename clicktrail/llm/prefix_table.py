"""BPE encoding by dynamic programming over prefixes instead of iterative merging.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that BPE encodes their concatenation as the same two pieces. Of all the pieces
that end a prefix, exactly one is therefore compatible with the last piece of the preceding text.
A single Aho-Corasick pass finds that piece for every prefix, and backtracking yields the encoding.
"""

from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from clicktrail.llm.characters import (
    NUM_CODE_POINTS,
    CodePointBatch,
    get_offsets_and_bytes,
)

# These limits bound cache memory per worker. Longer segments bypass the cache.
PAIR_CACHE_SIZE = 2**18
RUN_CACHE_SIZE = 2**18
MAX_CACHED_LENGTH = 48


class PrefixTableEncoder:
    """Linear-time encoder equivalent to a SentencePiece BPE model with byte fallback.

    Broadcast the instance so that each worker builds it once and reuses its caches across tasks.
    """

    def __init__(self, model_bytes: bytes):
        self._model_bytes = model_bytes
        self.model = model = SentencePieceProcessor(model_proto=model_bytes)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in reserved_checks)
        ]
        self.ids = {model.id_to_piece(piece_id): piece_id for piece_id in regular_ids}
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self._byte_ids)):
            raise ValueError("The SentencePiece model has no byte fallback.")

        self._automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._symbols, self._separable = _build_split_tables(list(self.ids))
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._cached_run = lru_cache(RUN_CACHE_SIZE)(self._encode_run)

    def __reduce__(self):
        return type(self), (self._model_bytes,)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets into them.

        Texts are split at positions no piece can span, and each distinct segment is encoded once.
        """
        characters = CodePointBatch([self.model.normalize(text) for text in texts])
        symbols = self._symbols[characters.codes]
        split_mask = characters.edges()
        split_mask[1:-1] |= self._separable[symbols[:-1], symbols[1:]]
        segments, text_offsets = characters.cut(split_mask)

        segments = segments.dictionary_encode()
        encoded = [
            (
                self._cached_run(segment)
                if len(segment) <= MAX_CACHED_LENGTH
                else self._encode_run(segment)
            )
            for segment in segments.dictionary.to_pylist()
        ]
        byte_offsets, data = get_offsets_and_bytes(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        ids = data[: byte_offsets[-1]].view(np.int32)
        return ids, byte_offsets[text_offsets] // ids.itemsize

    def _encode_run(self, segment: str) -> bytes:
        if len(segment) == 1 and segment not in self.ids:
            return array(
                "i", [self._byte_ids[byte] for byte in segment.encode()]
            ).tobytes()

        is_compatible = self._compatible
        last_pieces = [""]
        prefix_len = 0
        for end, piece in self._automaton.iter(segment):
            if end == prefix_len and is_compatible(last_pieces[-len(piece)], piece):
                last_pieces.append(piece)
                prefix_len += 1

        ids, end = array("i"), len(segment)
        while end:
            ids.append(self.ids[last_pieces[end]])
            end -= len(last_pieces[end])
        return ids[::-1].tobytes()

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes `left + right` as these same pieces.

        Merges are applied highest score first, with ties broken by leftmost position.
        """
        symbols, scores = list(left + right), self._scores
        while True:
            candidates = enumerate(map("".join, pairwise(symbols)))
            merges = [
                (-scores[merged], index, merged)
                for index, merged in candidates
                if merged in scores
            ]
            if not merges:
                return symbols == ([left, right] if left else [right])
            _, index, merged = min(merges)
            symbols[index : index + 2] = [merged]


def _build_split_tables(pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Build the lookup tables used to find safe split positions.

    The first maps code points to compact symbol ids. The second flags the symbol pairs that are
    never adjacent within a piece.
    """
    characters = CodePointBatch(pieces)
    inner_positions = np.flatnonzero(~characters.edges())
    left = characters.codes[inner_positions - 1]
    right = characters.codes[inner_positions]
    alphabet = np.union1d(left, right)
    symbols = np.zeros(NUM_CODE_POINTS, np.int32)
    symbols[alphabet] = np.arange(1, len(alphabet) + 1)
    separable = np.ones((len(alphabet) + 1, len(alphabet) + 1), bool)
    separable[symbols[left], symbols[right]] = False
    return symbols, separable
