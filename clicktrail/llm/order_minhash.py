"""Order MinHash sketches (Marcais et al., 2019) and pairwise banded alignment.

A text is represented as a sequence of k-mers (shingles of k lowercased words). Similarity is the
sequence identity of the best alignment: matches / (matches + insertions + deletions). Without
reordering, this equals the Jaccard similarity of the k-mers. Reordering passages lowers it.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], "u8"
)
HASH_BATCH_SIZE = 2**20
INITIAL_BAND_WIDTH = 16
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detector with a configurable similarity threshold and sketch size.

    With the defaults, two texts at the threshold share a bucket with probability 1 - 5e-8.

    Attributes:
        words: Number of words per k-mer. A shorter text is padded to a single k-mer.
        threshold: Minimum similarity for two texts to count as near duplicates.
        minima: Number of k-mers sampled per sketch.
        sketches: Number of sketches per text. Texts with any matching sketch are candidates.
    """

    words: int = 5
    threshold: float = 0.8
    minima: int = 4
    sketches: int = 32

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.words, self.minima, self.sketches) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1] and all counts must be positive."
            )

    @property
    def match_share(self) -> float:
        """Required number of matches, as a fraction of the two texts' combined length."""
        return self.threshold / (1 + self.threshold)

    def kmers(self, text: str) -> np.ndarray:
        """Return the hash of each k-mer, in text order."""
        words = text.lower().encode().split()
        words += [b""] * (self.words - len(words))
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        kmers = hashes[: len(words) - self.words + 1]
        for offset in range(1, self.words):
            kmers = kmers * MIX_1 + hashes[offset : offset + len(kmers)]
        return kmers

    def labelled_kmers(self, text: str) -> np.ndarray:
        """Hash each k-mer with its occurrence index, so that repeats get distinct hashes."""
        kmers = self.kmers(text)
        sort_order = kmers.argsort(kind="stable")
        sorted_kmers = kmers[sort_order]
        occurrence = np.empty_like(kmers)
        occurrence[sort_order] = np.arange(len(kmers)) - sorted_kmers.searchsorted(
            sorted_kmers
        )
        return _mix_bits(kmers + occurrence * GOLDEN)

    def buckets(self, labelled_kmers: np.ndarray) -> np.ndarray:
        """Return one bucket key per sketch, combining its minimum-hash k-mers in text order."""
        sample_size = min(self.minima, len(labelled_kmers))
        batch_size = max(1, HASH_BATCH_SIZE // len(labelled_kmers))
        positions = []
        for start in range(0, self.sketches, batch_size):
            hashes = (
                self._multipliers[start : start + batch_size, None] * labelled_kmers
            )
            positions.append(
                np.sort(hashes.argpartition(sample_size - 1)[:, :sample_size])
            )
        keys = self._multipliers
        for sampled_kmers in labelled_kmers[np.concatenate(positions)].T:
            keys = keys * MIX_2 + sampled_kmers
        return keys

    def are_similar(self, text: str, other_text: str) -> bool:
        left = self.kmers(text)
        right = self.kmers(other_text)
        min_matches = math.ceil(
            (len(left) + len(right)) * self.match_share - ROUNDING_TOLERANCE
        )
        return has_alignment(left, right, min_matches)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return _mix_bits(
            np.arange(1, self.sketches + 1, dtype=np.uint64) * GOLDEN
        ) | np.uint64(1)


def has_alignment(left: np.ndarray, right: np.ndarray, min_matches: int) -> bool:
    """Return whether two sequences have an alignment with at least `min_matches` matches.

    Elements found in only one sequence are removed first, followed by the common prefix and suffix;
    neither step affects the result. The band then widens until it covers every alignment that could
    reach `min_matches`.
    """
    values, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = codes[: len(left)], codes[len(left) :]
    shared_counts = np.minimum(
        *(np.bincount(seq, minlength=len(values)) for seq in (left, right))
    )
    if shared_counts.sum() < min_matches:
        return False

    left, right = sorted(
        (left[shared_counts[left] > 0], right[shared_counts[right] > 0]), key=len
    )
    for _ in ("front", "back"):
        prefix_len = np.append(left == right[: len(left)], False).argmin()
        left, right, min_matches = (
            left[prefix_len:][::-1],
            right[prefix_len:][::-1],
            min_matches - prefix_len,
        )
    if min_matches <= 0:
        return True

    band_width = INITIAL_BAND_WIDTH
    max_band_width = len(left) - min_matches
    while (
        _count_banded_matches(left, right, min(band_width, max_band_width))
        < min_matches
    ):
        if band_width >= max_band_width:
            return False
        band_width *= INITIAL_BAND_WIDTH
    return True


def _count_banded_matches(
    shorter: np.ndarray, longer: np.ndarray, band_width: int
) -> int:
    """Return the longest common subsequence length within a diagonal band.

    The band extends `band_width` diagonals beyond those through the matrix's start and end corners.
    """
    upper_band_width = len(longer) - len(shorter) + band_width
    matches = np.zeros(len(longer) + 1, np.int32)
    for row, element in enumerate(shorter):
        low = max(0, row - band_width)
        high = min(len(longer), row + upper_band_width + 1)
        diagonal = matches[low:high] + (longer[low:high] == element)
        cells = matches[low + 1 : high + 1]
        np.maximum.accumulate(np.maximum(diagonal, cells), out=cells)
    return int(matches[-1])


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))
