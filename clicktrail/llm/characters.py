"""Vectorized splitting of texts into substrings, without creating a Python object for each."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

NUM_CODE_POINTS = 0x110000


class CodePointBatch:
    """A batch of texts concatenated into a single array of code points.

    Attributes:
        codes: The code points of the concatenated texts.
        bounds: The start offset of each text in `codes`, followed by the final end offset.
    """

    def __init__(self, texts: Sequence[str]):
        self._joined = "".join(texts)
        self.codes = np.frombuffer(self._joined.encode("utf-32-le"), "<u4")
        self.bounds = np.cumsum([0, *map(len, texts)])

    def edges(self) -> np.ndarray:
        """Return a boolean mask of text boundaries over all offsets, including the end offset."""
        boundary_mask = np.zeros(len(self.codes) + 1, bool)
        boundary_mask[self.bounds] = True
        return boundary_mask

    def cut(self, split_mask: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Split at `split_mask` and return the substring array and each text's offsets into it.

        `split_mask` must include the text boundaries from `edges`.
        """
        data = np.frombuffer(self._joined.encode() + b"\0", np.uint8)
        char_offsets = np.flatnonzero(split_mask)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)[char_offsets]
        buffers = pa.py_buffer(byte_offsets), pa.py_buffer(data)
        substrings = pa.LargeStringArray.from_buffers(len(char_offsets) - 1, *buffers)
        return substrings, np.searchsorted(char_offsets, self.bounds)


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of an Arrow string or binary array as NumPy arrays."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets_slice = slice(values.offset, values.offset + len(values) + 1)
    return np.frombuffer(offsets, np.int64)[offsets_slice], np.frombuffer(
        data, np.uint8
    )
