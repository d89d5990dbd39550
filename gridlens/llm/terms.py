"""Search terms of texts: runs of letters (and digits), with A to Z in lower case.

Every character outside ASCII counts as a letter. Terms are found for a batch of texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _folding(digits: bool) -> np.ndarray:
    """For each byte, the byte it becomes in a term; 0 for those that end one."""
    fold = np.zeros(256, np.uint8)
    fold[0x80:] = np.arange(0x80, 0x100)
    letters = np.arange(ord("a"), ord("z") + 1)
    fold[letters] = fold[letters - 32] = letters
    if digits:
        fold[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
    return fold


LETTERS, LETTERS_AND_DIGITS = _folding(False), _folding(True)


def find_terms(texts: pa.Array, fold: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in a row, and how many of them stand before the end of each text."""
    joined = b"\n".join(t.as_buffer() if t.is_valid else b"" for t in texts) + b"\n"
    lengths = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], np.int64)
    letters = fold[np.frombuffer(joined, np.uint8)]
    edges = np.flatnonzero(np.diff(letters != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters[letters != 0]))
    return found, np.searchsorted(starts, np.cumsum(lengths + 1))
