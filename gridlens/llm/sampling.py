"""Sampled suffixes: a few positions per text that stand for every window in it.

Every run of ``length`` symbols picks one position inside it by content alone (see
``rolling.sample``). Windows that pick the same position form one *reach*, a run of
consecutive starts. Equal windows pick the same relative position, so all repeats of a
window are found among the reaches whose sampled suffix begins with the same gram, and
most repeats are whole reaches that can be compared by one hash.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gridlens.llm.rolling import Rolling, sample

MAX_SYMBOLS = 1 << 22


class Reaches(NamedTuple):
    """One entry per reach: text index, first start, last start, sampled position, hash of
    the gram there and hash of all symbols that the reach's windows cover."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    name: np.ndarray
    span: np.ndarray


def reaches(symbols: np.ndarray, ends: np.ndarray, length: int, gram: int) -> Reaches:
    """Reaches of consecutive texts; ``ends`` are the texts' ends in ``symbols``.

    Inputs beyond 2**22 symbols are cut into slices that overlap by a window less one
    symbol, so each window falls into exactly one slice.
    """
    parts = []
    for low in range(0, max(1, len(symbols) - length + 1), MAX_SYMBOLS - length + 1):
        parts.append(_slice_reaches(symbols, ends, length, gram, low, min(len(symbols), low + MAX_SYMBOLS)))
    return Reaches(*map(np.concatenate, zip(*parts)))


def _slice_reaches(symbols, ends, length, gram, low, high) -> Reaches:
    hashes = Rolling(symbols[low:high])
    picked = sample(hashes.each(gram), length - gram + 1)
    starts = np.arange(len(picked)) + low
    text = np.searchsorted(ends, starts, side="right")
    inside = starts + length <= ends[np.minimum(text, len(ends) - 1)] if len(ends) else starts < 0
    change = np.flatnonzero(np.diff(np.where(inside, picked, -1), prepend=-2) | np.diff(text, prepend=-1))
    after = np.append(change[1:], len(picked))[inside[change]]
    first = change[inside[change]]
    at, last = picked[first], after - 1
    begins = np.concatenate([[0], ends])[text[first]]
    shape = ((at - first) * (length + 1)).astype(np.uint64)
    return Reaches(text[first], first + low - begins, last + low - begins, at + low - begins,
                   hashes.spans(at, at + gram).view(np.int64),
                   (hashes.spans(first, last + length) + shape).view(np.int64))
