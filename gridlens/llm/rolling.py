"""Hashes of every substring of a block of bytes, and sampled positions, with numpy.

``Rolling`` holds the prefix sums of a polynomial hash modulo 2**64, so the hash of any
substring costs one subtraction and one multiplication. ``sample`` picks positions by
content alone: equal windows pick the same relative position wherever they stand.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20260105).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
POSITION_BITS = 24


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for exponents 0..n, kept per worker."""
    size = 1 << max(16, int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size + 1, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[size] = tuple(tables)
    return _powers[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that comparing or adding them uses every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Substring hashes of one array of symbols: bytes, or 64-bit word hashes."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = _power_tables(len(symbols))
        codes = _CODES[symbols] if symbols.dtype == np.uint8 else symbols | np.uint64(1)
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:len(symbols)], out=self._sums[1:])

    def each(self, length: int) -> np.ndarray:
        """Hash of the ``length`` symbols from every start that has so many."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the symbols of each span; spans of different lengths differ."""
        value = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(value + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, in time that does not depend on the width."""
    n = len(values)
    if n < width:
        return values[:0]
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def sample(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` gram hashes, the position of its least (the first of equals).

    The choice depends only on the run's own content, so equal runs choose alike. At most
    2**24 grams fit in one call.
    """
    place = np.uint64((1 << POSITION_BITS) - 1)
    keys = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    return (sliding_min(keys, width) & place).astype(np.int64)
