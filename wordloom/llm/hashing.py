"""Rolling hashes over many texts at once: any stretch of a buffer is hashed from two running sums.

The hash of ``a[i:j]`` is the polynomial ``a[i] + a[i+1] * B + ...`` modulo 2^64 (Rabin-Karp). The sums run
over a whole buffer of texts; dividing by ``B**i`` makes a stretch's hash independent of its place.
"""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
BYTE_VALUES = np.random.RandomState(20).randint(1, 2**63, 256, np.int64).astype(np.uint64)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse; kept between calls."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = 1 << max(21, int(n).bit_length())
        both = []
        for factor in (base, pow(base, -1, 2**64)):
            column = np.full(size, factor, np.uint64)
            column[0] = 1
            both.append(np.multiply.accumulate(column))
        _powers[base] = tuple(both)
    forward, back = _powers[base]
    return forward[:n], back[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread all bits of a hash over all its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(27))


class Stretches:
    """Hashes of stretches of ``values`` (unsigned 64-bit numbers)."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]):
        forward, self.back = powers(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * forward[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start])

    def every(self, length: int) -> np.ndarray:
        """The hashes of all stretches of ``length`` values, by their start."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.empty(0, np.uint64)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one buffer, each followed by a line feed, and where each begins (one place more)."""
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), np.append(0, ends)


def word_places(buffer: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of ``word_bytes`` (a table of 256 flags) begin and end. The last byte must not be one."""
    inside = word_bytes[buffer]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        change = np.append(0, change)
    return change[::2], change[1::2]
