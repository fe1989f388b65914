"""Rolling 64-bit hashes of byte strings, computed for all positions of a text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U64 = np.uint64
_RNG = np.random.default_rng(7)
_BASE = int(_RNG.integers(0, 2**61)) * 8 + 5
_BYTES = _RNG.integers(0, 2**63, 256, np.uint64) * U64(2) + U64(1)
#: Random odd numbers for mixing and multiplying hashes.
ODD = _RNG.integers(0, 2**63, 512, np.uint64) * U64(2) + U64(1)
SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for strings of up to 2**bits bytes."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(2**bits + 1, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def mix(x: np.ndarray, by: int = 0) -> np.ndarray:
    """Spreads a hash over all of its bits; each ``by`` gives another function."""
    x = (x ^ (x >> U64(32))) * ODD[2 * by]
    x = (x ^ (x >> U64(29))) * ODD[2 * by + 1]
    return x ^ (x >> U64(32))


class Prefixes:
    """Hashes of any substring of a byte array, equal for equal substrings wherever they are."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(max(16, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]


def word_hashes(text: bytes, part_bytes: int = 1 << 20) -> np.ndarray:
    """A hash of each word between ASCII white space; long texts are worked through in parts."""
    found, begin = [], 0
    while begin < len(text):
        end = begin + part_bytes
        while end < len(text) and not SPACES[text[end]]:
            end += 1
        data = np.frombuffer(text, np.uint8, min(end, len(text)) - begin, begin)
        edges = np.flatnonzero(np.diff(~SPACES[data], prepend=False, append=False))
        found.append(mix(Prefixes(data).of(edges[::2], edges[1::2])))
        begin = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)
