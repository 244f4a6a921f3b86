"""Vectorised 64-bit hashes of substrings and words of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
#: Texts are hashed in groups of about this many bytes, which bounds a task's memory: it takes about a hundred times as much.
GROUP_BYTES = 250_000
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each hash over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(size, base, "uint64")
        powers[0] = 1
        out.append(np.cumprod(powers, dtype="uint64"))
    return out[0], out[1]


class RollingHash:
    """Hashes of any substrings of a byte or hash array, by differences of one prefix sum."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << (len(symbols) + 1).bit_length()
        powers, self.inverse = _powers(size)
        self.prefix = np.zeros(len(symbols) + 1, "uint64")
        np.cumsum((symbols.astype("uint64") + np.uint64(1)) * powers[: len(symbols)], out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each ``symbols[start:end]``; equal substrings have equal hashes."""
        return mixed((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])


def text_groups(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in groups of bounded size, each with the position of its first text."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        group.append((text or "").encode())
        size += len(group[-1]) + 1
        if size >= GROUP_BYTES:
            yield first, group
            first, group, size = i + 1, [], 0
    if group:
        yield first, group


def word_hashes(texts: list[bytes], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and each text's number of words.

    Words are separated by a space or one of the control characters 9 to 13;
    ``lower`` lower-cases A to Z first.
    """
    joined = np.frombuffer(b"\n".join([*texts, b""]), "uint8")
    if lower:
        joined = np.where((joined >= 65) & (joined <= 90), joined + 32, joined)
    edges = np.diff(np.concatenate([[False], ~WHITE[joined], [False]]).view("int8"))
    starts, ends = np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0]
    bounds = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.concatenate([[0], np.searchsorted(starts, bounds)]))
    return RollingHash(joined).of(starts, ends), counts
