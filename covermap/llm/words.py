"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a maximal run of bytes other than space and the ASCII controls 9 to 13; A to Z are
lower-cased first. Two equal words always hash alike; two different ones clash with a chance
of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20

_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SPACES)] = False
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def mix_one(value: int) -> int:
    return int(mix(np.array([value & _MASK], dtype=np.uint64))[0])


def _letter_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    values = mix(codes + np.uint64(0x5851F42D4C957F2D))
    values[~_IS_WORD] = 0
    return values


_LETTERS = _letter_values()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _block_words(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start positions, end positions and hashes of the words of one block of bytes."""
    inside = _IS_WORD[block]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, starts, np.empty(0, dtype=np.uint64)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    first = int(starts[0])
    spans = np.diff(np.append(starts, len(block)))
    place = np.arange(len(block) - first, dtype=np.int64) - np.repeat(starts - first, spans)
    values = _LETTERS[block[first:]] * _powers(int(spans.max()))[place]
    return starts, np.flatnonzero(ends) + 1, mix(np.add.reduceat(values, starts - first))


@dataclass(frozen=True)
class Words:
    """All words of some texts in order: their hashes, where they lie in the joined bytes of
    the texts, and where each text's words begin (one more entry than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray
    data: np.ndarray


def find_words(texts: Iterable[str | None]) -> Words:
    """The words of ``texts``; a null text has none.

    Works through the texts in blocks of about a megabyte that end between words, so a very
    long text needs little more memory than itself.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
    data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data):
            gaps = np.flatnonzero(~_IS_WORD[data[end : end + BLOCK_BYTES]])
            if len(gaps):
                end += int(gaps[0]) + 1
                break
            end = min(len(data), end + BLOCK_BYTES)
        starts, ends, hashes = _block_words(data[at:end])
        found.append((starts + at, ends + at, hashes))
        at = end
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` and where each text's words begin in them."""
    words = find_words(texts)
    return words.hashes, words.edges


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` consecutive words. A shorter text that
    has words is one shingle as a whole; a text without words has none."""
    n = len(words)
    if not n:
        return np.empty(0, dtype=np.uint64)
    width = min(n, size)
    total = np.full(n - width + 1, mix_one(width), dtype=np.uint64)
    factor = 1
    for i in range(width):
        factor = (factor * 0xD6E8FEB86659FD93 + 2 * i) & _MASK | 1
        total += words[i : n - width + 1 + i] * np.uint64(factor)
    return distinct(mix(total))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    ordered = np.sort(values)
    keep = np.ones(len(ordered), dtype=bool)
    keep[1:] = ordered[1:] != ordered[:-1]
    return ordered[keep]


def text_slices(texts: list[str | None], chars: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive slices of ``texts`` holding about ``chars`` characters each."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text) if text else 0
        if held >= chars:
            yield begin, i + 1
            begin, held = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)
