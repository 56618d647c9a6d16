"""Probability of words under a unigram model of subword pieces, over all segmentations.

A word is a first piece, further pieces, and a stop. Its probability is the sum over every way
to cut it into pieces of the vocabulary, which a forward recursion in log space takes in one
pass from left to right. Single bytes are pieces too, so every word has a segmentation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import sentencepiece

from covermap.llm.words import LOWER, mix

SPACE = "▁"
_STEP = 0x9E3779B97F4A7C15
_FIRST = np.uint64(0x2545F4914F6CDD1D)
_SLOTS = 22
_LONG = 64


def _hash(piece: bytes, first: bool) -> int:
    total = int(_FIRST) if first else 0
    for byte in piece:
        total = (total * _STEP + byte + 1) % (1 << 64)
    return total


@dataclass
class Pieces:
    """Vocabulary as hashes of (piece, whether it begins a word), with natural log weights.

    ``weights`` has one entry a piece, then the stop, then minus infinity for what is no piece.
    """

    hashes: np.ndarray
    first: np.ndarray
    longest: int
    weights: np.ndarray

    def __post_init__(self):
        # Tables of slots; what finds its slot taken in one goes into the next.
        self.tables = []
        left = np.arange(len(self.hashes))
        while len(left):
            slots = np.full(1 << _SLOTS, -1, dtype=np.int32)
            at = self._slot(self.hashes[left], len(self.tables))
            slots[at] = left
            self.tables.append(slots)
            left = left[slots[at] != left]

    def _slot(self, hashes: np.ndarray, turn: int) -> np.ndarray:
        return (mix(hashes + np.uint64(turn)) >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each piece in ``weights``; the last entry for strings that are no piece."""
        found = np.full(len(hashes), len(self.weights) - 1, dtype=np.int64)
        for turn, slots in enumerate(self.tables):
            at = slots[self._slot(hashes, turn)]
            hit = (at >= 0) & (self.hashes[at] == hashes)
            found[hit] = at[hit]
        return found

    def reweighted(self, counts: np.ndarray, prior: float = 1000.0) -> Pieces:
        """The same pieces weighted by expected counts, with the present weights as ``prior``
        observations of first and of further pieces."""
        weights = np.full(len(self.weights), -np.inf)
        for group in (np.flatnonzero(self.first), np.append(np.flatnonzero(~self.first), len(self.hashes))):
            total = counts[group] + prior * np.exp(self.weights[group])
            weights[group] = np.log(total / total.sum())
        return Pieces(self.hashes, self.first, self.longest, weights)


def read_pieces(model: bytes) -> Pieces:
    """Pieces of a sentencepiece vocabulary, weighted by its scores.

    The scores of a merge vocabulary are minus the rank of the piece, not log probabilities;
    word pieces fall off about as one over the rank, which is the weight they get here.
    """
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ranks: dict[tuple[bytes, bool], float] = {}
    for i in range(library.get_piece_size()):
        if library.is_control(i) or library.is_unknown(i) or library.is_byte(i):
            continue
        piece, score = library.id_to_piece(i), library.get_score(i)
        text = piece.removeprefix(SPACE)
        if text and SPACE not in text and text.encode().lower() == text.encode():
            ranks[text.encode(), piece != text] = min(-score, 1e5)
    for byte in range(256):
        for first in (True, False):
            ranks.setdefault((bytes([byte]), first), 1e5)
    keys = list(ranks)
    first = np.array([k[1] for k in keys])
    weights = np.append(1 / (np.array([ranks[k] for k in keys]) + 10), [0.0, 0.0])
    weights[:-2][first] /= weights[:-2][first].sum()
    weights[:-2][~first] *= 0.7 / weights[:-2][~first].sum()
    weights[-2] = 0.3
    with np.errstate(divide="ignore"):
        return Pieces(np.array([_hash(*k) for k in keys], dtype=np.uint64), first,
                      max(len(k[0]) for k in keys), np.log(weights))


def word_log_probabilities(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                           counts: np.ndarray | None = None) -> np.ndarray:
    """Natural log probability of each word ``data[start:end]``, summed over all segmentations.

    With ``counts``, also adds to it how often each piece is expected in these words.
    """
    out = np.empty(len(starts))
    sizes = ends - starts
    order = np.argsort(sizes, kind="stable")
    bounds = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
    for a, b in zip(bounds, bounds[1:]):
        size = int(sizes[order[a]])
        step = max(1, (1 << 21) // (size * min(size, pieces.longest)))
        for c in range(a, b, step):
            chosen = order[c : min(b, c + step)]
            letters = LOWER[data[starts[chosen][:, None] + np.arange(size)]] if size <= _LONG else None
            out[chosen] = (_equal_words(pieces, letters, counts) if letters is not None else
                           [_long_word(pieces, LOWER[data[starts[i] : ends[i]]], counts) for i in chosen])
    return out


def _equal_words(pieces: Pieces, letters: np.ndarray, counts: np.ndarray | None) -> np.ndarray:
    """Words of one length, side by side."""
    n, size = letters.shape
    weights, stop = pieces.weights, len(pieces.weights) - 2
    forward = np.full((size + 1, n), -np.inf)
    forward[0] = 0
    found = {}
    values = letters.T.astype(np.uint64) + np.uint64(1)
    for begin in range(size):
        running = np.full(n, _FIRST if begin == 0 else 0, dtype=np.uint64)
        for end in range(begin + 1, min(size, begin + pieces.longest) + 1):
            running = running * np.uint64(_STEP) + values[end - 1]
            at = pieces.find(running)
            hit = np.flatnonzero(at < stop)
            if len(hit):
                found[begin, end] = hit, at[hit]
                forward[end, hit] = np.logaddexp(forward[end, hit], forward[begin, hit] + weights[at[hit]])
    total = forward[size] + weights[stop]
    if counts is not None:
        backward = np.full((size + 1, n), -np.inf)
        backward[size] = weights[stop]
        for (begin, end), (hit, at) in reversed(found.items()):
            rest = weights[at] + backward[end, hit]
            backward[begin, hit] = np.logaddexp(backward[begin, hit], rest)
            counts += np.bincount(at, np.exp(forward[begin, hit] + rest - total[hit]), minlength=len(counts))
        counts[stop] += n
    return total


def _long_word(pieces: Pieces, letters: np.ndarray, counts: np.ndarray | None) -> float:
    """One long word, from left to right, all pieces that begin at a place at once."""
    stop = len(pieces.weights) - 2
    forward = np.full(len(letters) + 1, -np.inf)
    forward[0] = 0
    values = letters.astype(np.uint64) + np.uint64(1)
    longest = min(pieces.longest, len(letters))
    running = np.zeros(len(letters), dtype=np.uint64)
    running[0] = _FIRST
    at = np.full((longest, len(letters)), stop + 1)
    for k in range(longest):
        n = len(letters) - k
        running = running[:n] * np.uint64(_STEP) + values[k:]
        at[k, :n] = pieces.find(running)
    weights = pieces.weights[at]
    for begin in range(len(letters)):
        end = min(longest, len(letters) - begin)
        forward[begin + 1 : begin + end + 1] = np.logaddexp(
            forward[begin + 1 : begin + end + 1], forward[begin] + weights[:end, begin])
    total = forward[-1] + pieces.weights[stop]
    if counts is not None:
        backward = np.full(len(letters) + 1, -np.inf)
        backward[-1] = pieces.weights[stop]
        for begin in range(len(letters) - 1, -1, -1):
            end = min(longest, len(letters) - begin)
            backward[begin] = np.logaddexp.reduce(weights[:end, begin] + backward[begin + 1 : begin + end + 1])
        for k in range(longest):
            n = len(letters) - k
            share = np.exp(forward[:n] + weights[k, :n] + backward[k + 1 :] - total)
            counts += np.bincount(at[k, :n], share, minlength=len(counts))
        counts[stop] += 1
    return float(total)
