"""Finds words that begin with a term of a lexicon, misspelled or not.

The terms form a trie. A Levenshtein automaton that reads a word beside the trie is in a set of
(node, edits) pairs: the nodes that the letters read so far may spell with so many letters
wrong, missing or too many. These sets are the states of one automaton for the whole lexicon. Its
transitions are worked out when a word first needs them, and many words are read at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

END = 0
_UNKNOWN = -1


def allowed_edits(term: str) -> int:
    """Edits that a term tolerates: none below five letters, one below nine, else two."""
    return (len(term) >= 5) + (len(term) >= 9)


class LexiconAutomaton:
    """Levenshtein automaton and trie of ``terms`` in one.

    A word matches a term if it begins with it, up to ``allowed_edits``. Terms of less than four
    letters match only the same word. Of several matches the one with the fewest edits counts,
    then the first in the order of ``terms``.
    """

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        letters = sorted({c for term in terms for c in term})
        self.letters = np.array([ord(c) for c in letters], dtype=np.uint32)
        self.width = max((len(t) + allowed_edits(t) for t in terms), default=0) + 1
        self.children: list[dict[int, int]] = [{}]
        self.term_at: dict[int, int] = {}
        self.reach = [0]
        index = {c: i + 2 for i, c in enumerate(letters)}
        for number, term in enumerate(self.terms):
            node = 0
            for letter in [*(index[c] for c in term), *([END] if len(term) < 4 else [])]:
                self.reach[node] = max(self.reach[node], allowed_edits(term))
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.reach):
                    self.children.append({})
                    self.reach.append(0)
            self.reach[node] = max(self.reach[node], allowed_edits(term))
            self.term_at.setdefault(node, number)
        self.classes = len(letters) + 2
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.next = np.full((64, self.classes), _UNKNOWN, dtype=np.int32)
        self.found = np.zeros(64, dtype=np.int64)
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """Number of the state with the least edits for each node, letters left out included."""
        waiting = list(nodes.items())
        while waiting:
            node, edits = waiting.pop()
            if nodes[node] < edits:
                continue
            for letter, child in self.children[node].items():
                if letter != END and edits < self.reach[child] and edits + 1 < nodes.get(child, 99):
                    nodes[child] = edits + 1
                    waiting.append((child, edits + 1))
        key = frozenset(nodes.items())
        if key not in self.states:
            number = self.states[key] = len(self.members)
            self.members.append(key)
            if number == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, _UNKNOWN)])
                self.found = np.concatenate([self.found, np.zeros_like(self.found)])
            hits = [(edits, self.term_at[node]) for node, edits in nodes.items()
                    if node in self.term_at and edits <= allowed_edits(self.terms[self.term_at[node]])]
            if hits:
                edits, term = min(hits)
                self.found[number] = self._code(edits, term)
        return self.states[key]

    def _code(self, edits: int, term: int) -> int:
        """A match as one number; better matches have greater ones, and 0 is none."""
        return (3 - edits) * len(self.terms) - term

    def _follow(self, state: int, letter: int) -> int:
        nodes: dict[int, int] = {}

        def reach(node, edits):
            if edits <= self.reach[node] and edits < nodes.get(node, 99):
                nodes[node] = edits

        for node, edits in self.members[state]:
            for other, child in self.children[node].items():
                if other == letter:
                    reach(child, edits)
                elif other != END and letter != END:
                    reach(child, edits + 1)
            if letter != END:
                reach(node, edits + 1)
        return self._state(nodes)

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each lower-case word the number of its term, or -1, and the edits between them."""
        if not len(words) or not self.terms:
            return np.full(len(words), -1), np.zeros(len(words), dtype=np.int64)
        text = np.array(words, dtype=f"U{self.width}").view(np.uint32).reshape(len(words), self.width)
        place = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        letters = np.where(text == 0, END, np.where(self.letters[place] == text, place + 2, 1))
        states = np.full(len(words), self.start, dtype=np.int32)
        best = np.zeros(len(words), dtype=np.int64)
        reading = np.arange(len(words))
        for column in range(self.width):
            letter, state = letters[reading, column], states[reading]
            follow = self.next[state, letter]
            missing = np.flatnonzero(follow == _UNKNOWN)
            if len(missing):
                for pair in np.unique(state[missing].astype(np.int64) * self.classes + letter[missing]).tolist():
                    reached = self._follow(*divmod(pair, self.classes))
                    self.next[divmod(pair, self.classes)] = reached
                follow = self.next[state, letter]
            states[reading] = follow
            best[reading] = np.maximum(best[reading], self.found[follow])
            reading = reading[letter != END]
        term = np.where(best > 0, -best % len(self.terms), -1)
        return term, np.where(best > 0, 3 - (best + term) // len(self.terms), 0)
