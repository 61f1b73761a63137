"""A trie of phrases in two arrays, through which all positions of a text go at once."""

from __future__ import annotations

import numpy as np

ROOT, DEAD = 0, 1


class PhraseTrie:
    """Double-array trie over words numbered below ``n_words``.

    The state that symbol ``c`` leads to from state ``s`` is ``base[s] + c``, if ``check`` there says ``s``.
    A word is a pair of symbols, so that no state has more than the root of ``n_words`` arcs. A step that the trie
    lacks leads to ``DEAD``, from which no arc leads on.
    """

    def __init__(self, n_words: int):
        self.radix = int(max(n_words, 1) ** 0.5) + 1
        size = 4 * self.radix + 64
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[[ROOT, DEAD]] = -2  # taken, but nobody's child
        self.used = 2
        self.random = np.random.default_rng(7)

    def add(self, states: np.ndarray, words: np.ndarray) -> None:
        """Arcs for these words from these states, none of which has arcs yet. DEAD states get none."""
        alive = states != DEAD
        middle = self._place(states[alive], words[alive] // self.radix)
        self._place(middle, words[alive] % self.radix)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The state that each position's word leads to."""
        return self._go(self._go(states, words // self.radix), words % self.radix)

    def _go(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        to = self.base[states] + symbols
        return np.where((self.check[to] == states) & (states != DEAD), to, DEAD)

    def _place(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Finds each state a base at which all its symbols meet free places, for all states at once, the ones of most symbols first."""
        arcs, which = np.unique(states * self.radix + symbols, return_inverse=True)
        parent, symbol = arcs // self.radix, arcs % self.radix
        self.used += len(arcs)
        self._grow(8 * self.used + 4 * self.radix)
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        size = np.diff(np.append(first, len(arcs)))
        for least in (64, 16, 4, 1):
            left = np.flatnonzero((size >= least) & ((size < 4 * least) | (least == 64)))
            tries = 0
            while len(left):
                n = size[left]
                at = np.arange(n.sum()) + np.repeat(first[left] - (np.cumsum(n) - n), n)
                base = self.random.integers(2, len(self.check) - self.radix, len(left))
                place = np.repeat(base, n) + symbol[at]
                free = self.check[place] == -1
                starts = np.cumsum(n) - n
                fits = np.logical_and.reduceat(free, starts)
                mine = np.repeat(fits, n)
                self.check[place[mine]] = parent[at[mine]]  # of two that want one place, the last one has it
                kept = np.logical_and.reduceat((self.check[place] == parent[at]) & mine, starts)
                lost = mine & ~np.repeat(kept, n)
                self.check[place[lost & (self.check[place] == parent[at])]] = -1
                self.base[parent[first[left[kept]]]] = base[kept]
                left = left[~kept]
                tries += 1
                if tries % 64 == 0:
                    self._grow(2 * len(self.check))
        return (self.base[parent] + symbol)[which]

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, np.int64)))
