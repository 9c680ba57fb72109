"""An FM-index over the words of a few megabytes of text, searched for many phrases at once.

Only words that some phrase has can match, so the index holds runs of such words, each behind a
separator. Rows are the suffixes in sorted order; a wavelet matrix over the words before them gives
the ranks that backward search and the walk to a sampled position need.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length. Each separator is smaller than words and unique."""
    apart = symbols == 0
    ranks = np.where(apart, np.cumsum(apart), symbols.astype(np.int64) + apart.sum())
    length = 1
    while True:
        following = np.zeros_like(ranks)
        following[:-length] = ranks[length:]
        keys = ranks * (ranks.max() + 1) + following
        order = np.argsort(keys, kind="stable")
        new = np.ones(len(keys), bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        ranks[order] = np.cumsum(new)
        length *= 2
        if new.all() or length >= len(keys):
            return order


class PhraseIndex:
    """Symbols are word numbers from 1; 0 separates runs, and comes first."""

    def __init__(self, symbols: np.ndarray, n_words: int) -> None:
        order = _suffix_order(symbols)
        before = symbols[order - 1]
        self.before = before
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_words + 1))])
        self.levels = []
        for bit in reversed(range(int(n_words).bit_length())):
            ones = (before >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros))
            before = np.concatenate([before[~ones], before[ones]])
        sampled = (order % SAMPLE == 0) | (self.before == 0)
        self.sampled = sampled
        self.sample_row = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def rank(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each word stands before one of the first so many suffixes."""
        start = np.zeros_like(rows)
        for bit, zeros in self.levels:
            one = (words >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            rows = np.where(one, zeros[-1] + rows - zeros[rows], zeros[rows])
        return rows - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences, as phrase and position. Phrases are rows of words, filled up with 0 at the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before))
        for words in phrases.T[::-1]:
            live = np.flatnonzero((words > 0) & (low < high))
            first = self.first[words[live]]
            low[live], high[live] = (first + self.rank(words[live], x[live]) for x in (low, high))
        found = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), found)
        rows = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found - low, found)
        steps = np.zeros_like(rows)
        while len(walking := np.flatnonzero(~self.sampled[rows])):
            words = self.before[rows[walking]]
            rows[walking] = self.first[words] + self.rank(words, rows[walking])
            steps[walking] += 1
        return which, self.samples[self.sample_row[rows]] + steps
