"""A compressed full-text index over word numbers: an FM-index on a wavelet matrix."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence of numbers as one bit vector per binary digit, with counts per 64 bits."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.levels = []
        for digit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            bits = ((values >> digit) & 1).astype(bool)
            padded = np.zeros((self.size // 64 + 1) * 64, dtype=bool)
            padded[: self.size] = bits
            blocks = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(blocks), dtype=np.int64)[:-1]])
            self.levels.append((digit, blocks, before, self.size - int(bits.sum())))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each value occurs before its place."""
        low = np.zeros(len(place), dtype=np.int64)
        for digit, blocks, before, zeros in self.levels:
            one = ((value >> digit) & 1).astype(bool)
            ends = []
            for at in (low, place):
                mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[at >> 6] + np.bitwise_count(blocks[at >> 6] & mask)
                ends.append(np.where(one, zeros + ones, at - ones))
            low, place = ends
        return place - low


class WordIndex:
    """Finds where a window of words first occurs in a text of word numbers.

    Numbers are at least 1; 0 separates pieces. Suffixes are sorted by their first
    `window` words, then by place, so that an interval's first entry is the
    earliest occurrence.
    """

    def __init__(self, text: np.ndarray, window: int):
        self.window = window
        n = len(text)
        _, ranks = np.unique(text, return_inverse=True)
        self.numbers = np.unique(text)
        self.text = ranks.astype(np.int64)
        by_length = {1: self.text}
        length = 1
        while length * 2 <= window:
            by_length[length * 2] = _paired(by_length[length], by_length[length], length)
            length *= 2
        order_key, done = None, 0
        for part in sorted(by_length, reverse=True):
            if window - done >= part:
                order_key = by_length[part] if order_key is None else _paired(order_key, by_length[part], done)
                done += part
        self.places = np.argsort(order_key, kind="stable")
        self.below = np.searchsorted(np.sort(self.text), np.arange(len(self.numbers) + 1))
        self.previous = WaveletMatrix(self.text[self.places - 1])
        # Where the first window - 1 words change: dropping a window's last word widens its interval to there.
        change, done = np.zeros(n, dtype=bool), 0
        change[:1] = True
        for part in sorted(by_length, reverse=True):
            if window - 1 - done >= part:
                values = _shifted(by_length[part], done)[self.places]
                change[1:] |= values[1:] != values[:-1]
                done += part
        self.starts = np.append(np.flatnonzero(change), n)
        self.run = np.cumsum(change) - 1

    def _extend(self, low, high, word):
        """The interval of a sequence with one more word before it."""
        return self.below[word] + self.previous.rank(word, low), self.below[word] + self.previous.rank(word, high)

    def first_places(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window inside the text's pieces [begin, end): its place and that of its first occurrence.

        Each piece is streamed from its end backwards. The interval of a window
        without its last word, extended by the word before it, is that of the
        window before.
        """
        long_enough = end - begin >= self.window
        begin, at = begin[long_enough], end[long_enough] - 1
        low, high = np.zeros(len(at), dtype=np.int64), np.full(len(at), len(self.text), dtype=np.int64)
        for _ in range(self.window):
            low, high = self._extend(low, high, self.text[at])
            at = at - 1
        places, first = [at + 1], [self.places[low]]
        while len(at):
            going = at >= begin
            at, begin, low = at[going], begin[going], low[going]
            if not len(at):
                break
            run = self.run[low]
            low, high = self._extend(self.starts[run], self.starts[run + 1], self.text[at])
            places.append(at)
            first.append(self.places[low])
            at = at - 1
        return np.concatenate(places), np.concatenate(first)


def _shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    """The value `by` places on; 0 beyond the end."""
    out = np.zeros_like(ranks)
    out[: len(ranks) - by] = ranks[by:]
    return out


def _paired(first: np.ndarray, second: np.ndarray, by: int) -> np.ndarray:
    """Ranks of sequences made of one by `first` and, `by` places on, one by `second`."""
    keys = first * (int(second.max(initial=0)) + 1) + _shifted(second, by)
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)
