"""Words of many texts at once, as positions and 64-bit fingerprints in numpy arrays.

Texts come as Arrow string columns. All separators are ASCII, so words are found
on the UTF-8 bytes without decoding. Fingerprints stand for words and word
sequences: two different ones of 64 bits meet by chance about once in 10^19 pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_K1, _K2, _K3 = U64(0x9E3779B97F4A7C15), U64(0xBF58476D1CE4E5B9), U64(0x94D049BB133111EB)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=U64)
_LONG_WORD = 512

# Classes of bytes: a word is a run of bytes of one class, and class 0 separates words.
#: Words between white space (space, and tab to carriage return).
SPACED = np.ones(256, dtype=np.uint8)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
#: Words of digits, lower-case ASCII letters and all that is not ASCII.
ALPHANUMERIC = np.zeros(256, dtype=np.uint8)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
#: Words as above, with capitals, and runs of punctuation as words of their own.
PUNCTUATED = SPACED * 2
PUNCTUATED[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
#: Lines with at least one character.
LINES = np.ones(256, dtype=np.uint8)
LINES[0x0A] = 0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (one to one)."""
    x = (x ^ (x >> U64(30))) * _K2
    x = (x ^ (x >> U64(27))) * _K3
    return x ^ (x >> U64(31))


@dataclass
class Words:
    """Words of a list of texts: byte ranges in `data`; `first[i]` is the first word of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def fingerprints(self) -> np.ndarray:
        """A 64-bit fingerprint of each word, eight bytes at a time."""
        size = self.end - self.start
        out = mix(size.astype(U64) * _K1)
        if not len(size):
            return out
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        eights = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        for i in np.flatnonzero(size > _LONG_WORD):
            digest = hashlib.blake2b(self.data[self.start[i] : self.end[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        left = np.where(size > _LONG_WORD, 0, size)
        out ^= eights[self.start] & _KEEP[np.minimum(left, 8)]
        out = mix(out)
        at, rest = self.start + 8, np.flatnonzero(left > 8)
        while len(rest):
            out[rest] = mix(out[rest] ^ (eights[at[rest]] & _KEEP[np.minimum(left[rest] - 8, 8)]))
            at[rest] += 8
            left[rest] -= 8
            rest = rest[left[rest] > 8]
        return out


def split_words(texts: pa.Array, classes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Words of each text (null: none) by classes of bytes; `lower` turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    kind = np.zeros(len(data) + 1, dtype=np.uint8)
    np.take(classes, data, out=kind[:-1])
    inside = kind[:-1] > 0
    begins, ends = inside.copy(), inside & (kind[:-1] != kind[1:])
    begins[1:] &= kind[1:-1] != kind[:-2]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text begins (null: empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of every run of `length` words; runs over the end are left out."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    out = words[:n].copy()
    for i in range(1, length):
        out *= _K1
        out += words[i : i + n]
    return mix(out + U64(length))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a few MB of text (or one longer text), to bound memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + most_bytes, side="right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def whole_groups(
    batches: Iterator[pa.RecordBatch], group: Callable[[pa.Table], np.ndarray], rows: int = 100_000
) -> Iterator[pa.Table]:
    """Cut rows that come in groups into tables of `rows` rows or more that hold whole groups."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= rows:
            table = pa.Table.from_batches(waiting)
            names = group(table)
            cut = int(np.argmax(names == names[-1]))
            if cut:
                yield table.slice(0, cut)
            waiting, size = table.slice(cut).to_batches(), 0
    if waiting:
        table = pa.Table.from_batches(waiting)
        if len(table):
            yield table
