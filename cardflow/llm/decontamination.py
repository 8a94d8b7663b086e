"""Benchmark passages in training documents, found through a positional index.

Training documents are indexed where they are read: each task posts the places of
the benchmark's words in a few MB of text, sorted by word and place. A passage is
looked up from its rarest word; the places of its other words, shifted by their
distance to it, are intersected with those lists one after another. The benchmark
goes to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.words import ALPHANUMERIC, small_batches, split_words
from cardflow.session import run_dir
from cardflow.sinks.files import write_table

#: Benchmark words in a block; a block is broadcast with about 40 bytes a word.
BLOCK_WORDS = 1_000_000


@dataclass
class Passages:
    """A block of the benchmark. Rows of `words` number the words of a window in `vocabulary`; -1 fills short ones."""

    vocabulary: np.ndarray
    items: list[str]
    item: np.ndarray
    words: np.ndarray
    near: np.ndarray  # of each item, its rarest distinct words; rarest first


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    near_words: int = 5,
    near_span: int = 20,
    digest: bool = False,
) -> DataFrame:
    """Per row of `docs`: id, n_words, n_hit, n_items, items, n_near_items and contaminated.

    Words are runs of ASCII letters and digits, in either case, and of other
    characters outside ASCII. A document word is hit if it lies in an occurrence of
    `window` consecutive words of an item; an item of fewer words is one window.
    `items` lists the ids, as sorted strings, of items with such a window (with
    `digest`, items_sha256 has the SHA-256 of the comma-joined list instead).
    n_near_items counts items of which the `near_words` words found in the fewest
    items stand close together: each within `near_span` words of the rarest.

    Null texts have no words; items without words or without an id match nothing.
    """
    found = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("n_near_items"),
    )
    spark, schema, step = docs.sparkSession, found.schema, 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string")).toLocalIterator()
    for block, last in _blocks(rows, window, near_words):
        if step:  # each further block goes on from a table in the shared folder
            found = write_table(found, run_dir(spark, f"benchmark-{step}"))
        shared, step = spark.sparkContext.broadcast(block), step + 1
        found = found.mapInArrow(lambda b, shared=shared, last=last: _match(b, shared.value, near_span, not last), schema)
    items = F.array_sort(F.array_distinct("items"))
    return found.select(
        F.col("id").alias(id_col), "n_words", F.size("hits").cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256") if digest else items.alias("items"),
        "n_near_items", (F.size("hits") > 0).alias("contaminated"),
    )


def _blocks(rows, window, near_words) -> Iterator[tuple[Passages, bool]]:
    """The benchmark as blocks of about BLOCK_WORDS words, at least one, and whether each is the last."""
    names, texts, size = [], [], 0
    for name, text in rows:
        if name is None or text is None:
            continue
        if size > BLOCK_WORDS:
            yield _passages(names, texts, window, near_words), False
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text)
        size += len(text) // 5
    yield _passages(names, texts, window, near_words), True


def _passages(names, texts, window, near_words) -> Passages:
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    vocabulary, numbers = np.unique(words.fingerprints(), return_inverse=True)
    pairs = np.unique(np.stack([words.text_of(), numbers]), axis=1)
    in_items = np.bincount(pairs[1], minlength=len(vocabulary))
    item, rows, near = [], [], np.full((len(names), near_words), -1)
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        own = np.unique(numbers[a:b])
        if len(own) >= near_words:
            near[i] = own[np.lexsort((own, in_items[own]))][:near_words]
        for at in range(a, max(b - window, a) + 1 if b > a else a):
            rows.append(np.pad(numbers[at : min(at + window, b)], (0, max(0, window - (b - at))), constant_values=-1))
            item.append(i)
    return Passages(vocabulary, names, np.array(item, dtype=np.int64), np.array(rows, dtype=np.int64).reshape(-1, window), near)


class _Postings:
    """Places of the benchmark's words in some texts, sorted by word, then by place."""

    def __init__(self, prints: np.ndarray, vocabulary: np.ndarray):
        at = np.minimum(np.searchsorted(vocabulary, prints), max(len(vocabulary) - 1, 0))
        known = np.flatnonzero(vocabulary[at] == prints) if len(vocabulary) else np.zeros(0, dtype=np.int64)
        self.stride = len(prints) + 1
        self.keys = np.sort(at[known] * self.stride + known)
        self.begin = np.searchsorted(self.keys, np.arange(len(vocabulary) + 1) * self.stride)
        self.count = np.diff(self.begin)

    def places(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of each word, and which of the words each is for."""
        count = self.count[word]
        of = np.repeat(np.arange(len(word)), count)
        at = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + self.begin[word][of]
        return self.keys[at] - word[of] * self.stride, of

    def next_place(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The first place of each word from `place` on; a very high one if there is none."""
        at = np.searchsorted(self.keys, word * self.stride + np.maximum(place, 0))
        found = self.keys[np.minimum(at, len(self.keys) - 1)] - word * self.stride
        return np.where((at < len(self.keys)) & (found < self.stride), found, 2**62)


def _match(batches, passages: Passages, near_span: int, keep_text: bool):
    for batch in small_batches(batches, "text"):
        words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
        postings = _Postings(words.fingerprints(), passages.vocabulary)
        of, last = words.text_of(), words.first[1:]
        start, row = _phrases(postings, passages.words)
        length = (passages.words >= 0).sum(axis=1)[row]
        inside = (start >= 0) & (start + length <= last[of[np.clip(start, 0, None)]]) if len(start) else np.zeros(0, dtype=bool)
        start, row, length = start[inside], row[inside], length[inside]
        change = np.zeros(len(of) + 1, dtype=np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + length, -1)
        hit = np.flatnonzero(np.cumsum(change)[:-1] > 0)
        texts = _near(postings, passages.near, near_span, words.first, of)
        out = {name: batch.column(name).to_pylist() for name in ("hits", "items", "n_near_items")}
        for i, places in _by_text(of[hit], hit - words.first[of[hit]]):
            out["hits"][i] = np.union1d(out["hits"][i], places).astype(np.int64).tolist()
        for i, items in _by_text(of[start], passages.item[row]):
            out["items"][i] = out["items"][i] + [passages.items[k] for k in np.unique(items)]
        for i, n in zip(*np.unique(texts, return_counts=True), strict=True):
            out["n_near_items"][i] += int(n)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), batch.column("text") if keep_text else pa.nulls(batch.num_rows, pa.string()), pa.array(words.counts.astype(np.int64)),
                pa.array(out["hits"], pa.list_(pa.int32())), pa.array(out["items"], pa.list_(pa.string())), pa.array(out["n_near_items"], pa.int64()),
            ],
            batch.schema.names,
        )


def _by_text(of: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(of, kind="stable")
    texts, begin = np.unique(of[order], return_index=True)
    return zip(texts.tolist(), np.split(values[order], begin[1:]), strict=False)


def _phrases(postings: _Postings, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur, and which. Lists are intersected from the rarest word on."""
    if not len(windows) or not len(postings.keys):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    count = np.where(windows >= 0, postings.count[windows], 2**62)
    row = np.flatnonzero(count.min(axis=1) > 0)
    order = np.argsort(count[row], axis=1, kind="stable")
    rarest = order[:, 0]
    place, of = postings.places(windows[row, rarest])
    start, row, order = place - rarest[of], row[of], order[of]
    for i in range(1, windows.shape[1]):
        shift = order[:, i]
        word = windows[row, shift]
        same = (word < 0) | ((start >= 0) & (postings.next_place(np.maximum(word, 0), start + shift) == start + shift))
        start, row, order = start[same], row[same], order[same]
    return start, row


def _near(postings, near, span, first, of) -> np.ndarray:
    """For each item whose rarest words stand near each other in a text, that text's number."""
    if not len(near) or not len(postings.keys):
        return np.zeros(0, dtype=np.int64)
    items = np.flatnonzero((near >= 0).all(axis=1) & (postings.count[near] > 0).all(axis=1))
    place, row = postings.places(near[items, 0])
    row = items[row]
    for i in range(1, near.shape[1]):
        begin, end = np.maximum(place - span, first[of[place]]), np.minimum(place + span, first[of[place] + 1] - 1)
        close = postings.next_place(near[row, i], begin) <= end
        place, row = place[close], row[close]
    return np.unique(np.stack([of[place], row]), axis=1)[0]
