"""Removal of word passages that occur earlier in a corpus.

A passage is a window of consecutive words. Every window is filed under the
smallest fingerprint of the shorter word runs in it, its anchor, so equal windows
have equal anchors wherever they stand. Only pieces of text around anchors that
occur twice go on. Shards of them, split by anchor, each build a compressed
FM-index and stream their pieces through it backwards to find every window's first
occurrence.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.wordindex import WordIndex
from cardflow.llm.words import U64, sequences, small_batches, split_words

#: Words indexed at once; a shard with more builds one index after another.
INDEX_WORDS = 400_000
_FIRST = -(2**63)


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, digest: bool = False
) -> DataFrame:
    """Per row of `docs`: id, n_words, n_removed, and `text` without repeated passages.

    Words are what stands between white space. A word goes if it lies in a window
    of `window` words that also starts earlier: in a document with a smaller id, or
    before in the same one. All windows are judged on the original texts. The
    words that stay are joined by one space; with `digest`, column kept_sha256
    has their SHA-256 instead of the text. Null and short texts lose nothing.

    Ids are whole numbers; null comes before all others. Rows that share an id
    count as one place in the corpus: passages found in one of them are removed
    at the same word positions from each, and equal rows don't repeat each other.
    """
    text = F.col(text_col).cast("string")
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_FIRST)).alias("id"), text.alias("text"))
    named = docs.select("id", F.xxhash64("text").alias("name"))
    whole = named.groupBy("name").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = named.join(whole, "name").where("id > first").select("id", F.lit(0).cast("long").alias("span"))

    entries = docs.withColumn("name", F.xxhash64("text")).mapInArrow(lambda b: _anchors(b, window), "anchor long, id long, place long")
    pieces = entries.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeated_only, entries.schema)
    pieces = pieces.groupBy("id").agg(F.collect_list(F.struct("anchor", "place")).alias("pieces"))
    words = docs.join(pieces, "id").mapInArrow(lambda b: _cut(b, window), "anchor long, id long, start int, words binary")
    shards = words.repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    spans = shards.mapInArrow(lambda b: _search(b, window), "id long, span long").union(copies)
    spans = spans.groupBy("id").agg(F.collect_list("span").alias("spans"))
    out = "kept_sha256" if digest else "text"
    kept = docs.join(spans, "id", "left").mapInArrow(
        lambda b: _remove(b, window, digest), f"id long, n_words long, n_removed long, {out} string"
    )
    return kept.select(F.nullif("id", F.lit(_FIRST)).alias(id_col), "n_words", "n_removed", out)


def _anchors(batches, window):
    """Pieces of text: an anchor, the document, and start * 256 + number of windows.

    Of copies within a task, only those with a smaller id than before are cut up.
    """
    gram = max(1, window * 2 // 5)
    span = window - gram + 1
    seen: dict[int, int] = {}
    for batch in small_batches(batches, "text"):
        cut = np.zeros(batch.num_rows, dtype=bool)
        for i, (at, name) in enumerate(zip(batch.column("id").to_pylist(), batch.column("name").to_pylist(), strict=True)):
            if at < seen.get(name, 2**63):
                seen[name], cut[i] = at, True
        words = split_words(batch.column("text"))
        ids, first, last = batch.column("id").to_numpy(), words.first[:-1], words.first[1:]
        runs = sequences(words.fingerprints(), gram)
        if len(runs) < span:
            continue
        views = np.lib.stride_tricks.sliding_window_view(runs, span)
        best = np.concatenate([views[i : i + 65536].argmin(axis=1) for i in range(0, len(views), 65536)]) + np.arange(len(views))
        of = words.text_of()[: len(best)]
        inside = cut[of] & (np.arange(len(best)) + window <= last[of])
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (best[1:] != best[:-1]) | (of[1:] != of[:-1])
        start = np.flatnonzero(new)
        count = np.add.reduceat(inside.astype(np.int64), start) if len(start) else start
        columns = runs[best[start]].view(np.int64), ids[of[start]], (start - first[of[start]]) * 256 + count
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "id", "place"])


def _repeated_only(batches):
    """Of rows sorted by anchor, those whose anchor has several."""
    held, shared = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        anchor = table.column("anchor").to_numpy()
        same = anchor[1:] == anchor[:-1]
        keep = np.r_[shared, same] | np.r_[same, False]
        shared = bool(keep[-1])
        yield from table.slice(0, len(keep) - 1).filter(pa.array(keep[:-1])).to_batches()
        held = batch.slice(batch.num_rows - 1)
    if shared:
        yield held


def _cut(batches, window):
    """The word fingerprints of each piece of text."""
    for batch in small_batches(batches, "text", 1 << 20):
        words = split_words(batch.column("text"))
        prints = words.fingerprints()
        pieces = batch.column("pieces")
        flat = pieces.flatten()
        of = np.repeat(np.arange(batch.num_rows), pieces.value_lengths().to_numpy())
        place = flat.field("place").to_numpy()
        start, count = place // 256, place % 256
        begin = words.first[of] + start
        end = np.minimum(begin + count + window - 1, words.first[of + 1])
        ok = end - begin >= window  # else it's from another row with this id
        texts = [prints[b:e].tobytes() for b, e in zip(begin[ok], end[ok], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [flat.field("anchor").filter(pa.array(ok)), batch.column("id").take(pa.array(of[ok])), pa.array(start[ok], pa.int32()), pa.array(texts, pa.binary())],
            ["anchor", "id", "start", "words"],
        )


def _search(batches, window):
    """Spans (start * 2^32 + end) of words whose windows occur earlier in the shard.

    Pieces come by anchor, then by place in the corpus. One that equals a piece of
    an earlier place is a repeat as a whole; only different ones are indexed. Equal
    rows give the same piece at the same place, which repeats nothing.
    """
    seen: dict[bytes, tuple[int, int]] = {}
    current, waiting, size = None, [], 0
    for batch in batches:
        ids, spans = [], []
        for anchor, at, start, words in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if anchor != current:
                if size > INDEX_WORDS:
                    yield _repeated_spans(waiting, window)
                    waiting, size = [], 0
                current, seen = anchor, {}
            name = hashlib.blake2b(words, digest_size=16).digest()
            if name in seen:
                if seen[name] != (at, start):
                    ids.append(at)
                    spans.append((start << 32) + start + len(words) // 8)
            else:
                seen[name] = at, start
                waiting.append((at, start, words))
                size += len(words) // 8
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spans, pa.int64())], ["id", "span"])
    if waiting:
        yield _repeated_spans(waiting, window)


def _repeated_spans(pieces, window):
    size = np.array([len(x[2]) // 8 for x in pieces])
    begin = np.concatenate([[0], np.cumsum(size + 1)])[:-1]
    text = np.zeros(int((size + 1).sum()), dtype=np.int64)
    inside = np.ones(len(text), dtype=bool)
    inside[begin + size] = False
    numbers = np.unique(np.frombuffer(b"".join(x[2] for x in pieces), U64), return_inverse=True)[1]
    text[inside] = numbers + 1
    places, first = WordIndex(text, window).first_places(begin, begin + size)
    later = first < places
    order = np.argsort(places[later])
    places, first = places[later][order], first[later][order]
    all_ids, all_starts = np.array([x[0] for x in pieces], dtype=np.int64), np.array([x[1] for x in pieces], dtype=np.int64)
    of, first_of = (np.searchsorted(begin, at, side="right") - 1 for at in (places, first))
    start = all_starts[of] + places - begin[of]
    # Texts that share an id may hold the same window at the same place.
    moved = (all_ids[of] != all_ids[first_of]) | (start != all_starts[first_of] + first - begin[first_of])
    places, of, start = places[moved], of[moved], start[moved]
    ids = all_ids[of]
    joined = np.zeros(len(places), dtype=bool)
    joined[1:] = (places[1:] == places[:-1] + 1) & (of[1:] == of[:-1])
    head = np.flatnonzero(~joined)
    tail = np.append(head[1:], len(places))[: len(head)] - 1
    return pa.RecordBatch.from_arrays([pa.array(ids[head]), pa.array((start[head] << 32) + start[tail] + window)], ["id", "span"])


def _remove(batches, window, digest):
    for batch in small_batches(batches, "text"):
        words = split_words(batch.column("text"))
        lengths, found = batch.column("spans").value_lengths().fill_null(0).to_numpy(), batch.column("spans").flatten().to_numpy()
        of = np.repeat(np.arange(batch.num_rows), lengths)
        start, end = found >> 32, found & 0xFFFFFFFF
        copied = (found == 0) & (words.counts[of] >= window)
        end = np.where(copied, words.counts[of], end)  # all of a copy of an earlier text
        end = np.minimum(end, words.counts[of])
        start = np.minimum(start, end)
        change = np.zeros(len(words.start) + 1, dtype=np.int64)
        np.add.at(change, words.first[of] + start, 1)
        np.add.at(change, words.first[of] + end, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        data, out = words.data.tobytes(), []
        for i in range(batch.num_rows):
            a, b = words.first[i], words.first[i + 1]
            kept = np.flatnonzero(~gone[a:b]) + a
            text = b" ".join([data[s:e] for s, e in zip(words.start[kept].tolist(), words.end[kept].tolist(), strict=True)])
            out.append(hashlib.sha256(text).hexdigest() if digest else text.decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(words.counts.astype(np.int64)), pa.array((removed[words.first[1:]] - removed[words.first[:-1]]).astype(np.int64)), pa.array(out, pa.string())],
            ["id", "n_words", "n_removed", "kept_sha256" if digest else "text"],
        )
