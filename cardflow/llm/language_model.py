"""Perplexity of documents under a hierarchical Pitman-Yor language model.

Every word has a restaurant of its own, in which the words seen after it are seated at
tables. Each table sends a customer to the restaurant that all words share, whose own
tables draw from a uniform vocabulary. Gibbs sweeps reseat the customers, and the
predictive probabilities of the sweeps are averaged.

Restaurants are dealt to groups of bounded size; the few that would fill a group alone are
dealt by the word that follows. A first pass over the groups seats the customers and adds
up each word's tables for the shared restaurant. A second one reseats them with the shared
probabilities and scores the texts' words, which come to the group of the word before them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.words import U64, mix, small_batches, split_words
from cardflow.session import run_dir
from cardflow.sinks.files import write_table

DISCOUNT, STRENGTH = 0.75, 1.0
BURN_IN, SWEEPS = 2, 4
#: So many frequent words are broadcast with their totals (8 MB); the others' totals are joined to the groups.
FREQUENT = 1 << 18
#: Words of text that a group holds, about.
GROUP = 1_500_000
_BATCH = 8 << 20
_RARE = np.int64(1 << 62)
_END = np.int64(0x1E1F_0E4D_0000_0000)


@dataclass
class Vocabulary:
    """Frequent words by fingerprint, and how many groups there are.

    A frequent word's number is its place here; any other's is its fingerprint with bit 62 set.
    """

    words: np.ndarray
    counts: np.ndarray
    groups: int

    def numbers(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return words | _RARE
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, words | _RARE)

    def spread(self, context: np.ndarray) -> np.ndarray:
        """Whether a restaurant is so large that it is dealt by the words in it."""
        return _of_frequent(self.counts, context, 0) > GROUP // 16

    def group_of(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        key = np.where(self.spread(context), _cell(context, word), mix(context.view(U64)))
        return (mix(key) % U64(self.groups)).astype(np.int64)


@dataclass
class Shared:
    """The restaurant that all words share: totals, and frequent words' counts and probabilities."""

    tokens: int
    words: int
    unseen: float
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0))
    chances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    #: Numbers of the spread restaurants, in order, with their customers and tables.
    spread: tuple[np.ndarray, np.ndarray, np.ndarray] = ()

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.1) / (self.tokens + 0.1 * (self.words + 1)))


def language_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10) -> DataFrame:
    """Per id: held_out, n_tokens, n_known, train_tokens, base_score, score and perplexity.

    Tokens are lower-cased (A-Z) words between white space and one end per text. The
    model learns from rows whose crc32(id as text) mod `folds` is not 0 and scores
    all. base_score is the log10 probability by single words with 0.1 added to each
    count, score that of the Pitman-Yor model, perplexity 10^(-score / n_tokens).
    Null and blank texts are an end alone. Rows that share an id are one document
    of several texts; rows without an id are one document, too, and are learnt from.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "language-model")
    held = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), (~held).alias("learnt"))

    counted = docs.where("learnt").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = write_table(counted, f"{folder}/words")
    tokens, words = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().sort_by("word")
    groups = max(tokens // GROUP + 1, spark.sparkContext.defaultParallelism)
    vocabulary = Vocabulary(top["word"].to_numpy(), top["n"].to_numpy(), groups)
    known = spark.sparkContext.broadcast(vocabulary)

    # First pass: tables by word and group, and by spread restaurant (those rows have no group).
    pairs = docs.mapInArrow(lambda b: _deal_pairs(b, known.value), "group long, pack binary")
    seated = pairs.groupBy("group").applyInArrow(lambda t: _seat_group(t, known.value, tokens), "word long, group long, n long, tables long")
    seated = write_table(seated, f"{folder}/tables")
    totals = seated.where("group is not null").groupBy("word").agg(F.sum("n").alias("n"), F.sum("tables").alias("tables"))
    totals = totals.mapInArrow(lambda b: _seat_shared(b, words), "word long, n long, guests double, tables double")
    totals = write_table(totals, f"{folder}/shared")
    guests, tables = totals.agg(F.coalesce(F.sum("guests"), F.lit(0.0)), F.coalesce(F.sum("tables"), F.lit(0.0))).first()
    unseen = (STRENGTH + DISCOUNT * tables) / (STRENGTH + guests) / (words + 1)
    chance = (F.col("guests") - DISCOUNT * F.col("tables")) / (STRENGTH + guests) + unseen
    totals = totals.select("word", "n", chance.alias("chance"))

    shared = Shared(tokens, words, unseen, vocabulary.counts, np.full(len(vocabulary.words), unseen))
    frequent = totals.where(F.col("word") < FREQUENT).toArrow()
    shared.chances[frequent["word"].to_numpy()] = frequent["chance"].to_numpy()
    spread = seated.where("group is null").groupBy("word").agg(F.sum("n").alias("n"), F.sum("tables").alias("tables")).toArrow().sort_by("word")
    shared.spread = tuple(spread[c].to_numpy() for c in ("word", "n", "tables"))
    model = spark.sparkContext.broadcast(shared)

    # Second pass: the groups' texts meet the totals of the rare words in them.
    rare = seated.where((F.col("word") >= FREQUENT) & F.col("group").isNotNull()).select("word", "group").join(totals, "word")
    texts = docs.mapInArrow(lambda b: _deal_texts(b, known.value), f"group long, batch long, ids array<{kind}>, learnt array<boolean>, pack binary")
    parts = texts.groupBy("group").cogroup(rare.groupBy("group")).applyInArrow(
        lambda t, r: _score_group(t, r, model.value), f"batch long, ids array<{kind}>, pack binary"
    )
    scores = parts.groupBy("batch").applyInArrow(_add_up, f"id {kind}, n long, n_known long, base double, score double")
    total = scores.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n", "n_known", "base", "score")])
    return total.withColumnRenamed("id", id_col).select(
        id_col, held.alias("held_out"), F.col("n").alias("n_tokens"), "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n")).alias("perplexity"),
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each token's fingerprint, and the text it belongs to; every text has an end."""
    words = split_words(texts, lower=True)
    tokens = np.full(len(words.start) + len(texts), _END)
    inside = np.ones(len(tokens), dtype=bool)
    inside[words.first[1:] + np.arange(len(texts))] = False
    tokens[inside] = words.fingerprints().view(np.int64) & (_RARE - 1)
    return tokens, np.repeat(np.arange(len(texts)), words.counts + 1)


def _keys(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's number, that of the token before it (an end, for the first), and the text it belongs to."""
    words, of = _words(texts)
    words = vocabulary.numbers(words)
    end = vocabulary.numbers(np.array([_END]))
    return np.concatenate([end, words[:-1]]), words, of


def _cell(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One fingerprint for a word in a restaurant."""
    return mix(mix(context.view(U64)) + word.view(U64))


def _of_frequent(values: np.ndarray, numbers: np.ndarray, other: float) -> np.ndarray:
    """Values of frequent words by their number, and `other` for the rest."""
    if not len(values):
        return np.full(len(numbers), other)
    return np.where(numbers < len(values), values[np.minimum(numbers, len(values) - 1)], other)


def _pack(**columns: np.ndarray) -> bytes:
    """Columns of many rows as one compressed value, so that a shuffle moves few and small rows."""
    batch = pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(packs: pa.ChunkedArray) -> list[pa.Table]:
    return [pa.ipc.open_stream(pack.as_buffer()).read_all() for pack in packs]


def _by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group's number and its rows, in order."""
    order = np.argsort(groups.astype(np.min_scalar_type(int(groups.max()))), kind="stable")
    cuts = np.flatnonzero(np.diff(groups[order])) + 1
    for rows in np.split(order, cuts):
        yield int(groups[rows[0]]), rows


def _count_words(batches):
    for batch in small_batches(batches, "text", _BATCH):
        words, counts = np.unique(_words(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])


def _deal_pairs(batches, vocabulary: Vocabulary):
    """The different pairs of words in a few MB of text, with how often they are learnt from."""
    for batch in small_batches(batches, "text", _BATCH):
        context, word, of = _keys(batch.column("text"), vocabulary)
        learnt = batch.column("learnt").to_numpy(zero_copy_only=False)[of]
        _, first, cell = np.unique(_cell(context, word), return_index=True, return_inverse=True)
        n = np.bincount(cell, weights=learnt).astype(np.int32)
        context, word = context[first], word[first]
        order = np.argsort(context)
        context, word, n = context[order], word[order], n[order]
        packs = [(group, _pack(context=context[rows], word=word[rows], n=n[rows])) for group, rows in _by_group(vocabulary.group_of(context, word))]
        yield pa.RecordBatch.from_arrays([pa.array([g for g, _ in packs], pa.int64()), pa.array([p for _, p in packs], pa.binary())], ["group", "pack"])


def _deal_texts(batches, vocabulary: Vocabulary):
    """Every word of the texts, for the group of its restaurant; texts that were read together share a `batch`."""
    for batch in small_batches(batches, "text", _BATCH):
        context, word, of = _keys(batch.column("text"), vocabulary)
        rows = []
        for group, at in _by_group(vocabulary.group_of(context, word)):
            text = of[at]
            new = np.append(True, text[1:] != text[:-1])
            rows.append((group, text[new], _pack(context=context[at], word=word[at], text=text.astype(np.int32))))
        offsets = pa.array(np.cumsum([0, *[len(texts) for _, texts, _ in rows]]), pa.int32())
        take = pa.array(np.concatenate([texts for _, texts, _ in rows]))
        ids, learnt = (pa.ListArray.from_arrays(offsets, batch.column(c).take(take)) for c in ("id", "learnt"))
        name = int.from_bytes(hashlib.blake2b(batch.serialize(), digest_size=8).digest(), "little", signed=True)
        columns = [pa.array([g for g, _, _ in rows], pa.int64()), pa.array([name] * len(rows)), ids, learnt, pa.array([p for _, _, p in rows], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["group", "batch", "ids", "learnt", "pack"])


def tables_of(customers: np.ndarray, new_table: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """How many tables customers of the same dish take, seated one after another.

    `new_table` is the weight of opening a table against one customer. From the
    twentieth customer on, they come in groups of 10 % of those present.
    """
    out = np.minimum(customers, 1).astype(np.float64)
    order = np.flatnonzero(customers > 1)
    order = order[np.argsort(-customers[order], kind="stable")]
    left, weight = customers[order], new_table[order]
    tables, seated = np.ones(len(order)), 1
    active = int(np.searchsorted(-left, -seated, side="left"))
    while active:
        group = np.minimum(max(1, seated // 10), left[:active] - seated)
        chance = weight[:active] / (seated - DISCOUNT * tables[:active] + weight[:active])
        tables[:active] += rng.binomial(group, np.clip(chance, 0, 1))
        seated += max(1, seated // 10)
        active = int(np.searchsorted(-left, -seated, side="left"))
    out[order] = tables
    return out


def _seat_group(packs: pa.Table, vocabulary: Vocabulary, tokens: int) -> pa.Table:
    """Seats a group's customers by plain word frequencies; tables by word, and by restaurant where it is spread."""
    group = packs["group"][0].as_py()
    pairs = pa.concat_tables(_unpack(packs["pack"]))
    context, word = pairs["context"].to_numpy(), pairs["word"].to_numpy()
    _, first, cell = np.unique(_cell(context, word), return_index=True, return_inverse=True)
    customers = np.bincount(cell, weights=pairs["n"].to_numpy()).astype(np.int64)
    context, word = context[first], word[first]
    parent = np.maximum(_of_frequent(vocabulary.counts, word, 1), 1) / max(tokens, 1)
    rooms, room = np.unique(context, return_inverse=True)
    tables, rng = np.minimum(customers, 1).astype(np.float64), np.random.default_rng([11, group])
    for _ in range(BURN_IN):
        opening = STRENGTH + DISCOUNT * np.bincount(room, weights=tables)
        tables = tables_of(customers, opening[room] * parent, rng)
    words, of = np.unique(word, return_inverse=True)
    spread = np.flatnonzero(vocabulary.spread(rooms))
    add = lambda by, values: np.bincount(by, weights=values).astype(np.int64)
    return pa.table({
        "word": np.concatenate([words, rooms[spread]]),
        "group": pa.array(np.full(len(words) + len(spread), group), mask=np.arange(len(words) + len(spread)) >= len(words)),
        "n": np.concatenate([add(of, customers), add(room, customers)[spread]]),
        "tables": np.concatenate([add(of, tables), add(room, tables)[spread]]),
    })


def _seat_shared(batches, words: int):
    """Seats the customers that each word's tables send to the shared restaurant."""
    rng = np.random.default_rng(12)
    for batch in batches:
        guests = batch.column("tables").to_numpy()
        opening = np.full(len(guests), (STRENGTH + DISCOUNT * words) / (words + 1))
        tables = sum(tables_of(guests, opening, rng) for _ in range(SWEEPS)) / SWEEPS
        columns = [batch.column("word"), batch.column("n"), pa.array(guests.astype(np.float64)), pa.array(tables)]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n", "guests", "tables"])


def _score_group(texts: pa.Table, rare: pa.Table, shared: Shared) -> pa.Table:
    """Reseats a group's customers and adds up the scores of its words by text, for each pack of texts."""
    packs = _unpack(texts["pack"])
    if not packs:
        return pa.table({"batch": pa.array([], pa.int64()), "ids": texts["ids"], "pack": pa.array([], pa.binary())})
    tokens = pa.concat_tables(packs)
    places, starts = tokens["text"].to_numpy(), np.cumsum([0, *[len(pack) for pack in packs]])
    new = np.append(True, places[1:] != places[:-1])
    new[starts[:-1]] = True
    text = np.cumsum(new) - 1
    context, word = tokens["context"].to_numpy(), tokens["word"].to_numpy()
    learnt = texts["learnt"].combine_chunks().flatten().to_numpy(zero_copy_only=False)[text]
    _, first, cell = np.unique(_cell(context, word), return_index=True, return_inverse=True)
    customers = np.bincount(cell, weights=learnt).astype(np.int64)
    context, word = context[first], word[first]

    count, parent = _of_frequent(shared.counts, word, 0), _of_frequent(shared.chances, word, shared.unseen)
    if len(rare):
        rare = rare.sort_by("word")
        names = rare["word"].to_numpy()
        at = np.minimum(np.searchsorted(names, word), len(names) - 1)
        found = names[at] == word
        count = np.where(found, rare["n"].to_numpy()[at], count)
        parent = np.where(found, rare["chance"].to_numpy()[at], parent)

    rooms, room = np.unique(context, return_inverse=True)
    guests, names = np.bincount(room, weights=customers), shared.spread[0]
    at = np.minimum(np.searchsorted(names, rooms), max(len(names) - 1, 0))
    spread = names[at] == rooms if len(names) else np.zeros(len(rooms), dtype=bool)
    guests[spread] = shared.spread[1][at[spread]]
    tables, chance = np.minimum(customers, 1).astype(np.float64), np.zeros(len(word))
    rng = np.random.default_rng([13, len(word)])
    for sweep in range(BURN_IN + SWEEPS):
        taken = np.bincount(room, weights=tables)
        taken[spread] = shared.spread[2][at[spread]]
        tables = tables_of(customers, (STRENGTH + DISCOUNT * taken)[room] * parent, rng)
        if sweep >= BURN_IN:
            taken[~spread] = np.bincount(room, weights=tables)[~spread]
            chance += (customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * taken)[room] * parent) / (STRENGTH + guests[room])

    add = lambda values: np.bincount(text, weights=values[cell])
    sums = {"text": places[new], "n": np.bincount(text), "n_known": add(count > 0), "base": add(shared.base(count)), "score": add(np.log10(chance / SWEEPS))}
    ends = np.append(text[starts[:-1]], len(sums["n"]))
    packs = [_pack(**{name: values[a:b] for name, values in sums.items()}) for a, b in zip(ends[:-1], ends[1:])]
    return pa.table({"batch": texts["batch"], "ids": texts["ids"], "pack": pa.array(packs, pa.binary())})


def _add_up(parts: pa.Table) -> pa.Table:
    """One row for each text of a batch, from its sums in all groups."""
    sums = pa.concat_tables(_unpack(parts["pack"]))
    _, first, text = np.unique(sums["text"].to_numpy(), return_index=True, return_inverse=True)
    add = lambda name: np.bincount(text, weights=sums[name].to_numpy())
    ids = pa.concat_arrays([chunk.flatten() for chunk in parts["ids"].chunks]).take(pa.array(first))
    return pa.table({"id": ids, "n": add("n").astype(np.int64), "n_known": add("n_known").astype(np.int64), "base": add("base"), "score": add("score")})
