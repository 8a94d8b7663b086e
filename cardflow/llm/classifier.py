"""Document quality, learnt from labels on top of random-indexing word vectors.

Each word has a fixed sparse random vector. Its context vector is the sum of its
neighbours' over the whole corpus; words share a bounded number of rows by hash.
Documents are the mean of their words' vectors, and a network of two layers turns
them into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.words import PUNCTUATED, U64, Words, mix, small_batches, split_words
from cardflow.session import run_dir
from cardflow.sinks.files import write_table

ROWS, SIZE, PER_WORD = 8192, 48, 4
_SLICES = 32


@dataclass
class Network:
    """Two layers over standardised inputs; probabilities at a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    train_rows: int = 20_000,
) -> DataFrame:
    """Per row of `docs`: id, held_out, score (0 to 1, higher: label 1 is likelier) and predicted (score >= 0.5).

    Rows whose crc32(id as text) mod 3 is 1 are held out: their labels are never
    used. Of the others' labels, about `train_rows` are used at most. Word vectors
    come from all texts. Null and empty texts get the score of an empty document.
    Without labels of both kinds, every score is the share of label 1, or 0.5.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    vectors = spark.sparkContext.broadcast(word_vectors(docs))
    kind = docs.schema["id"].dataType.simpleString()
    pooled = docs.mapInArrow(lambda b: _pooled(b, vectors.value), f"id {kind}, pooled array<float>")
    pooled = write_table(pooled, f"{run_dir(spark, 'classifier')}/pooled")

    fold = F.crc32(F.coalesce(F.col("id").cast("string"), F.lit("")).cast("binary")) % 3
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where((fold != 1) & F.col("label").isin(0, 1))
    share = min(1.0, train_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id", F.lit("train")), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = known.join(pooled, "id").select("id", "label", "pooled").toArrow().sort_by("id")
    x = rows["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, SIZE + 1)
    network = spark.sparkContext.broadcast(train(x, rows["label"].to_numpy().astype(np.float32)))

    def score(batches):
        for batch in batches:
            inputs = batch.column("pooled").flatten().to_numpy().reshape(-1, SIZE + 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(network.value.probabilities(inputs), pa.float64())], ["id", "score"])

    scored = pooled.mapInArrow(score, f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _vector_rows(words: Words) -> np.ndarray:
    """The vector of each word; a word that repeats the one before it counts as one special word."""
    prints = words.fingerprints()
    again = np.zeros(len(prints), dtype=bool)
    again[1:] = (prints[1:] == prints[:-1]) & (words.text_of()[1:] == words.text_of()[:-1])
    return np.where(again, 0, 1 + (prints % U64(ROWS - 1)).astype(np.int64))


def random_vectors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places and signs of the few non-zero values in each word's random vector."""
    draws = mix(prints[:, None] ^ (np.arange(1, PER_WORD + 1, dtype=U64) * U64(0x9E3779B97F4A7C15)))
    return (draws % U64(SIZE)).astype(np.int64), np.where(draws >> U64(63), 1.0, -1.0)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """ROWS vectors of length SIZE: what stands next to each word (by hash) in all texts, and the word's own random vector."""

    def count(batches):
        total = np.zeros(ROWS * SIZE)
        own = random_vectors(np.arange(ROWS, dtype=U64))
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"), PUNCTUATED)
            row = _vector_rows(words)
            next_to = words.text_of()
            next_to = np.flatnonzero(next_to[1:] == next_to[:-1])
            for word, neighbour in ((row[next_to], row[next_to + 1]), (row[next_to + 1], row[next_to])):
                for i in range(PER_WORD):
                    total += np.bincount(word * SIZE + own[0][neighbour, i], weights=own[1][neighbour, i], minlength=len(total))
        parts = np.split(total, _SLICES)
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["slice", "sums"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, values in zip(batch.column("slice").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                sums[at] = sums.get(at, 0) + np.frombuffer(values)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["slice", "sums"])

    schema = "slice int, sums binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()
    total = np.zeros((_SLICES, ROWS * SIZE // _SLICES))
    for at, values in parts:
        total[at] = np.frombuffer(values)
    context = total.reshape(ROWS, SIZE)
    context = context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    places, signs = random_vectors(np.arange(ROWS, dtype=U64))
    np.add.at(context, (np.arange(ROWS)[:, None], places), signs / np.sqrt(PER_WORD))
    return context.astype(np.float32)


def _pooled(batches, vectors):
    """The mean vector of each text's words, and the logarithm of their number."""
    for batch in small_batches(batches, "text", 1 << 20):
        words = split_words(batch.column("text"), PUNCTUATED)
        row = _vector_rows(words)
        out = np.zeros((batch.num_rows, SIZE + 1), dtype=np.float32)
        full = np.flatnonzero(words.counts)
        if len(full):
            out[full, :SIZE] = np.add.reduceat(vectors[row], words.first[full], axis=0) / words.counts[full, None]
        out[:, SIZE] = np.log1p(words.counts)
        values = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), SIZE + 1).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), values], ["id", "pooled"])


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, passes: int = 40, seed: int = 7) -> Network:
    """Fit by Adam on four fifths of the rows; set the temperature on the rest."""
    rng = np.random.default_rng(seed)
    share = float(y.mean()) if len(y) else 0.5
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    if share in (0.0, 1.0) or len(y) < 2:
        share = min(max(share, 1e-6), 1 - 1e-6)
        return Network(mean, scale, *weights[:3], float(np.log(share / (1 - share))))
    weights[2] = rng.normal(0, hidden**-0.5, hidden)
    order = rng.permutation(len(y))
    test, fit = order[: len(y) // 5], order[len(y) // 5 :]
    x = (x - mean) / scale
    moment, square, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // 256)):
            inner = np.tanh(x[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * weights[2] * (1 - inner**2)
            slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                moment[i] = 0.9 * moment[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                weights[i] = weights[i] - 0.005 * (moment[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, *weights[:3], float(weights[3][0]))
    logits, truth = network.logits(x[test] * scale + mean), y[test]
    losses = {t: np.mean(np.logaddexp(0, np.where(truth > 0, -1, 1) * logits / t)) for t in np.geomspace(0.25, 8, 41)} if len(test) else {1.0: 0}
    network.temperature = float(min(losses, key=losses.get))
    return network
