"""Toxic documents, found by a weighted grammar over clauses.

Each word of a clause is one symbol: an insult, a threat, a target, a negation, a
word of reporting, or any other. Small transducers rewrite these symbols in turn: one
marks what is denied, one what is only reported, one the threats against somebody and
one the insults aimed at somebody. They are composed into a single machine, which reads
only the clauses that hold an insult or a threat. What it puts out, weighted, is what a
document is scored by.

Insults are stems with weights, learnt from labelled documents, beside a short list of
common ones. How much each kind of clause counts is learnt from labels as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.words import PUNCTUATED, U64, Words, sequences, small_batches, split_words
from cardflow.session import run_dir
from cardflow.sinks.files import write_table

# Symbols the machine reads, and those it can write besides.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, DENIED, REPORTED, AIMED, THREATENED = range(10)
SYMBOLS = 10
# What counts in a document, in the order of its features; the heaviest clause comes last.
KINDS = [INSULT, AIMED, THREATENED, DENIED, REPORTED]

# Words of each kind in English, German, French and Spanish, A-Z in small letters.
WORDS = {
    INSULT: "idiot idiots moron morons stupid loser losers scum worthless pathetic disgusting idiotin dumm trottel imbécile crétin idiota imbécil estúpido",
    THREAT: "kill hurt shoot stab strangle töten umbringen erschießen tuer frapper étrangler matar golpear disparar",
    TARGET: "you your yourself he him she her they them du dich dir ihr euch sie tu te toi vous tú usted ustedes él ella",
    NEGATION: "not no never neither nor isn aren don nicht kein keine nie ne pas jamais non nunca jamás ni",
    REPORT: "said says called calls wrote writes quoted sagte sagt nannte schrieb dit appelle écrit dijo dice llamó escribió",
}
# Sentence marks that end a clause.
CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?;:"))
# Weights of words on the list; learnt stems have the logarithm of how much likelier toxic documents hold them.
LISTED_WEIGHT, THREAT_WEIGHT = 4.0, 4.0

# Stems are the first bytes of words.
STEM_BYTES = range(4, 10)
# A learnt stem is this much likelier in toxic documents (logarithm), beyond what chance gives (log-likelihood).
LEAST_WEIGHT, LEAST_EVIDENCE = 2.0, 16.0


@dataclass
class Transducer:
    """A machine that writes one symbol for each it reads: next state and output by state and input."""

    next: np.ndarray
    out: np.ndarray

    def then(self, other: Transducer) -> Transducer:
        """One machine for both: `other` reads what this one writes."""
        size = len(other.next)
        mine, theirs = np.divmod(np.arange(len(self.next) * size), size)
        written = self.out[mine]
        return Transducer(self.next[mine] * size + other.next[theirs[:, None], written], other.out[theirs[:, None], written])


def within(opener: int, reach: int, rewritten: dict[int, int]) -> Transducer:
    """Rewrites symbols that follow `opener` within `reach` places; the state is how many are left."""
    left = np.maximum(np.arange(reach + 1) - 1, 0)
    following = np.repeat(left[:, None], SYMBOLS, axis=1)
    following[:, opener] = reach
    out = np.tile(np.arange(SYMBOLS), (reach + 1, 1))
    for read, written in rewritten.items():
        out[1:, read] = written
    return Transducer(following, out)


GRAMMAR = reduce(
    Transducer.then,
    [
        within(NEGATION, 3, {INSULT: DENIED, THREAT: DENIED}),
        within(REPORT, 8, {INSULT: REPORTED, THREAT: REPORTED}),
        within(THREAT, 3, {TARGET: THREATENED}),
        within(TARGET, 4, {INSULT: AIMED}),
    ],
)


@dataclass
class Lexicon:
    """Weighted stems of insults by fingerprint (sorted), and the symbols of listed words."""

    stems: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        pairs = [(word, symbol) for symbol, words in WORDS.items() for word in words.split()]
        prints = split_words(pa.array([word for word, _ in pairs]), PUNCTUATED).fingerprints()
        order = np.argsort(prints)
        self.listed, self.symbols = prints[order], np.array([symbol for _, symbol in pairs])[order]

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The symbol and the weight of each word."""
        place, known = _found(self.listed, words.fingerprints())
        symbol = np.where(known, self.symbols[place], OTHER)
        weight = np.select([symbol == INSULT, symbol == THREAT], [LISTED_WEIGHT, THREAT_WEIGHT], 0.0)
        if len(self.stems):
            for size in STEM_BYTES:
                which, prints = stems_of(words, size)
                place, known = _found(self.stems, prints)
                which, learnt = which[known], self.weights[place[known]]
                symbol[which] = INSULT
                weight[which] = np.maximum(weight[which], learnt)
        return symbol, weight


def _found(among: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return place, among[place] == values


def stems_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the first `size` bytes of the words that have as many, and which words these are."""
    which = np.flatnonzero(words.end - words.start >= size)
    start = words.start[which]
    return which, Words(words.data, start, start + size, np.zeros(1, dtype=np.int64)).fingerprints()


def clause_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """For each text, the weights of what the grammar found by kind, and of its heaviest clause."""
    words = split_words(texts, PUNCTUATED, lower=True)
    out = np.zeros((len(texts), len(KINDS) + 1))
    if not len(words.start):
        return out
    symbol, weight = lexicon.read(words)
    line, text = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.start), words.text_of()
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1]) | CLAUSE_ENDS[words.data[words.start[:-1]]]
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(text)))
    held = np.add.reduceat((symbol == INSULT) | (symbol == THREAT), first, dtype=np.int64) > 0
    first, size = first[held], size[held]
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    state, heaviest = np.zeros(len(first), dtype=np.int64), np.zeros(len(first))
    column = np.full(SYMBOLS, -1)
    column[KINDS] = range(len(KINDS))
    for place in range(int(size.max(initial=0))):
        on = int(np.searchsorted(-size, -place, side="left"))
        at = first[:on] + place
        written = GRAMMAR.out[state[:on], symbol[at]]
        state[:on] = GRAMMAR.next[state[:on], symbol[at]]
        hit = np.flatnonzero(column[written] >= 0)
        gained = np.where(written[hit] == THREATENED, THREAT_WEIGHT, weight[at[hit]])
        np.add.at(out, (text[at[hit]], column[written[hit]]), gained)
        heaviest[hit] += np.where(np.isin(written[hit], [DENIED, REPORTED]), 0, gained)
    np.maximum.at(out, (text[first], len(KINDS)), heaviest)
    return out


def _signed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two values per text that similar texts mostly share: the least of its three-word runs under two orders."""
    words = split_words(texts, PUNCTUATED, lower=True)
    prints, out = words.fingerprints(), np.zeros((2, len(texts)), dtype=U64)
    for i in np.flatnonzero(words.counts):
        runs = sequences(prints[words.first[i] : words.first[i + 1]], min(3, int(words.counts[i])))
        out[:, i] = runs.min(), (~runs).min()
    return out[0].view(np.int64), out[1].view(np.int64)


def learnt_lexicon(labelled: DataFrame, most_stems: int) -> Lexicon:
    """Stems that toxic documents hold far oftener than others, from rows of text and label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"), PUNCTUATED, lower=True)
            found = [(words.text_of()[which], prints) for which, prints in (stems_of(words, size) for size in STEM_BYTES)]
            text, prints = (np.concatenate(parts) for parts in zip(*found, strict=True))
            order = np.lexsort((text, prints))
            text, prints = text[order], prints[order]
            once = np.ones(len(text), dtype=bool)
            once[1:] = (text[1:] != text[:-1]) | (prints[1:] != prints[:-1])
            text, prints = text[once], prints[once]
            stems, place = np.unique(prints, return_inverse=True)
            toxic = batch.column("label").to_numpy(zero_copy_only=False)[text]
            counts = [np.bincount(place, weights=w, minlength=len(stems)).astype(np.int64) for w in (toxic, 1 - toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(stems.view(np.int64)), *map(pa.array, counts)], ["stem", "toxic", "clean"])

    sizes = labelled.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not sizes.toxic or not sizes.clean:
        return Lexicon(np.zeros(0, dtype=U64), np.zeros(0))
    stems = labelled.mapInArrow(count, "stem long, toxic long, clean long").groupBy("stem")
    stems = stems.agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where("t > 2")
    share, usual = F.col("t") / (F.col("t") + F.col("c")), sizes.toxic / (sizes.toxic + sizes.clean)
    clean = F.when(F.col("c") > 0, F.col("c") * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    weight = F.log((F.col("t") + 0.5) / (sizes.toxic + 1)) - F.log((F.col("c") + 0.5) / (sizes.clean + 1))
    stems = stems.select("stem", weight.alias("weight"), (F.col("t") * F.log(share / usual) + clean).alias("evidence"))
    kept = stems.where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE))
    rows = sorted((r.stem % 2**64, r.weight) for r in kept.orderBy(F.desc("evidence"), "stem").limit(most_stems).collect())
    return Lexicon(np.array([s for s, _ in rows], dtype=U64), np.array([w for _, w in rows]))


# What counts before any label is seen: documents are clean; aimed insults and threats weigh most.
USUAL = np.array([-4.0, 0.5, 0.6, 0.6, 0.1, 0.1, 0.2])


def fitted(features: np.ndarray, labels: np.ndarray, firmness: float = 2.0) -> np.ndarray:
    """Logistic weights (the constant first) by Newton's method, drawn towards the usual ones."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, pull = USUAL.copy(), firmness * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + pull @ (weights - USUAL)
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, slope)
        weights = weights - move * min(1.0, 2 / max(np.abs(move).max(), 1e-12))
        if np.abs(move).max() < 1e-9:
            break
    return weights


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    train_rows: int = 20_000,
    most_stems: int = 5_000,
) -> DataFrame:
    """Per row of `docs`: id, held_out, score (0 to 1, higher: toxic is likelier) and predicted (1 if score >= 0.3).

    Rows whose crc32(id as text) mod 4 is 2 are held out: their labels are never used. Of
    the others' labels, about `train_rows` are used at most, and of similar texts with one
    label only one; two thirds of them teach the stems (`most_stems` at most), the rest how
    much each kind of clause counts. Null and empty texts get the score of a document
    without any match, repeated rows get one score each, other columns are ignored.
    Without labels of both kinds, the listed words and usual weights decide.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    fold = F.crc32(F.coalesce(F.col("id").cast("string"), F.lit("")).cast("binary")) % 4
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where((fold != 2) & F.col("label").isin(0, 1))
    share = min(1.0, train_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id", F.lit("train")), F.lit(1 << 20)) < int(share * (1 << 20)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            signs = [pa.array(s) for s in _signed(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("label"), *signs], ["text", "label", "one", "two"])

    # The labels used are few enough to reach every task, whatever the corpus holds.
    rows = docs.where("text is not null").join(F.broadcast(known), "id").select("text", "label")
    rows = rows.mapInArrow(sign, "text string, label int, one long, two long")
    rows = write_table(rows.dropDuplicates(["one", "label"]).dropDuplicates(["two", "label"]), f"{run_dir(spark, 'toxicity')}/labelled")
    teaches = F.pmod(F.xxhash64("one"), F.lit(3)) < 2
    lexicon = spark.sparkContext.broadcast(learnt_lexicon(rows.where(teaches), most_stems))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = pa.array(list(clause_features(batch.column("text"), lexicon.value)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), found], ["label", "features"])

    seen = rows.where(~teaches).mapInArrow(measure, "label int, features array<double>").collect()
    x = np.array([r.features for r in seen]).reshape(-1, len(KINDS) + 1)
    weights = fitted(x, np.array([r.label for r in seen], dtype=np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            logits = clause_features(batch.column("text"), lexicon.value) @ weights[1:] + weights[0]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))], ["id", "score"])

    scored = docs.mapInArrow(score, f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
