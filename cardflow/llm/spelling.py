"""Spelling variants: words that differ by one letter from a far more frequent one.

The vocabulary is indexed by letter and place: for each place in a word and each
letter, a row of bits says which words have that letter there. A word is looked up
by combining such rows letter by letter, for 64 words at a time: one set of bits
follows the words without an error so far, three more those with one replaced,
added or missing letter, the last two reading their rows one place further or
back.

Words that differ by one letter share their first half or their second half, so
each half with the words' length makes a block, and only a block's words are
indexed together. Blocks of very many words are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.words import U64, Words, small_batches, text_bytes, whole_groups
from cardflow.session import run_dir
from cardflow.sinks.files import write_table

# Words of a block that one task holds at most; larger blocks are dealt over more tasks.
BLOCK_WORDS = 16_384
# Words indexed together at least, and bits handled at once.
_TOGETHER, _BITS = 1024, 1 << 24

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
# First byte of the UTF-8 form of U+00C0 to U+00FF.
_ACCENTED = 0xC3


def letter_runs(texts: pa.Array) -> Words:
    """Longest runs of A-Z, a-z and U+00C0 to U+00FF in each text (null: none), A-Z as a-z."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _ASCII_LETTER[data] | (data == _ACCENTED)
    inside[2:-1] |= data[:-1] == _ACCENTED
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(_LOWER[data], start, end, np.searchsorted(start, offsets))


def letters_in(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The number of letters in each range of UTF-8 bytes: its bytes, but one for each accented letter."""
    accents = np.flatnonzero(data == _ACCENTED)
    return end - start - (np.searchsorted(accents, end) - np.searchsorted(accents, start))


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Byte ranges of `data` as strings."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    places = np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])
    strings = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places]))
    return strings.cast(pa.string())


def vocabulary(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Words of `least_letters` letters or more that occur `least_count` times or more in all texts: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 8 << 20):
            runs = letter_runs(batch.column("text"))
            long = letters_in(runs.data, runs.start, runs.end) >= least_letters
            runs = Words(runs.data, runs.start[long], runs.end[long], np.array([0, int(long.sum())]))
            _, first, n = np.unique(runs.fingerprints(), return_index=True, return_counts=True)
            words = _strings(runs.data, runs.start[first], runs.end[first])
            yield pa.RecordBatch.from_arrays([words, pa.array(n, pa.int64())], ["word", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least_count)


def _blocks(words: DataFrame, least_letters: int, block_words: int) -> DataFrame:
    """Each word in the blocks of its halves, as one that asks for near words, one that is found, or both.

    A block has words of `size` letters and of one more. A block of very many words is
    cut into parts, and each two parts meet in a task of their own.
    """
    size = F.explode(F.filter(F.array(F.length("word") - 1, F.length("word")), lambda s: s >= least_letters))
    halves = words.withColumn("size", size)
    first = F.expr("substring(word, 1, size div 2)")
    last = F.expr("right(word, size - size div 2)")
    side = F.explode(F.array(F.struct(F.lit(False).alias("by_end"), first.alias("half")), F.struct(F.lit(True).alias("by_end"), last.alias("half"))))
    rows = halves.withColumn("side", side).select("word", "n", "size", "side.by_end", F.xxhash64("size", "side.by_end", "side.half").alias("block"))
    large = rows.groupBy("block").count().where(F.col("count") > block_words)
    large = large.select("block", F.ceil(F.col("count") / block_words).cast("int").alias("parts"))
    rows = rows.join(large, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    meets = F.expr(
        "flatten(transform(sequence(0, parts - 1), p -> if(p = part, array(struct(part as a, part as b, true as asks, true as found)),"
        " array(struct(part as a, p as b, true as asks, false as found), struct(p as a, part as b, false as asks, true as found)))))"
    )
    return rows.withColumn("meets", F.explode(meets)).select(
        "word", "n", "size", "by_end", F.xxhash64("block", "meets.a", "meets.b").alias("block"), "meets.asks", "meets.found"
    )


class LetterIndex:
    """Rows of bits over a list of words: which of them have a letter at a place."""

    def __init__(self, codes: np.ndarray, start: np.ndarray, size: np.ndarray, letters: int):
        self.codes, self.start, self.size, self.letters = codes, start, size, letters

    def at(self, place: int) -> np.ndarray:
        """For each letter, the words that have it at `place`; the row of letter 0 is empty."""
        here = (self.size > place) & (place >= 0)
        codes = np.where(here, self.codes[np.where(here, self.start + place, 0)], 0)
        rows = packed(codes[None, :] == np.arange(self.letters + 1)[:, None])
        rows[0] = 0
        return rows


def packed(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    bits = np.packbits(flags, axis=1, bitorder="little")
    out = np.zeros((len(flags), -(-flags.shape[1] // 64) * 8), dtype=np.uint8)
    out[:, : bits.shape[1]] = bits
    return out.view("<u8")


def near_words(table: pa.Table) -> pa.Table:
    """For each word that asks: how many words of its block are near, and the first of them.

    Blocks come whole, each in falling order of n. Words that share the first half are
    near in the block of that half only, so that none counts twice.
    """
    words, block = table["word"], table["block"].to_numpy()
    length = pc.utf8_length(words).to_numpy().astype(np.int64)
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype="<u4")
    alphabet, codes = np.unique(points, return_inverse=True)
    codes, start = codes + 1, np.cumsum(length) - length
    size, by_end = table["size"].to_numpy(), table["by_end"].to_numpy(zero_copy_only=False)
    found = np.flatnonzero(table["found"].to_numpy(zero_copy_only=False))
    asking = np.flatnonzero(table["asks"].to_numpy(zero_copy_only=False))
    asking = asking[np.argsort(length[asking], kind="stable")]
    index = LetterIndex(codes, start[found], length[found], len(alphabet))
    longer = packed((length[found] > size[found])[None, :])
    count, best = np.zeros(len(asking), dtype=np.int64), np.full(len(asking), -1)
    step = max(1, _BITS // max(64, len(found)))
    for a in range(0, len(asking) if len(found) else 0, step):
        q = asking[a : a + step]
        exact = packed(block[q][:, None] == block[found][None, :])
        replaced, added, missing = np.zeros_like(exact), np.zeros_like(exact), np.zeros_like(exact)
        same_half = np.zeros_like(exact)
        before, here, after = index.at(-1), index.at(0), index.at(1)
        for i in range(int(length[q[-1]])):
            half = by_end[q] & (size[q] // 2 == i)
            same_half[half] = exact[half]
            on = int(np.searchsorted(length[q], i, side="right"))
            letter = codes[start[q[on:]] + i]
            zero, match = exact[on:].copy(), here[letter]
            exact[on:] &= match
            replaced[on:] = (replaced[on:] & match) | (zero & ~match)
            added[on:] = (added[on:] | zero) & after[letter]
            missing[on:] = (missing[on:] & before[letter]) | zero
            before, here, after = here, after, index.at(i + 2)
        short = (length[q] == size[q])[:, None]
        near = np.where(short, (replaced & ~longer) | ((added | exact) & longer), missing & ~longer) & ~same_half
        count[a : a + step] = np.bitwise_count(near).sum(axis=1)
        place = np.argmax(near != 0, axis=1)
        bits = near[np.arange(len(q)), place]
        lowest = np.bitwise_count((bits & (~bits + U64(1))) - U64(1)).astype(np.int64)
        best[a : a + step] = np.where(bits != 0, found[np.minimum(place * 64 + lowest, len(found) - 1)], -1)
    none = best < 0
    nearest = [pc.take(table[name], pa.array(best, mask=none)) for name in ("word", "n")]
    own = [pc.take(table[name], pa.array(asking)) for name in ("word", "n")]
    return pa.table([*own, pa.array(count), *nearest], names=["word", "n", "n_near", "best", "best_n"])


def spelling_forms(words: DataFrame, dominance: int = 5, least_letters: int = 6, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Near words and the usual form of each word of a vocabulary (word, n; no word twice).

    Two words are near if one inserted, deleted or replaced letter makes them equal. A
    word's form is its most frequent near word (ties: the first in code-point order), if
    that is `dominance` times as frequent or more. Returns word, n, n_near, form and
    form_n (null without a form). Null words and those under `least_letters` letters are
    left out.
    """
    words = words.select("word", F.col("n").cast("long").alias("n")).where(F.length("word") >= least_letters)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, lambda t: t["block"].to_numpy(), _TOGETHER):
            yield from near_words(table).to_batches()

    dealt = _blocks(words, least_letters, block_words).repartition("size", "block")
    dealt = dealt.sortWithinPartitions("size", "block", F.desc("n"), "word")
    partial = dealt.mapInArrow(search, "word string, n long, n_near long, best string, best_n long")
    # Among equally frequent words the smallest wins, hence the negative count.
    choice = F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word")))
    merged = partial.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(choice).alias("near"))
    usual = -F.col("near.less") >= dominance * F.col("n")
    return merged.select("word", "n", "n_near", F.when(usual, F.col("near.word")).alias("form"), F.when(usual, -F.col("near.less")).alias("form_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add `root`: the word reached by following forms to the last; the word itself if it has none.

    Each pass doubles the number of steps taken, so chains end after a few.
    """
    spark, folder = forms.sparkSession, run_dir(forms.sparkSession, "spelling-roots")
    forms = write_table(forms, f"{folder}/forms")
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for turn in range(64):
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = steps.join(on, "root", "left")
        steps = write_table(moved.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"{folder}/{turn}")
        if steps.where("moved").isEmpty():
            break
        steps = steps.select("word", "root")
    return forms.join(steps.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5, dominance: int = 5) -> DataFrame:
    """Words of all texts with their usual spelling: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters, capitals A-Z made small; those of at least
    `least_letters` letters and `least_count` occurrences count. `form` is the near word
    that is `dominance` times as frequent or more, `root` the last form on the way (see
    `spelling_forms`). Null and empty texts have no words, repeated rows count as often as
    they stand, other columns are ignored, and an empty table gives an empty result.
    """
    folder = run_dir(docs.sparkSession, "spelling")
    words = write_table(vocabulary(docs, text_col, least_letters, least_count), f"{folder}/words")
    found = with_roots(spelling_forms(words, dominance, least_letters))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
