"""Removal of boilerplate lines by log templates.

A line is parsed down a tree of fixed depth: by its number of words, then by its
first words, with words that hold a digit generalised to a variable. A leaf holds
any number of templates. A template keeps the words that are frequent at their
places in the leaf, and its other places are variable. What is frequent depends on
the template: names may recur often, and still be variable in a line that recurs
with all of them. So each line is tried with several bounds, each twice the one
before. Templates that recur across many documents, and keep enough of their
words, are boilerplate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.words import LINES, U64, mix, small_batches, split_words, text_bytes
from cardflow.session import run_dir
from cardflow.sinks.files import write_table

_VARIABLE = U64(0x5BD1E995)
_DIGIT = np.zeros(256, dtype=np.int64)
_DIGIT[0x30:0x3A] = 1


def without_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    depth: int = 3,
    min_documents: int = 10,
    own_share: float = 0.2,
    constant_share: float = 0.6,
) -> DataFrame:
    """`docs` with every recurring line gone from the text column, and n_lines_dropped added.

    Lines end at a line feed. A leaf holds lines with the same number of words and
    the same first `depth` words. A line goes if `constant_share` or more of its
    words after those are constant in one of its templates, numbers left aside, and
    if it has none there, of all its words and numbers. Such lines must occur in at least
    `min_documents` different settings. A setting is what a document otherwise
    consists of, told by the smallest fingerprint of its own lines, those found in
    fewer than `min_documents` documents. If under `own_share` of its different lines
    are its own, the smallest of the others tells: copies of one document share it,
    even with a few changes, so their lines stay for a step that removes whole copies.

    A document of nothing but such lines keeps them all.

    Null texts stay null, blank lines stay where they are. Rows that share an id
    lose the same line numbers if their texts are equal; a null id is an id. A column
    n_lines_dropped that `docs` has already is replaced.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "templates")
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).cast("string").alias("text"))
    lines = keyed.mapInArrow(lambda b: _lines(b, depth), "row long, line int, leaf long, whole long, again boolean, words binary")
    lines = write_table(lines, f"{folder}/lines")

    settings = write_table(_settings(lines, min_documents, own_share, folder), f"{folder}/settings")

    large = lines.groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf")
    different = lines.join(large, "leaf").groupBy("leaf", "whole", "words").agg(F.count("*").alias("n"))
    words = different.mapInArrow(lambda b: _places(b, depth), "whole long, leaf long, size int, word long, n long")
    words = write_table(words, f"{folder}/words")
    frequent = words.groupBy("word").agg(F.sum("n").alias("often")).where(F.col("often") >= min_documents)
    frequent = write_table(frequent, f"{folder}/frequent")
    found = words.join(frequent, "word").groupBy("whole", "leaf", "size").agg(F.collect_list(F.struct("word", "often")).alias("found"))
    found = found.where(F.size("found") >= constant_share * F.col("size"))
    templates = found.mapInArrow(lambda b: _templates(b, constant_share, min_documents), "whole long, template long")
    templates = write_table(templates, f"{folder}/templates")

    fitting = lines.join(templates.select("whole").distinct(), "whole").select("row", "line", "whole")
    fitting = write_table(fitting, f"{folder}/fitting")
    spread = fitting.join(settings, "row").select("whole", "setting").distinct().join(templates, "whole")
    spread = spread.select("template", "setting").distinct().groupBy("template").count().where(F.col("count") >= min_documents)
    recurring = write_table(templates.join(spread, "template").select("whole").distinct(), f"{folder}/recurring")
    dropped = fitting.join(recurring, "whole").groupBy(F.col("row").alias("_row")).agg(F.collect_set("line").alias("_dropped"))

    joined = docs.withColumn("_row", F.xxhash64(id_col, text_col)).join(dropped, "_row", "left")
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n", -1), lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    joined = joined.withColumn("_kept", F.when(F.col("_dropped").isNotNull(), kept))
    changed = F.coalesce(F.col("_kept").rlike("[^ \\t-\\r]"), F.lit(False))
    return joined.select(
        *[F.when(changed, F.col("_kept")).otherwise(docs[c]).alias(c) if c == text_col else docs[c] for c in docs.columns if c != "n_lines_dropped"],
        F.when(changed, F.size("_dropped")).otherwise(0).alias("n_lines_dropped"),
    )


def _settings(lines: DataFrame, min_documents: int, own_share: float, folder: str) -> DataFrame:
    """(row, setting): what each document consists of apart from lines that many documents hold."""
    once = lines.where("not again").select("row", "whole")
    common = once.groupBy("whole").count().where(F.col("count") >= min_documents)
    common = write_table(common.select("whole", F.lit(True).alias("common")), f"{folder}/common")
    own = F.col("common").isNull()
    told = once.join(common, "whole", "left").groupBy("row").agg(
        F.min(F.when(own, F.col("whole"))).alias("own"), F.min(F.when(~own, F.col("whole"))).alias("others"),
        F.count(F.when(own, 1)).alias("n_own"), F.count("*").alias("n"),
    )
    return told.select("row", F.when(F.col("n_own") >= own_share * F.col("n"), F.col("own")).otherwise(F.col("others")).alias("setting"))


def _lines(batches, depth):
    """Each line with words: its leaf, its fingerprint, whether its document had it before, and its words' fingerprints."""
    for batch in small_batches(batches, "text"):
        texts = batch.column("text")
        lines = split_words(texts, LINES)
        of = lines.text_of()
        data, offsets = text_bytes(texts)
        breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
        number = breaks[lines.start] - breaks[offsets[of]]
        words = split_words(texts)
        prints = words.fingerprints()
        digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
        prints[digits[words.end] > digits[words.start]] = _VARIABLE
        first = np.searchsorted(words.start, lines.start)
        last = np.searchsorted(words.start, lines.end)
        full = np.flatnonzero(last > first)
        first, last, of, number = first[full], last[full], of[full], number[full]
        leaf = mix((last - first).astype(U64))
        for i in range(depth):
            some = first + i < last
            leaf[some] = mix(leaf[some] * U64(31) + prints[first[some] + i])
        place = np.arange(len(prints)) - np.repeat(first, last - first)
        whole = mix(np.add.reduceat(mix(prints + place.astype(U64)), first)) if len(first) else leaf
        again = np.ones(len(whole), dtype=bool)
        again[np.unique(mix(whole + of.astype(U64)), return_index=True)[1]] = False
        rows, short = batch.column("row").to_numpy(), (prints >> U64(32)).astype(np.uint32)  # enough to tell words of one place apart
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(rows[of]), pa.array(number.astype(np.int32)), pa.array(leaf.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(again),
                pa.array([short[a:b].tobytes() for a, b in zip(first, last, strict=True)], pa.binary()),
            ],
            ["row", "line", "leaf", "whole", "again", "words"],
        )


def _places(batches, depth):
    """The words of each line that can be constant, told apart by leaf and place, and how many places count.

    The opening is the same in all lines of a leaf, so it counts only if no words follow it.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column("words")).to_numpy() // 4
        of = np.repeat(np.arange(batch.num_rows), lengths)
        words = np.frombuffer(b"".join(batch.column("words").to_pylist()), np.uint32).astype(U64)
        place = np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        leaf = batch.column("leaf").to_numpy()
        constant = words != _VARIABLE >> U64(32)
        after = constant & (place >= depth)
        counts = after | (np.bincount(of[after], minlength=batch.num_rows) == 0)[of]
        size = np.bincount(of[counts], minlength=batch.num_rows)
        of, words, place = (x[counts & constant] for x in (of, words, place))
        word = mix(leaf[of].view(U64) + mix((place.astype(U64) << U64(32)) + words)).view(np.int64)
        columns = batch.column("whole").to_numpy()[of], leaf[of], size[of].astype(np.int32), word, batch.column("n").to_numpy()[of]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["whole", "leaf", "size", "word", "n"])


def _templates(batches, share, least):
    """Each line's templates: its words at least so frequent, for every bound that leaves enough of them."""
    for batch in batches:
        found, leaf = batch.column("found"), batch.column("leaf").to_numpy().view(U64)
        lengths = found.value_lengths().to_numpy()
        of = np.repeat(np.arange(batch.num_rows), lengths)
        word, often = (found.flatten().field(name).to_numpy() for name in ("word", "often"))
        needed, wholes, templates = share * batch.column("size").to_numpy(), [], []
        before = np.zeros(batch.num_rows, dtype=np.int64)
        while len(of):
            enough = often >= least
            of, word, often = of[enough], word[enough], often[enough]
            kept = np.bincount(of, minlength=batch.num_rows)
            new = np.flatnonzero((kept > 0) & (kept >= needed) & (kept != before))
            name = leaf.copy()
            np.add.at(name, of, mix(word.view(U64)))
            wholes.append(batch.column("whole").to_numpy()[new])
            templates.append(mix(name[new]).view(np.int64))
            before, least = kept, least * 2
        if wholes:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (wholes, templates)], ["whole", "template"])
