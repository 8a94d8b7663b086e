"""Quality rules for documents as one table of thresholds, evaluated by Spark expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
#: Frequent words of English, French, Spanish and German.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he this are or at from "
    "le la les de des du et un une est que qui dans pour pas sur au aux avec ce "
    "el los las del y en por con para una su se al lo como "
    "der die das und zu den von mit ist im nicht ein eine auf für dem sich als auch"
).split()

#: Rule name, its measure over the columns of text_measures, lowest and highest value that passes.
RULES: list[tuple[str, str, float | None, float | None]] = [
    ("word_length", "word_chars / greatest(n_words, 1)", 2, 15),
    ("symbols_per_word", "n_symbols / greatest(n_words, 1)", None, 0.1),
    ("exclamations_per_word", "n_exclamations / greatest(n_words, 1)", None, 0.2),
    ("stop_words", "n_stop_words - least(2, floor(n_words / 25))", 0, None),
    ("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", None, 0.5),
    ("repeated_words", "n_repeat_words / greatest(n_words, 1)", None, 0.2),
    ("length", "n_words", 10, None),
]


def text_measures(docs: DataFrame, text_col: str = "text", window: int = 5) -> DataFrame:
    """`docs` with the measures that rules use, all long; a null text measures as an empty one.

    n_words: words between white space; word_chars: their characters; n_symbols:
    characters of SYMBOLS; n_exclamations; n_lines: lines with a word; n_dup_lines:
    those equal to an earlier one; n_stop_words: distinct stop words;
    n_repeat_words: words in windows of `window` words found more than once.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    split = docs.withColumn("_text", text).withColumn("_words", F.filter(F.split("_text", WHITE_SPACE), lambda w: w != ""))
    # Windows by fingerprint, then by place, so that equal ones are neighbours.
    last = F.size("_words") - window
    print_of = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(window)])
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(print_of(i).alias("print"), i.alias("place")))
    split = split.withColumn("_windows", F.when(last > 0, F.sort_array(windows)).otherwise(F.array()))
    same = lambda x, i: F.coalesce(x["print"] == F.get("_windows", i)["print"], F.lit(False))
    repeated = F.filter("_windows", lambda x, i: same(x, i - 1) | same(x, i + 1))
    starts = F.sort_array(F.transform(repeated, lambda x: x["place"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last")),
        lambda done, at: F.struct((done["words"] + F.least(F.lit(window), at - done["last"])).alias("words"), at.alias("last")),
        lambda done: done["words"],
    )
    split = split.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")))
    without = lambda chars: F.length("_text") - F.length(F.translate("_text", chars, ""))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate("_text", " \t\n\x0b\f\r", "")),
        "n_symbols": without(SYMBOLS),
        "n_exclamations": without("!"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_stop_words": F.size(F.array_intersect(F.split(F.lower("_text"), WHITE_SPACE), F.array(*map(F.lit, STOP_WORDS)))),
        "n_repeat_words": covered,
    }
    return split.select(*[docs[c] for c in docs.columns if c not in measures], *[c.cast("long").alias(name) for name, c in measures.items()])


def passes(rules: list[tuple[str, str, float | None, float | None]]) -> Column:
    """True where every rule's measure lies within its thresholds; a measure without a value fails."""
    checks = F.lit(True)
    for _, measure, low, high in rules:
        value = F.expr(measure)
        for limit, ok in ((low, value >= F.lit(low)), (high, value <= F.lit(high))):
            checks = checks & (ok if limit is not None else F.lit(True))
    return F.coalesce(checks, F.lit(False))


def judged(docs: DataFrame, text_col: str = "text", rules=RULES) -> DataFrame:
    """`docs` with its measures, base_failed (too short, or over 20 % repeated words) and kept.

    Null texts have no words. Repeated rows are judged one by one, and columns of `docs`
    that are named like a measure are replaced.
    """
    measured = text_measures(docs, text_col)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))
