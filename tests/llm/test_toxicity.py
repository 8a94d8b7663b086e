import numpy as np
import pyarrow as pa
import pytest

from cardflow.llm.toxicity import GRAMMAR, LISTED_WEIGHT, THREAT_WEIGHT, Lexicon, clause_features, toxicity_scores

# Columns of the features.
PLAIN, AIMED, THREATENED, DENIED, REPORTED, HEAVIEST = range(6)
NO_STEMS = Lexicon(np.zeros(0, dtype=np.uint64), np.zeros(0))


# Insults made up for the test, in and out of contexts that change what they mean.
@pytest.mark.parametrize(
    ("text", "column", "weight"),
    [
        ("what an idiot", PLAIN, LISTED_WEIGHT),
        ("You are an IDIOT", AIMED, LISTED_WEIGHT),
        ("that is not stupid at all", DENIED, LISTED_WEIGHT),
        ("she is not an idiot", DENIED, LISTED_WEIGHT),
        ("the paper called the plan stupid", REPORTED, LISTED_WEIGHT),
        ("we will hurt you", THREATENED, THREAT_WEIGHT),
        ("we will not hurt you", DENIED, THREAT_WEIGHT),
        ("No. Idiot", PLAIN, LISTED_WEIGHT),
        ("no\nidiot", PLAIN, LISTED_WEIGHT),
    ],
)
def test_clauses_decide_what_a_word_means(text, column, weight):
    found = clause_features(pa.array(["fine words", text, None, ""]), NO_STEMS)
    assert found[1, column] == weight and found[1, :HEAVIEST].sum() == weight
    assert found[1, HEAVIEST] == (0 if column in (DENIED, REPORTED) else weight)
    assert not found[[0, 2, 3]].any()


def test_composed_machine_equals_its_parts_in_turn():
    from functools import reduce

    from cardflow.llm.toxicity import AIMED as A, DENIED as D, INSULT, NEGATION, SYMBOLS, TARGET, Transducer, within

    parts = [within(NEGATION, 2, {INSULT: D}), within(TARGET, 3, {INSULT: A})]
    whole, rng = reduce(Transducer.then, parts), np.random.default_rng(0)
    states, state = [0, 0], 0
    for symbol in rng.integers(0, SYMBOLS, 500):
        written = symbol
        for i, part in enumerate(parts):
            states[i], written = part.next[states[i], written], part.out[states[i], written]
        assert whole.out[state, symbol] == written
        state = whole.next[state, symbol]
    assert GRAMMAR.next.max() < len(GRAMMAR.next)


def test_held_out_documents_are_told_apart(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity_scores(docs, labels).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic, clean = [r.predicted for r in rows if r.toxic], [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(toxic) > 0.8 and np.mean(clean) < 0.03


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "you idiot", 1.0), (1, "you idiot", 1.0), (2, None, None), (None, "", None), (3, "word " * 50_000 + "you scum, you moron", None)],
        "doc_id long, text string, score double",
    )
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, toxic int")
    rows = toxicity_scores(docs, labels).collect()
    empty = {r.score for r in rows if r.doc_id in (2, None)}
    assert len(rows) == 5 and len(empty) == 1 and max(empty) < 0.3
    assert all(r.score > max(empty) for r in rows if r.doc_id in (1, 3))
    assert toxicity_scores(docs.limit(0), labels.limit(0)).count() == 0
