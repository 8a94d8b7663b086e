"""The whole corpus pipeline on a small folder of made-up tables with odd rows."""

import os

import corpus_pipeline
import pytest

from cardflow.llm.quality_rules import judged
from cardflow.llm.subwords import decoded

SHAPE = "doc_id long, text string, n_chars long, row string, n_words string, n_lines_dropped int"


def text(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


LEAK = text("exam", 15)
ROWS = [
    (1, text("one")), (1, text("one")), (2, text("one")), (3, text("one", 59) + " changed"),
    (4, text("four")), (5, None), (6, ""), (7, text("seven") + " " + LEAK), (None, text("none")), (8, text("eight")), (8, text("other")),
]


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(i, t, len(t or ""), "r", "w", 3) for i, t in ROWS], SHAPE).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1), (4, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_each_document_stays_once(spark, folder):
    rows = corpus_pipeline.run(spark, folder)
    texts = decoded(rows, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    kept = sorted((r.doc_id or 0, r.text) for r in texts.collect())
    assert kept == sorted([(0, text("none")), (1, text("one")), (4, text("four")), (5, ""), (6, ""), (8, text("eight")), (8, text("other"))])


def test_stages_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name


def test_measures_replace_columns_of_their_name(spark, folder):
    rows = judged(spark.read.parquet(f"{folder}/documents.parquet")).collect()
    assert {r.n_words for r in rows if r.doc_id in (4, 5)} == {60, 0}
