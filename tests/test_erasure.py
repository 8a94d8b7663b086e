"""Erasing cards from an archive and a detail store, on made-up lines and card numbers."""

import os

from cardflow.plans.stores import erase_cards
from cardflow.sinks.parted import PartedTable

LINES = [
    ("a", 1, '{"cardNumber":"4000-12"}'),
    ("a", 2, '{"cardNumber":"4000 13"}'),
    ("a", 3, ""),
    ("a", 4, '{"cardNumber":"400012","amount'),  # cut off
    ("a", 5, '{"cardNumber":"1400012","amount'),
    ("a", 6, '{"cardNumber":"13","merchant":"400012"}'),
    ("a", 7, None),
    ("b.tmp", 1, "x 40 00-12 y"),
    ("c", 1, '{"cardNumber":null}'),
    ("c", 1, '{"cardNumber":null}'),
]


def contents(folder):
    return {os.path.join(where, f): os.stat(os.path.join(where, f)).st_mtime_ns for where, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_only_parts_with_erased_rows_are_rewritten(spark, scratch):
    archive, details = PartedTable(f"{scratch}/archive", "file_path", 1000), PartedTable(f"{scratch}/details", "id", 1000)
    archive.write(spark.createDataFrame(LINES, "file_path string, line_no int, line string"))
    details.write(spark.createDataFrame([("1", "4000 12"), ("2", "400013"), ("3", None), (None, None), (None, "4000-12")], "id string, card_number string"))
    before = contents(scratch)
    cards = spark.createDataFrame([("400012",), ("400012",), (None,), ("99",)], "card string")
    erase_cards(spark, archive, details, cards)
    rows = [tuple(r) for r in archive.read(spark).select("file_path", "line_no", "line").collect()]
    assert sorted(rows, key=str) == sorted([
        ("a", 1, LINES[1][2]), ("a", 2, ""), ("a", 3, LINES[4][2]), ("a", 4, LINES[5][2]), ("a", 5, None), ("c", 1, LINES[8][2]), ("c", 1, LINES[8][2]),
    ], key=str)
    assert {(r.id, r.card_number) for r in details.read(spark).collect()} == {("2", "400013"), ("3", None), (None, None)}
    after = contents(scratch)
    # Of the archive the parts of 'a' and 'b.tmp', of the details those of '1' and null.
    assert (len(before), len(before.keys() - after.keys())) == (7, 4)
    erase_cards(spark, archive, details, cards)
    assert contents(scratch) == after
