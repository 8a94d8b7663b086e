"""History, upserts, repair and reports on made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.sinks.keyed import KeyedTable
from cardflow.functions.keys import card_token
from cardflow.operators.history import versions
from cardflow.operators.merchants import with_known_merchant
from cardflow.operators.repair import count_differences, repaired_lines
from cardflow.operators.velocity import trailing
from cardflow.operators.volume import beside_usual
from cardflow.schemas import DETAIL_COLUMNS
from cardflow.sinks.external import ExternalStore, OverlaidStore, sync_details

T0 = dt.datetime(2026, 3, 15, 10, 0)


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


def test_versions_begin_where_values_change(spark):
    # Over several hours: equal values, a change, a return to earlier values, nulls, a repeated capture.
    sent = [("a", 0, "x"), ("a", 1, "x"), ("a", 61, "x"), ("a", 62, "y"), ("a", 62, "y"), ("a", 200, "y"), ("a", 260, "x"), ("a", 261, None), ("a", 400, None), ("b", 5, None)]
    rows = spark.createDataFrame([(i, minutes(m), "t", 0, m, v) for i, m, v in sent], "id string, timestamp timestamp, topic string, partition int, offset long, v string")
    got = {(r.id, r.version): (r.valid_from, r.valid_to, r.v) for r in versions(rows, ["v"]).collect()}
    assert got == {
        ("a", 1): (minutes(0), minutes(62), "x"),
        ("a", 2): (minutes(62), minutes(260), "y"),
        ("a", 3): (minutes(260), minutes(261), "x"),
        ("a", 4): (minutes(261), None, None),
        ("b", 1): (minutes(5), None, None),
    }


def details(spark, rows):
    columns = [F.lit(None).cast("string").alias(c) if c not in ("id", "merchant") else F.col(c) for c in DETAIL_COLUMNS]
    return spark.createDataFrame(rows, "id string, merchant string").select(*columns)


def test_only_new_and_changed_rows_are_sent(spark, scratch):
    store = OverlaidStore(details(spark, [("same", "A"), ("changed", "A"), ("cleared", "A"), ("old", "A")]), f"{scratch}/store")
    new = details(spark, [("same", "A"), ("changed", "a"), ("cleared", None), ("new", None)])

    def sent(run):
        return {(r.id, r.merchant, r.change) for r in sync_details(store, new, run, scratch).collect()}

    assert sent(1) == {("changed", "a", "update"), ("cleared", None, "update"), ("new", None, "insert")}
    assert sent(2) == set()
    store.upsert(spark.read.parquet(f"{scratch}/changes-1").select(*DETAIL_COLUMNS), 1)  # sending again changes nothing
    assert {(r.id, r.merchant) for r in store.read(spark).collect()} == {("same", "A"), ("changed", "a"), ("cleared", None), ("new", None), ("old", "A")}


def test_a_store_is_reached_by_the_callers_options(spark, scratch):
    store = ExternalStore("csv", {"path": f"{scratch}/table", "header": "true"}, {"sep": ","})
    store.upsert(spark.createDataFrame([("1", "A")], "id string, merchant string"), 1)
    assert [tuple(r) for r in store.read(spark).collect()] == [("1", "A")]


def test_repair_keeps_each_logged_message_once(spark):
    lines = [("f1", 1, "twice"), ("f2", 1, "twice"), ("f1", 2, "once"), ("f1", 3, ""), ("f1", 4, ""), ("f1", 5, "unknown"), ("f1", 6, "unknown"), ("f2", 2, "lost")]
    lines = spark.createDataFrame([("t", f, f, n, x) for f, n, x in lines], "topic string, day string, file_path string, line_no int, line string")
    sent = [(0, "twice"), (1, "once"), (2, "lost"), (3, "lost"), (4 - 1440, "lost"), (5, "gone"), (9, "late"), (6, None)]
    messages = spark.createDataFrame([("t", 0, i, minutes(m), v) for i, (m, v) in enumerate(sent)], "topic string, partition int, offset long, timestamp timestamp, value string")

    def repair(lines):
        return repaired_lines(lines, messages, count_differences(lines, messages, minutes(9)), minutes(9))

    once = repair(lines).persist()
    assert sorted((r.day, r.line, r.added) for r in once.collect()) == [
        ("26-03-15", "gone", True), ("26-03-15", "lost", True), ("26-03-15", "lost", True),
        ("f1", "", False), ("f1", "", False), ("f1", "once", False), ("f1", "twice", False), ("f1", "unknown", False), ("f1", "unknown", False),
        ("f2", "lost", False),
    ]
    again = repair(once.withColumns({"file_path": F.col("day"), "line_no": F.lit(1)}))
    assert again.where("added").count() == 0 and again.count() == once.count()


def test_names_match_without_case_and_white_space(spark):
    known = spark.createDataFrame([("Groß & Co",), ("GROSS & CO",), ("Café",), ("A B",), ("a b",)], "label string")
    named = ["gross\t &  co ", "GROSS & CO", "Groß & Co", "CAFÉ", "Cafe", " ", "A  b", "a b"]
    rows = with_known_merchant(spark.createDataFrame([(n,) for n in named], "merchant string"), known).collect()
    want = ["GROSS & CO", "GROSS & CO", "Groß & Co", "Café", None, None, "A B", "a b"]
    assert {r.merchant: r.label for r in rows} == dict(zip(named, want, strict=True))


def test_one_token_per_card(spark):
    rows = spark.createDataFrame([("4000-1234",), ("4000 12 34",), ("none",), (None,)], "n string")
    token = "3dc0d66cb6458e97061c87b9613d5219134a95013eb70e2710ef16600575c448"
    assert [r[0] for r in rows.select(card_token(F.col("n"), "example-secret")).collect()] == [token, token, None, None]


def test_silent_hours_count_as_none(spark):
    day = dt.timedelta(days=1)
    counts = [("m", "A", T0, 7), ("m", "A", T0 + day, 7), ("m", "A", T0 + 7 * day, 4), ("m", "B", T0 + 7 * day, 3), ("m", None, T0, 9)]
    counts = spark.createDataFrame(counts, "dimension string, dim_value string, hour_start timestamp, total_count long")
    got = {(r.dim_value, (r.hour_start - T0).days): (r.total_count, r.usual_count, r.ratio) for r in beside_usual(counts, T0 + 7 * day, T0 + 8 * day).collect()}
    assert got == {("A", 7): (4, 2.0, 2.0), ("A", 8): (0, 11 / 7, 0.0), ("B", 7): (3, 0.0, None), ("B", 8): (0, 3 / 7, 0.0)}


def test_attempts_reach_over_the_hour(spark):
    at = [50.0, 58.0, 59.5, 60.0, 65.0, 68.0, 69.5]
    rows = spark.createDataFrame([("c", minutes(m), Decimal("1.00"), m) for m in at], "card string, timestamp timestamp, amount decimal(18,2), m double")
    got = {r.m: r.attempts for r in trailing(rows, {"attempts": F.count("*")}, 600).collect()}
    assert got == {m: sum(m - 10 < other <= m for other in at) for m in at}


def test_a_folded_table_is_read_without_grouping_it_again(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "table"), key=["id"], rank=["at"])
    for version, rows in enumerate([[(1, 5, "a"), (2, 1, "b"), (None, 1, "c")], [(1, 4, "late"), (2, 2, "d"), (None, 2, "e")]]):
        table.write(spark.createDataFrame(rows, "id int, at int, text string"), version)
    before = {tuple(r) for r in table.read(spark).collect()}
    table.compact(spark)
    after = table.read(spark)
    assert "Exchange" not in after._jdf.queryExecution().executedPlan().toString()
    assert sorted(after.collect(), key=str) == sorted(before, key=str) and before == {(1, 5, "a"), (2, 2, "d"), (None, 2, "e")}
    table.write(spark.createDataFrame([(2, 1, "late"), (3, 1, "f")], "id int, at int, text string"), 2)
    assert {tuple(r) for r in table.read(spark).collect()} == before | {(3, 1, "f")}
