"""Reading an archive folder tree, compacting it, and versioned keyed tables."""

import os

from pyspark.sql import functions as F

from cardflow.plans.archive import read_rejects, read_staging, stage_archive_folder
from cardflow.sinks.archive import compact_archive, data_files, read_archive, write_archive
from cardflow.sinks.keyed import KeyedTable
from cardflow.sources.archive import read_archive_tree, select_archive_files


def write_file(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_tree_lines_keep_numbers_blanks_and_cut_lines(spark, scratch):
    root = f"{scratch}/archive"
    # Archive files made up for the test; the .tmp file ends in a cut-off line.
    write_file(root, "card-auth/26-03-09/landed.1", '{"a":1}\n\n{"a":2}\n')
    write_file(root, "card-auth/26-03-10/landed.2", '{"a":3}\r\n{"a":4}\n')
    write_file(root, "card-auth/26-03-10/landed.3.tmp", '{"a":5}\n{"a":')
    lines = read_archive_tree(spark, root)
    got = sorted((r.file_path, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("card-auth/26-03-09/landed.1", 1, '{"a":1}'),
        ("card-auth/26-03-09/landed.1", 2, ""),
        ("card-auth/26-03-09/landed.1", 3, '{"a":2}'),
        ("card-auth/26-03-10/landed.2", 1, '{"a":3}\r'),
        ("card-auth/26-03-10/landed.2", 2, '{"a":4}'),
        ("card-auth/26-03-10/landed.3.tmp", 1, '{"a":5}'),
        ("card-auth/26-03-10/landed.3.tmp", 2, '{"a":'),
    ]
    finished = select_archive_files(lines, topic="card-auth", days=["26-03-10"])
    assert [r.line for r in finished.orderBy("line_no").collect()] == ['{"a":3}\r', '{"a":4}']


def test_large_files_are_numbered_across_blocks(spark, scratch):
    text = "".join(f"line {i}\n" * (i % 3 > 0) or "\n" for i in range(5000))
    write_file(f"{scratch}/an archive", "t/a+b/deep er/f%1", text)
    write_file(f"{scratch}/an archive", "t/other", "x")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_archive_tree(spark, f"{scratch}/an archive/")
        assert lines.rdd.getNumPartitions() > 4
        got = sorted((r.file_path, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [("t/a+b/deep er/f%1", i + 1, line) for i, line in enumerate(text.split("\n")[:-1])]
    assert got == [*expected, ("t/other", 1, "x")]


def test_folders_are_staged_with_and_without_rejects(spark, scratch):
    # Archive lines made up for the test.
    write_file(f"{scratch}/good", "card-auth/26-03-09/part/landed.1", '{"merchant":"A","amount":1.5}\n\n')
    write_file(f"{scratch}/good", "card-auth/26-03-09/landed.2.tmp", '{"merchant":"B"}\n')
    write_file(f"{scratch}/bad", "card-auth/26-03-09/landed.1", '{"merchant":\n')
    for name, staged, rejected in (("good", ["A"], []), ("bad", [], ['{"merchant":'])):
        stage_archive_folder(spark, f"{scratch}/{name}", f"{scratch}/{name}-out")
        assert [r.merchant for r in read_staging(spark, f"{scratch}/{name}-out").collect()] == staged
        assert [r.line for r in read_rejects(spark, f"{scratch}/{name}-out").collect()] == rejected


def test_missing_root_is_empty(spark, scratch):
    assert read_archive_tree(spark, f"{scratch}/nothing-here").count() == 0


def test_compaction_writes_one_file_per_folder(spark, scratch):
    rows = [("card-auth", "26-03-09", f'{{"n":{i}}}') for i in range(50)] + [
        ("card-auth", "26-03-10", ""), ("card-auth", "26-03-10", "same"), ("card-auth", "26-03-10", "same")
    ]
    lines = spark.createDataFrame(rows, "topic string, day string, line string").repartition(6)
    root, out = f"{scratch}/archive", f"{scratch}/compacted"
    write_archive(lines, root)
    assert len(data_files(spark, root)) > 2
    compact_archive(spark, root, out)
    files = data_files(spark, out)
    folders = [os.path.dirname(f) for f in files]
    assert len(folders) == len(set(folders)) == 2
    back = sorted((r.topic, r.day, r.line) for r in read_archive(spark, out).collect())
    assert back == sorted(rows)


def test_keyed_table_replay_and_rank(spark, scratch):
    table = KeyedTable(f"{scratch}/store", key=["k"], rank=["t"])
    first = spark.createDataFrame([("a", 2, "new"), ("b", 1, "b1")], "k string, t int, v string")
    late = spark.createDataFrame([("a", 1, "old"), ("c", 1, None)], "k string, t int, v string")
    table.write(first, 0)
    table.write(late, 1)
    table.write(late, 1)
    got = {r.k: r.v for r in table.read(spark, ["k", "t", "v"]).collect()}
    assert got == {"a": "new", "b": "b1", "c": None}
    last_wins = KeyedTable(f"{scratch}/store", key=["k"])
    assert {r.k: r.v for r in last_wins.read(spark, ["k", "v"]).where(F.col("k") == "a").collect()} == {"a": "old"}


def test_keyed_table_compaction_keeps_the_table(spark, scratch):
    table = KeyedTable(f"{scratch}/store", key=["k"], rank=["t"])
    table.write(spark.createDataFrame([("a", 2, "new"), ("b", 1, "b1")], "k string, t int, v string"), 0)
    table.write(spark.createDataFrame([("a", 1, "old"), ("c", 1, None)], "k string, t int, v string"), 1)
    before = sorted(table.read(spark, ["k", "t", "v"]).collect())
    assert table.compact(spark) == 1
    assert sorted(table.read(spark, ["k", "t", "v"]).collect()) == before
    table.write(spark.createDataFrame([("b", 5, "b5"), ("a", 0, "older")], "k string, t int, v string"), 2)
    got = {r.k: r.v for r in table.read(spark, ["k", "t", "v"]).collect()}
    assert got == {"a": "new", "b": "b5", "c": None}


def test_keyed_table_skips_uncommitted_versions(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = KeyedTable(f"{scratch}/store", key=["k"])
    table.write(spark.createDataFrame([("a", "kept")], "k string, v string"), 0)
    # A version folder with data but no commit marker, as a write still in progress leaves it.
    os.makedirs(f"{scratch}/store/version=1")
    pq.write_table(pa.table({"k": ["a"], "v": ["in flight"]}), f"{scratch}/store/version=1/part-0.parquet")
    assert table.committed_versions(spark) == [0]
    assert {r.k: r.v for r in table.read(spark, ["k", "v"]).collect()} == {"a": "kept"}


def test_lines_of_a_folder_are_numbered_where_they_are_read(spark, scratch):
    spark.range(1000).selectExpr("cast(id as string)").repartition(3).write.text(f"{scratch}/t/d")
    plan = read_archive_tree(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
