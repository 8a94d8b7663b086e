"""Streams against the batch form of the same job, across a stop and restart."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cardflow.operators.rollups import windowed_rollup
from cardflow.operators.transactions import distinct_messages, transaction_details, transactions
from cardflow.schemas import MESSAGE_SCHEMA
from cardflow.sources.messages import stream_messages
from cardflow.streaming.jobs import (
    Trigger,
    read_archive_stream_output,
    read_details,
    read_rollups,
    start_archive_stream,
    start_detail_stream,
    start_rollup_stream,
)
from frames import multiset, spark_rows

BOUNDED = Trigger(available_now=True)
T0 = dt.datetime(2026, 3, 15, 0, 0, 0)


def payload(tid, merchant, card_type, amount, when, status="5"):
    # Made-up transactions for the test.
    return json.dumps(
        {"transactionId": tid, "merchant": merchant, "cardType": card_type, "amount": amount,
         "transactionDate": when, "status": status, "country": "GB"}
    )


def messages(spark):
    rows = [
        ("card-auth", 0, 1, T0 - dt.timedelta(seconds=50), payload("", "A&B", "VISA", 10.10, "2026-03-14 23:59:20")),
        ("card-auth", 0, 2, T0 - dt.timedelta(seconds=40), payload("t1", "A&B", "VISA", 1.00, "2026-03-14 23:59:50")),
        ("card-auth", 0, 2, T0 - dt.timedelta(seconds=40), payload("t1", "A&B", "VISA", 1.00, "2026-03-14 23:59:50")),
        ("card-auth", 1, 7, T0 - dt.timedelta(seconds=5), "not json"),
        ("card-auth", 1, 8, T0 + dt.timedelta(seconds=5), payload("t1", "A&B", "visa", 2.00, "2026-03-14 23:59:55")),
        ("card-auth", 1, 9, T0 + dt.timedelta(seconds=20), payload("t2", "Jo's", None, None, "2026-03-14 23:59:30")),
        ("card-auth", 0, 3, T0 + dt.timedelta(hours=3), payload("t3", "Jo's", "AMEX", 5.55, "2026-03-14 23:59:40", "x")),
        ("card-auth-retry", 0, 1, T0 + dt.timedelta(hours=3), payload("", "A&B", "VISA", 7.00, "15:04:05")),
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def land_in_two_slices(spark, source):
    msgs = messages(spark)
    msgs.where(F.col("timestamp") < F.lit(T0)).coalesce(1).write.mode("append").parquet(source)
    yield
    msgs.where(F.col("timestamp") >= F.lit(T0)).coalesce(1).write.mode("append").parquet(source)
    yield


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_detail_stream_restart_equals_batch(spark, scratch):
    source, store, ckpt = f"{scratch}/source", f"{scratch}/store", f"{scratch}/ckpt"
    for _ in land_in_two_slices(spark, source):
        run(start_detail_stream(stream_messages(spark, source), store, ckpt, BOUNDED))
    got = read_details(spark, store)
    expected = transaction_details(messages(spark))
    assert multiset(spark_rows(got), expected.columns) == multiset(spark_rows(expected), expected.columns)
    row = got.where(F.col("id") == "t1").first()
    assert (row.card_type, str(row.amount)) == ("visa", "2.00")


def test_rollup_stream_restart_counts_each_message_once(spark, scratch):
    source, store, ckpt = f"{scratch}/source", f"{scratch}/store", f"{scratch}/ckpt"
    for _ in land_in_two_slices(spark, source):
        run(start_rollup_stream(stream_messages(spark, source), store, ckpt, BOUNDED))
    cols = ["dimension", "dim_value", "window_start", "window_end", "total_count", "total_sum"]
    got = read_rollups(spark, store, ["dimension", "dim_value", "window_start"], cols)
    expected = windowed_rollup(transactions(distinct_messages(messages(spark))), "event_time", "1 minute").select(*cols)
    assert multiset(spark_rows(got), cols) == multiset(spark_rows(expected), cols)
    visa = got.where((F.col("dimension") == "card_type") & (F.col("dim_value") == "VISA")).first()
    assert (visa.total_count, str(visa.total_sum)) == (2, "11.10")


def test_archive_stream_keeps_every_payload(spark, scratch):
    source, root, ckpt = f"{scratch}/source", f"{scratch}/archive", f"{scratch}/ckpt"
    for _ in land_in_two_slices(spark, source):
        run(start_archive_stream(stream_messages(spark, source), root, ckpt, BOUNDED))
    got = read_archive_stream_output(spark, root)
    expected = distinct_messages(messages(spark)).select(
        "topic", F.date_format("timestamp", "yy-MM-dd").alias("ingest_day"), F.col("value").alias("line")
    )
    cols = ["topic", "ingest_day", "line"]
    assert multiset(spark_rows(got), cols) == multiset(spark_rows(expected), cols)


def test_detail_stream_with_compaction(spark, scratch):
    source, store, ckpt = f"{scratch}/source", f"{scratch}/store", f"{scratch}/ckpt"
    for _ in land_in_two_slices(spark, source):
        run(start_detail_stream(stream_messages(spark, source), store, ckpt, BOUNDED, compact_every=1))
    got = read_details(spark, store)
    expected = transaction_details(messages(spark))
    assert multiset(spark_rows(got), expected.columns) == multiset(spark_rows(expected), expected.columns)


def test_fan_out_outputs_equal_their_batch_forms(spark, scratch):
    from cardflow.streaming.jobs import start_fan_out

    source, store, ckpt = f"{scratch}/source", f"{scratch}/store", f"{scratch}/ckpt"
    for _ in land_in_two_slices(spark, source):
        run(start_fan_out(stream_messages(spark, source), store, ckpt, BOUNDED))
    details = read_details(spark, store)
    expected = transaction_details(messages(spark))
    assert multiset(spark_rows(details), expected.columns) == multiset(spark_rows(expected), expected.columns)
    cols = ["dimension", "dim_value", "window_start", "window_end", "total_count", "total_sum"]
    rollups = read_rollups(spark, store, ["dimension", "dim_value", "window_start"], cols)
    batch = windowed_rollup(transactions(distinct_messages(messages(spark))), "event_time", "1 minute").select(*cols)
    assert multiset(spark_rows(rollups), cols) == multiset(spark_rows(batch), cols)
    lines = read_archive_stream_output(spark, store)
    want = distinct_messages(messages(spark)).select(
        "topic", F.date_format("timestamp", "yy-MM-dd").alias("ingest_day"), F.col("value").alias("line")
    )
    assert multiset(spark_rows(lines), ["topic", "ingest_day", "line"]) == multiset(
        spark_rows(want), ["topic", "ingest_day", "line"]
    )


def test_messages_of_a_lagging_partition_count(spark, scratch):
    """Three micro-batches, the second from a partition two hours behind, with one repeated capture."""
    from cardflow.streaming.jobs import read_topic_capture, start_fan_out, start_topic_capture

    def slice_of(partition, offsets, start):
        return [("card-auth", partition, o, start + dt.timedelta(seconds=o), payload(f"p{partition}-{o}", "M", "VISA", 1.00, "2026-03-14 23:59:20")) for o in offsets]

    late = T0 - dt.timedelta(hours=2)
    slices = [slice_of(0, range(3), T0), slice_of(1, range(5), late), slice_of(0, [2, 3, 4, 5], T0)]
    source = f"{scratch}/source"
    for rows in slices:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run(start_fan_out(stream_messages(spark, source), f"{scratch}/fan", f"{scratch}/c1", BOUNDED))
        run(start_topic_capture(stream_messages(spark, source), f"{scratch}/topic", f"{scratch}/c2", BOUNDED))
    cols = ["dimension", "dim_value", "window_start", "window_end", "total_count", "total_sum"]
    rollups = read_rollups(spark, f"{scratch}/fan", ["dimension", "dim_value", "window_start"], cols)
    assert rollups.where("dimension = 'card_type'").first().total_count == 11
    assert read_details(spark, f"{scratch}/fan").count() == 11
    assert read_archive_stream_output(spark, f"{scratch}/fan").count() == 11
    assert read_topic_capture(spark, f"{scratch}/topic").count() == 11


def test_a_message_table_may_be_a_folder(spark, scratch, data_dir):
    from cardflow.plans.streams import topic_stream_read

    table = spark.read.parquet(f"{data_dir}/sf0.001/tx_messages.parquet")
    table.repartition(4).write.parquet(f"{scratch}/tables/tx_messages.parquet")
    expected = table.select("topic", "partition", "offset").distinct().count()
    assert topic_stream_read(spark, f"{scratch}/tables").count() == expected == topic_stream_read(spark, f"{data_dir}/sf0.001").count()


def test_a_single_large_file_is_decoded_by_many_tasks(spark, data_dir, scratch, monkeypatch):
    from cardflow.plans.streams import message_stream
    from cardflow.streaming import jobs

    parts, decode = [], jobs.decode_messages

    def counted(batch):
        parts.append(batch.rdd.getNumPartitions())
        return decode(batch)

    monkeypatch.setattr(jobs, "decode_messages", counted)
    joins_small_parts = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joins_small_parts, "false")  # the file here is small
    try:
        stream = message_stream(spark, f"{data_dir}/sf0.001")
        jobs.start_detail_stream(stream, f"{scratch}/store", f"{scratch}/checkpoint", jobs.Trigger(available_now=True)).awaitTermination()
    finally:
        spark.conf.set(joins_small_parts, "true")
    assert parts and min(parts) > 1


def test_details_keep_only_payloads_of_rejects(spark, scratch, monkeypatch):
    from cardflow.streaming import jobs

    kept, enrich = [], jobs.enrich_decoded

    def seen(decoded):
        kept.extend(r.value for r in decoded.collect() if r.value is not None)
        return enrich(decoded)

    monkeypatch.setattr(jobs, "enrich_decoded", seen)
    messages(spark).coalesce(1).write.parquet(f"{scratch}/source")
    run(start_detail_stream(stream_messages(spark, f"{scratch}/source"), f"{scratch}/store", f"{scratch}/ckpt", BOUNDED))
    rejects = jobs.rejects_table(f"{scratch}/store").read(spark).collect()
    assert kept == [r.value for r in rejects] == ["not json"]
    assert [r.reason for r in rejects] == ["malformed"]
