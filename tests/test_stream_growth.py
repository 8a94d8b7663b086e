"""Streams over many micro-batches: what each reads, what is folded, and late messages."""

import datetime as dt
import json
import os
from decimal import Decimal

from cardflow.schemas import MESSAGE_SCHEMA
from cardflow.sinks.arrivals import ArrivalLog, slots_in
from cardflow.sinks.keyed import KeyedTable
from cardflow.sources.messages import stream_messages
from cardflow.streaming.jobs import Trigger, each_new_message, read_archive_stream_output, read_rollups, start_archive_stream, start_rollup_stream
from cardflow.streaming.velocity import card_attempts, read_alerts, start_velocity_stream

T0 = dt.datetime(2026, 3, 15, 23, 55)


def message(offset, minutes, card="4000 1", amount=1.5, value=None):
    # Made-up card numbers and payloads.
    payload = json.dumps({"cardNumber": card, "amount": amount, "merchant": "M", "transactionDate": "2026-03-15 10:00:00"})
    return ("card-auth", 0, offset, T0 + dt.timedelta(minutes=minutes), payload if value is None else value)


def run_in_batches(spark, scratch, batches, start):
    """Each batch lands as one file, and the stream runs from its checkpoint up to there."""
    for rows in batches:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        query = start(stream_messages(spark, f"{scratch}/source"), f"{scratch}/store", f"{scratch}/checkpoint", Trigger(available_now=True))
        query.awaitTermination()


def test_late_messages_change_alerts(spark, scratch):
    batches = [
        [message(1, 0), message(2, 9, "4000-1"), message(3, 30)],
        [message(4, 10.5, amount=None), message(9, 10, "none")],
        [message(1, 0), message(5, 1), message(6, 29, "99"), message(7, 11)],  # the first one is a copy
    ]
    run_in_batches(spark, scratch, batches, start_velocity_stream)
    got = {r.offset: (r.card, r.attempts, r.attempted_amount) for r in read_alerts(spark, f"{scratch}/store").collect()}
    # The message at minute 11 does not count the one ten minutes before it.
    assert got == {2: ("40001", 3, Decimal("4.50")), 4: ("40001", 3, Decimal("3.00")), 7: ("40001", 3, Decimal("3.00"))}


def test_a_micro_batch_is_kept_without_payloads(spark, scratch):
    rows = [message(1, 0), message(1, 0), message(2, 1, "none"), message(3, 2, value="{broken"), (*message(4, 3)[:4], None)]
    batch = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    seen = []

    def handle(new, batch_id):
        seen.append((batch_id, new.columns, sorted((r.offset, r.card) for r in new.collect())))

    run = each_new_message(scratch, handle, prepare=card_attempts)
    run(batch.limit(0), 0)  # nothing to handle
    run(batch, 1)
    run(batch, 2)  # copies only
    columns = ["topic", "partition", "offset", "timestamp", "card", "amount"]
    assert seen == [(1, columns, [(1, "40001"), (2, None), (3, None), (4, None)]), (2, columns, [])]


def test_no_alerts_before_the_first_message(spark, scratch):
    assert read_alerts(spark, scratch).count() == 0


def test_a_batch_opens_only_folders_of_its_own_time(spark, scratch):
    log = ArrivalLog(f"{scratch}/log")
    for day in range(12):
        rows = spark.createDataFrame([message(day, day * 1440)], MESSAGE_SCHEMA).select("offset", "timestamp")
        log.write(rows, day, slots_in(rows))
    wide = spark.createDataFrame([message(100 + i, i * 60) for i in range(100)], MESSAGE_SCHEMA).select("offset", "timestamp")
    log.write(wide, 12, slots_in(wide))
    now = slots_in(spark.createDataFrame([message(0, 2880)], MESSAGE_SCHEMA))
    assert [os.path.basename(f) for f in log.folders(spark, now)] == ["slot=2026-03-17", "slot=2026-03-17T23-5"]
    assert {r.offset for r in log.read(spark, now, before=12).collect()} == {2}
    assert {r.offset for r in log.read(spark, now, before=13).collect()} > {2}
    assert log.read(spark, ["2026-05-01 10:0"], before=99) is None


def test_folded_rollups_count_every_batch_once(spark, scratch):
    batches = [[message(10 * i + j, i, amount=i) for j in range(3)] for i in range(3)]
    run_in_batches(spark, scratch, batches, lambda *a: start_rollup_stream(*a, dims=["merchant"], stacked=False, compact_every=2))
    row = read_rollups(spark, f"{scratch}/store", ["merchant", "window_start"], ["merchant", "total_count", "total_sum"]).collect()
    assert [tuple(r) for r in row] == [("M", 9, Decimal("9.00"))]
    assert os.path.exists(f"{scratch}/store/rollups/snapshot=1")


def test_folding_removes_only_what_this_table_wrote(spark, scratch):
    def rows(n):
        return spark.createDataFrame([("a", n), (f"k{n}", n)], "id string, n int")

    KeyedTable(scratch, key=["id"]).write(rows(0), 0)
    table = KeyedTable(scratch, key=["id"])
    for n in range(1, 7):
        table.write(rows(n), n)
        if n % 2 == 0:
            table.compact(spark)
            assert {tuple(r) for r in table.read(spark).collect()} == {("a", n), *((f"k{i}", i) for i in range(n + 1))}
    kept = {name for name in os.listdir(scratch) if "=" in name}
    assert kept == {"version=0", "version=5", "version=6", "snapshot=4", "snapshot=6"}


def test_payloads_with_line_breaks_read_back_unchanged(spark, scratch):
    values = ['{"a":\n1}', "a\r\nb\r", "\n", "\x1e", "\x1en\n\x1ee", "plain", "\\n", None]
    run_in_batches(spark, scratch, [[(*message(i, 0)[:4], v) for i, v in enumerate(values)]], start_archive_stream)
    lines = [r.line for r in read_archive_stream_output(spark, f"{scratch}/store").collect()]
    assert sorted(lines) == sorted(v or "" for v in values)
