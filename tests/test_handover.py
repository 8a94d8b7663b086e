"""Stream and batch runs under one view, on made-up messages with results worked out by hand."""

import datetime as dt
import json
import os
from decimal import Decimal

from cardflow.schemas import MESSAGE_SCHEMA
from cardflow.sources.messages import stream_messages
from cardflow.streaming.handover import ServingView
from cardflow.streaming.jobs import Trigger

T0 = dt.datetime(2026, 3, 16, 12, 0, tzinfo=dt.timezone.utc)


def message(offset, minutes, amount=1, merchant="M"):
    payload = json.dumps({"amount": amount, "merchant": merchant, "transactionDate": "2026-03-16 10:20:30"})
    return ("card-auth", 0, offset, T0 + dt.timedelta(minutes=minutes), payload)


def land(spark, scratch, view, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
    view.start(stream_messages(spark, f"{scratch}/source"), f"{scratch}/checkpoint", Trigger(available_now=True)).awaitTermination()


def served(spark, view):
    rows = view.read(spark).where("dimension = 'merchant'").collect()
    return {r.dim_value: (r.total_count, r.total_sum, r.batch_count) for r in rows}


def test_each_message_counts_once_over_runs(spark, scratch):
    view, run_time = ServingView(f"{scratch}/view"), T0 + dt.timedelta(minutes=30)
    view.take_over(spark, run_time)  # nothing has come yet
    assert served(spark, view) == {}
    land(spark, scratch, view, [message(1, 0), message(2, 29), message(3, 30), message(4, 40, None, None)])
    assert served(spark, view) == {"M": (3, Decimal("3.00"), 0), None: (0, None, 0)}
    before = view.read(spark)
    view.take_over(spark, run_time)
    after_run = {"M": (3, Decimal("3.00"), 2), None: (0, None, 0)}
    assert served(spark, view) == after_run
    assert before.where("dim_value = 'M'").first().total_count == 3  # a reader from before the handover goes on
    view.take_over(spark, run_time)
    assert served(spark, view) == after_run
    # A copy of a counted message, a late one from before the run, and a new one; then another process goes on.
    land(spark, scratch, view, [message(1, 0), message(5, 10), message(6, 50)])
    assert served(spark, view)["M"] == (5, Decimal("5.00"), 2)
    view = ServingView(f"{scratch}/view")
    os.makedirs(f"{scratch}/view/runs/version=9")  # what a failed run leaves
    assert served(spark, view)["M"] == (5, Decimal("5.00"), 2)
    view.take_over(spark, T0 + dt.timedelta(hours=1))
    assert served(spark, view)["M"] == (5, Decimal("5.00"), 5)


def test_totals_of_covered_micro_batches_go(spark, scratch):
    view = ServingView(f"{scratch}/view")
    for n in range(3):
        land(spark, scratch, view, [message(n, n)])
        view.take_over(spark, T0 + dt.timedelta(minutes=n + 1))
    assert view.stream.committed_versions(spark) == [2]
    assert served(spark, view) == {"M": (3, Decimal("3.00"), 3)}
