"""Ten made-up messages with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cardflow.operators.rollups import hour_of_day_rollup
from cardflow.operators.staging import staged_transactions
from cardflow.operators.transactions import transaction_details
from cardflow.plans.streams import speed_rollup_card_type
from cardflow.schemas import MESSAGE_SCHEMA

PAYLOADS = [
    '{"transactionId":"","merchant":"A&B","cardNumber":"CARD-1","cardType":"VISA","status":"5","country":"US","amount":10.10,"transactionDate":"2020-02-29 3:4:5"}',
    '{"transactionId":"","merchant":"A&B","cardNumber":"CARD-1","cardType":"VISA","status":"5","country":"US","amount":10.10,"transactionDate":"2020-02-29 3:4:5"}',
    '{"transactionId":"t2","merchant":"Jo\'s","cardNumber":"CARD-2","cardType":"VISA","status":"4","country":"NA","amount":20,"transactionDate":"2020-02-29 03:05:00"}',
    '{"transactionId":"t3","merchant":"Jo\'s","cardNumber":"CARD-3","cardType":"DISCOVER","status":"6","country":"NA","amount":"1.50","transactionDate":"2020-02-29 15:04:59.999","extra":1}',
    '{"transactionId":"t4","merchant":"A&B","cardNumber":"CARD-4","status":"1","country":"US","amount":7.25,"transactionDate":"2020-02-29 15:30:00"}',
    '{"transactionId":"t5","merchant":"A&B","cardNumber":"CARD-1","cardType":"VISA","status":"x","country":"US","amount":99999.99,"transactionDate":"2020-03-01 3:59:59"}',
    '{"transactionId":"t6","merchant":"Jo\'s","cardNumber":"CARD-3","cardType":"DISCOVER","status":"5","country":"NA","transactionDate":"2020-03-01 12:0:0"}',
    '{"transactionId":"t7","merchant":"A&B","cardNumber":"CARD-2","cardType":"VISA","status":"2","country":"US","amount":3.00,"transactionDate":"15:04:05"}',
    '{"transactionId":',
    None,
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [("tx", 0, i, dt.datetime(2020, 3, 2, 0, 0, i), payload) for i, payload in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_details(messages):
    found = {r.id: (r.event_time and str(r.event_time), r.status, r.amount and str(r.amount)) for r in transaction_details(messages).collect()}
    assert found == {
        "tx:0:0": ("2020-02-29 03:04:05", "APPROVED", "10.10"),
        "tx:0:1": ("2020-02-29 03:04:05", "APPROVED", "10.10"),
        "t2": ("2020-02-29 03:05:00", "REJECTED", "20.00"),
        "t3": ("2020-02-29 15:04:59.999000", "APPROVED", "1.50"),
        "t4": ("2020-02-29 15:30:00", "REJECTED", "7.25"),
        "t5": ("2020-03-01 03:59:59", None, "99999.99"),
        "t6": ("2020-03-01 12:00:00", "APPROVED", None),
        "t7": (None, "REJECTED", "3.00"),
    }


def test_batch_rollup(messages):
    lines = messages.selectExpr("'tx/20-03-02/landed' file_path", "cast(offset + 1 as int) line_no", "value line")
    found = hour_of_day_rollup(staged_transactions(lines), "card_type").collect()
    assert {(r.card_type, r.hour): (r.total_count, r.total_sum) for r in found} == {
        ("VISA", 3): (4, Decimal("100040.19")),
        ("VISA", None): (1, Decimal("3.00")),
        ("DISCOVER", 12): (1, None),
        ("DISCOVER", 15): (1, Decimal("1.50")),
        (None, 15): (0, Decimal("7.25")),
    }


def test_streamed_rollup(spark, messages, scratch):
    messages.coalesce(1).write.parquet(f"{scratch}/tx_messages.parquet")
    found = speed_rollup_card_type(spark, scratch).collect()
    assert {(str(r.window_start), r.card_type): (r.total_count, r.total_sum) for r in found} == {
        ("2020-02-29 03:04:00", "VISA"): (2, Decimal("20.20")),
        ("2020-02-29 03:05:00", "VISA"): (1, Decimal("20.00")),
        ("2020-02-29 15:04:00", "DISCOVER"): (1, Decimal("1.50")),
        ("2020-02-29 15:30:00", None): (0, Decimal("7.25")),
        ("2020-03-01 03:59:00", "VISA"): (1, Decimal("99999.99")),
        ("2020-03-01 12:00:00", "DISCOVER"): (1, None),
    }
