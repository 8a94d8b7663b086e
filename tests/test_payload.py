"""Payload decoding against a plain-Python decoder, on made-up and on table payloads."""

import decimal
import json
import re

import pytest
from pyspark.sql import functions as F

from cardflow.functions.payload import decode_payload, is_object_text, reject_reason
from cardflow.operators.transactions import decode_messages
from cardflow.schemas import WIRE_FIELDS

# Payloads made up for the test: clean, dirty and undecodable shapes.
EDGE_PAYLOADS = [
    '{"amount":57.54,"merchant":"Copper Ridge Bistro","cardType":"VISA","status":"5","transactionId":""}',
    '{"amount":"1.505","merchant":"A&B","TransactionId":"wrong-case"}',
    '{"amount":12.345,"merchant":"Jo\'s","extra":{"nested":[1,2,{"x":"}"}]}}',
    '{"amount":-0.005,"country":"NA"}',
    '{"amount":45727,"country":null}',
    '{"amount":"abc"}',
    '{"amount":" 5"}',
    '{"amount":true}',
    '{"amount":1e5}',
    '{"merchant":"Caf\\u00e9 \\"Lumi\\u00e8re\\"","cardType":"visa "}',
    '  {"status":"05"}  ',
    '{"status":"x"} trailing',
    '{"a":1}{"b":2}',
    '{"a":1}]',
    '{"a":"}"} x',
    '{"a":1},{"b":2}',
    '{"transactionId":',
    "[]",
    "[{\"a\":1}]",
    "null",
    "5",
    '"text"',
    "",
    "   ",
    "plain text",
    None,
    "{}",
    "{'merchant':'x'}",
    '{"amount":NaN}',
    '{"amount":1234567890123456.78}',
    '{"amount":9999999999999999.99}',
    '{"amount":"1.5E3"}',
    '{"amount":"5.00\n"}',
    '{"a":' * 60 + "1" + "}" * 60,
]


def not_json(name):
    raise ValueError(name)


def python_decode(v):
    if v is None:
        return None
    try:
        obj = json.loads(v, parse_float=decimal.Decimal, parse_constant=not_json)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for key, name in WIRE_FIELDS:
        x = obj.get(key)
        if name == "amount":
            out[name] = python_amount(x)
        else:
            # A text field holding another JSON type keeps that value's JSON text.
            out[name] = x if isinstance(x, str) or x is None else JsonText(x)
    return out


class JsonText:
    """Expected JSON text for a non-string value, compared by the value it encodes (fractions as doubles)."""

    def __init__(self, value):
        self.value = value

    def __eq__(self, other):
        return isinstance(other, str) and json.loads(other) == json.loads(json.dumps(self.value, default=float))

    def __repr__(self):
        return f"JsonText({self.value!r})"


def python_amount(x):
    cents = decimal.Decimal("0.01")
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, decimal.Decimal)):
        return decimal.Decimal(x).quantize(cents, rounding=decimal.ROUND_HALF_UP)
    if isinstance(x, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", x):
        return decimal.Decimal(x).quantize(cents, rounding=decimal.ROUND_HALF_UP)
    return None


def assert_same_decoding(rows):
    for row in rows:
        expected = python_decode(row["value"])
        assert row["decodable"] == (expected is not None), row["value"]
        for _, name in WIRE_FIELDS:
            got = row[name]
            want = expected[name] if expected else None
            assert want == got, (row["value"], name, got, want)


def test_made_up_payloads(spark):
    df = spark.createDataFrame([(v,) for v in EDGE_PAYLOADS], "value string")
    rows = [r.asDict() for r in df.select("value", decode_payload(F.col("value")).alias("d")).select("value", "d.*").collect()]
    assert_same_decoding(rows)


def test_decode_messages_matches_column_form(spark):
    df = spark.createDataFrame([(v,) for v in EDGE_PAYLOADS], "value string")
    rows = [r.asDict() for r in decode_messages(df).collect()]
    assert_same_decoding(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_table_payloads(spark, data_dir, folder):
    msgs = spark.read.parquet(f"{data_dir}/{folder}/tx_messages.parquet")
    assert_same_decoding([r.asDict() for r in decode_messages(msgs).collect()])


def test_reject_reasons(spark):
    cases = {
        None: "missing",
        "": "missing",
        "  ": "missing",
        "null": "not_object",
        "[1, 2]": "not_object",
        "5": "not_object",
        '"s"': "not_object",
        '[{"a":1,"a":2}]': "not_object",
        "[" * 50 + "]" * 50: "not_object",
        '"\\x"': "malformed",
        "[] x": "malformed",
        '{"a":1} x': "malformed",
        '{"a":': "malformed",
        "plain text": "malformed",
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r["value"]: r["reason"] for r in df.select("value", reject_reason(F.col("value")).alias("reason")).collect()}
    assert got == cases


@pytest.mark.parametrize(
    ("sent", "kept"),
    [("0.10", "0.1"), ("12345678901234567890.0", "1.2345678901234567E19"), ("12345678901234567890", "12345678901234567890"), ('"0.10"', "0.10"), ("true", "true")],
)
def test_unquoted_values_in_text_fields(spark, sent, kept):
    """Whole numbers keep their digits; fractions are kept as doubles, in their shortest form."""
    rows = spark.createDataFrame([(f'{{"transactionId":{sent}}}',)], "value string")
    assert decode_messages(rows).first().transaction_id == kept


def test_object_text(spark):
    # Made-up payloads, some of them broken on purpose.
    cases = {
        '{"a":1}': True,
        ' \t\r\n{"a":\n1}\n ': True,
        '{"a":"é😀"}': True,
        '{"a":{"b":1}}': True,
        '{"a":"}"}': True,
        '{"a":1} {"b":2}': False,
        '{"a":1}}': False,
        '{"a":1} x': False,
        '{"a":1}\x0b': False,
        "\u00a0{}": False,
        "}{": False,
        "{": False,
        "": False,
        None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    assert {r.value: r.ok for r in df.select("value", is_object_text(F.col("value")).alias("ok")).collect()} == cases


def test_flat_payloads_are_told_by_one_pattern(spark):
    """Trimming and searching for brackets cost more than reading the JSON; flat payloads need neither."""
    df = spark.createDataFrame([("{}",)], "value string").select(is_object_text(F.col("value")))
    plan = df._jdf.queryExecution().optimizedPlan().expressions().toString()
    assert plan.index("RLIKE") < plan.index("trim(")
