"""Generated payloads: decoding agrees with Python's JSON reader on every shape."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from cardflow.operators.transactions import decode_messages
from test_payload import assert_same_decoding

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=12)
scalar = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), text,
                   st.decimals(min_value=-10**5, max_value=10**5, places=3).map(lambda d: float(d)))
value = st.recursive(scalar, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(text, inner, max_size=3)), max_leaves=6)
keys = st.sampled_from(["transactionId", "merchant", "cardNumber", "cardType", "status", "country",
                        "transactionDate", "amount", "TransactionId", "extra"])
payload_obj = st.dictionaries(keys, value, max_size=6)
suffix = st.sampled_from(["", " ", "\n", " x", "}", "]", "{}", ",1", "]}", ' "s"'])


@st.composite
def payloads(draw):
    # Payload texts made up for the test: objects, other JSON values, and text after them.
    kind = draw(st.sampled_from(["object", "object", "object", "value", "cut"]))
    if kind == "value":
        return json.dumps(draw(value))
    body = json.dumps(draw(payload_obj), ensure_ascii=draw(st.booleans()))
    if kind == "cut":
        return body[: draw(st.integers(0, max(0, len(body) - 1)))]
    return body + draw(suffix)


@settings(max_examples=15, deadline=None)
@given(st.lists(payloads(), min_size=1, max_size=40))
def test_generated_payloads(spark, batch):
    df = spark.createDataFrame([(p,) for p in batch], "value string")
    assert_same_decoding([r.asDict() for r in decode_messages(df).collect()])
