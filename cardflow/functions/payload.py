"""Column expressions that decode and encode wire payloads.

Everything here is a built-in Spark expression, so decoding runs inside
whole-stage code generation with no Python on the data path.

A payload is decodable when its text is exactly one JSON object. Spark's JSON
reader catches invalid text and non-object values through its corrupt-record
column, but it stops reading after the first complete value, so text that
follows the object is checked separately: string literals are masked, and the
remaining brackets must form one group that closes at the last character.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.schemas import AMOUNT_TYPE, WIRE_FIELDS

_CORRUPT = "_corrupt_payload"

# Wire fields are read as text, so an unexpected JSON type never voids the row. The
# amount is read as a variant, which keeps decimals exact and numbers apart from text.
_PARSE_SCHEMA = T.StructType(
    [T.StructField(key, T.VariantType() if name == "amount" else T.StringType()) for key, name in WIRE_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **_STRICT}

# JSON white space (RFC 8259 section 2).
JSON_WHITESPACE = " \t\n\r"
# One '{' and one '}', with nothing but white space around them.
_FLAT_OBJECT = rf"^[{JSON_WHITESPACE}]*\{{[^{{}}]*\}}[{JSON_WHITESPACE}]*\z"
# A plain decimal number as text.
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _is_one_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value, however deeply nested.

    Put into an array before its own digest, it is one value if the array has two
    elements and the digest is the second.
    """
    digest = F.md5(text.cast("binary"))
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), T.ArrayType(T.StringType()), _STRICT)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, 1) == digest), F.lit(False))


def _amount(value: Column) -> Column:
    """A JSON amount as DECIMAL(18,2), rounding half up; anything but a number, or one as text, gives null."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    number = F.try_variant_get(value, "$", AMOUNT_TYPE.simpleString())
    return F.when(kind == "STRING", F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(AMOUNT_TYPE))).when(
        kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), number
    )


def parse_payload(value: Column) -> Column:
    """Spark's JSON reading of a payload: the wire fields as text plus the corrupt-record column."""
    return F.from_json(value, _PARSE_SCHEMA, _PARSE_OPTIONS)


def is_object_text(value: Column) -> Column:
    """True when the text, trimmed of JSON white space, starts an object that closes at its end.

    Together with a clean JSON parse this means the text is exactly one JSON
    object. Most payloads hold a single '{' and a single '}', and then the
    object that starts the text ends it: one pass over the text tells. Only the
    others pay for trimming and the full check of what follows the object.
    """
    trimmed = F.trim(value, F.lit(JSON_WHITESPACE))
    shape = trimmed.startswith("{") & trimmed.endswith("}")
    # The full check sits in the last branch so that it runs only for the rows
    # that reach it (shared parts of an OR would be computed for every row).
    return (
        F.when(value.rlike(_FLAT_OBJECT), F.lit(True))
        .when(~shape, F.lit(False))
        .otherwise(_is_one_json_value(value))
    )


def is_decodable(value: Column, parsed: Column, object_text: Column) -> Column:
    """A payload decodes when it parses cleanly and its text is exactly one object."""
    return value.isNotNull() & parsed.isNotNull() & parsed.getField(_CORRUPT).isNull() & object_text


def payload_fields(field: Callable[[str], Column], decodable: Column) -> list[Column]:
    """The eight wire fields, all null when the payload is not decodable.

    `field(key)` gives the parsed text of a wire key.
    """
    fields = []
    for key, name in WIRE_FIELDS:
        raw = field(key)
        typed = _amount(raw) if name == "amount" else raw
        fields.append(F.when(decodable, typed).alias(name))
    return fields


def decode_payload(value: Column) -> Column:
    """Decode a payload column into a struct of `decodable` plus the eight wire fields.

    Keys match exactly (case-sensitive), unknown keys are ignored, a missing key
    or JSON null gives null, and text values are kept exactly as sent. When the
    payload is not one JSON object, `decodable` is false and every field is null.
    For whole tables, `cardflow.operators.transactions.decode_messages` parses
    each payload once and is the faster form.
    """
    parsed = parse_payload(value)
    decodable = is_decodable(value, parsed, is_object_text(value))
    return F.struct(decodable.alias("decodable"), *payload_fields(parsed.getField, decodable))


# White space as Java regular expressions define \\s.
WHITESPACE = " \t\n\x0b\f\r"

def reject_reason(value: Column) -> Column:
    """Why an undecodable payload was rejected: missing, not_object or malformed.

    Only meaningful for payloads that `decode_payload` marks not decodable.
    """
    other = ~F.ltrim(value, F.lit(JSON_WHITESPACE)).startswith("{") & _is_one_json_value(value)
    return (
        F.when(value.isNull() | (F.trim(value, F.lit(WHITESPACE)) == ""), F.lit("missing"))
        .when(other, F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def encode_payload(
    transaction_id: Column,
    merchant: Column,
    card_number: Column,
    card_type: Column,
    status_code: Column,
    country: Column,
    transaction_date: Column,
    amount: Column,
) -> Column:
    """Render decoded fields as a wire payload; null fields are left out.

    The amount becomes a JSON number (a DECIMAL renders without exponent or
    quotes), so decoding the payload again gives back the same values.
    """
    return F.to_json(
        F.struct(
            amount.alias("amount"),
            merchant.alias("merchant"),
            card_number.alias("cardNumber"),
            card_type.alias("cardType"),
            transaction_date.alias("transactionDate"),
            status_code.alias("status"),
            transaction_id.alias("transactionId"),
            country.alias("country"),
        ),
        {"ignoreNullFields": "true"},
    )
