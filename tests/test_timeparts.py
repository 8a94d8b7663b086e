"""Event-time parsing, calendar parts, wire rendering and buckets."""

import datetime as dt
import re

from pyspark.sql import functions as F

from cardflow.functions.status import classify_status
from cardflow.functions.timeparts import (
    BUCKET_GRAINS,
    bucket_end,
    bucket_start,
    clock_parts_12h,
    format_wire_date_12h,
    format_wire_date_24h,
    parse_event_time,
)

# Date texts made up for the test, in the shapes the wire carries.
DATE_TEXTS = [
    "2026-03-02 3:4:5", "2026-03-02 12:30:0", "2026-03-02 03:04:05", "2026-03-02T03:04:05",
    "2026-3-2 3:4:5", "2026-03-02 03:04:05.1", "2026-03-02 03:04:05.123456", "2026-03-02 03:04:05.1234567",
    " 2026-03-02 3:4:5 ", "2026-02-29 1:2:3", "2024-02-29 1:2:3", "0000-00-00 0:0:0", "0000-01-01 1:1:1",
    "2026-03-02", "15:04:05", "", "N/A", None, "2026-03-02 24:00:00", "2026-03-02 23:60:00",
    "2026-03-02 23:59:60", "2026-03-02 3:4:5Z", "2026-03-02  3:4:5", "26-03-02 3:4:5",
]


def python_parse(text):
    if text is None:
        return None
    m = re.fullmatch(
        r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,6}))?",
        text.strip(),
    )
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    micros = int((m.group(7) or "").ljust(6, "0") or 0)
    try:
        return dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None


def test_parse_event_time(spark):
    df = spark.createDataFrame([(t,) for t in DATE_TEXTS], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_event_time(F.col("t")).alias("ts")).collect()}
    assert got == {t: python_parse(t) for t in DATE_TEXTS}


def test_status_codes(spark):
    cases = {"1": "REJECTED", "4": "REJECTED", "5": "APPROVED", "6": "APPROVED", "05": "APPROVED", "+7": "APPROVED",
             "-3": "REJECTED", "0": "REJECTED", " 5": None, "5.0": None, "APPROVED": None, "x": None, "": None,
             None: None, "99999999999": None}
    df = spark.createDataFrame([(k,) for k in cases], "code string")
    got = {r["code"]: r["s"] for r in df.select("code", classify_status(F.col("code")).alias("s")).collect()}
    assert got == cases


def test_clock_parts_and_wire_dates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 5, 15, 4, 5, 999),), (dt.datetime(2026, 3, 5, 0, 0, 7),), (dt.datetime(2026, 3, 5, 12, 30, 0),), (None,)],
        "ts timestamp",
    )
    parts = clock_parts_12h(F.col("ts"))
    rows = df.select(
        *[c.alias(n) for n, c in parts.items()],
        format_wire_date_12h(F.col("ts")).alias("w12"),
        format_wire_date_24h(F.col("ts")).alias("w24"),
    ).collect()
    assert [(r.hour, r.second, r.w12, r.w24) for r in rows] == [
        (3, 5, "2026-03-05 3:4:5", "2026-03-05 15:04:05"),
        (0, 7, "2026-03-05 12:0:7", "2026-03-05 00:00:07"),
        (0, 0, "2026-03-05 12:30:0", "2026-03-05 12:30:00"),
        (None, None, None, None),
    ]


def test_buckets_hold_their_time(spark):
    ts = dt.datetime(2020, 2, 29, 23, 59, 59)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    got = {}
    for grain in BUCKET_GRAINS:
        start = bucket_start(F.col("ts"), grain)
        row = df.select(start.alias("s"), bucket_end(start, grain).alias("e")).first()
        got[grain] = (row.s, row.e)
    assert got == {
        "m": (dt.datetime(2020, 2, 29, 23, 59), dt.datetime(2020, 3, 1)),
        "H": (dt.datetime(2020, 2, 29, 23), dt.datetime(2020, 3, 1)),
        "D": (dt.datetime(2020, 2, 29), dt.datetime(2020, 3, 1)),
        "M": (dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1)),
        "Y": (dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)),
    }
