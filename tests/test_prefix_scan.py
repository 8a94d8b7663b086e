"""The distributed prefix maximum against a direct computation."""

import random

import pytest

from cardflow.operators.reports import max_before


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_max_before_matches_brute_force(spark, partitions):
    rng = random.Random(partitions)
    # Keys repeat (several rows share an arrival time) and one key is hot.
    rows = [(rng.randrange(0, 200), rng.randrange(-1000, 1000)) for _ in range(600)]
    rows += [(77, rng.randrange(-1000, 1000)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.before for r in max_before(df, partitions).collect()}
    keys = sorted({k for k, _ in rows})
    expected = {}
    for key in keys:
        earlier = [v for k, v in rows if k < key]
        expected[key] = max(earlier) if earlier else None
    assert got == expected
