import random

import plain
import pytest

from cardflow.llm.graph import components


@pytest.mark.parametrize("task_links", [10, 10_000])
def test_components_equal_a_plain_search(spark, task_links):
    """A chain, a star, a dense group, pairs, repeated links and one of a node with itself."""
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(a, b) for a in range(200, 212) for b in range(200, a)]
    links += [(i, i + 1) for i in range(300, 320, 2)] + [(7, 8)] * 3 + [(400, 400)]
    links = [link if draw.random() < 0.5 else link[::-1] for link in links]
    draw.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b", task_links).collect()}
    nodes = {n for link in links for n in link} - {400}
    assert got == {n: c for n, c in plain.components(links, nodes | {400}).items() if n != 400}


def test_no_links_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
