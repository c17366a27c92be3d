"""Master records, research extracts and completion curves against plain rewrites of their rules."""

import datetime as dt
import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagewise.operators import graph
from pagewise.plans import goals, learners


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def components(pairs):
    """The least node that each node of (node, key) pairs is connected to."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for node, key in pairs:
        root[find(("key", key) if key is not None else ("node", node))] = find(("node", node))
    groups = defaultdict(list)
    for node, _ in pairs:
        groups[find(("node", node))].append(node)
    return {n: min(own) for own in groups.values() for n in own}


def test_components_of_shared_keys(spark):
    """A long chain, a very common key, nodes without keys and repeated pairs."""
    chain = [(i * 7919 % 10007, f"c{k}") for i in range(400) for k in (i, i + 1)]
    pairs = chain + [(20_000 + i, "common") for i in range(300)] + [(30_000, None), (30_001, "alone"), (30_001, "alone"), (20_007, None)]
    found = graph.connected_components(spark.createDataFrame(pairs, "id long, key string"), "id", "key").collect()
    assert {r.id: r.group_id for r in found} == components(pairs) and len(found) == len({n for n, _ in pairs})


def test_pseudonyms_depend_on_the_secret(spark):
    ids = spark.range(5)
    named = lambda secret: [r[0] for r in ids.select(learners.pseudonym(F.col("id"), secret)).collect()]
    assert named(b"one") == named(b"one") and not set(named(b"one")) & set(named(b"two"))
    # without a configured secret, a session keeps the one it drew
    spark.conf.unset(learners.SECRET)
    assert learners.pseudonym_secret(spark) == learners.pseudonym_secret(spark) != b""
    spark.conf.set(learners.SECRET, "configured for this test")
    assert learners.pseudonym_secret(spark) == b"configured for this test"
    spark.conf.unset(learners.SECRET)


def test_curve_counts_open_goals_while_observed(spark):
    """Four goals: done on days 1 and 3, open until day 2 and day 5; one without subject."""
    rows = [("math", 1, True), ("math", 2, False), ("math", 3, True), ("math", 5, False), (None, 0, True)]
    found = goals.completion_curve(spark.createDataFrame(rows, "subject string, day int, done boolean")).collect()
    assert {(r.subject, r.day): (r.at_risk, r.completed, round(r.completed_share, 9)) for r in found} == {
        ("math", 1): (4, 1, 0.25), ("math", 3): (2, 1, 0.625), (None, 0): (1, 1, 1.0)
    }
