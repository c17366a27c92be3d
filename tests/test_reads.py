"""Whole reads against plain rewrites of their rules, on captures with odd rows and on a made-up restart chain."""

import datetime as dt
import json
import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagewise.operators import graph
from pagewise.plans import config, runs

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_number(x):
    if isinstance(x, int) and not isinstance(x, bool):
        return x
    return int(x) if isinstance(x, str) and x.isascii() and x.isdigit() else None


def start_page(pagination):
    try:
        found = json.loads(pagination or "{}")
    except ValueError:
        return 1
    page = whole_number(found.get("page")) if isinstance(found, dict) else None
    return 1 if page is None else page


@pytest.fixture(scope="module")
def facts(spark, folder):
    """Runs by id, outcomes by run, and distinct ok paged responses by run."""
    every = {r.run_id: r for r in table(spark, folder, "fetch_runs").collect()}
    outcomes = {r.run_id: r for r in runs.run_outcome_report(spark, folder).collect()}
    responses = defaultdict(dict)
    for r in table(spark, folder, "page_responses").filter("status_code < 400 and page is not null").collect():
        responses[r.run_id][r.response_id] = r
    return every, outcomes, responses


def latest(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.requested_at, r.response_id)):
        found[r.page] = r
    return found


def test_chain_members_carry_the_least_limit(spark):
    links = [(i, i - 1 if i % 40 else None, 100 + i * 7 % 40) for i in range(120)]
    df = spark.createDataFrame(links, "run long, parent long, page int")
    heads = [39, 5, 40, 119]
    found = {(r.head, r.run): r.page for r in graph.chain_members(df.filter(F.col("run").isin(heads)), df, "run", "parent", "page").collect()}
    expected = {}
    for head in heads:
        at, low = head, None
        while at is not None:
            expected[head, at] = low
            low = min(x for x in (low, links[at][2]) if x is not None)
            at = links[at][1]
    assert found == expected
