"""Each report equals its reference DuckDB statement on the sf0.01 tables and on the odd tables."""

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import pytest

from pagewise.plans import goals, roster
DOUBLE_COLUMNS = {"goal_state_upsert": ("current_score",), "goals_paged_ingest": ("current_score",)}


def folders():
    root = Path(os.environ["TEST_DATA_DIR"])
    return [str(root / "sf0.01"), str(root / "odd")]


CAPTURE_SCHEMA = (
    "response_id bigint, run_id bigint, endpoint_id bigint, institution_id bigint, page int, page_size int, "
    "attempt int, login_id bigint, http_method string, requested_at timestamp, received_at timestamp, "
    "logged_at timestamp, status_code int, reason string, headers array<struct<name:string,value:string>>, body string"
)
LONG_GOAL = '{"totalPages": 1, "page": 1, "goals": [{"id": 7, "studentId": 3, "currentScore": 12345678901234567890.123456789, "x": 0.1}]}'


def write_capture(spark, folder, body):
    """A one-response capture of a goals read, with its run, endpoint and an empty archive."""
    ts = dt.datetime(2026, 9, 1, 12, 0, 0)
    rows = [(1, 1, 1, 1, 1, 1, 1, 1, "GET", ts, ts, ts, 200, "OK", [], body)]
    spark.createDataFrame(rows, CAPTURE_SCHEMA).write.parquet(str(folder / "page_responses.parquet"))
    spark.createDataFrame([(1, 1, None, ts, None, None, "schedule", "w1")],
                          "run_id bigint, endpoint_id bigint, institution_id bigint, started_at timestamp, pagination string, "
                          "resumes_run_id bigint, trigger_kind string, worker string").write.parquet(str(folder / "fetch_runs.parquet"))
    spark.createDataFrame([(1, "goals_all", "GET", "https://api.example.test/goals", "{}", None, None, "t", None, 1, True)],
                          "endpoint_id bigint, name string, http_method string, url_template string, pagination string, "
                          "header_json string, body string, token string, parameterized_by string, concurrency int, "
                          "enabled boolean").write.parquet(str(folder / "api_endpoints.parquet"))
    spark.createDataFrame([], "archive_id bigint, batch_id bigint, landed_at timestamp, entity string, record string") \
        .write.parquet(str(folder / "record_archive.parquet"))


def test_goal_scores_keep_long_decimals_exactly(spark, tmp_path):
    write_capture(spark, tmp_path, LONG_GOAL)
    out = roster.goal_state_upsert(spark, str(tmp_path)).collect()
    assert [(r.goal_id, r.student_id, r.current_score) for r in out] == [(7, 3, Decimal("12345678901234567890.123456789"))]
