"""Streaming landing over the capture: every record exactly once, across a restart, equal to the batch job."""

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pagewise.streaming import capture as stream


def _odd_capture():
    return Path(os.environ["TEST_DATA_DIR"]) / "odd" / "page_responses.parquet"


def _write_chunks(table, folder: Path, first: int, parts: int, total: int):
    """Write rows ``first`` to the end of chunk ``parts`` of ``total`` logged_at-ordered chunks, one file each."""
    n = table.num_rows
    for i in range(first, parts):
        lo, hi = n * i // total, n * (i + 1) // total
        pq.write_table(table.slice(lo, hi - lo), folder / f"part-{i:03d}.parquet")


def _rows(df):
    return Counter(tuple(r) for r in df.select("response_id", "page", "source_key", "pos", "record").collect())


def test_files_in_any_order_equal_one_file(spark, tmp_path, monkeypatch):
    table = pq.read_table(_odd_capture())
    src = tmp_path / "page_responses.parquet"
    src.mkdir()
    for i in range(3):  # every file spans the whole time of the capture, the latest rows first
        pq.write_table(table.take(list(range(table.num_rows - 1 - i, -1, -3))), src / f"part-{i}.parquet")
    one_file_a_batch = stream.capture_stream
    monkeypatch.setattr(stream, "capture_stream", lambda *args: one_file_a_batch(*args, files_per_trigger=1))
    for job in (stream.response_stream_ingest, stream.error_rate_stream_windows, stream.token_error_stream_alerts, stream.run_progress_stream):
        whole, parts = (Counter(map(tuple, job(spark, str(folder)).collect())) for folder in (_odd_capture().parent, tmp_path))
        assert parts == whole, job.__name__


def test_alerts_are_sent_once_across_batches_and_restarts(spark, tmp_path):
    """Made-up token errors that reach the threshold over several files, some delivered again, with a restart in between."""
    src = tmp_path / "capture"
    src.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    schema = "response_id long, endpoint_id long, received_at timestamp, status_code int, body string"
    error = '{"message": "Token error"}'
    at = lambda minute: dt.datetime(2026, 9, 1, 12, minute)
    files = [
        [(1, 1, at(5), 500, error), (2, 1, at(6), 500, error), (3, 2, at(5), 500, error)],
        [(2, 1, at(6), 500, error), (4, 1, at(7), 500, '{"message": "other"}')],  # a copy, and another error
        [(5, 1, at(12), 500, error), (6, 2, at(50), 500, error)],
        [(7, 1, at(8), 500, error), (5, 1, at(12), 500, error)],
    ]
    notified = []

    def run(new):
        for i in new:
            pq.write_table(pa.Table.from_pylist([dict(zip(("response_id", "endpoint_id", "received_at", "status_code", "body"), r)) for r in files[i]],
                           pa.schema([("response_id", pa.int64()), ("endpoint_id", pa.int64()), ("received_at", pa.timestamp("us", "UTC")), ("status_code", pa.int32()), ("body", pa.string())])), src / f"part-{i}.parquet")
        source = stream.capture_stream(spark, str(src), spark.createDataFrame([], schema).schema, files_per_trigger=1)
        stream.token_error_alerts(source, out, checkpoint, notify=lambda df: notified.append({r.window_start: r.token_errors for r in df.collect()})).awaitTermination()
        return {(r.window_start, r.endpoint_id): r.token_errors for r in stream.read_token_error_alerts(spark, out).collect()}

    assert run([0, 1]) == {}
    # windows from 11:50 and 12:00 hold minutes 5, 6 and 12; that from 11:40 does not hold minute 12
    assert run([2]) == {(dt.datetime(2026, 9, 1, 11, 50), 1): 3, (at(0), 1): 3}
    last = run([3])
    assert last == {(dt.datetime(2026, 9, 1, 11, 40), 1): 3, (dt.datetime(2026, 9, 1, 11, 50), 1): 4, (at(0), 1): 4}
    assert [len(x) for x in notified] == [0, 0, 2, 1]
    assert stream.read_token_error_alerts(spark, out).count() == 3
