"""Streaming jobs over the response capture.

The capture (``page_responses``) is read as a file stream; its files may arrive in any
order, and rows may be logged long after their response arrived. No job therefore
depends on event time to finish or to drop anything.

Capture copies share a ``response_id`` and are identical. Every job keeps a ledger of
the responses it has taken, one folder per micro-batch beside its checkpoint, and
skips those that an earlier batch took. A batch replayed after a failure looks only
at earlier batches and overwrites its own folders, so a restart neither
loses nor repeats a response.

Window and run totals are partial per-batch results that add up when read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagewise.functions import status as S
from pagewise.operators import responses as P
from pagewise.plans import quality as Q
from pagewise.sources import capture as C

ERROR_WINDOW = "10 minutes"
ALERT_WINDOW = "30 minutes"
ALERT_SLIDE = "10 minutes"
ALERT_THRESHOLD = 3


def capture_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_trigger: int = 1000) -> DataFrame:
    """Parquet files of ``source`` (a folder, or a pattern) as a stream, ``files_per_trigger`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def _new_responses(batch: DataFrame, batch_id: int, checkpoint: str) -> DataFrame:
    """Rows of responses that no earlier micro-batch took, one for each; enters them in the ledger."""
    ledger = f"{checkpoint.rstrip('/')}/responses"
    new = batch.dropDuplicates(["response_id"])
    if batch_id > 0:
        # copies arrived at the same time, so only that span of the ledger is read; a day more covers clock changes
        day = F.expr("interval 1 day")
        span = batch.agg((F.min("received_at") - day).alias("low"), (F.max("received_at") + day).alias("high")).first()
        known = batch.sparkSession.read.parquet(ledger).filter(F.col("batch_id") < batch_id)
        known = known.filter(F.col("received_at").isNull() | F.col("received_at").between(F.lit(span["low"]), F.lit(span["high"])))
        taken = known.select(F.col("response_id").alias("taken"))
        new = new.join(taken, F.col("response_id").eqNullSafe(F.col("taken")), "left_anti")
    new.select("response_id", "received_at").write.mode("overwrite").parquet(_batch_folder(ledger, batch_id))
    return new


def _batch_folder(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def _start(df: DataFrame, name: str, checkpoint: str, available_now: bool) -> Any:
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


# ---------------------------------------------------------------- records


def land_records(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land each unnested record of the stream in the Parquet table ``out`` exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        facts = Q.unnest_texts(Q.ok_parsed(_new_responses(batch, batch_id, checkpoint)))
        Q.explode_texts(facts).write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    return _start(stream, "land_records", checkpoint, available_now).foreachBatch(write).start()


def read_landed_records(spark: SparkSession, out: str) -> DataFrame:
    """The records landed by :func:`land_records`."""
    return spark.read.parquet(out).drop("batch_id")


# ---------------------------------------------------------------- window counts


def error_rate_windows(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Responses and errors per endpoint and ten-minute window, as additive per-batch counts in ``out``."""
    facts = stream.select("response_id", "endpoint_id", "received_at", "status_code")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = _new_responses(batch, batch_id, checkpoint)
        counts = new.groupBy(F.window("received_at", ERROR_WINDOW).start.alias("window_start"), "endpoint_id").agg(
            F.count("*").alias("responses"), F.count_if(F.col("status_code") >= 400).alias("errors")
        )
        counts.write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    return _start(facts, "error_rate_windows", checkpoint, available_now).foreachBatch(write).start()


def read_error_rate_windows(spark: SparkSession, out: str) -> DataFrame:
    """Window totals: the per-batch counts summed."""
    parts = spark.read.parquet(out)
    return parts.groupBy("window_start", "endpoint_id").agg(
        F.sum("responses").cast("bigint").alias("responses"), F.sum("errors").cast("bigint").alias("errors")
    )


def token_error_alerts(
    stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
    threshold: int = ALERT_THRESHOLD, notify: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Alert once when an endpoint has ``threshold`` token-expired responses in a sliding 30-minute window.

    ``out`` gets ``counts``, additive counts per batch, and ``alerts``, one row per window and endpoint, written by the
    batch that reached the threshold, with the count at that time. A batch replayed after a failure looks
    only at alerts of earlier batches and replaces its own, so a restart neither loses nor repeats one.
    ``notify`` gets each batch's new alerts after they are written; it may get those of a replayed batch again.
    """
    parsed = P.with_parsed_body(stream)
    expired = parsed.filter(S.is_token_error(F.col("status_code"), F.col("is_object"), F.col("body_json")))
    facts = expired.select("response_id", "endpoint_id", "received_at")
    counts_table, alerts_table = f"{out.rstrip('/')}/counts", f"{out.rstrip('/')}/alerts"
    alert = ["window_start", "window_end", "endpoint_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        w = F.window("received_at", ALERT_WINDOW, ALERT_SLIDE)
        new = _new_responses(batch, batch_id, checkpoint)
        counts = new.groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "endpoint_id").agg(F.count("*").alias("token_errors"))
        counts.write.mode("overwrite").parquet(_batch_folder(counts_table, batch_id))
        # only windows that this batch added to can have reached the threshold
        touched = spark.read.parquet(_batch_folder(counts_table, batch_id)).select(*alert)
        known = spark.read.parquet(counts_table).filter(F.col("batch_id") <= batch_id).join(touched, alert, "left_semi")
        due = known.groupBy(*alert).agg(F.sum("token_errors").alias("token_errors")).filter(F.col("token_errors") >= threshold)
        if batch_id > 0:
            sent = spark.read.parquet(alerts_table).filter(F.col("batch_id") < batch_id)
            due = due.join(sent, alert, "left_anti")
        due.write.mode("overwrite").parquet(_batch_folder(alerts_table, batch_id))
        if notify:
            notify(spark.read.parquet(_batch_folder(alerts_table, batch_id)))

    return _start(facts, "token_error_alerts", checkpoint, available_now).foreachBatch(write).start()


def read_token_error_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts sent, with the window's token-expired responses up to now."""
    alert = ["window_start", "window_end", "endpoint_id"]
    sent = spark.read.parquet(f"{out.rstrip('/')}/alerts").select(*alert)
    counts = spark.read.parquet(f"{out.rstrip('/')}/counts").join(sent.distinct(), alert, "left_semi")
    totals = counts.groupBy(*alert).agg(F.sum("token_errors").cast("bigint").alias("token_errors"))
    # an alert sent twice would show twice
    return sent.join(totals, alert)


# ---------------------------------------------------------------- run progress


def run_progress(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """What each micro-batch adds to the progress of its runs, by run and page, in ``out``."""
    parsed = P.with_parsed_body(stream)
    facts = parsed.select(
        "run_id", "response_id", "page", "received_at",
        S.is_ok(F.col("status_code")).alias("ok"),
        (P.outcome_col() == F.lit(S.FATAL)).alias("fatal"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = _new_responses(batch, batch_id, checkpoint).groupBy("run_id", "page").agg(
            F.count("*").alias("responses"),
            F.coalesce(F.bool_or("ok"), F.lit(False)).alias("ok"),
            F.coalesce(F.bool_or("fatal"), F.lit(False)).alias("fatal"),
            F.max("received_at").alias("last_received_at"),
        )
        parts.write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    return _start(facts, "run_progress", checkpoint, available_now).foreachBatch(write).start()


def read_run_progress(spark: SparkSession, out: str) -> DataFrame:
    """Current progress of every run: its responses, ok pages, failure and last receipt over all batches."""
    ok_page = F.when(F.col("ok"), F.col("page"))
    pages = spark.read.parquet(out).groupBy("run_id", "page").agg(
        F.sum("responses").alias("responses"), F.bool_or("ok").alias("ok"), F.bool_or("fatal").alias("fatal"), F.max("last_received_at").alias("last_received_at")
    )
    return pages.groupBy("run_id").agg(
        F.sum("responses").cast("long").alias("responses"),
        F.count(ok_page).cast("int").alias("ok_pages"),
        F.max(ok_page).cast("int").alias("last_ok_page"),
        F.bool_or("fatal").alias("failed"),
        F.max("last_received_at").alias("last_received_at"),
    )


# ---------------------------------------------------------------- whole-capture runs


def stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (output, checkpoint) pair under the session's ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster before running this job")
    run = f"{base.rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"
    return f"{run}/out", f"{run}/checkpoint"


Job = Callable[[DataFrame, str, str, bool], StreamingQuery]
Reader = Callable[[SparkSession, str], DataFrame]


def run_over_capture(spark: SparkSession, folder: str, name: str, job: Job, reader: Reader) -> DataFrame:
    """Stream the whole capture of ``folder`` through ``job`` until it is drained, then read the result."""
    schema = C.read(spark, folder, "page_responses").schema
    out, checkpoint = stream_folders(spark, name)
    # as a pattern, the path may name one file as well as a folder of many
    stream = capture_stream(spark, f"{folder.rstrip('/')}/page_responses.parque[t]", schema)
    query = job(stream, out, checkpoint, True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return reader(spark, out)


def response_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Records landed from the capture read as a stream; equal to envelope_unnest over the table."""
    return run_over_capture(spark, folder, "response_stream_ingest", land_records, read_landed_records).select(
        "response_id", "page", "source_key", "pos", "record"
    )


def error_rate_stream_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and errors per endpoint and ten-minute window, computed from the capture stream."""
    return run_over_capture(spark, folder, "error_rate_stream_windows", error_rate_windows, read_error_rate_windows)


def token_error_stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of 30 minutes, every 10, in which an endpoint returned three or more token-expired responses."""
    return run_over_capture(spark, folder, "token_error_stream_alerts", token_error_alerts, read_token_error_alerts).select(
        "window_start", "window_end", "endpoint_id", "token_errors"
    )


def run_progress_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-run progress state after the whole capture has streamed."""
    return run_over_capture(spark, folder, "run_progress_stream", run_progress, read_run_progress)
