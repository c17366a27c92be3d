"""Operators over RESPONSE tables (one row per captured HTTP response).

A RESPONSE row carries at least ``response_id``, ``run_id``, ``page``,
``status_code`` and ``body``. Capture may deliver a response twice with
identical content, so most jobs start from :func:`distinct_responses`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions import status as S
from pagewise.operators.graph import checkpoint_ready


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id; copies are identical, so any copy may stay."""
    return responses.dropDuplicates(["response_id"])


def with_parsed_body(responses: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``body_json`` (VARIANT, NULL if invalid), ``is_object`` and ``is_array``."""
    return (
        J.with_parsed(responses, body, "body_json")
        .withColumn("is_object", J.is_object_text(F.col(body), F.col("body_json")))
        .withColumn("is_array", J.is_array_text(F.col(body), F.col("body_json")))
    )


def outcome_col() -> Column:
    """Outcome of a parsed response (see ``pagewise.functions.status``)."""
    return S.outcome(F.col("status_code"), F.col("is_object"), F.col("body_json"))


def fails_col() -> Column:
    """The parsed response ends its read."""
    return S.fails_run(F.col("status_code"), F.col("page"), F.col("is_object"), F.col("body_json"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses with their ``outcome``: ok, token_expired, retry or fatal.

    The label is computed before deduplication, so the shuffle moves only
    ids and labels, never bodies.
    """
    labelled = with_parsed_body(responses).select("response_id", "status_code", outcome_col().alias("outcome"))
    return distinct_responses(labelled)


def response_facts(responses: DataFrame, *extra: Column | str) -> DataFrame:
    """Compact per-response facts, deduplicated after extraction.

    Columns: response_id, run_id, endpoint_id, page, requested_at,
    received_at, status_code, ok, outcome, fails, total_pages, plus ``extra``
    expressions evaluated over the parsed body (``body_json``, ``is_object``,
    ``is_array``).
    """
    parsed = with_parsed_body(responses)
    facts = parsed.select(
        "response_id", "run_id", "endpoint_id", "page", "requested_at", "received_at", "status_code",
        S.is_ok(F.col("status_code")).alias("ok"),
        outcome_col().alias("outcome"),
        fails_col().alias("fails"),
        S.total_pages_int(F.col("body_json")).alias("total_pages"),
        *extra,
    )
    return distinct_responses(facts)


def parsed_once(facts: DataFrame) -> DataFrame:
    """``facts`` computed now and kept in the session's checkpoint folder, for jobs that read them in several places.

    Each place asks for other columns, so Spark would parse the bodies anew for every one. It still does in a session
    without ``spark.checkpoint.dir``.
    """
    spark = facts.sparkSession
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        return facts
    checkpoint_ready(spark)
    return facts.checkpoint(eager=True)


def failed_runs(facts: DataFrame) -> DataFrame:
    """run_id and ``failed`` for every run in ``facts`` (partial aggregation per run)."""
    return facts.groupBy("run_id").agg(F.bool_or("fails").alias("failed"))


def run_status(facts: DataFrame) -> DataFrame:
    """Per run: failed, has_ok and complete (an ok response and no failure)."""
    return (
        facts.groupBy("run_id")
        .agg(F.bool_or("fails").alias("failed"), F.bool_or("ok").alias("has_ok"))
        .withColumn("complete", F.col("has_ok") & ~F.col("failed"))
    )


def latest_ok_per_page(facts: DataFrame) -> DataFrame:
    """response_id of the latest ok response (requested_at, then response_id) of each (run_id, page)."""
    return (
        facts.filter(F.col("ok") & F.col("page").isNotNull())
        .groupBy("run_id", "page")
        .agg(F.max(F.struct("requested_at", "response_id")).alias("w"))
        .select("run_id", "page", F.col("w.response_id").alias("response_id"))
    )


def _header_objects(headers: Column) -> Column:
    return F.transform(headers, lambda h: F.to_variant_object(F.create_map(h["name"], h["value"])))


def error_report(responses: DataFrame) -> DataFrame:
    """One JSON error document per distinct response with status 400 or more.

    Layout: ``status`` {reason-phrase, status-code}, then the body's top-level
    keys in their original order when the body is a JSON object (``status``
    and ``headers`` renamed ``body_status`` and ``body_headers``), then
    ``headers`` as single-key objects in order, omitted when there are none.
    """
    failed = distinct_responses(responses.filter(F.col("status_code") >= 400))
    parsed = with_parsed_body(failed)
    keys = F.when(F.col("is_object"), F.json_object_keys("body")).otherwise(F.array().cast("array<string>"))
    values = F.try_variant_get(F.col("body_json"), "$", "map<string,variant>")

    def free_name(name: str) -> Column:
        """``name`` behind one "body_" more than any key of the body has."""
        taken = F.transform(F.filter(keys, lambda k: k.rlike(f"^(body_)*{name}$")), lambda k: F.length(F.regexp_replace(k, f"{name}$", "")) / 5)
        return F.concat(F.repeat(F.lit("body_"), (F.array_max(taken) + 1).cast("int")), F.lit(name))

    renamed = F.transform(
        keys,
        lambda k: F.when(k == "status", free_name("status")).when(k == "headers", free_name("headers")).otherwise(k),
    )
    body_map = F.map_from_arrays(renamed, F.transform(keys, lambda k: F.element_at(values, k)))
    status_obj = F.to_variant_object(
        F.struct(F.col("reason").alias("reason-phrase"), F.col("status_code").alias("status-code"))
    )
    head = F.create_map(F.lit("status"), status_obj)
    has_headers = F.coalesce(F.size("headers"), F.lit(0)) > 0
    tail = F.when(
        has_headers,
        F.create_map(F.lit("headers"), F.to_variant_object(_header_objects(F.col("headers")))),
    ).otherwise(F.create_map().cast("map<string,variant>"))
    doc = F.map_concat(head, body_map, tail)
    return parsed.select("response_id", "status_code", F.to_json(doc).alias("error_json"))
