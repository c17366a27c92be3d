"""Run-level reports: outcome of each read, logins, restarts, retries and coverage.

All per-run numbers come from one grouped aggregation over compact response
facts (:func:`run_metrics`), so a run with many pages is combined map-side
instead of being collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions import status as S
from pagewise.operators import graph as G
from pagewise.operators import records as R
from pagewise.operators import responses as P
from pagewise.plans import config as K
from pagewise.plans import ingest as I
from pagewise.sources import capture as C


def response_facts_all(spark: SparkSession, folder: str) -> DataFrame:
    """Compact facts of every distinct response, with ``n_records`` for ok bodies."""
    pr = C.read(spark, folder, "page_responses")
    n = R.record_count(F.col("body_json"), F.col("is_object"), F.col("is_array"))
    return P.response_facts(pr, "attempt", F.when(F.col("status_code") < 400, n).otherwise(0).alias("n_records"))


def run_metrics(facts: DataFrame) -> DataFrame:
    """Per run: responses, ok_pages, records, failed, has_ok, complete, stop_page, pages and retry counts."""
    ok = F.col("ok")
    page = F.col("page")
    return (
        facts.groupBy("run_id")
        .agg(
            F.count("*").cast("int").alias("responses"),
            F.count_distinct(F.when(ok, page)).cast("int").alias("ok_pages"),
            F.sum("n_records").cast("bigint").alias("records"),
            F.bool_or("fails").alias("failed"),
            F.bool_or(ok).alias("has_ok"),
            F.min(F.when(F.col("fails"), F.struct("requested_at", "response_id", "page"))).alias("_stop"),
            F.min(page).alias("first_page"),
            F.max(F.when(ok, page)).alias("last_ok_page"),
            F.count_if(F.col("outcome") == S.TOKEN_EXPIRED).cast("int").alias("token_errors"),
            F.count_if(F.col("outcome") == S.RETRY).cast("int").alias("retries"),
            F.count_distinct(F.when(F.col("attempt") > 1, page)).cast("int").alias("repeated_pages"),
            F.min("requested_at").alias("first_request_at"),
        )
        .withColumn("stop_page", F.col("_stop.page"))
        .withColumn("complete", F.col("has_ok") & ~F.col("failed"))
        .drop("_stop")
    )


def login_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run in auth_replies: logins, the first login's time and whether it granted a token."""
    auth = C.read(spark, folder, "auth_replies")
    v = J.parse("body")
    granted = S.login_granted(F.col("status_code"), J.is_object_text(F.col("body"), v), v)
    replies = auth.select("run_id", "login_id", "requested_at", granted.alias("granted"))
    return replies.groupBy("run_id").agg(
        F.count("*").cast("int").alias("logins"),
        F.min(F.struct("requested_at", "login_id", "granted")).alias("first"),
    ).select("run_id", "logins", F.col("first.requested_at").alias("first_login_at"), F.col("first.granted").alias("login_ok"))


def authenticated_scan_login(spark: SparkSession, folder: str) -> DataFrame:
    """Per run with logins: whether the first login granted a token, logins, data requests, first request time."""
    logins = login_facts(spark, folder)
    pr = P.distinct_responses(C.read(spark, folder, "page_responses").select("response_id", "run_id", "requested_at"))
    data = pr.groupBy("run_id").agg(
        F.count("*").cast("int").alias("data_requests"), F.min("requested_at").alias("first_request_at")
    )
    return logins.join(data, "run_id", "left").select(
        "run_id", "login_ok", "logins",
        F.coalesce("data_requests", F.lit(0)).alias("data_requests"),
        "first_request_at",
    )


def login_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Login replies that granted no session token, with the first reason that applies."""
    auth = C.read(spark, folder, "auth_replies")
    v = J.parse("body")
    kind = S.login_failure_kind(F.col("status_code"), J.is_object_text(F.col("body"), v), v)
    return auth.select("login_id", "run_id", "status_code", kind.alias("kind")).filter(F.col("kind").isNotNull())


def run_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every read run (config_error, login_failed, failed, complete, no_data) with counts."""
    return run_outcomes(spark, folder, response_facts_all(spark, folder))


def run_outcomes(spark: SparkSession, folder: str, facts: DataFrame) -> DataFrame:
    """The report of :func:`run_outcome_report` from the facts of all responses."""
    runs = C.read(spark, folder, "fetch_runs").select("run_id", "endpoint_id")
    cfg = K.validate_endpoints(C.read(spark, folder, "api_endpoints")).select("endpoint_id", "config_error")
    metrics = run_metrics(facts)
    logins = login_facts(spark, folder)
    j = (
        runs.join(C.broadcast_checked(cfg), "endpoint_id", "left")
        .join(metrics, "run_id", "left")
        .join(logins, "run_id", "left")
    )
    outcome = (
        F.when(F.col("config_error").isNotNull(), F.lit("config_error"))
        .when(~F.coalesce(F.col("login_ok"), F.lit(False)), F.lit("login_failed"))
        .when(F.coalesce(F.col("failed"), F.lit(False)), F.lit("failed"))
        .when(F.coalesce(F.col("has_ok"), F.lit(False)), F.lit("complete"))
        .otherwise(F.lit("no_data"))
    )
    responses = F.coalesce(F.col("responses"), F.lit(0))
    return j.select(
        "run_id", "endpoint_id", outcome.alias("outcome"),
        responses.cast("int").alias("responses"),
        F.coalesce("ok_pages", F.lit(0)).cast("int").alias("ok_pages"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.col("stop_page").cast("int").alias("stop_page"),
        (responses + F.coalesce(F.col("logins"), F.lit(0))).cast("int").alias("requests"),
    )


def failed_run_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct response of a failed run, with its outcome, for the quarantine table."""
    return quarantined(P.parsed_once(P.response_facts(C.read(spark, folder, "page_responses"), "attempt")))


def quarantined(facts: DataFrame) -> DataFrame:
    """The responses of failed runs among ``facts``; an ok page without a usable page total has its own outcome."""
    bad_total = F.col("ok") & F.col("page").isNotNull() & F.col("total_pages").isNull()
    failed = P.failed_runs(facts).filter("failed").select("run_id")
    return facts.join(failed, "run_id", "left_semi").select(
        "response_id", "run_id", "page", "attempt", "status_code",
        F.when(bad_total, F.lit("bad_total_pages")).otherwise(F.col("outcome")).alias("outcome"),
    )


def _restart_pagination(runs: DataFrame) -> DataFrame:
    _, page, _ = K.pagination_fields(F.col("pagination"))
    return runs.withColumn("start_page", page)


def resume_run_from_page(spark: SparkSession, folder: str) -> DataFrame:
    """Each restart run: where it started, what it read, and what the stopped run had read below it."""
    runs = C.read(spark, folder, "fetch_runs").filter(F.col("resumes_run_id").isNotNull())
    restarts = _restart_pagination(runs).select("run_id", "resumes_run_id", "start_page")
    facts = response_facts_all(spark, folder)
    metrics = run_metrics(facts)
    before = (
        facts.filter("ok").select(F.col("run_id").alias("resumes_run_id"), "page")
        .join(restarts.select("resumes_run_id", "start_page"), "resumes_run_id")
        .filter(F.col("page") < F.col("start_page"))
        .groupBy("resumes_run_id", "start_page").agg(F.count_distinct("page").cast("int").alias("pages_before"))
    )
    return (
        restarts.join(metrics, "run_id", "left")
        .join(before, ["resumes_run_id", "start_page"], "left")
        .select(
            "run_id", "resumes_run_id", "start_page",
            F.col("first_page").cast("int").alias("first_page"),
            F.col("last_ok_page").cast("int").alias("last_page"),
            F.coalesce("pages_before", F.lit(0)).alias("pages_before"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("complete", F.lit(False)).alias("complete"),
        )
    )


def token_refresh_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each run that met an expired session token: errors, retries, re-logins, repeated pages, records."""
    metrics = run_metrics(response_facts_all(spark, folder)).filter(F.col("token_errors") > 0)
    logins = C.read(spark, folder, "auth_replies").groupBy("run_id").agg(F.count("*").alias("logins"))
    return metrics.join(logins, "run_id", "left").select(
        "run_id", "token_errors", "retries",
        F.greatest(F.coalesce("logins", F.lit(0)) - 1, F.lit(0)).cast("int").alias("relogins"),
        "repeated_pages", "records", "complete",
    )


def request_cost_by_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint: runs, logins, re-logins, data requests and requests per run."""
    runs = C.read(spark, folder, "fetch_runs").select("run_id", "endpoint_id")
    logins = C.read(spark, folder, "auth_replies").groupBy("run_id").agg(F.count("*").alias("logins"))
    pr = P.distinct_responses(C.read(spark, folder, "page_responses").select("response_id", "run_id"))
    data = pr.groupBy("run_id").agg(F.count("*").alias("data_requests"))
    per_run = runs.join(logins, "run_id", "left").join(data, "run_id", "left")
    lg = F.coalesce("logins", F.lit(0))
    return (
        per_run.groupBy("endpoint_id")
        .agg(
            F.count("*").alias("runs"),
            F.sum(lg).cast("bigint").alias("logins"),
            F.sum(F.greatest(lg - 1, F.lit(0))).cast("bigint").alias("relogins"),
            F.sum(F.coalesce("data_requests", F.lit(0))).cast("bigint").alias("data_requests"),
        )
        .withColumn("requests_per_run", (F.col("logins") + F.col("data_requests")) / F.col("runs"))
    )


def complete_runs(spark: SparkSession, folder: str, endpoint: str = "students_by_institution") -> DataFrame:
    """Complete runs of one endpoint (an ok response and no failure): run_id, institution_id, started_at."""
    eps = C.endpoints_named(spark, folder, name=endpoint)
    runs = C.read(spark, folder, "fetch_runs").join(eps, "endpoint_id", "left_semi")
    pr = C.read(spark, folder, "page_responses").filter(F.col("page").isNotNull()).join(eps, "endpoint_id", "left_semi")
    status = P.run_status(P.response_facts(pr)).filter("complete").select("run_id")
    return runs.join(status, "run_id", "left_semi").select("run_id", "institution_id", "started_at")


def latest_complete_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The latest complete students_by_institution run of each institution (started_at, then run_id)."""
    latest = complete_runs(spark, folder).groupBy("institution_id").agg(
        F.max(F.struct("started_at", "run_id")).alias("m")
    )
    return latest.select("institution_id", F.col("m.run_id").alias("run_id"))


def institution_fanout_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Students of each institution's latest complete read, with the driving columns carried along."""
    inst = K.distinct_institutions(spark, folder).select("institution_id", "name", "state")
    latest = latest_complete_runs(spark, folder).join(inst, "institution_id")
    landed = I.landed_students(spark, folder).select("run_id", "page", "pos", F.col("id").alias("student_id"))
    return landed.join(latest, "run_id").select("institution_id", "name", "state", "student_id", "page", "pos")


def students_missing_from_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Students the previous complete read of an institution returned and its latest did not.

    The latest and previous runs are two grouped maxima (the second over runs
    other than the latest), combined map-side, so an institution with a third
    of all runs never sorts them in one task as a ranking window would.
    """
    runs = complete_runs(spark, folder)
    order = F.struct("started_at", "run_id")
    latest = runs.groupBy("institution_id").agg(F.max(order).alias("m")).select(
        "institution_id", F.col("m.run_id").alias("latest_run_id")
    )
    previous = (
        runs.join(latest, "institution_id")
        .filter(F.col("run_id") != F.col("latest_run_id"))
        .groupBy("institution_id").agg(F.max(order).alias("m"))
        .select("institution_id", F.col("m.run_id").alias("prev_run_id"))
    )
    landed = I.landed_students(spark, folder).filter(F.col("id").isNotNull()).select("run_id", F.col("id").alias("student_id"))
    prev_ids = landed.join(previous.withColumnRenamed("prev_run_id", "run_id"), "run_id").select("institution_id", "student_id").distinct()
    last_ids = landed.join(latest.withColumnRenamed("latest_run_id", "run_id"), "run_id").select("institution_id", "student_id")
    return prev_ids.join(last_ids, ["institution_id", "student_id"], "left_anti").join(latest, "institution_id").select(
        "institution_id", "student_id", "latest_run_id"
    )


def fanout_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For each institution and parameterized endpoint: runs, last start and the last run's outcome."""
    eps = K.parameterized_endpoints(spark, folder).select("endpoint_id", "parameterized_by")
    inst = K.distinct_institutions(spark, folder).select("institution_id").withColumn("parameterized_by", F.lit("institution_id"))
    pairs = inst.join(eps, "parameterized_by").select("endpoint_id", "institution_id")
    runs = C.read(spark, folder, "fetch_runs").select("run_id", "endpoint_id", "institution_id", "started_at")
    outcomes = run_outcome_report(spark, folder).select("run_id", "outcome")
    per = runs.groupBy("endpoint_id", "institution_id").agg(
        F.count("*").alias("runs"),
        F.max("started_at").alias("last_started_at"),
        F.max(F.struct("started_at", "run_id")).alias("m"),
    )
    last = per.select("endpoint_id", "institution_id", "runs", "last_started_at", F.col("m.run_id").alias("run_id"))
    last = last.join(outcomes, "run_id", "left")
    return pairs.join(last, ["endpoint_id", "institution_id"], "left").select(
        "endpoint_id", "institution_id",
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        "last_started_at",
        F.coalesce("outcome", F.lit("never")).alias("last_outcome"),
    )


def inactive_institutions_fetched(spark: SparkSession, folder: str) -> DataFrame:
    """Institutions marked inactive that fetch runs still target."""
    inst = K.distinct_institutions(spark, folder).filter(~F.col("active")).select("institution_id", "name")
    runs = C.read(spark, folder, "fetch_runs").groupBy("institution_id").agg(
        F.count("*").alias("runs"), F.max("started_at").alias("last_started_at")
    )
    return inst.join(runs, "institution_id")


def run_restart_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Root run and depth of every run's restart chain; cycles give NULL."""
    runs = C.read(spark, folder, "fetch_runs").select("run_id", "resumes_run_id")
    return G.resolve_chains(runs, "run_id", "resumes_run_id").select(
        "run_id", F.col("root").alias("root_run_id"), F.col("depth").cast("int").alias("depth")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables that state what the reports above
# return; the test suite compares each report with its statement.

INACTIVE_INSTITUTIONS_FETCHED_SQL = """
WITH i AS (SELECT DISTINCT institution_id, name, active FROM institutions),
r AS (
  SELECT institution_id, count(*) AS runs, max(started_at) AS last_started_at
  FROM fetch_runs WHERE institution_id IS NOT NULL GROUP BY institution_id
)
SELECT i.institution_id, i.name, r.runs, r.last_started_at
FROM i JOIN r USING (institution_id) WHERE NOT i.active
"""

REQUEST_COST_BY_ENDPOINT_SQL = """
WITH runs AS (SELECT endpoint_id, count(*) AS runs FROM fetch_runs GROUP BY endpoint_id),
per_run AS (
  SELECT f.endpoint_id, a.run_id, count(*) AS n
  FROM auth_replies a JOIN fetch_runs f USING (run_id) GROUP BY ALL
),
logins AS (SELECT endpoint_id, sum(n) AS logins, sum(n - 1) AS relogins FROM per_run GROUP BY endpoint_id),
data AS (
  SELECT f.endpoint_id, count(DISTINCT p.response_id) AS data_requests
  FROM page_responses p JOIN fetch_runs f USING (run_id) GROUP BY ALL
)
SELECT runs.endpoint_id, runs.runs,
       CAST(coalesce(logins.logins, 0) AS BIGINT) AS logins,
       CAST(coalesce(logins.relogins, 0) AS BIGINT) AS relogins,
       coalesce(data.data_requests, 0) AS data_requests,
       (coalesce(logins.logins, 0) + coalesce(data.data_requests, 0)) / runs.runs AS requests_per_run
FROM runs LEFT JOIN logins USING (endpoint_id) LEFT JOIN data USING (endpoint_id)
"""

AUTHENTICATED_SCAN_LOGIN_SQL = """
WITH first_login AS (
  SELECT run_id, status_code, body,
         row_number() OVER (PARTITION BY run_id ORDER BY requested_at, login_id) AS k,
         count(*) OVER (PARTITION BY run_id) AS logins
  FROM auth_replies
), data AS (
  SELECT run_id, count(DISTINCT response_id) AS data_requests, min(requested_at) AS first_request_at
  FROM page_responses GROUP BY run_id
)
SELECT f.run_id,
       coalesce(f.status_code < 400 AND json_valid(f.body) AND json_type(f.body) = 'OBJECT'
                AND coalesce(json_type(f.body, '$.token'), 'NULL') <> 'NULL', false) AS login_ok,
       CAST(f.logins AS INTEGER) AS logins,
       CAST(coalesce(d.data_requests, 0) AS INTEGER) AS data_requests,
       d.first_request_at
FROM first_login f LEFT JOIN data d USING (run_id) WHERE f.k = 1
"""
