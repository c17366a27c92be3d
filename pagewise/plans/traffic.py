"""Reports over the raw response capture: outcomes, errors, latency, sizes, headers.

Every report counts a response once even when the capture holds copies.
Where only a few columns are needed they are extracted before the
deduplication, so the shuffle carries ids and small facts rather than bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions import status as S
from pagewise.operators import records as R
from pagewise.operators import responses as P
from pagewise.operators.merge import merge_rows
from pagewise.sources import capture as C


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return C.read(spark, folder, "page_responses")


def response_capture_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The raw capture with every response exactly once, all columns unchanged."""
    return P.distinct_responses(_responses(spark, folder))


def write_capture(spark: SparkSession, folder: str, out: str) -> None:
    """Add the capture's responses to the table ``out``, partitioned by UTC day of received_at.

    Responses that the table holds already are left out, so reruns add no row and other captures' rows stay.
    """
    df = response_capture_dedup(spark, folder).withColumn("day", J.utc_date("received_at"))
    merge_rows(df, out, ["response_id"], "day")


def response_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct response labelled ok, token_expired, retry or fatal."""
    return P.classify_responses(_responses(spark, folder))


def response_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON error document per failed response."""
    return P.error_report(_responses(spark, folder))


def error_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed responses per endpoint, status code and UTC day, with distinct runs and first/last time."""
    pr = _responses(spark, folder).filter(F.col("status_code") >= 400)
    d = P.distinct_responses(pr.select("response_id", "endpoint_id", "status_code", "run_id", "received_at"))
    return d.groupBy("endpoint_id", "status_code", J.utc_date("received_at").alias("day")).agg(
        F.count("*").alias("responses"),
        F.count_distinct("run_id").alias("runs"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def token_expiry_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of responses that report an expired token, per UTC day of the request and endpoint."""
    parsed = P.with_parsed_body(_responses(spark, folder))
    facts = P.distinct_responses(
        parsed.select(
            "response_id", "endpoint_id", J.utc_date("requested_at").alias("day"),
            S.is_token_error(F.col("status_code"), F.col("is_object"), F.col("body_json")).alias("tok"),
        )
    )
    return (
        facts.groupBy("day", "endpoint_id")
        .agg(F.count("*").alias("requests"), F.count_if("tok").alias("token_errors"))
        .withColumn("rate", F.col("token_errors") / F.col("requests"))
    )


def endpoint_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Successful responses, records and body bytes per endpoint and UTC day of receipt."""
    pr = _responses(spark, folder).filter(F.col("status_code") < 400)
    parsed = P.with_parsed_body(pr)
    facts = P.distinct_responses(
        parsed.select(
            "response_id", "endpoint_id", J.utc_date("received_at").alias("day"),
            R.record_count(F.col("body_json"), F.col("is_object"), F.col("is_array")).alias("n"),
            F.octet_length("body").alias("bytes"),
        )
    )
    return facts.groupBy("endpoint_id", "day").agg(
        F.count("*").alias("responses"),
        F.sum("n").cast("bigint").alias("records"),
        F.sum("bytes").cast("bigint").alias("body_bytes"),
    )


def largest_responses_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` largest bodies of each endpoint by UTF-8 bytes, ties by response_id.

    Candidates are cut to the top ``k`` inside each task before the per-endpoint
    ranking, so a hot endpoint never sends all its rows to one task.
    """
    sizes = _responses(spark, folder).select("response_id", "endpoint_id", F.octet_length("body").cast("bigint").alias("body_bytes"))
    sizes = P.distinct_responses(sizes)
    order = [F.col("body_bytes").desc(), F.col("response_id").asc()]
    w_local = Window.partitionBy("endpoint_id", "_task").orderBy(*order)
    local = (
        sizes.withColumn("_task", F.spark_partition_id())
        .withColumn("_r", F.row_number().over(w_local))
        .filter(F.col("_r") <= k)
        .drop("_r", "_task")
    )
    w = Window.partitionBy("endpoint_id").orderBy(*order)
    return (
        local.withColumn("size_rank", F.row_number().over(w))
        .filter(F.col("size_rank") <= k)
        .select("endpoint_id", "size_rank", "response_id", "body_bytes")
    )


def late_capture_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Responses logged more than an hour after they arrived, with the delay in whole seconds."""
    pr = _responses(spark, folder).select("response_id", "run_id", "received_at", "logged_at")
    delay_us = F.unix_micros("logged_at") - F.unix_micros("received_at")
    late = pr.filter(delay_us > F.lit(3_600_000_000))
    return P.distinct_responses(late).select(
        "response_id", "run_id", "received_at", "logged_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def _latencies(spark: SparkSession, folder: str) -> DataFrame:
    pr = _responses(spark, folder).select(
        "response_id", "endpoint_id",
        (F.unix_micros("received_at") - F.unix_micros("requested_at")).alias("latency_us"),
    )
    return P.distinct_responses(pr)


def response_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 latency (ms) per endpoint.

    Latencies are first counted per distinct microsecond value, so the ranking
    window sees at most one row per distinct latency of an endpoint, a number
    bounded by the value range rather than by the row count.
    """
    lat = _latencies(spark, folder)
    counts = lat.groupBy("endpoint_id", "latency_us").agg(F.count("*").alias("c"))
    w = Window.partitionBy("endpoint_id").orderBy("latency_us").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("endpoint_id"))
    )

    def pick(q: float):
        rank = F.ceil(F.lit(q).cast("decimal(6,4)") * F.col("n"))
        return F.min(F.when(F.col("cum") >= rank, F.col("latency_us"))) / F.lit(1000.0)

    return cum.groupBy("endpoint_id").agg(
        F.max("n").alias("responses"),
        pick(0.50).alias("p50_ms"),
        pick(0.95).alias("p95_ms"),
        pick(0.99).alias("p99_ms"),
    )


def approx_latency_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 latency (ms) per endpoint from mergeable quantile sketches.

    ``percentile_approx`` keeps a sketch per partial aggregate whose rank
    error is at most n / accuracy, well inside 1% of n.
    """
    lat = _latencies(spark, folder)
    q = F.percentile_approx("latency_us", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy("endpoint_id").agg(q.alias("q")).select(
        "endpoint_id",
        (F.col("q")[0] / 1000.0).alias("p50_ms"),
        (F.col("q")[1] / 1000.0).alias("p95_ms"),
        (F.col("q")[2] / 1000.0).alias("p99_ms"),
    )


def page_retry_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint, how many (run, page) pairs needed 1, 2, 3... requests."""
    pr = _responses(spark, folder).filter(F.col("page").isNotNull()).select("response_id", "endpoint_id", "run_id", "page")
    per_page = P.distinct_responses(pr).groupBy("endpoint_id", "run_id", "page").agg(F.count("*").cast("int").alias("attempts"))
    return per_page.groupBy("endpoint_id", "attempts").agg(F.count("*").alias("pages"))


def response_header_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Header names (lower-cased) with responses carrying them, responses repeating them, distinct values."""
    pr = P.distinct_responses(_responses(spark, folder).select("response_id", "headers"))
    hs = pr.select("response_id", F.explode("headers").alias("h")).select(
        "response_id", F.lower(F.col("h.name")).alias("header"), F.col("h.value").alias("value")
    )
    per_resp = hs.groupBy("header", "response_id").agg(F.count("*").alias("c"))
    counts = per_resp.groupBy("header").agg(
        F.count("*").alias("responses"), F.count_if(F.col("c") > 1).alias("repeated")
    )
    values = hs.groupBy("header").agg(F.count_distinct("value").alias("distinct_values"))
    return counts.join(values, "header")


def frequent_error_messages(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Server error messages seen in at least ``support`` of the 500 responses carrying a string message.

    Counts are exact: a grouped count with map-side combining costs no more
    than a sketch here and removes the estimation error.
    """
    pr = _responses(spark, folder).filter(F.col("status_code") == 500)
    parsed = P.with_parsed_body(pr)
    msg = S.message_of(F.col("body_json"))
    facts = P.distinct_responses(
        parsed.filter(F.col("is_object") & (J.variant_type(msg) == "STRING")).select(
            "response_id", J.as_text(msg).alias("message")
        )
    )
    counts = facts.groupBy("message").agg(F.count("*").alias("responses"))
    total = facts.agg(F.count("*")).scalar()
    return counts.filter(F.col("responses") >= F.lit(support) * total)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables that state what the reports above
# return; the test suite compares each report with its statement.

RESPONSE_CAPTURE_DEDUP_SQL = """
SELECT DISTINCT ON (response_id) * FROM page_responses
"""

ERROR_STATUS_SUMMARY_SQL = """
WITH d AS (
  SELECT DISTINCT ON (response_id) response_id, endpoint_id, status_code, run_id, received_at
  FROM page_responses WHERE status_code >= 400
)
SELECT endpoint_id, status_code, CAST(timezone('UTC', received_at) AS DATE) AS day,
       count(*) AS responses, count(DISTINCT run_id) AS runs,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM d GROUP BY ALL
"""

TOKEN_EXPIRY_RATE_DAILY_SQL = """
WITH d AS (
  SELECT DISTINCT ON (response_id) response_id, endpoint_id, requested_at, status_code, body
  FROM page_responses
), f AS (
  SELECT endpoint_id, CAST(timezone('UTC', requested_at) AS DATE) AS day,
         coalesce(CASE WHEN status_code = 500 AND json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN json_type(body, '$.message') = 'VARCHAR'
                            AND lower(json_extract_string(body, '$.message')) = 'token error' END, false) AS tok
  FROM d
)
SELECT day, endpoint_id, count(*) AS requests, count(*) FILTER (WHERE tok) AS token_errors,
       count(*) FILTER (WHERE tok) / count(*) AS rate
FROM f GROUP BY ALL
"""

LARGEST_RESPONSES_TOP_K_SQL = """
WITH d AS (
  SELECT DISTINCT ON (response_id) response_id, endpoint_id, CAST(strlen(body) AS BIGINT) AS body_bytes
  FROM page_responses
), r AS (
  SELECT endpoint_id,
         CAST(row_number() OVER (PARTITION BY endpoint_id ORDER BY body_bytes DESC, response_id) AS INTEGER) AS size_rank,
         response_id, body_bytes
  FROM d
)
SELECT * FROM r WHERE size_rank <= 10
"""

LATE_CAPTURE_ROWS_SQL = """
SELECT DISTINCT ON (response_id) response_id, run_id, received_at, logged_at,
       CAST(floor((epoch_us(logged_at) - epoch_us(received_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM page_responses
WHERE epoch_us(logged_at) - epoch_us(received_at) > 3600000000
"""

RESPONSE_LATENCY_PERCENTILES_SQL = """
WITH d AS (
  SELECT DISTINCT ON (response_id) endpoint_id, epoch_us(received_at) - epoch_us(requested_at) AS lat
  FROM page_responses
), r AS (
  SELECT endpoint_id, lat,
         row_number() OVER (PARTITION BY endpoint_id ORDER BY lat) AS rn,
         count(*) OVER (PARTITION BY endpoint_id) AS n
  FROM d
)
SELECT endpoint_id, max(n) AS responses,
       min(lat) FILTER (WHERE rn >= ceil(0.50 * n)) / 1000.0 AS p50_ms,
       min(lat) FILTER (WHERE rn >= ceil(0.95 * n)) / 1000.0 AS p95_ms,
       min(lat) FILTER (WHERE rn >= ceil(0.99 * n)) / 1000.0 AS p99_ms
FROM r GROUP BY endpoint_id
"""

PAGE_RETRY_DISTRIBUTION_SQL = """
WITH d AS (
  SELECT DISTINCT ON (response_id) endpoint_id, run_id, page FROM page_responses WHERE page IS NOT NULL
), p AS (
  SELECT endpoint_id, run_id, page, CAST(count(*) AS INTEGER) AS attempts FROM d GROUP BY ALL
)
SELECT endpoint_id, attempts, count(*) AS pages FROM p GROUP BY ALL
"""

RESPONSE_HEADER_INVENTORY_SQL = """
WITH d AS (
  SELECT DISTINCT ON (response_id) response_id, headers FROM page_responses
), u AS (
  SELECT response_id, unnest(headers) AS h FROM d
), h AS (
  SELECT response_id, lower(h.name) AS header, h.value AS value FROM u
), per AS (
  SELECT header, response_id, count(*) AS c FROM h GROUP BY ALL
), counts AS (
  SELECT header, count(*) AS responses, count(*) FILTER (WHERE c > 1) AS repeated FROM per GROUP BY header
), vals AS (
  SELECT header, count(DISTINCT value) AS distinct_values FROM h GROUP BY header
)
SELECT counts.header, responses, repeated, distinct_values FROM counts JOIN vals USING (header)
"""

RESPONSE_CLASSIFY_SQL = """
WITH d AS (SELECT DISTINCT ON (response_id) response_id, status_code, body FROM page_responses),
m AS (
  SELECT response_id, status_code,
         CASE WHEN status_code = 500 AND json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_type(body, '$.message') END AS mtype,
         CASE WHEN status_code = 500 AND json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_extract_string(body, '$.message') END AS mtext
  FROM d
)
SELECT response_id, status_code,
       CASE WHEN status_code < 400 THEN 'ok'
            WHEN mtype = 'VARCHAR' AND lower(mtext) = 'token error' THEN 'token_expired'
            WHEN mtype IS NOT NULL AND mtype <> 'NULL' THEN 'retry'
            ELSE 'fatal' END AS outcome
FROM m
"""

ENDPOINT_VOLUME_DAILY_SQL = """
WITH d AS (
  SELECT DISTINCT ON (response_id) response_id, endpoint_id, received_at, body
  FROM page_responses WHERE status_code < 400
), n AS (
  SELECT endpoint_id, CAST(timezone('UTC', received_at) AS DATE) AS day, strlen(body) AS bytes,
         CASE json_type(body)
           WHEN 'OBJECT' THEN CASE
             WHEN json_type(body, '$.students') IS NOT NULL
               THEN coalesce(CASE WHEN json_type(body, '$.students') = 'ARRAY' THEN json_array_length(body, '$.students') END, 0)
             WHEN json_type(body, '$.goals') IS NOT NULL
               THEN coalesce(CASE WHEN json_type(body, '$.goals') = 'ARRAY' THEN json_array_length(body, '$.goals') END, 0)
             ELSE 1 END
           WHEN 'ARRAY' THEN json_array_length(body)
           ELSE 0 END AS n
  FROM d
)
SELECT endpoint_id, day, count(*) AS responses, CAST(sum(n) AS BIGINT) AS records, CAST(sum(bytes) AS BIGINT) AS body_bytes
FROM n GROUP BY ALL
"""
