"""Landing jobs: captured responses of each read become record tables.

Each job reads the captured traffic of one folder and lands the records a read
would have returned, following the connector's rules: a run that hits a fatal
response or an unusable page total lands nothing, and per page only the
latest successful response counts.

Shape of every job: parse each body once where it is stored, extract the
compact typed fields, then deduplicate capture copies by ``response_id`` (the
only shuffle that moves record data). Run-level decisions are small
aggregations whose results come back through a semi-join on the
``response_id`` partitioning the deduplication already produced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.operators import records as R
from pagewise.operators import responses as P
from pagewise.sources import capture as C

Fields = Callable[[Column], Column]


def _parsed_items() -> Column:
    return R.chosen_items(F.col("body_json"), F.col("is_object"), F.col("is_array"))


def paged_facts(spark: SparkSession, folder: str, endpoints: DataFrame, fields: Fields | None) -> DataFrame:
    """Distinct paged responses of the given endpoints, with typed records in ``recs``."""
    pr = C.read(spark, folder, "page_responses").filter(F.col("page").isNotNull())
    pr = pr.join(endpoints, "endpoint_id", "left_semi")
    extra = [F.transform(_parsed_items(), fields).alias("recs")] if fields else []
    return P.response_facts(pr, "attempt", *extra)


def landed_responses(facts: DataFrame) -> DataFrame:
    """The responses whose records a read lands: latest ok per page, runs without failure."""
    good_runs = P.failed_runs(facts).filter(~F.col("failed")).select("run_id")
    keep = P.latest_ok_per_page(facts).join(good_runs, "run_id", "left_semi").select("response_id")
    return facts.join(keep, "response_id", "left_semi")


def land_with_fields(spark: SparkSession, folder: str, endpoints: DataFrame, fields: Fields) -> DataFrame:
    """Records landed from paged reads of ``endpoints``, typed by ``fields`` (a VARIANT record to a struct)."""
    landed = landed_responses(P.parsed_once(paged_facts(spark, folder, endpoints, fields)))
    rows = landed.select(
        "run_id", "endpoint_id", "page", "response_id", "received_at",
        F.posexplode("recs").alias("pos", "r"),
    )
    return rows.select("run_id", "endpoint_id", "page", "pos", "response_id", "received_at", "r.*")


def landed_students(spark: SparkSession, folder: str) -> DataFrame:
    """All typed student records landed from paged students endpoints, with response metadata."""
    eps = C.endpoints_named(spark, folder, prefix="students")
    return land_with_fields(spark, folder, eps, lambda e: R.student_fields(e))


def landed_goals(spark: SparkSession, folder: str) -> DataFrame:
    """All typed goal records landed from paged goals endpoints, with response metadata."""
    eps = C.endpoints_named(spark, folder, prefix="goals")
    return land_with_fields(spark, folder, eps, lambda e: R.goal_fields(e))


def students_paged_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Student records of every paged students read, one row per record; failed runs land nothing."""
    return landed_students(spark, folder).select(
        "run_id", "page", "pos", "id", "first_name", "last_name", "email", "institution_id", "updated_at"
    )


def goals_paged_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Goal records of every paged goals read, one row per record; failed runs land nothing."""
    return landed_goals(spark, folder).select(
        "run_id", "page", "pos", "id", "student_id", "status", "target_score", "current_score", "updated_at"
    )


def landed_envelopes(spark: SparkSession, folder: str, endpoint: str = "assessments_by_institution") -> DataFrame:
    """Whole page envelopes of a paged endpoint whose bodies hold no records key.

    One row per landed page: run_id, page, total_pages, result_count, record
    (the body as JSON text) and ``results`` (typed assessment results).
    """
    eps = C.endpoints_named(spark, folder, name=endpoint)
    pr = C.read(spark, folder, "page_responses").filter(F.col("page").isNotNull())
    pr = pr.join(eps, "endpoint_id", "left_semi")
    facts = P.parsed_once(_envelope_facts(pr))
    return landed_responses(facts).select(
        "run_id", "page", "total_pages", "result_count", "record", "results"
    )


def _envelope_facts(pr: DataFrame) -> DataFrame:
    parsed = P.with_parsed_body(pr)
    results = F.try_variant_get(F.col("body_json"), "$.results", "array<variant>")
    facts = parsed.select(
        "response_id", "run_id", "endpoint_id", "page", "requested_at", "received_at", "status_code",
        (F.col("status_code") < 400).alias("ok"),
        P.fails_col().alias("fails"),
        F.col("body_json").alias("_v"),
        F.coalesce(F.size(results), F.lit(0)).alias("result_count"),
        F.transform(results, R.result_fields).alias("results"),
    )
    facts = facts.withColumn("total_pages", J.as_int(J.field(F.col("_v"), "totalPages")))
    facts = facts.withColumn("record", F.when(F.col("ok"), F.to_json("_v"))).drop("_v")
    return P.distinct_responses(facts)


def assessments_paged_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Assessment pages landed as whole envelopes, one row per page of runs that did not fail."""
    return landed_envelopes(spark, folder).select("run_id", "page", "total_pages", "result_count", "record")


def assessment_results_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per assessment result inside the landed assessment envelopes."""
    env = landed_envelopes(spark, folder)
    return env.select("run_id", "page", F.posexplode("results").alias("pos", "r")).select(
        "run_id", "page", "pos", "r.result_id", "r.student_id", "r.assessment", "r.score", "r.taken_at", "r.sections"
    )


# ---------------------------------------------------------------- unpaged reads


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^\s*$")


def landed_unpaged(spark: SparkSession, folder: str) -> DataFrame:
    """Records of unpaged reads as VARIANT ``item``: run_id, endpoint_id, institution_id, pos, item.

    An unpaged read makes one request; an HTTP error (400 and up) fails the
    run and lands nothing.
    """
    eps = C.read(spark, folder, "api_endpoints").filter(_blank(F.col("pagination"))).select("endpoint_id")
    runs = C.read(spark, folder, "fetch_runs").join(C.broadcast_checked(eps), "endpoint_id", "left_semi")
    pr = C.read(spark, folder, "page_responses").join(runs.select("run_id"), "run_id", "left_semi")
    parsed = P.with_parsed_body(pr)
    facts = P.distinct_responses(
        parsed.select(
            "response_id", "run_id", "status_code",
            F.when(F.col("status_code") < 400, F.to_json(_parsed_items())).alias("items_json"),
        )
    )
    good = facts.groupBy("run_id").agg(F.max("status_code").alias("worst")).filter(F.col("worst") < 400)
    ok = facts.join(good.select("run_id"), "run_id", "left_semi").filter(F.col("items_json").isNotNull())
    items = F.try_variant_get(J.parse("items_json"), "$", "array<variant>")
    exploded = ok.select("run_id", "response_id", F.posexplode(items).alias("pos", "item"))
    return exploded.join(runs.select("run_id", "endpoint_id", "institution_id"), "run_id")


def unpaged_endpoint_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every unpaged read: objects give one record, arrays one per element."""
    return landed_unpaged(spark, folder).select(
        "run_id", "institution_id", "pos", R.record_text(F.col("item")).alias("record")
    )


def landed_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Records of unpaged institution summary reads, typed; institution_id is NULL where a record is no usable summary."""
    eps = C.endpoints_named(spark, folder, name="institution_summary")
    recs = landed_unpaged(spark, folder).join(eps, "endpoint_id", "left_semi")
    item = F.col("item")
    iid = J.field(item, "institutionId")
    usable = J.variant_type(item).startswith("OBJECT") & J.variant_type(iid).isin(*J.INTEGRAL_TYPES)
    return recs.select(
        "run_id", "pos",
        F.when(usable, J.as_bigint(iid)).alias("institution_id"),
        J.as_bigint(J.field(item, "studentCount")).alias("student_count"),
        J.as_timestamp(J.field(item, "asOf")).alias("as_of"),
        J.as_bool(F.try_variant_get(item, "$.flags.sso", "variant")).alias("sso"),
        R.record_text(item).alias("record"),
    )


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """The latest summary of each institution (as-of time, then run) with its ``version``."""
    order = F.struct(F.col("as_of").isNotNull().alias("dated"), "as_of", "run_id", "pos")
    best = summaries.filter("institution_id is not null").groupBy("institution_id").agg(
        F.max(F.struct(order.alias("o"), "student_count", "as_of", "sso")).alias("b")
    )
    return best.select("institution_id", "b.student_count", "b.as_of", "b.sso", F.col("b.o").alias("version"))


def institution_summary_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest unpaged summary of each institution (student count, as-of time, SSO flag)."""
    return latest_summaries(landed_summaries(spark, folder)).drop("version")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables that state what the jobs above
# return; the test suite compares each job with its statement.

def sql_bigint(doc: str, key: str) -> str:
    """SQL: bigint of a JSON integer or digit string at ``key``, else NULL."""
    t, v = f"json_type({doc}, '$.{key}')", f"json_extract_string({doc}, '$.{key}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'VARCHAR' AND regexp_full_match({v}, '[0-9]+')) "
            f"THEN TRY_CAST({v} AS BIGINT) END")


def sql_text(doc: str, key: str) -> str:
    """SQL: the string at ``key`` unchanged, NULL for other kinds."""
    return f"CASE WHEN json_type({doc}, '$.{key}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{key}') END"


# Records landed from paged reads of endpoints whose name starts with {prefix}:
# run_id, page, pos, response_id, received_at and the record r (JSON).
LANDED_RECORDS_SQL = """
WITH runs AS (
  SELECT f.run_id FROM fetch_runs f JOIN api_endpoints e USING (endpoint_id) WHERE starts_with(e.name, '{prefix}')
), d AS (
  SELECT DISTINCT ON (response_id) response_id, run_id, page, requested_at, received_at, status_code, body
  FROM page_responses WHERE page IS NOT NULL AND run_id IN (SELECT run_id FROM runs)
), j AS (
  SELECT *, status_code < 400 AS ok,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS obj
  FROM d
), flagged AS (
  SELECT *,
         CASE WHEN status_code >= 400
              THEN NOT (status_code = 500 AND obj IS NOT NULL AND coalesce(json_type(obj, '$.message'), 'NULL') <> 'NULL')
              ELSE NOT coalesce(json_type(obj, '$.totalPages') IN ('BIGINT', 'UBIGINT')
                                OR (json_type(obj, '$.totalPages') = 'VARCHAR'
                                    AND regexp_full_match(json_extract_string(obj, '$.totalPages'), '[0-9]+')), false)
         END AS fails
  FROM j
), bad AS (
  SELECT DISTINCT run_id FROM flagged WHERE fails
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY requested_at DESC, response_id DESC) AS k
    FROM flagged WHERE ok
  ) WHERE k = 1 AND run_id NOT IN (SELECT run_id FROM bad)
), arr AS (
  SELECT run_id, page, response_id, received_at,
         CASE WHEN json_type(obj, '$.students') IS NOT NULL THEN json_extract(obj, '$.students')
              WHEN json_type(obj, '$.goals') IS NOT NULL THEN json_extract(obj, '$.goals')
              ELSE json_array(obj) END AS items
  FROM latest
)
SELECT run_id, page, response_id, received_at,
       unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos, unnest(items::JSON[]) AS r
FROM arr WHERE json_type(items) = 'ARRAY'
"""

STUDENTS_PAGED_INGEST_SQL = f"""
WITH recs AS ({LANDED_RECORDS_SQL.format(prefix="students")})
SELECT run_id, page, CAST(pos AS INTEGER) AS pos,
       {sql_bigint("r", "id")} AS id,
       json_extract_string(r, '$.firstName') AS first_name,
       json_extract_string(r, '$.lastName') AS last_name,
       json_extract_string(r, '$.email') AS email,
       {sql_bigint("r", "institutionId")} AS institution_id,
       TRY_CAST(json_extract_string(r, '$.updatedAt') AS TIMESTAMPTZ) AS updated_at
FROM recs
"""

GOALS_PAGED_INGEST_SQL = f"""
WITH recs AS ({LANDED_RECORDS_SQL.format(prefix="goals")})
SELECT run_id, page, CAST(pos AS INTEGER) AS pos,
       {sql_bigint("r", "id")} AS id,
       {sql_bigint("r", "studentId")} AS student_id,
       {sql_text("r", "status")} AS status,
       {sql_bigint("r", "targetScore")} AS target_score,
       CASE WHEN json_type(r, '$.currentScore') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 OR (json_type(r, '$.currentScore') = 'VARCHAR'
                     AND regexp_full_match(trim(json_extract_string(r, '$.currentScore')),
                                           '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?'))
            THEN TRY_CAST(json_extract_string(r, '$.currentScore') AS DECIMAL(38, 9)) END AS current_score,
       TRY_CAST({sql_text("r", "updatedAt")} AS TIMESTAMPTZ) AS updated_at
FROM recs
"""
