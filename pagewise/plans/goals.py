"""How long goals take: completion curves that count goals still open fairly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.operators import records as R
from pagewise.plans import ingest as I
from pagewise.plans import roster as RO
from pagewise.sources import capture as C

MICROS_PER_DAY = 86_400_000_000


def _timed_fields(item: Column, legacy: bool = False) -> Column:
    known = R.goal_fields(item, legacy)
    return F.struct(
        *[known[c].alias(c) for c in ("id", "status", "updated_at")],
        J.as_text(J.field(item, "subject")).alias("subject"),
        J.as_timestamp(J.field(item, "createdAt")).alias("created_at"),
    )


def goal_durations(spark: SparkSession, folder: str) -> DataFrame:
    """``subject``, ``day`` and ``done`` of each goal: days until it was first seen completed, or last seen at all."""
    plain = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    fetched = I.land_with_fields(spark, folder, C.endpoints_named(spark, folder, prefix="goals"), lambda item: _timed_fields(item))
    archive = RO.archived(spark, folder, "goals", _timed_fields)
    fields = ["id", "updated_at", "created_at", "subject", (plain("status") == "completed").alias("done")]
    versions = fetched.select(*fields, RO.version_order(1, "received_at", "response_id", F.col("pos")).alias("o")).unionByName(
        archive.select(*fields, RO.version_order(0, "landed_at", "archive_id", F.lit(0)).alias("o"))
    )
    goals = versions.filter("id is not null and updated_at is not null").groupBy("id").agg(
        F.max(F.struct("o", "subject"))["subject"].alias("subject"),
        F.min("created_at").alias("start"),
        F.min(F.when(F.col("done"), F.col("updated_at"))).alias("completed_at"),
        F.max("updated_at").alias("seen_at"),
    )
    length = F.unix_micros(F.coalesce("completed_at", "seen_at")) - F.unix_micros("start")
    timed = goals.select(plain("subject").alias("subject"), length.alias("length"), F.col("completed_at").isNotNull().alias("done"))
    return timed.filter("length >= 0").select("subject", F.floor(F.col("length") / MICROS_PER_DAY).cast("int").alias("day"), "done")


def completion_curve(durations: DataFrame) -> DataFrame:
    """The share of goals completed within so many days, per subject (Kaplan-Meier estimate).

    A goal that was not completed counts among those at risk as long as it was observed, and not after. Goals are counted by day
    first, so the running product sees one row for each day of a subject, however many goals it has.
    """
    days = durations.groupBy("subject", "day").agg(F.count("*").alias("goals"), F.count_if("done").alias("completed"))
    later = Window.partitionBy("subject").orderBy(F.desc("day"))
    earlier = Window.partitionBy("subject").orderBy("day")
    curve = days.withColumn("at_risk", F.sum("goals").over(later)).filter("completed > 0")
    left = F.product(1 - F.col("completed") / F.col("at_risk")).over(earlier)
    return curve.select("subject", "day", "at_risk", "completed", (1 - left).alias("completed_share"))


def goal_completion_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject, which share of goals is completed within how many days of their creation."""
    return completion_curve(goal_durations(spark, folder))


# ---------------------------------------------------------------- reference SQL
# A DuckDB statement over the same tables that states what the job above
# returns; the test suite compares the two.

def _fields_sql(doc: str, updated: str) -> str:
    return f"""{I.sql_text(doc, "status")} AS status, {I.sql_text(doc, "subject")} AS subject,
       TRY_CAST({I.sql_text(doc, "createdAt")} AS TIMESTAMPTZ) AS created_at, TRY_CAST({updated} AS TIMESTAMPTZ) AS updated_at"""


GOAL_COMPLETION_CURVE_SQL = f"""
WITH versions AS (
  SELECT *, lower(trim(status)) = 'completed' AS done
  FROM ({RO.versions_sql("goals", "goals", _fields_sql("r", I.sql_text("r", "updatedAt")),
                         _fields_sql("record", f"coalesce({I.sql_text('record', 'updatedAt')}, {I.sql_text('record', 'updated_at')})"))})
  WHERE updated_at IS NOT NULL
), kept AS (
  SELECT DISTINCT ON (id) id, lower(trim(subject)) AS subject FROM versions
  ORDER BY id, updated_at DESC, src DESC, t DESC, q DESC, p DESC
), goals AS (
  SELECT id, min(created_at) AS start, min(updated_at) FILTER (WHERE done) AS completed_at, max(updated_at) AS seen_at
  FROM versions GROUP BY id
), lengths AS (
  SELECT subject, completed_at IS NOT NULL AS done, epoch_us(coalesce(completed_at, seen_at)) - epoch_us(start) AS length
  FROM goals JOIN kept USING (id)
), timed AS (
  SELECT subject, done, CAST(length // 86400000000 AS INTEGER) AS day FROM lengths WHERE length >= 0
), steps AS (
  SELECT d.subject, d.day, count(*) AS at_risk, count(*) FILTER (WHERE t.done AND t.day = d.day) AS completed
  FROM (SELECT DISTINCT subject, day FROM timed WHERE done) d
  JOIN timed t ON t.subject IS NOT DISTINCT FROM d.subject AND t.day >= d.day GROUP BY d.subject, d.day
)
SELECT *, 1 - product(1 - completed / at_risk) OVER (PARTITION BY subject ORDER BY day) AS completed_share FROM steps
"""
