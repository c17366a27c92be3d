"""Learners behind student ids: one master record for each, and a research extract without identities."""

from __future__ import annotations

import hmac
import secrets
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import records as R
from pagewise.operators.graph import checkpoint_ready
from pagewise.operators.merge import merge_rows
from pagewise.plans import config as K
from pagewise.plans import ingest as I
from pagewise.plans import roster as RO
from pagewise.plans import students as S
from pagewise.sources import capture as C

#: Setting with the secret behind pseudonyms. Spark hides settings with such names in its logs.
SECRET = "spark.pagewise.pseudonym.secret"
#: Fewest students that must share their traits to be released.
LEAST_GROUP = 10
MASTER_COLUMNS = ("first_name", "last_name", "email", "institution_id", "grade", "status")


# ---------------------------------------------------------------- master records


def master_records(students: DataFrame, learners: DataFrame) -> DataFrame:
    """One row per learner from current ``students`` and their ``learners`` (``student_id``, ``learner_id``).

    Each field is the latest one known under any of the learner's ids, so a newer record that lacks
    a field hides no older value of it.
    """
    order = [F.col("updated_at").isNotNull().alias("dated"), F.col("updated_at").alias("at"), F.col("student_id").alias("id")]
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value"))))["value"].alias(c)
    return students.join(learners, "student_id").groupBy("learner_id").agg(
        F.array_sort(F.collect_set("student_id")).alias("student_ids"), *map(latest, MASTER_COLUMNS), F.max("updated_at").alias("updated_at")
    )


def merge_learners(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Master records of a capture; the table ``table`` gets the learner id of each student id.

    More records can only join learners, never part them, and the least student id names a learner. So a smaller learner id
    is the newer one, and merging captures in any order, or again, leads to the same table.
    """
    checkpoint_ready(spark)
    # used for the roster and for the links between ids: each body is parsed once
    fetched = I.landed_students(spark, folder).checkpoint(eager=True)
    archive = RO.archived(spark, folder, "students", R.student_fields).drop("record").checkpoint(eager=True)
    learners = RO.identity_groups(fetched, archive).withColumnRenamed("group_id", "learner_id").checkpoint(eager=True)
    merge_rows(learners.withColumn("version", -F.col("learner_id")), table, ["student_id"])
    students = RO.latest_wins(fetched, archive, RO.STUDENT_COLUMNS).withColumnRenamed("id", "student_id")
    return master_records(students, learners)


def learner_master_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Learners with all their student ids; which id belongs to whom goes to a new table under ``spark.checkpoint.dir``."""
    checkpoint_ready(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return merge_learners(spark, folder, f"{base.rstrip('/')}/learner-ids/{uuid.uuid4().hex}")


# ---------------------------------------------------------------- research extract


def pseudonym_secret(spark: SparkSession) -> bytes:
    """The configured secret. A session without one gets a random one, whose pseudonyms match those of no other session."""
    secret = spark.conf.get(SECRET, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(SECRET, secret)
    return secret.encode()


def pseudonym(ids: Column, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA-256) of each id. The secret travels inside the function, so no query plan shows it."""

    @F.arrow_udf("string")
    def named(values: pa.Array) -> pa.Array:
        return pa.array([hmac.new(secret, str(x).encode(), "sha256").hexdigest() for x in values.to_pylist()], pa.string())

    return named(ids)


def common_only(rows: DataFrame, traits: list[str], least: int) -> DataFrame:
    """Those ``rows`` whose combination of ``traits`` occurs at least ``least`` times; null is a value like any other."""
    common = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in traits]).agg(F.count("*").alias("_n")).filter(F.col("_n") >= least).drop("_n")
    return rows.join(common, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in traits], "left_semi")


def deidentified_student_extract(spark: SparkSession, folder: str, least: int = LEAST_GROUP) -> DataFrame:
    """Progress of current students for research: pseudonyms for ids, and only students who share their traits with enough others.

    Rows are placed and sorted by pseudonym, so their order tells nothing about ids either.
    """
    secret = pseudonym_secret(spark)
    status = F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")).alias("status")
    students = RO.student_roster_upsert(spark, folder).select("student_id", "institution_id", "grade", status)
    states = K.distinct_institutions(spark, folder).select("institution_id", "state")
    released = common_only(students.join(C.broadcast_checked(states), "institution_id", "left"), ["state", "grade", "status"], least)
    progress = S.student_progress(spark, folder)
    named = S.with_progress(released, *progress).select(
        pseudonym(F.col("student_id"), secret).alias("pseudonym"), "state", "grade", "status", "goals", "completed_goals", "last_score"
    )
    return named.repartition("pseudonym").sortWithinPartitions("pseudonym")
