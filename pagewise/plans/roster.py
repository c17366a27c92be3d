"""Current-state tables: the student roster and goal table, and reports over them.

Freshly landed records merge into the archived ones with "latest update
wins": per id the record with the greatest updatedAt, ties to fetched over
archived, then the later receipt or landing, then the greater response or
archive id, then the greater position. The pick is a grouped ``max`` over an
ordering struct, which Spark combines map-side, so an id fetched very often
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.functions import text as T
from pagewise.operators import graph as G
from pagewise.operators import records as R
from pagewise.plans import ingest as I
from pagewise.sources import capture as C

STUDENT_COLUMNS = ("first_name", "last_name", "email", "institution_id", "grade", "status", "updated_at", "external_id")
GOAL_COLUMNS = ("student_id", "status", "target_score", "current_score", "updated_at")


def archived(spark: SparkSession, folder: str, entity: str, fields) -> DataFrame:
    """Typed archive records of one entity, legacy field names mapped, with landing metadata."""
    arc = C.read(spark, folder, "record_archive").filter(F.col("entity") == entity)
    item = J.parse("record")
    return arc.select(
        "archive_id", "batch_id", "landed_at", "record", fields(item, legacy=True).alias("r")
    ).select("archive_id", "batch_id", "landed_at", "record", "r.*")


def version_order(src_rank: int, at: str, seq: str, pos: Column) -> Column:
    """What decides between versions of a record: update time, then source, receipt, response or archive id, position."""
    u = F.col("updated_at")
    return F.struct(
        u.isNotNull().alias("u0"), u.alias("u1"), F.lit(src_rank).alias("s"),
        F.col(at).alias("t"), F.col(seq).alias("q"), pos.alias("p"),
    )


def current_versions(fetched: DataFrame, archive: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The winning record of each id with its ``version``, which a keyed merge can compare, and ``in_archive``."""
    payload = [F.col(c) for c in columns]
    f = fetched.filter(F.col("id").isNotNull()).select(
        "id", version_order(1, "received_at", "response_id", F.col("pos")).alias("o"),
        F.struct(*payload, F.lit("fetched").alias("source")).alias("v"),
    )
    a = archive.filter(F.col("id").isNotNull()).select(
        "id", version_order(0, "landed_at", "archive_id", F.lit(0)).alias("o"),
        F.struct(*payload, F.lit("archived").alias("source")).alias("v"),
    )
    best = f.unionByName(a).groupBy("id").agg(
        F.max(F.struct("o", "v")).alias("b"), F.bool_or(F.col("v.source") == "archived").alias("in_archive")
    )
    return best.select("id", "b.v.*", F.col("b.o").alias("version"), "in_archive")


def latest_wins(fetched: DataFrame, archive: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Merge fetched and archived records into one current row per id ("latest update wins")."""
    return current_versions(fetched, archive, columns).drop("version", "in_archive")


def roster(spark: SparkSession, folder: str) -> DataFrame:
    """Current student rows with the internal external_id column."""
    fetched = I.landed_students(spark, folder)
    arc = archived(spark, folder, "students", R.student_fields)
    return latest_wins(fetched, arc, STUDENT_COLUMNS).withColumnRenamed("id", "student_id")


def student_roster_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per student: fetched records merged into the archive, latest update wins."""
    return roster(spark, folder).select(
        "student_id", "first_name", "last_name", "email", "institution_id", "grade", "status", "updated_at", "source"
    )


def goal_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per goal: fetched records merged into the archive, latest update wins."""
    return current_goals(I.landed_goals(spark, folder), archived(spark, folder, "goals", R.goal_fields))


def current_goals(fetched: DataFrame, archive: DataFrame) -> DataFrame:
    """One current row per goal of landed and archived goal records."""
    return latest_wins(fetched, archive, GOAL_COLUMNS).select(
        F.col("id").alias("goal_id"), "student_id", "status", "target_score", "current_score", "updated_at", "source"
    )


def students_per_institution_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Current and active students per institution and grade."""
    r = student_roster_upsert(spark, folder)
    active = F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")) == "active"
    return r.groupBy("institution_id", "grade").agg(
        F.count("*").alias("n_students"), F.count_if(active).alias("active_students")
    )


def goal_completion_by_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current goals completed per institution of the goal's student."""
    g = goal_state_upsert(spark, folder).select("student_id", "status")
    r = student_roster_upsert(spark, folder).select("student_id", "institution_id")
    done = F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")) == "completed"
    return (
        g.join(r, "student_id", "left")
        .groupBy("institution_id")
        .agg(F.count("*").alias("goals"), F.count_if(done).alias("completed"))
        .withColumn("completion_rate", F.col("completed") / F.col("goals"))
    )


def students_without_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Current students that no current goal refers to."""
    r = student_roster_upsert(spark, folder).select("student_id", "institution_id")
    g = goal_state_upsert(spark, folder).select("student_id").filter(F.col("student_id").isNotNull())
    return r.join(g, "student_id", "left_anti")


def orphan_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Current goals whose student is NULL or missing from the current roster."""
    g = goal_state_upsert(spark, folder).select("goal_id", "student_id")
    r = student_roster_upsert(spark, folder).select("student_id")
    return g.join(r, "student_id", "left_anti").select("goal_id", "student_id")


def records_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """The current roster as JSON text, one object per row, nulls kept."""
    r = student_roster_upsert(spark, folder)
    names = {
        "student_id": "id", "first_name": "firstName", "last_name": "lastName", "email": "email",
        "institution_id": "institutionId", "grade": "grade", "status": "status", "updated_at": "updatedAt",
    }
    return R.encode_records(r, list(names), names)


def write_json_export(spark: SparkSession, folder: str, out: str) -> None:
    """Write the roster export as JSON lines into ``out``."""
    records_json_export(spark, folder).write.mode("overwrite").text(out)


def email_key(c: Column) -> Column:
    """Normalized e-mail: white space trimmed, Unicode NFC, lower-cased; NULL when null or empty."""
    norm = F.lower(T.nfc(F.regexp_replace(c, r"^\s+|\s+$", "")))
    return F.when(norm != "", norm)


def student_email_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized e-mail addresses held by two or more current students."""
    r = student_roster_upsert(spark, folder).select("student_id", email_key(F.col("email")).alias("email"))
    return (
        r.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.array_sort(F.collect_set("student_id")).alias("student_ids"))
        .withColumn("students", F.size("student_ids"))
        .filter(F.col("students") >= 2)
    )


def identity_groups(fetched: DataFrame, archive: DataFrame) -> DataFrame:
    """``student_id`` and ``group_id``, the least id it is linked to by normalized e-mails or external ids of any record."""
    recs = fetched.select("id", "email", "external_id").unionByName(archive.select("id", "email", "external_id"))
    email, external = F.concat(F.lit("e:"), email_key(F.col("email"))), F.concat(F.lit("x:"), F.col("external_id"))
    keys = recs.filter(F.col("id").isNotNull()).select("id", F.explode(F.array(email, external)).alias("key"))
    return G.connected_components(keys, "id", "key").withColumnRenamed("id", "student_id")


def student_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Student ids linked through shared normalized e-mails or external ids, grouped to the least id."""
    return identity_groups(I.landed_students(spark, folder), archived(spark, folder, "students", R.student_fields))


def archive_vs_fresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per student id: new, changed, unchanged or archive_only, comparing latest archived and fetched states."""
    cols = ("first_name", "last_name", "email", "grade", "status")
    fetched = I.landed_students(spark, folder).filter(F.col("id").isNotNull())
    f_order = version_order(1, "received_at", "response_id", F.col("pos"))
    fresh = fetched.groupBy("id").agg(F.max(F.struct(f_order.alias("o"), F.struct(*cols).alias("v"))).alias("b"))
    arc = archived(spark, folder, "students", R.student_fields).filter(F.col("id").isNotNull())
    a_order = F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("archive_id"))
    old = arc.groupBy("id").agg(F.max(F.struct(a_order.alias("o"), F.struct(*cols).alias("v"))).alias("b"))
    f = fresh.select("id", *[F.col("b.v." + c).alias("f_" + c) for c in cols], F.lit(True).alias("_in_f"))
    o = old.select("id", *[F.col("b.v." + c).alias("a_" + c) for c in cols], F.lit(True).alias("_in_a"))
    return f.join(o, "id", "full").select(
        F.col("id").alias("student_id"),
        F.when(F.col("_in_a").isNull(), F.lit("new"))
        .when(F.col("_in_f").isNull(), F.lit("archive_only"))
        .when(_same_state(), F.lit("unchanged"))
        .otherwise(F.lit("changed")).alias("change"),
    )


def _same_state() -> Column:
    same = F.lit(True)
    for c in ("first_name", "last_name", "email", "grade", "status"):
        same = same & F.col("f_" + c).eqNullSafe(F.col("a_" + c))
    return same


def student_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Slowly changing history of each student's status (trimmed, lower-cased) from every fetched version."""
    from pyspark.sql import Window

    s = I.landed_students(spark, folder).filter(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    status = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    versions = s.groupBy("id", "updated_at").agg(
        F.max(F.struct(status.isNotNull().alias("has"), status.alias("st"))).alias("m")
    ).select("id", "updated_at", F.col("m.st").alias("status"))
    w = Window.partitionBy("id").orderBy("updated_at")
    flagged = versions.withColumn("prev", F.lag("status").over(w)).withColumn(
        "first", F.row_number().over(w) == 1
    )
    starts = flagged.filter(F.col("first") | ~F.col("status").eqNullSafe(F.col("prev")))
    return starts.withColumn("valid_to", F.lead("updated_at").over(w)).select(
        F.col("id").alias("student_id"), "status", F.col("updated_at").alias("valid_from"), "valid_to"
    )


def goal_score_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far each goal's current score moved between its earliest and latest fetched version."""
    g = I.landed_goals(spark, folder).filter(
        F.col("id").isNotNull() & F.col("updated_at").isNotNull() & F.col("current_score").isNotNull()
    )
    neg = -F.col("current_score")
    agg = g.groupBy("id").agg(
        F.count("*").alias("fetches"),
        F.min(F.struct(F.col("updated_at"), neg.alias("n"))).alias("lo"),
        F.max(F.struct("updated_at", "current_score")).alias("hi"),
    )
    first = (-F.col("lo.n")).cast("decimal(38,9)")
    last = F.col("hi.current_score").cast("decimal(38,9)")
    return agg.select(
        F.col("id").alias("goal_id"), "fetches",
        first.alias("first_score"), last.alias("last_score"),
        # subtracting 38-digit decimals would drop the ninth fraction digit
        F.coalesce(last.try_cast("decimal(37,9)") - first.try_cast("decimal(37,9)"), (last - first).cast("decimal(38,9)")).alias("delta"),
    )


def approx_distinct_students(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct student ids fetched per institution (HyperLogLog++, mergeable partials)."""
    s = I.landed_students(spark, folder).filter(F.col("id").isNotNull())
    runs = C.read(spark, folder, "fetch_runs").select("run_id", "institution_id")
    return (
        s.select("run_id", "id").join(runs, "run_id", "left")
        .groupBy("institution_id")
        .agg(F.approx_count_distinct("id", rsd).cast("double").alias("estimated_students"))
    )


def duplicate_records_across_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records one paged read returned more than once, with the pages holding them."""
    s = I.landed_students(spark, folder).select("run_id", "page", "id").withColumn("entity", F.lit("students"))
    g = I.landed_goals(spark, folder).select("run_id", "page", "id").withColumn("entity", F.lit("goals"))
    both = s.unionByName(g).filter(F.col("id").isNotNull())
    return (
        both.groupBy("run_id", "entity", F.col("id").alias("record_id"))
        .agg(F.count("*").cast("int").alias("occurrences"), F.array_sort(F.collect_set("page")).alias("pages"))
        .filter(F.col("occurrences") > 1)
    )


def assessment_scores_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Average latest assessment score per assessment and student grade."""
    res = I.assessment_results_flatten(spark, folder).filter(
        F.col("result_id").isNotNull() & F.col("score").isNotNull()
    )
    order = F.struct(F.col("taken_at").isNotNull(), F.col("taken_at"), F.col("score"))
    latest = res.groupBy("result_id").agg(
        F.max(F.struct(order.alias("o"), F.struct("student_id", "assessment", "score").alias("v"))).alias("b")
    ).select("b.v.*")
    r = student_roster_upsert(spark, folder).select("student_id", "grade")
    return latest.join(r, "student_id", "left").groupBy("assessment", "grade").agg(
        F.count("*").alias("results"), F.avg("score").alias("avg_score")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables that state what the tables and
# reports above return; the test suite compares each with its statement.


def _sql_int(doc: str, key: str) -> str:
    return f"TRY_CAST({I.sql_bigint(doc, key)} AS INTEGER)"


def _sql_either(doc: str, new: str, old: str, fn) -> str:
    return f"coalesce({fn(doc, new)}, {fn(doc, old)})"


def _sql_ts(text: str) -> str:
    return f"TRY_CAST({text} AS TIMESTAMPTZ)"


def _sql_decimal(doc: str, key: str) -> str:
    t, v = f"json_type({doc}, '$.{key}')", f"json_extract_string({doc}, '$.{key}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ({t} = 'VARCHAR' "
            f"AND regexp_full_match(trim({v}), '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')) "
            f"THEN TRY_CAST({v} AS DECIMAL(38, 9)) END")


def versions_sql(prefix: str, entity: str, fetched_cols: str, archived_cols: str) -> str:
    return f"""
WITH recs AS ({I.LANDED_RECORDS_SQL.format(prefix=prefix)}),
fetched AS (
  SELECT {I.sql_bigint("r", "id")} AS id, 1 AS src, received_at AS t, response_id AS q, pos AS p, {fetched_cols}
  FROM recs
), archived AS (
  SELECT {I.sql_bigint("record", "id")} AS id, 0 AS src, landed_at AS t, archive_id AS q, 0 AS p, {archived_cols}
  FROM record_archive WHERE entity = '{entity}' AND json_valid(record) AND json_type(record) = 'OBJECT'
)
SELECT * FROM (SELECT * FROM fetched UNION ALL BY NAME SELECT * FROM archived) WHERE id IS NOT NULL
"""


def _latest_wins_sql(versions: str, out_cols: str) -> str:
    return f"""
WITH versions AS ({versions}), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, src DESC, t DESC, q DESC, p DESC) AS k
  FROM versions
)
SELECT {out_cols}, CASE src WHEN 1 THEN 'fetched' ELSE 'archived' END AS source FROM ranked WHERE k = 1
"""


STUDENT_VERSIONS_SQL = versions_sql(
    "students", "students",
    f"""{I.sql_text("r", "firstName")} AS first_name, {I.sql_text("r", "lastName")} AS last_name,
       {I.sql_text("r", "email")} AS email, {I.sql_bigint("r", "institutionId")} AS institution_id,
       {_sql_int("r", "grade")} AS grade, {I.sql_text("r", "status")} AS status,
       {_sql_ts(I.sql_text("r", "updatedAt"))} AS updated_at""",
    f"""{_sql_either("record", "firstName", "first_name", I.sql_text)} AS first_name,
       {_sql_either("record", "lastName", "last_name", I.sql_text)} AS last_name,
       {I.sql_text("record", "email")} AS email, {I.sql_bigint("record", "institutionId")} AS institution_id,
       {_sql_int("record", "grade")} AS grade, {I.sql_text("record", "status")} AS status,
       {_sql_ts(_sql_either("record", "updatedAt", "updated_at", I.sql_text))} AS updated_at""",
)

STUDENT_ROSTER_UPSERT_SQL = _latest_wins_sql(
    STUDENT_VERSIONS_SQL, "id AS student_id, first_name, last_name, email, institution_id, grade, status, updated_at",
)

GOAL_VERSIONS_SQL = versions_sql(
    "goals", "goals",
    f"""{I.sql_bigint("r", "studentId")} AS student_id, {I.sql_text("r", "status")} AS status,
       {I.sql_bigint("r", "targetScore")} AS target_score, {_sql_decimal("r", "currentScore")} AS current_score,
       {_sql_ts(I.sql_text("r", "updatedAt"))} AS updated_at""",
    f"""{_sql_either("record", "studentId", "student_id", I.sql_bigint)} AS student_id,
       {I.sql_text("record", "status")} AS status, {I.sql_bigint("record", "targetScore")} AS target_score,
       {_sql_decimal("record", "currentScore")} AS current_score,
       {_sql_ts(_sql_either("record", "updatedAt", "updated_at", I.sql_text))} AS updated_at""",
)

GOAL_STATE_UPSERT_SQL = _latest_wins_sql(
    GOAL_VERSIONS_SQL, "id AS goal_id, student_id, status, target_score, current_score, updated_at",
)

STUDENTS_PER_INSTITUTION_GRADE_SQL = f"""
SELECT institution_id, grade, count(*) AS n_students,
       count(*) FILTER (WHERE lower(trim(status)) = 'active') AS active_students
FROM ({STUDENT_ROSTER_UPSERT_SQL}) GROUP BY ALL
"""

ORPHAN_GOALS_SQL = f"""
SELECT g.goal_id, g.student_id FROM ({GOAL_STATE_UPSERT_SQL}) g
WHERE g.student_id IS NULL OR g.student_id NOT IN (SELECT student_id FROM ({STUDENT_ROSTER_UPSERT_SQL}))
"""

STUDENTS_WITHOUT_GOALS_SQL = f"""
SELECT s.student_id, s.institution_id FROM ({STUDENT_ROSTER_UPSERT_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({GOAL_STATE_UPSERT_SQL}) g WHERE g.student_id = s.student_id)
"""

GOAL_COMPLETION_BY_INSTITUTION_SQL = f"""
SELECT s.institution_id, count(*) AS goals,
       count(*) FILTER (WHERE lower(trim(g.status)) = 'completed') AS completed,
       count(*) FILTER (WHERE lower(trim(g.status)) = 'completed') / count(*) AS completion_rate
FROM ({GOAL_STATE_UPSERT_SQL}) g LEFT JOIN ({STUDENT_ROSTER_UPSERT_SQL}) s ON g.student_id = s.student_id
GROUP BY s.institution_id
"""

DUPLICATE_RECORDS_ACROSS_PAGES_SQL = f"""
WITH s AS (
  SELECT run_id, page, 'students' AS entity, {I.sql_bigint("r", "id")} AS id
  FROM ({I.LANDED_RECORDS_SQL.format(prefix="students")})
), g AS (
  SELECT run_id, page, 'goals' AS entity, {I.sql_bigint("r", "id")} AS id
  FROM ({I.LANDED_RECORDS_SQL.format(prefix="goals")})
)
SELECT run_id, entity, id AS record_id, CAST(count(*) AS INTEGER) AS occurrences,
       list_sort(list_distinct(list(page))) AS pages
FROM (SELECT * FROM s UNION ALL SELECT * FROM g)
WHERE id IS NOT NULL GROUP BY run_id, entity, id HAVING count(*) > 1
"""
