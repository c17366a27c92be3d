"""Run reports checked against brute-force versions written with a ranking window."""

import os
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from pagewise.plans import ingest, runs


def test_students_missing_from_latest_matches_ranking_version(spark):
    folder = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    got = sorted(map(tuple, runs.students_missing_from_latest(spark, folder).collect()))
    complete = runs.complete_runs(spark, folder)
    w = Window.partitionBy("institution_id").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    ranked = complete.withColumn("rk", F.row_number().over(w))
    landed = ingest.landed_students(spark, folder).filter(F.col("id").isNotNull()).select("run_id", F.col("id").alias("student_id"))
    prev = landed.join(ranked.filter("rk = 2"), "run_id").select("institution_id", "student_id").distinct()
    last = landed.join(ranked.filter("rk = 1"), "run_id").select("institution_id", "student_id")
    latest = ranked.filter("rk = 1").select("institution_id", F.col("run_id").alias("latest_run_id"))
    want = prev.join(last, ["institution_id", "student_id"], "left_anti").join(latest, "institution_id")
    want = sorted(map(tuple, want.select("institution_id", "student_id", "latest_run_id").collect()))
    assert got == want and len(got) > 0
