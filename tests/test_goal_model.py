"""The goal completion model ranks held-out goals better than chance and scores every current goal."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pagewise.plans import model, roster


def test_goal_model_beats_chance_on_held_out_goals(spark):
    folder = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    pred = model.goal_completion_model(spark, folder).cache()
    goals = roster.goal_state_upsert(spark, folder)
    assert pred.count() == goals.count() == pred.select("goal_id").distinct().count()
    bad = pred.filter(F.col("p_completed").isNull() | (F.col("p_completed") < 0) | (F.col("p_completed") > 1))
    assert bad.count() == 0
    test = pred.filter(F.col("split") == "test")
    assert test.count() > 500
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_completed", labelCol="label").evaluate(test)
    assert auc > 0.6
    q = model.held_out_quality(pred).first()
    assert q.accuracy >= q.majority_accuracy - 0.01
    assert pred.filter(F.col("label").isNull() != (F.col("split") == "unlabelled")).count() == 0
    decided = pred.filter("label is not null")
    assert decided.filter((F.col("split") == "test") != F.coalesce(F.col("student_id") % 5 == 0, F.lit(False))).count() == 0
    m = model.completion_metrics(test).first()
    rows = [(r.label, r.p_completed) for r in test.collect()]
    yes, no = [p for label, p in rows if label == 1], [p for label, p in rows if label == 0]
    assert m.auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no))
    assert (m.held_out_goals, m.completed_goals) == (len(rows), len(yes)) and m.accuracy == pytest.approx(q.accuracy)


def test_model_scores_goals_after_an_observed_query(spark, data_dir):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    assert model.goal_completion_model(spark, data_dir).filter("p_completed between 0 and 1").count() > 0


def test_metrics_of_one_class_and_of_nothing(spark):
    rows = spark.createDataFrame([(1.0, 0.7, 1.0), (1.0, 0.2, 0.0)], "label double, p_completed double, predicted double")
    assert tuple(model.completion_metrics(rows).first()) == (2, 2, 1, 0, 0.5, None)
    assert tuple(model.completion_metrics(rows.limit(0)).first()) == (0, 0, 0, 0, None, None)


def test_only_versions_before_the_decision_count(spark):
    at = lambda day: dt.datetime(2026, 9, day)
    versions = [(1, at(d), d, 0, float(m), None, 1.0, 5, 2, 0.5) for d, m in ((2, 10), (4, 30), (6, 50))]
    df = spark.createDataFrame(versions, "id long, received_at timestamp, response_id long, pos int, math double, reading double, active double, grade int, tags int, login_gap_days double")
    goals = [(1, 1, at(5)), (2, 1, at(6)), (3, 1, at(1)), (4, 1, None), (5, None, at(9)), (6, 2, at(9)), (7, 1, at(9))]
    found = model.with_history(spark.createDataFrame(goals, "goal_id long, student_id long, known_until timestamp"), df).collect()
    assert {r.goal_id: (r.fetches, r.math_first, r.math_last, r.math_mean, r.math_change) for r in found} == {
        1: (2, 10, 30, 20, 20), 2: (2, 10, 30, 20, 20), 3: (0, *[None] * 4), 4: (0, *[None] * 4), 5: (None, *[None] * 4), 6: (0, *[None] * 4), 7: (3, 10, 50, 30, 40),
    }
