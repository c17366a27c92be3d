"""Goal completion model: will a goal be completed, judged from its student's fetched history?

Labels come from the current goal table: a goal whose status is ``completed``
is a positive, ``abandoned`` a negative; goals still in progress are scored.
Features describe the student's record versions fetched before the goal was
decided (how often fetched, first, last and mean math and reading scores and
their change, share of versions marked active, grade, tags, days from last
login to the update) plus the goal's subject, type and target score. The goal's
own current score and status are left out: they are what the model predicts.
What is fetched later changes no decided goal's features.

Everything is distributed: versions and goals of a student are lined up by time
and features are running aggregates over that line; logistic regression is fitted
by MLlib's tree aggregation. All goals of every fifth student are held out, so
no student is on both sides and a goal stays on its side in every load.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions import json as J
from pagewise.operators import records as R
from pagewise.operators.graph import checkpoint_ready
from pagewise.operators.merge import merge_rows
from pagewise.plans import ingest as I
from pagewise.plans import roster as RO
from pagewise.sources import capture as C

HELD_OUT = 5  # students whose id this divides are held out
HISTORY_COLUMNS = (
    "fetches", "math_first", "math_last", "math_mean", "math_change",
    "reading_first", "reading_last", "reading_mean", "reading_change",
    "active_share", "grade", "tags", "login_gap_days",
)
GOAL_COLUMNS = ("target_score",)
CATEGORIES = ("subject", "goal_type")


def _history_fields(item: Column) -> Column:
    scores = J.field(item, "scores")
    updated = J.as_timestamp(J.field(item, "updatedAt"))
    login = J.as_timestamp(J.field(item, "lastLoginAt"))
    return F.struct(
        J.as_bigint(J.field(item, "id")).alias("id"),
        updated.alias("updated_at"),
        J.as_double(J.field(scores, "math")).alias("math"),
        J.as_double(J.field(scores, "reading")).alias("reading"),
        (F.lower(F.trim(J.as_text(J.field(item, "status")))) == "active").cast("double").alias("active"),
        J.as_int(J.field(item, "grade")).alias("grade"),
        F.size(F.try_variant_get(J.field(item, "tags"), "$", "array<variant>")).alias("tags"),
        ((F.unix_seconds(updated) - F.unix_seconds(login)) / F.lit(86400.0)).alias("login_gap_days"),
    )


def _goal_fields(item: Column) -> Column:
    return F.struct(
        R.goal_fields(item).alias("state"),
        J.as_text(J.field(item, "subject")).alias("subject"),
        J.as_text(J.field(item, "goalType")).alias("goal_type"),
    )


def with_history(goals: DataFrame, versions: DataFrame) -> DataFrame:
    """``goals`` (``student_id``, ``known_until``) with aggregates over their student's ``versions`` received before that time.

    Goals without student or earlier version keep NULL features. Where ``known_until`` is NULL, no version counts.
    """
    # a goal sorts before versions received at the very time of its decision
    line = versions.select(F.col("id").alias("student_id"), F.col("received_at").alias("at"), F.lit(1).alias("kind"), F.struct("*").alias("v"))
    own = goals.filter("student_id is not null").select("student_id", F.col("known_until").alias("at"), F.lit(0).alias("kind"), F.struct("*").alias("goal"))
    line = line.unionByName(own, allowMissingColumns=True)
    before = Window.partitionBy("student_id").orderBy("at", "kind", "v.response_id", "v.pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def first_last(c: str) -> dict[str, Column]:
        v = F.col(f"v.{c}")
        return {f"{c}_first": F.first(v, ignorenulls=True).over(before), f"{c}_last": F.last(v, ignorenulls=True).over(before), f"{c}_mean": F.avg(v).over(before)}

    newest = lambda c: F.last(f"v.{c}", ignorenulls=True).over(before).cast("double")
    features = {
        "fetches": F.count("v").over(before).cast("double"),
        **first_last("math"), **first_last("reading"),
        "active_share": F.avg("v.active").over(before),
        **{c: newest(c) for c in ("grade", "tags", "login_gap_days")},
    }
    known = line.withColumns(features).filter("goal is not null").select("goal.*", *features)
    known = known.withColumn("math_change", F.col("math_last") - F.col("math_first")).withColumn("reading_change", F.col("reading_last") - F.col("reading_first"))
    return known.unionByName(goals.filter("student_id is null"), allowMissingColumns=True)


def labelled_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Current goals with label (1 completed, 0 abandoned, NULL otherwise), split, subject and type."""
    eps = C.endpoints_named(spark, folder, prefix="goals")
    landed = I.land_with_fields(spark, folder, eps, _goal_fields).select("*", "state.*").drop("state")
    goals = RO.current_goals(landed, RO.archived(spark, folder, "goals", R.goal_fields))
    kinds = (
        landed.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("goal_id"))
        .agg(F.max_by(F.struct("subject", "goal_type"), "updated_at").alias("k"))
        .select("goal_id", "k.subject", "k.goal_type")
    )
    status = F.lower(F.trim(F.col("status")))
    label = F.when(status == "completed", 1.0).when(status == "abandoned", 0.0)
    held_out = F.coalesce(F.col("student_id") % HELD_OUT == 0, F.lit(False))
    split = F.when(label.isNull(), "unlabelled").when(held_out, "test").otherwise("train")
    # an open goal is judged by everything known so far
    until = F.when(label.isNull(), F.lit("9999-01-01").cast("timestamp")).otherwise(F.col("updated_at"))
    return goals.join(kinds, "goal_id", "left").select(
        "goal_id", "student_id", label.alias("label"), split.alias("split"), until.alias("known_until"),
        F.col("target_score").cast("double").alias("target_score"),
        F.coalesce("subject", F.lit("unknown")).alias("subject"),
        F.coalesce("goal_type", F.lit("unknown")).alias("goal_type"),
    )


def goal_features(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled goals with their student's history up to the goal's decision."""
    endpoints = C.endpoints_named(spark, folder, prefix="students")
    versions = I.land_with_fields(spark, folder, endpoints, _history_fields).filter("id is not null")
    return with_history(labelled_goals(spark, folder), versions)


def build_pipeline() -> Pipeline:
    numeric = list(HISTORY_COLUMNS) + list(GOAL_COLUMNS)
    filled = [f"{c}_f" for c in numeric]
    stages = [
        Imputer(inputCols=numeric, outputCols=filled, strategy="mean"),
        StringIndexer(inputCols=list(CATEGORIES), outputCols=[f"{c}_i" for c in CATEGORIES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES], outputCols=[f"{c}_v" for c in CATEGORIES], handleInvalid="keep"),
        VectorAssembler(inputCols=filled, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["scaled"] + [f"{c}_v" for c in CATEGORIES], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages)


def fit(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training split; the model is stored under ``spark.checkpoint.dir``."""
    spark = features.sparkSession
    checkpoint_ready(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    folder = f"{base.rstrip('/')}/goal-model-{uuid.uuid4().hex}"
    build_pipeline().fit(features.filter(F.col("split") == "train")).save(folder)
    # a model fresh from fitting holds its session, which cannot be sent to tasks once any query was observed
    return PipelineModel.load(folder)


def goal_completion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Completion probability for every current goal, with its label and split.

    Columns: goal_id, student_id, split ('train', 'test', 'unlabelled'),
    label (1.0 completed, 0.0 abandoned, NULL in progress), p_completed,
    predicted (1.0 when p_completed is at least one half).
    """
    features = goal_features(spark, folder).checkpoint(eager=True)
    model = fit(features)
    scored = model.transform(features)
    return scored.select(
        "goal_id", "student_id", "split", "label",
        vector_to_array("probability")[1].alias("p_completed"),
        F.col("prediction").alias("predicted"),
    )


def held_out_quality(predictions: DataFrame) -> DataFrame:
    """Accuracy of the model and of always guessing the training majority, on the held-out split."""
    train_rate = F.avg(F.when(F.col("split") == "train", F.col("label")))
    stats = predictions.agg(train_rate.alias("train_positive_rate"))
    test = predictions.filter(F.col("split") == "test").crossJoin(stats)
    majority = F.when(F.col("train_positive_rate") >= 0.5, 1.0).otherwise(0.0)
    return test.agg(
        F.count("*").alias("test_goals"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((majority == F.col("label")).cast("double")).alias("majority_accuracy"),
    )


def goal_completion_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row: how well the model tells completed from abandoned goals of students it has not seen."""
    found = goal_completion_model(spark, folder).filter("split = 'test'").select("label", "p_completed", "predicted").checkpoint(eager=True)
    return completion_metrics(found)


def completion_metrics(decided: DataFrame) -> DataFrame:
    """Counts, accuracy and AUC of ``label``, ``p_completed`` and ``predicted``; AUC is NULL if all goals ended alike.

    Ties between scores count half: the curve is built from distinct scores, sorted over the cluster.
    """
    is_, said = F.col("label") == 1, F.col("predicted") == 1
    counts = decided.agg(
        F.count("*").alias("held_out_goals"), F.count_if(is_).alias("completed_goals"),
        F.count_if(is_ & said).alias("true_positives"), F.count_if(~is_ & ~said).alias("true_negatives"),
    )
    totals = counts.first()
    auc = None
    if 0 < totals.completed_goals < totals.held_out_goals:
        # no bins: every distinct score is a point of the curve
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_completed", labelCol="label", numBins=0).evaluate(decided)
    right = F.col("true_positives") + F.col("true_negatives")
    return counts.withColumns({"accuracy": F.try_divide(right, "held_out_goals"), "auc": F.lit(auc).cast("double")})


def write_model_metrics(spark: SparkSession, folder: str, out: str) -> None:
    """Keep the metrics of this load beside those of earlier ones in the table ``out``, by the capture's latest response."""
    loaded = C.read(spark, folder, "page_responses").agg(F.max("received_at").alias("loaded_until"))
    merge_rows(goal_completion_model_metrics(spark, folder).crossJoin(loaded), out, ["loaded_until"])
