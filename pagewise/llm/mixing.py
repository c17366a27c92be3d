"""Mixing sources to target weights by weighted fair queueing.

Documents of a source wait in a random but repeatable order. Each gets a virtual
finish time: the words of its source up to and including it, divided by the source's
target. Serving all documents by finish time fills every source at its target's pace;
the mix is what has been served when the total budget is spent. A source whose target
is larger than itself queues its documents a second time behind the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.llm.tables import read, running_totals, saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_PASSES = 2


def source_targets(sized: DataFrame) -> DataFrame:
    """Target words of each source, from ``_source`` and ``_size`` of every document.

    Sources in code point order, null last, take the weights in turn and share
    ``BUDGET`` times all words by weight; what a source would get beyond
    ``MOST_PASSES`` times its size goes to the others. This is the common level at which
    min(cap, level * weight) adds up to the budget: sources fill up in the order of
    cap / weight, so the level follows from running sums in that order.
    """
    # one row for each source, not for each document
    sources = sized.groupBy("_source").agg(F.sum("_size").alias("_source_size"))
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    sources = sources.select(
        "_source",
        "_source_size",
        (F.col("_source_size") * MOST_PASSES).cast("double").alias("_cap"),
        F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)).alias("_weight"),
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("_source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("_source_size").over(everything) * BUDGET - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))) / F.sum("_weight").over(later)
    sources = sources.withColumn("_level", level)
    # a level holds if the source it was computed for is not full below it; later ones that hold are lower
    final = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))).over(everything)
    target = F.least(F.col("_cap"), F.coalesce(final * F.col("_weight"), F.col("_cap")))
    return sources.select("_source", "_source_size", target.alias("_target"))


def mix_sources(documents: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted).

    Only whole documents are taken, at most twice each. Null and empty texts have no
    words and take none; a null source is a source of its own. Equal rows queue one
    after the other. The order depends on ids and sizes alone, so reruns agree.
    """
    sized = saved(
        documents.select(
            F.col(key).alias("_id"), F.col(source).alias("_source"), F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("_size")
        ),
        "sizes",
    )
    targets = source_targets(sized).checkpoint()
    sized = sized.withColumn("_shuffled", F.xxhash64(F.lit("mix"), "_id"))
    # null sorts last, as a flag: range partitioning knows ascending keys only
    sized = sized.withColumn("_null", F.col("_source").isNull())
    queued = running_totals(sized, ["_null", "_source", "_shuffled", "_id", "_size"], {"_words": F.col("_size"), "_place": F.lit(1)})
    earlier = Window.orderBy(F.col("_source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    targets = targets.withColumn("_base", F.coalesce(F.sum("_source_size").over(earlier), F.lit(0)))
    # sources are far fewer than documents; adaptive execution picks the join and splits a hot source
    queued = queued.withColumnRenamed("_source", "_s").join(targets, F.col("_s").eqNullSafe(F.col("_source")))
    done = F.col("_words") - F.col("_base") + F.col("_size") + F.col("_pass") * F.col("_source_size")
    served = queued.select("*", F.explode(F.array(*[F.lit(i) for i in range(MOST_PASSES)])).alias("_pass")).withColumn(
        "_finish", F.when(F.col("_target") > 0, done / F.col("_target")).otherwise(F.lit(0.0))
    )
    served = running_totals(served, ["_finish", "_place", "_pass"], {"_served": F.col("_size")})
    # a document is in if more than half of it fits the budget, so the total ends nearest to it
    budget = F.lit(targets.agg(F.sum("_target")).first()[0] or 0.0)
    taken = F.when(F.col("_served") + F.col("_size") / 2 <= budget, F.col("_size")).otherwise(F.lit(0))
    return served.groupBy("_place").agg(
        F.first("_id").alias(key),
        F.first("_size").alias("size"),
        F.first("_source_size").alias("source_size"),
        F.first("_target").alias("target"),
        F.sum(taken).alias("taken"),
    ).drop("_place")


def repeat_documents(documents: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix itself: every row of ``documents`` as often as the mix takes it, columns unchanged.

    Rows without ``key``, and those that share one, are told apart by a number that is saved with them.
    """
    names = {c: f"c{i}" for i, c in enumerate(documents.columns)}  # other names could meet those used here
    documents = documents.toDF(*names.values())
    source, key, text = names[source], names[key], names[text]
    shared = saved(documents.groupBy(F.col(key).alias("_shared")).count().filter("count > 1 or _shared is null").select("_shared"), "shared-keys")
    same = F.col(key).eqNullSafe(F.col("_shared"))
    numbered = saved(documents.join(shared, same, "left_semi").withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    rows = documents.join(shared, same, "left_anti").withColumn("_row", F.lit(None).cast("long")).unionByName(numbered)
    # a struct is never null itself, and equal ones may hold nulls
    rows = rows.withColumn("_key", F.struct(F.col(key).alias("key"), F.col("_row").alias("row")))
    mixed = mix_sources(rows, source, "_key", text).filter("taken > 0")
    times = mixed.groupBy(F.col("_key").alias("_id")).agg(F.max(F.expr("taken div size")).cast("int").alias("_times"))
    joined = rows.join(times, F.col("_key") == F.col("_id"))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[F.col(c).alias(name) for name, c in names.items()])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to the sources' targets."""
    return mix_sources(read(spark, folder, "documents"))
