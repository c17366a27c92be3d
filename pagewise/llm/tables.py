"""Reading corpus tables, saving intermediate results, and distributed running totals."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.operators.graph import checkpoint_ready


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which every machine reaches."""
    checkpoint_ready(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps never recompute it."""
    folder = shared_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clear_names(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns (in any case) whose names an operator is about to add."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def running_totals(df: DataFrame, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add, for each entry of ``totals``, its sum over all rows that come earlier in ``order``.

    Rows are range-sorted over the cluster and saved with their range number; the
    sums of whole ranges (one row each) are accumulated first and then added to
    the running sums inside each range. No task sees more than one range, so a
    value that a third of the rows share costs nothing as long as ``order`` tells
    its rows apart. Rows alike in all of ``order`` follow one another in an
    arbitrary order.
    """
    spark = df.sparkSession
    values = {f"_{n}": value.cast("long") for n, value in totals.items()}
    keys = [F.col(c) for c in order]
    ranged = (
        df.withColumns(values)
        .repartitionByRange(partitions(spark), *keys)
        .withColumn("_range", F.spark_partition_id())
    )
    ranged = saved(ranged, "ranges")
    sums = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"{v}_sum") for v in values])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(F.col("_range").alias("_r"), *[F.coalesce(F.sum(f"{v}_sum").over(before), F.lit(0)).alias(f"{v}_base") for v in values])
    inside = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    # one row for each range: bounded by the number of shuffle partitions
    joined = ranged.withColumns({f"{v}_in": F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values}).join(
        F.broadcast(bases), F.col("_range") == F.col("_r")
    )
    out = joined.withColumns({n: F.col(f"_{n}_base") + F.col(f"_{n}_in") for n in totals})
    return out.drop("_range", "_r", *[x for v in values for x in (v, f"{v}_base", f"{v}_in")])


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
