"""Readers for captured API traffic stored as Parquet tables in one folder.

The folder holds ``api_endpoints``, ``institutions``, ``fetch_runs``,
``auth_replies``, ``page_responses`` and ``record_archive`` as
``<name>.parquet``. Reads are lazy, so Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "api_endpoints",
    "institutions",
    "fetch_runs",
    "auth_replies",
    "page_responses",
    "record_archive",
)

SMALL_TABLE_ROWS = 100_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one captured table from ``folder``.

    ``page_responses`` stored in fewer file splits than the cluster has cores
    (a few large row groups) is hash-spread by ``response_id`` so that body
    parsing runs on every core. That is the key capture copies are removed
    by, so the deduplication that follows needs no second shuffle. Large
    captures arrive in many splits and are read as they are.
    """
    df = spark.read.parquet(table_path(folder, name))
    if name == "page_responses":
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            return df.repartition(cores, "response_id")
    return df


def broadcast_checked(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    Counting runs a small job; beyond the bound the join stays a shuffle
    join, which Spark's adaptive execution may still turn into a broadcast
    from measured sizes.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def endpoints_named(spark: SparkSession, folder: str, *, prefix: str | None = None, name: str | None = None) -> DataFrame:
    """endpoint_id of api_endpoints rows with the given name or name prefix (a small, checked broadcast)."""
    eps = read(spark, folder, "api_endpoints")
    if prefix is not None:
        eps = eps.filter(F.col("name").startswith(prefix))
    if name is not None:
        eps = eps.filter(F.col("name") == name)
    return broadcast_checked(eps.select("endpoint_id"))
