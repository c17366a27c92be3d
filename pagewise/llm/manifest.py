"""A hash tree over the rows of a dataset, with a proof for each row.

The rows of each group form a tree of their own, and the groups' roots, in order, form the tree of
the dataset. Three neighbouring nodes make the next level's node. Rows are dealt into blocks that are whole
subtrees, hashed in one task each. Blocks then swap their roots round by round, like the
partners of a butterfly network: in each round a block meets the blocks that stand where it stands in
the neighbouring subtrees, and all of them compute the next node. So each block ends with the root and with everything
its rows need to prove their place, and nothing has to be sent back down the tree.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.llm.tables import clear_names, read, running_totals, saved

FANOUT = 3
#: Levels of a block, unless told otherwise: it holds up to 6561 rows.
HEIGHT = 8
#: For each level from a row's own upwards, the digests of its neighbours on either side, joined.
PATH = "array<struct<before: string, after: string>>"


def _levels(n: int) -> int:
    """Levels above ``n`` nodes until one is left."""
    count = 0
    while FANOUT**count < n:
        count += 1
    return count


def _hashed(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level, the leaves' first."""
    found = [leaves]
    for _ in range(levels):
        nodes = found[-1]
        found.append([sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)])
    return found


def _block_root(key: tuple[pa.Scalar, ...], rows: pa.Table, height: int) -> pa.Table:
    tree, n, block = (k.as_py() for k in key)
    leaves = rows.sort_by("rank")["leaf"].to_pylist()
    root = _hashed(leaves, min(height, _levels(n)))[-1][0]
    return pa.table({"tree": [tree], "n": [n], "block": [block], "node": [root]})


def _row_paths(rows: pa.Table, blocks: pa.Table, height: int) -> pa.Table:
    """``rows`` of one block with their ``path``: inside the block, then the block's own."""
    rows = rows.sort_by("rank")
    levels = _hashed(rows["leaf"].to_pylist(), min(height, _levels(rows["n"][0].as_py())))[:-1]
    before, after, picks, at = [], [], [], np.arange(len(rows))
    for nodes in levels:
        picks.append(len(before) + at)
        for i in range(len(nodes)):
            first = i - i % FANOUT
            before.append("".join(nodes[first:i]))
            after.append("".join(nodes[i + 1 : first + FANOUT]))
        at = at // FANOUT
    for step in blocks["path"][0].as_py():
        picks.append(np.full(len(rows), len(before)))
        before.append(step["before"])
        after.append(step["after"])
    order = pa.array(np.stack(picks, axis=1).ravel() if picks else np.zeros(0, np.int64))
    steps = pa.StructArray.from_arrays([pa.array(x, pa.string()).take(order) for x in (before, after)], ["before", "after"])
    path = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(picks), pa.int32()), steps)
    constant = lambda name: pa.array([blocks[name][0].as_py()] * len(rows), pa.string())
    return rows.drop_columns(["tree", "n", "rank", "block"]).append_column("subroot", constant("subroot")).append_column("root", constant("root")).append_column("path", path)


def _exchange(blocks: DataFrame, height: int) -> DataFrame:
    """``blocks`` (``tree``, ``n``, ``block``, ``node``) with the root of their tree in ``node`` and their ``path`` to it."""
    size = FANOUT**height
    blocks = blocks.withColumn("path", F.expr(f"cast(array() as {PATH})")).withColumn("last", F.floor((F.col("n") - 1) / size))
    most = blocks.agg(F.max("last")).first()[0] or 0
    for done in range(_levels(most + 1)):
        step = FANOUT**done
        digit, low = F.floor(F.col("block") / step) % FANOUT, F.col("block") % step
        # the last subtree may lack blocks that its neighbours' blocks would meet; its last block stands in for them
        stands_in = (F.col("block") == F.col("last")) & (digit > 0) & (low < step - 1)
        places = F.when(stands_in, F.sequence(low, F.lit(step - 1).cast("long"))).otherwise(F.array(low))
        sent = blocks.withColumns({"digit": digit, "low": low}).withColumn("place", F.explode(places))
        meeting = Window.partitionBy("tree", F.floor(F.col("block") / (step * FANOUT)), "place").orderBy("digit")
        nodes = F.collect_list("node").over(meeting.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        met = sent.withColumn("nodes", nodes).filter("place = low")
        joined = lambda part: F.array_join(part, "")
        own = F.col("digit").cast("int")
        taken = F.struct(joined(F.slice("nodes", 1, own)).alias("before"), joined(F.slice("nodes", own + 2, FANOUT)).alias("after"))
        grows = F.col("last") >= step
        blocks = met.select(
            "tree",
            "n",
            "block",
            F.when(grows, F.sha2(joined(F.col("nodes")), 256)).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat("path", F.array(taken))).otherwise(F.col("path")).alias("path"),
            "last",
        )
    return blocks.drop("last")


def _dealt(leaves: DataFrame, height: int) -> DataFrame:
    return leaves.withColumn("block", F.floor(F.col("rank") / FANOUT**height))


def _blocks(leaves: DataFrame, height: int) -> DataFrame:
    """The blocks of ``leaves`` (``tree``, its size ``n``, ``rank`` in it, ``leaf``) with their trees' roots."""
    rows = _dealt(leaves, height).select("tree", "n", "rank", "leaf", "block")
    found = rows.groupBy("tree", "n", "block").applyInArrow(lambda key, block: _block_root(key, block, height), "tree bigint, n bigint, block bigint, node string")
    return saved(_exchange(saved(found, "hashed-blocks"), height), "proven-blocks")


def _proven(leaves: DataFrame, blocks: DataFrame, height: int) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path`` in place of their numbers in the tree."""
    rows = _dealt(leaves, height)
    kept = [f for f in rows.schema.fields if f.name not in ("tree", "n", "rank", "block")]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], "subroot string", "root string", f"path {PATH}"])
    return rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(lambda own, block: _row_paths(own, block, height), schema)


def prove_rows(rows: DataFrame, group: str, key: str, digest: str, height: int = HEIGHT) -> DataFrame:
    """``rows`` with ``subroot`` (their group's root), ``root`` (the dataset's) and ``path`` (their proof).

    ``digest`` names a column with each row's digest, lowercase hex, never null. Leaves are in order of ``key``, groups in order
    of ``group``; null comes first, and text is compared by its UTF-8 bytes. Rows with equal keys are ordered by digest;
    repeated rows are leaves each. Tasks hash blocks of ``height`` levels; the result does not depend on it. Columns with the names of the new ones are replaced.
    """
    rows = clear_names(rows, ["subroot", "root", "path"])
    # other names could meet those used inside
    names = {c: f"c{i}" for i, c in enumerate(rows.columns)}
    # saved, so that sorting does not calculate the digests of whole texts once more
    inner = saved(rows.toDF(*names.values()).withColumn("leaf", F.col(names[digest])), "leaves")
    ranked = running_totals(inner, [names[group], names[key], "leaf"], {"position": F.lit(1)})
    groups = saved(ranked.groupBy(F.col(names[group]).alias("g")).agg(F.min("position").alias("tree"), F.count("*").alias("n")), "hashed-groups")
    placed = ranked.join(groups, F.col(names[group]).eqNullSafe(F.col("g"))).drop("g").withColumn("rank", F.col("position") - F.col("tree")).drop("position")
    blocks = _blocks(placed, height)

    total = groups.count()
    roots = blocks.filter("block = 0").select(F.col("tree").alias("member"), F.col("node").alias("leaf"))
    tops = running_totals(roots, ["member"], {"rank": F.lit(1)}).withColumns({"tree": F.lit(0).cast("long"), "n": F.lit(total).cast("long")})
    top_blocks = _blocks(tops, height).select("tree", "block", "path", F.col("node").alias("subroot"), F.col("node").alias("root"))
    above = _proven(tops, top_blocks, height).select(F.col("member").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("path").alias("above"))
    whole = blocks.select("tree", "block", "path").join(above, "tree").select("tree", "block", F.concat("path", "above").alias("path"), "subroot", "root")
    proven = _proven(placed, whole, height).drop("leaf")
    return proven.select(*[F.col(inside).alias(c) for c, inside in names.items()], "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written with its length in bytes; null is written as a dash."""
    written = lambda v: F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*[written(v) for v in values]), 256)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the hash tree of the corpus, and whether a copy with lost line breaks is found out.

    Half of the documents, chosen by their ids, are checked in such a damaged copy.
    """
    documents = read(spark, folder, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, row_digest(*columns, F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = documents.select("doc_id", "source", row_digest(*columns, F.col("text")).alias("leaf"), damaged.alias("damaged"))
    proven = prove_rows(leaves, "source", "doc_id", "leaf")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    checked = proven.withColumn("folded_root", fold(F.coalesce("damaged", "leaf"), F.col("path")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
