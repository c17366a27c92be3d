"""The hash tree of a dataset against a direct calculation of roots and proofs."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pagewise.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root of a few leaves, and the siblings (before, after) of each leaf, level by level."""
    paths, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            first = at - at % 3
            paths[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 3])))
            places[leaf] = at // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("height", [1, 2, 8])
def test_roots_and_proofs_equal_direct_calculation(spark, height):
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "ä": 10, "c": 28, "d": 55, "e": 82, "f": 100}
    rows = [(source, i * 7 % 101, digest(f"{source}{i}"), "extra") for source, n in sizes.items() for i in range(n)]
    rows += [("f", None, digest("no key"), "extra"), ("b", 3, digest("tie"), "extra"), *[("b", 2, digest("copy"), "extra")] * 4]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "source string, id long, leaf string, `path` string")
    found = manifest.prove_rows(df, "source", "id", "leaf", height)
    assert found.columns == ["source", "id", "leaf", "subroot", "root", "path"]

    null_first = lambda x: (x is not None, x if isinstance(x, int) else (x or "").encode())
    ordered = sorted({r[0] for r in rows}, key=null_first)
    groups = {s: sorted((r for r in rows if r[0] == s), key=lambda r: (null_first(r[1]), r[2])) for s in ordered}
    trees = {s: tree([r[2] for r in own]) for s, own in groups.items()}
    root, tops = tree([trees[s][0] for s in ordered])
    expected = [(s, r[1], r[2], trees[s][0], root, path + top) for s, top in zip(ordered, tops) for r, path in zip(groups[s], trees[s][1])]
    got = [(*r[:5], [tuple(step) for step in r[5]]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    folded = found.select(manifest.fold(F.col("leaf"), F.col("path")).alias("x")).distinct().collect()
    assert [r.x for r in folded] == [root]


def test_row_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([(1, "ä\n"), (None, None), (None, "")], "a long, b string")
    got = [r[0] for r in df.coalesce(1).select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest("1:13:ä\n"), digest("--"), digest("-0:")]


def test_empty_table(spark):
    df = spark.createDataFrame([], "source string, id long, leaf string")
    assert manifest.prove_rows(df, "source", "id", "leaf").count() == 0


def test_documents_with_lost_breaks_are_found_out(spark, data_dir):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    found = manifest.document_manifest(spark, data_dir).join(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.crc32(F.col("doc_id").cast("string")).alias("crc")), "doc_id").collect()
    assert len(found) == len(documents)
    for row in found:
        damaged = row.crc % 2 == 0 and "\n" in (documents[row.doc_id] or "")
        assert row.verified == (not damaged)
