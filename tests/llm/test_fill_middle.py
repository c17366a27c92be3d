"""Rearranged texts against a plain rewrite of the rules, and restored again."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from pagewise.llm import fill_middle

TEXTS = ["", None, "a", "Zwei Wörter.\n\nUnd  mehr", "x<P>y", "<", "<S", "a<M", ">P>", "日本語 text 𝒳𝒴 end", "\n\n", "abc" * 50_000, "ab1cd" * 30_000, "é", "0\x00b", "one two"]


def expected(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha256(f"1:{key}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_form_equals_plain_rewrite_and_restores(spark):
    rows = [(i * len(TEXTS) + j, text, "kept") for i in range(12) for j, text in enumerate(TEXTS)]
    rows += [rows[5], rows[5]]
    df = spark.createDataFrame(rows, "doc_id long, text string, _made string")
    done = fill_middle.rearrange(df).withColumn("back", fill_middle.restore(F.col("output"), F.col("form")))
    assert done.columns[:3] == ["doc_id", "text", "_made"]
    found = done.collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for row in found:
        assert (row.n, row.form, row.output) == expected(row.doc_id, row.text)
        assert row.back == (row.text or "") and row._made == "kept"
        assert row.prefix + row.middle + row.suffix == (row.text or "")


def test_rows_without_key_and_empty_table(spark):
    df = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    assert fill_middle.rearrange(df).distinct().count() == 1
    assert fill_middle.rearrange(df.limit(0)).count() == 0


def test_digests_of_documents(spark, data_dir):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    found = fill_middle.fill_in_middle(spark, data_dir).collect()
    assert len(found) == len(documents)
    for row in found:
        n, form, output = expected(row.doc_id, documents[row.doc_id])
        assert (row.n, row.form, row.output_sha256) == (n, form, sha256(output.encode()).hexdigest())
        assert row.restored_sha256 == sha256((documents[row.doc_id] or "").encode()).hexdigest()
        assert (row.prefix_chars is None) == (form == "plain")
