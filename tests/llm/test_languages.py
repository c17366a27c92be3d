"""Language identification: accuracy on held-out documents, odd texts, and counts against a direct calculation."""

import numpy as np
import pyarrow as pa

from pagewise.llm import languages
from pagewise.llm.text import blocks


def test_held_out_accuracy(spark, data_dir_01):
    found = languages.document_languages(spark, data_dir_01).join(spark.read.parquet(f"{data_dir_01}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    held_out = [r for r in found if r.held_out and r.lang is not None and r.lang_pred != "und"]
    assert len(held_out) > 150
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    # made-up sentences
    rows = [("The cat and the dog", "en"), ("Der Hund und die Katze", "de"), ("THE END of the day", "en"), ("no label", None), (None, "de"), ("", "en")] * 3
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = languages.learn_languages(labelled)
    assert model.languages == ["de", "en"]
    texts = [("the day", "a"), ("DIE HUNDE", "b"), (None, "c"), ("", "d"), ("12 !?\n", "e"), ("日本", "f"), ("the cat " * 100_000, "g"), ("the day", "a")]
    found = languages.identify_languages(spark.createDataFrame(texts, "text string, _language string"), model)
    assert found.columns == ["text", "_language", "lang_pred", "score"]
    by_name = {r._language: (r.lang_pred, r.score) for r in found.collect()}
    assert [by_name[x][0] for x in "abcdeg"] == ["en", "de", "und", "und", "und", "en"]
    assert by_name["f"][0] in ("de", "en") and by_name["c"][1] == 0
    nothing = languages.learn_languages(labelled.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(labelled, nothing).collect()} == {"und"}
    assert languages.identify_languages(labelled.limit(0), model).count() == 0


def test_grams_stay_inside_their_text():
    texts = ["Ab,  c!", "", "..", "äb", "x"]
    together = list(languages.gram_buckets(*next(iter(blocks(pa.array(texts))))[1:]))
    for i, text in enumerate(texts):
        alone = list(languages.gram_buckets(*next(iter(blocks(pa.array([text]))))[1:]))
        for (all_buckets, edges), (own, _) in zip(together, alone):
            assert np.array_equal(all_buckets[edges[i] : edges[i + 1]], own)
    assert [len(b) for b, _ in languages.gram_buckets(*next(iter(blocks(pa.array(["Ab,  c!"]))))[1:])] == [4, 3, 2, 1]
