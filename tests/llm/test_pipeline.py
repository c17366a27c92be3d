"""The corpus pipeline on made-up documents, and the filters it is built from with clashing column names."""

import random

import pytest
from pagewise.llm import mixing, near_duplicates, topk


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ten good documents, a near copy, a document that repeats itself, a short one, and one with a line of another."""
    rng = random.Random(3)
    texts = ["\n".join(words(rng, 30) for _ in range(4)) for _ in range(10)]
    changed = texts[0].split()
    changed[50] = "changed"
    shared = texts[1].split("\n")[2]
    texts += [" ".join(changed), "again and again and " * 50, "too short", words(rng, 40) + "\n" + shared + "\n" + words(rng, 40), None, ""]
    rows = [(i, text, "en", "a" if i % 2 else "b", len(text or ""), "kept") for i, text in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _kept string")
    df.write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_rows_that_share_an_id_are_taken_apart(spark):
    rows = [(i // 3, f"w{i} " * (5 + i), "a" if i < 20 else "b") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.repeat_documents(df).collect()
    total, held = sum(len(t.split()) for _, t, _ in rows), sum(len(r.text.split()) for r in taken)
    assert abs(held - 1.5 * total) <= max(len(t.split()) for _, t, _ in rows)


def test_scores_beyond_exact_numbers_raise(spark):
    df = spark.createDataFrame([(1, [2**31, 1]), (2, [2**31, 2])], "id long, vector array<long>")
    with pytest.raises(ValueError, match="scale"):
        topk.top_k(df, df)
