"""The language of texts: multinomial naive Bayes over hashed character n-grams.

Letters count in lower case and everything between them as one space. The n-grams of a text are
hashed into buckets; learning adds up how often each language fills each bucket, over all labelled
texts, and a text belongs to the language under which its buckets are most likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.tables import clear_names, partitions, read, spare_name
from pagewise.llm.text import blocks

GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 16
#: Parts in which the counts of a language are added up.
PARTS = 16
#: Labels that a model learns at most, the most frequent first; bounds its size to 50 MB.
MOST_LANGUAGES = 200
#: Added to every count, so that an n-gram unknown to a language does not rule it out.
SMOOTHING = 0.5
UNKNOWN = "und"
SPACE = 32


@dataclass
class LanguageModel:
    """Learned labels with the logarithms of their shares and of their n-gram probabilities (label, bucket)."""

    languages: list[str]
    shares: np.ndarray
    grams: np.ndarray


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    letters = (chr(i) for i in range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else SPACE for c in letters), np.uint32, 0x110000)


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the buckets of a block's n-grams and where each text's begin.

    A text without letters has none.
    """
    symbols = _folded()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    places = np.concatenate((np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)))[offsets]
    text = np.repeat(np.arange(len(places) - 1), np.diff(places))
    letter = symbols != SPACE
    has_letters = np.bincount(text[letter], minlength=len(places) - 1) > 0
    # one space stays before each word, none at the end
    stays = letter | np.concatenate((letter[1:], [False]))
    stays &= has_letters[text]
    symbols, text = symbols[stays], text[stays]
    values = (symbols + np.uint32(1)) * np.uint32(0x9E3779B1)
    hashes = np.zeros(len(values), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        count = max(0, len(values) - n + 1)
        hashes = hashes[:count] * np.uint32(0x01000193) + values[n - 1 :]
        if n in GRAMS:
            whole = text[:count] == text[n - 1 :]
            mixed = (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x85EBCA77)
            yield (mixed >> np.uint32(16))[whole].astype(np.int64), np.searchsorted(text[:count][whole], np.arange(len(places)))


def learn_languages(documents: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of the labels in ``lang`` from all rows that have a text and a label.

    Repeated rows count as often as they occur. Without labelled rows the model knows no language.
    """
    labelled = documents.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
    frequent = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    documents_of = {row["lang"]: row["count"] for row in sorted(frequent, key=lambda r: r["lang"])}
    if not documents_of:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS), np.float32))
    size = BUCKETS // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in pc.unique(batch["lang"]).to_pylist():
                total = seen.setdefault(name, np.zeros(BUCKETS, np.int64))
                for _, data, offsets in blocks(batch["text"].filter(pc.equal(batch["lang"], name))):
                    for buckets, _ in gram_buckets(data, offsets):
                        total += np.bincount(buckets, minlength=BUCKETS)
        yield from counted({(name, i): total[i * size : (i + 1) * size] for name, total in seen.items() for i in range(PARTS)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, i, part in zip(batch["lang"].to_pylist(), batch["part"].to_pylist(), batch["seen"], strict=True):
                sums[name, i] = sums.get((name, i), 0) + np.frombuffer(part.as_buffer(), np.int64)
        yield from counted(sums)

    def counted(parts: dict[tuple[str, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (name, i), seen in parts.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "part": pa.array([i], pa.int32()), "seen": [seen.tobytes()]})

    schema = "lang string, part int, seen binary"
    known = labelled.filter(F.col("lang").isin(list(documents_of)))
    parts = known.mapInArrow(count, schema).repartition(partitions(documents.sparkSession), "lang", "part").mapInArrow(add, schema)
    languages = list(documents_of)
    grams = np.full((len(languages), BUCKETS), SMOOTHING, np.float32)
    for row in parts.toLocalIterator():  # PARTS rows for each language
        grams[languages.index(row["lang"]), row["part"] * size : (row["part"] + 1) * size] += np.frombuffer(row["seen"], np.int64)
    grams = np.log(grams / grams.sum(axis=1, keepdims=True, dtype=np.float64)).astype(np.float32)
    shares = np.array(list(documents_of.values()), float)
    return LanguageModel(languages, np.log(shares / shares.sum()), grams)


def predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """``lang_pred`` and ``score`` of each text."""
    names, scores = [], []
    for _, data, offsets in blocks(texts):
        likely = np.zeros((len(model.languages), len(offsets) - 1))
        filled = np.zeros(len(offsets) - 1, np.int64)
        for buckets, edges in gram_buckets(data, offsets):
            full = np.flatnonzero(np.diff(edges))
            filled += np.diff(edges)
            if len(full):
                for own, grams in zip(likely, model.grams, strict=True):
                    own[full] += np.add.reduceat(grams[buckets], edges[:-1][full], dtype=np.float64)
        if not model.languages:
            names += [UNKNOWN] * len(filled)
            scores.append(np.zeros(len(filled)))
            continue
        # each character is seen once for each length, so the lengths share its weight
        likely = likely / len(GRAMS) + model.shares[:, None]
        best = likely.argmax(axis=0)
        share = 1 / np.exp(likely - likely.max(axis=0)).sum(axis=0)
        names += [model.languages[i] if n else UNKNOWN for i, n in zip(best.tolist(), filled.tolist(), strict=True)]
        scores.append(np.where(filled > 0, share, 0))
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang_pred", "score"])


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, the most likely language, and ``score``, its probability.

    Texts that are null or have no letter get ``und`` and 0, and so do all if the model knows no language.
    Of equally likely languages the first by name is taken. Columns with the names of the new ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def language(texts: pa.Array) -> pa.Array:
        return predict(texts, shared.value)

    answer = spare_name(documents, "_language")
    found = documents.withColumn(answer, language(F.col(text)))
    return clear_names(found, ["lang_pred", "score"]).select("*", f"{answer}.*").drop(answer)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, chosen by their ids, is held out from learning."""
    documents = read(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = learn_languages(documents.filter("not held_out"))
    return identify_languages(documents.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
