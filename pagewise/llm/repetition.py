"""Quality rules that measure how much of a text repeats itself.

For every text, rolling hashes of its word windows of several lengths are compared
within that text; the rules look at the share of word characters that lie inside
windows found more than once, and inside repeated lines. Texts never meet each
other, so there is no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.memory import others_kept, release
from pagewise.llm.tables import clear_names, read, spare_name
from pagewise.llm.text import Spans, blocks, mix, windows, words

#: Largest share of word characters allowed inside repeated windows of so many words. Long windows hardly repeat
#: by chance, so their limits are lower, a little above the largest shares found in good texts (0.204 and 0.155).
REPEATED_WINDOWS = {5: 0.25, 8: 0.22, 13: 0.18}
#: Largest share of word characters allowed inside lines that repeat an earlier line.
REPEATED_LINES = 0.30
FEWEST_WORDS = 10

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars", *[f"dup_{n}gram_chars" for n in REPEATED_WINDOWS])
MEASURES = ", ".join(f"{c} bigint" for c in _COUNTS)


def _sums(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` between consecutive ``edges``."""
    return np.diff(np.concatenate((np.zeros(1, np.int64), np.cumsum(marks, dtype=np.int64)))[edges])


def _repeated_words(hashes: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """Marks the words inside windows of ``n`` words that their text holds twice or more, the first included."""
    window, at = windows(hashes, first, n)
    window = mix(window + np.searchsorted(first, at, "right").astype(np.uint64))
    ordered = np.sort(window)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice) == 0:
        return np.zeros(len(hashes), bool)
    at = at[twice[np.minimum(np.searchsorted(twice, window), len(twice) - 1)] == window]
    depth = np.bincount(at, minlength=len(hashes) + 1) - np.bincount(at + n, minlength=len(hashes) + 1)
    return np.cumsum(depth)[:-1] > 0


def measure_block(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The counts of ``MEASURES`` for each text of a block."""
    starts, ends, first = words(data, offsets)
    points = np.concatenate((np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)))
    chars = points[ends] - points[starts]
    spans = Spans(data)
    hashes = spans.hashes(starts, ends)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.concatenate((line_starts[1:], [len(data)]))
    line_ends = np.where((line_ends > line_starts) & (data[line_ends - 1] == 10), line_ends - 1, line_ends) if len(data) else line_ends
    until = np.concatenate((np.zeros(1, np.int64), np.cumsum(chars)))
    words_from, words_to = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    text_of = np.searchsorted(offsets, line_starts, "right")
    key = mix(spans.hashes(line_starts, line_ends) + text_of.astype(np.uint64))
    key = key[full := words_to > words_from]
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    line_chars = (until[words_to] - until[words_from])[full]
    texts = len(offsets) - 1
    text_of = text_of[full] - 1
    marks = {n: _repeated_words(hashes, first, n) for n in {5, *REPEATED_WINDOWS}}
    return [
        np.diff(first),
        _sums(chars, first),
        _sums(_SYMBOLS[data], offsets),
        np.bincount(text_of[again], minlength=texts),
        _sums(marks[5], first),
        np.bincount(text_of[again], line_chars[again], minlength=texts).astype(np.int64),
        *[_sums(np.where(marks[n], chars, 0), first) for n in REPEATED_WINDOWS],
    ]


def measure(texts: pa.Array) -> pa.Array:
    if others_kept():
        release()
    found = [measure_block(data, offsets) for _, data, offsets in blocks(texts)]
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64) for _ in _COUNTS]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(_COUNTS))


def repetition_measures(text: Column) -> Column:
    """A struct of counts for each whole text; a null text counts as empty."""

    @F.arrow_udf(MEASURES)
    def repetition(texts: pa.Array) -> pa.Array:
        return measure(texts)

    return repetition(text)


def verdicts(m: str) -> dict[str, Column]:
    """``base_failed`` and ``kept`` from the measures in the struct column ``m``.

    A text fails the base rules with fewer than ten words, or with more than a
    fifth of its words inside repeated windows of five. It is kept if it passes
    them and no share of repeated characters is above its limit.
    """
    c = lambda name: F.col(f"{m}.{name}")
    base_failed = (c("n_words") < FEWEST_WORDS) | (100 * c("n_repeat_words") > 20 * c("n_words"))
    repeats = c("dup_line_chars") > REPEATED_LINES * c("word_chars")
    for n, share in REPEATED_WINDOWS.items():
        repeats = repeats | (c(f"dup_{n}gram_chars") > share * c("word_chars"))
    return {"base_failed": base_failed, "kept": ~base_failed & ~repeats}


def judge(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the measures, ``base_failed`` and ``kept`` as further columns.

    Columns of ``documents`` that bear one of these names are replaced. Null and
    empty texts have no words and fail; repeated rows are judged alike.
    """
    names = [*_COUNTS, "base_failed", "kept"]
    measured = clear_names(documents, [n for n in names if n != text]).withColumn("_measures", repetition_measures(F.col(text)))
    return measured.withColumns(verdicts("_measures")).select("*", "_measures.*").drop("_measures")


def keep_good(documents: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``documents`` that pass all rules, with their columns unchanged."""
    measures = spare_name(documents, "_measures")
    measured = documents.withColumn(measures, repetition_measures(F.col(text)))
    return measured.filter(verdicts(measures)["kept"]).drop(measures)


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and verdict."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return judge(documents).select("doc_id", *_COUNTS[:5], "base_failed", "kept", *_COUNTS[5:])
