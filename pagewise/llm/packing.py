"""Packing tokenized documents into sequences of a fixed length with little padding.

A document is cut into full sequences and one rest. Rests are packed shortest pack
first over the histogram of their lengths, which has at most one entry for each
length up to the sequence length, whatever the corpus size: whole groups of equal
rests are placed at a time, and a pack is a pattern of lengths with a count. The
patterns are then joined back to the documents by their rank among equal rests.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.memory import trim
from pagewise.llm.tables import read, running_totals, saved
from pagewise.llm.tokens import encoder, tokenizer_file

SEQUENCE = 1024
END_OF_DOCUMENT = 0
PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint>>"


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many packs follow each, longest lengths placed first.

    Packs still open are kept by free space and by pattern. All rests of one length
    go to the packs with the most room (the shortest packs); where fewer rests than
    packs are left, a pattern's count splits. Packs hold at most ``size`` tokens.
    """
    opened: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        placed: list[tuple[int, tuple[int, ...], int]] = []
        while left:
            room = max((r for r, packs in opened.items() if packs), default=0)
            if room >= length:
                pattern, count = opened[room].popitem()
                used = min(left, count)
                if count > used:
                    opened[room][pattern] = count - used
            else:
                # new packs take as many of these rests as fit into them
                fit = size // length
                if left >= fit:
                    pattern, used, room = (length,) * (fit - 1), left // fit, size - length * (fit - 1)
                    left -= used * (fit - 1)
                else:
                    pattern, used, room = (length,) * (left - 1), 1, size - length * (left - 1)
                    left = 1
            placed.append((room - length, (*pattern, length), used))
            left -= used
        for room, pattern, count in placed:
            opened[room][pattern] = opened[room].get(pattern, 0) + count
    return [(pattern, count) for packs in opened.values() for pattern, count in packs.items()]


def cut_documents(documents: DataFrame, definition: str, size: int = SEQUENCE, text: str = "text") -> DataFrame:
    """Add ``doc_tokens`` and ``pieces``: full sequences from the start, then the rest.

    Each piece has its start, its length and the CRC-32 of its ids as little-endian
    32-bit integers. A null text is empty, so its only token is the end of document.
    """

    def pieces_of(texts: pa.Array) -> pa.Array:
        totals, counts, starts, lengths, sums = [], [0], [], [], []
        for ids in encoder(definition).encode(texts):
            ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
            totals.append(len(ids))
            for start in range(0, len(ids), size):
                piece = ids[start : start + size]
                starts.append(start)
                lengths.append(len(piece))
                sums.append(zlib.crc32(piece.tobytes()))
            counts.append(len(starts))
        pieces = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts, lengths, sums)], ["start", "length", "ids_crc32"])
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pieces)], ["doc_tokens", "pieces"]
        )

    @F.arrow_udf(f"doc_tokens bigint, pieces {PIECES}")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = None
        for texts in batches:
            yield pieces_of(texts)
        del texts
        # more workers than run at once may wait for tasks, each with its encoder
        trim()

    return documents.withColumn("_cut", cut(F.col(text)))


def pack(documents: DataFrame, definition: str, size: int = SEQUENCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece of a document: its place in the document and in a sequence.

    Returns ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. Sequence numbers begin at 0 and have no gaps.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    spark = documents.sparkSession
    cut = cut_documents(documents.select(F.col(key).alias("_id"), F.col(text).alias("_text")), definition, size, "_text")
    pieces = saved(cut.select("_id", "_cut.doc_tokens", F.inline("_cut.pieces")), "pieces")
    # every length sorts apart, so equal rests follow one another and their rank is a difference
    ranked = running_totals(pieces, ["length", "_id", "ids_crc32", "start"], {"_before": F.lit(1)})
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    shorter, total = {}, 0
    for length in sorted(histogram):
        shorter[length] = total
        total += histogram[length]

    places, taken, first = [], defaultdict(int), 0
    for pattern, count in pack_lengths(histogram, size):
        for length in sorted(set(pattern), reverse=True):
            # rests of one length in one pack follow one another in rank
            copies = pattern.count(length)
            offset = sum(x for x in pattern if x > length)
            places.append((length, taken[length] + shorter[length], copies, first, offset))
            taken[length] += copies * count
        first += count
    table = spark.createDataFrame(places or [(0, 0, 1, 0, 0)], "_length bigint, _rank bigint, _copies bigint, _first bigint, _offset bigint")
    groups = table.groupBy("_length").agg(F.array_sort(F.collect_list(F.struct("_rank", "_copies", "_first", "_offset"))).alias("_groups"))
    # the groups of a length are sorted by rank; the last that begins at or before a piece's rank holds it
    joined = ranked.join(F.broadcast(groups), F.col("length") == F.col("_length"))
    group = F.expr("aggregate(_groups, _groups[0], (a, g) -> if(g._rank <= _before, g, a))")
    held = joined.withColumn("_g", group).withColumn("_n", F.col("_before") - F.col("_g._rank"))
    return held.select(
        F.col("_id").alias(key),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("_g._first") + F.floor(F.col("_n") / F.col("_g._copies"))).alias("sequence_id"),
        (F.col("_g._offset") + F.col("_n") % F.col("_g._copies") * F.col("length")).alias("offset"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens."""
    return pack(read(spark, folder, "documents"), tokenizer_file())
