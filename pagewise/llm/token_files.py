"""Token ids in binary record files with an index for shuffled reads.

Layout of a data file: the 8 bytes ``TOKFILE1``, one byte for the width of an id (2 or
4) and 7 zero bytes, then one record for each document:

    length   uint64   bytes of data
    check    uint32   masked CRC-32 of the 8 length bytes
    data     int64 document id, then the token ids (unsigned, little-endian)
    check    uint32   masked CRC-32 of data

The index file beside it (``.idx``) holds a pair of uint64 for each record: its offset
in the data file and the number of ids in all earlier records of that file. A CRC is
masked by rotating it right by 15 bits and adding a constant, so that the checksum of
data that itself holds checksums stays meaningful.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.llm.tables import partitions, read, saved, shared_folder
from pagewise.llm.tokens import encoder, tokenizer_file

MAGIC = b"TOKFILE1"
END_OF_DOCUMENT = 2
MANIFEST = "shard bigint, path string, records bigint, tokens bigint"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """A record: length, its checksum, data, its checksum."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def unframe(stream) -> bytes:
    """The data of the next record of an open file; raises ValueError if a checksum is wrong."""
    length = stream.read(8)
    if len(length) < 8 or masked_crc(length) != struct.unpack("<I", stream.read(4))[0]:
        raise ValueError("damaged record length")
    data = stream.read(struct.unpack("<Q", length)[0])
    if masked_crc(data) != struct.unpack("<I", stream.read(4))[0]:
        raise ValueError("damaged record data")
    return data


def write_token_files(documents: DataFrame, folder: str, definition: str, key: str = "doc_id", text: str = "text", end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Write all documents in ascending ``key`` order to files in ``folder``; return one row for each file.

    The ids of a document are those of its whole text (null: none) and ``end_id``.
    ``folder`` must be reachable from every machine. Each attempt of a task writes a file
    of its own, and only files named in the returned manifest count, so a lost
    executor leaves no half-written data behind. Rows without a key are not
    documents and are left out; repeated rows are written as often as they occur.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokenizer = encoder(definition)
        width = 2 if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else 4
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        path = f"part-{shard:06d}-{uuid.uuid4().hex}"
        offset, tokens, index = 16, 0, []
        with store.open_output_stream(f"{base}/{path}.tok") as out:
            out.write(MAGIC + bytes([width]) + bytes(7))
            for batch in batches:
                for doc, ids in zip(batch["_id"].to_pylist(), tokenizer.encode(batch["_text"]), strict=True):
                    record = frame(struct.pack("<q", doc) + np.append(ids, end_id).astype(f"<u{width}").tobytes())
                    out.write(record)
                    index.append((offset, tokens))
                    offset += len(record)
                    tokens += len(ids) + 1
        if index:
            with store.open_output_stream(f"{base}/{path}.idx") as out:
                out.write(np.array(index, "<u8").tobytes())
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [f"{folder}/{path}"], "records": [len(index)], "tokens": [tokens]})

    rows = documents.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text")).filter("_id is not null")
    ordered = rows.repartitionByRange(partitions(documents.sparkSession), "_id").sortWithinPartitions("_id")
    return saved(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read files back: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    Every record is checked against its checksums.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    based = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_stream(f"{path}.idx") as f:
                    index = np.frombuffer(f.read(), "<u8").reshape(-1, 2)
                found = []
                with store.open_input_stream(f"{path}.tok", buffer_size=1 << 20) as f:
                    head = f.read(16)
                    if head[:8] != MAGIC:
                        raise ValueError(f"{path}.tok is no token file")
                    for start in index[:, 1].tolist():
                        data = unframe(f)
                        ids = np.frombuffer(data, f"<u{head[8]}", offset=8)
                        found.append((struct.unpack_from("<q", data)[0], row["base"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], [key, "start", "n_tokens", "ids_crc32"])

    spread = based.select("path", "base").repartition(partitions(manifest.sparkSession), "path")
    return spread.mapInArrow(scan, f"`{key}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_records(path: str, numbers: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(document id, token ids) of the numbered records of one file, in any order, found through its index."""
    store, base = fs.FileSystem.from_uri(path)
    with store.open_input_stream(f"{base}.idx") as f:
        index = np.frombuffer(f.read(), "<u8").reshape(-1, 2)
    with store.open_input_file(f"{base}.tok") as f:
        width = f.read(16)[8]
        for n in numbers:
            f.seek(int(index[n, 0]))
            data = unframe(f)
            yield struct.unpack_from("<q", data)[0], np.frombuffer(data, f"<u{width}", offset=8)


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files to the shared folder and read back."""
    manifest = write_token_files(read(spark, folder, "documents"), shared_folder(spark, "tokens"), tokenizer_file())
    return read_token_files(manifest)
