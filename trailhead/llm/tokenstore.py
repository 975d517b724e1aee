"""A table format for token ids: blocks of ids stored as compressed byte or bit planes.

A store is a folder of two Parquet tables.  Each row of ``segments`` holds a
run of whole documents in order: their ids back to back, cut into blocks of a
fixed number of ids.  A block is transposed, so that the first bytes (or
bits) of all its ids lie together, then the second ones, and so on; high
planes of small ids are nearly constant and shrink to almost nothing.  Every
plane is compressed with zstandard on its own, and ``plane_ends`` is the index
into the payload, so one block can be read without the others.  ``before``
counts the ids of the same shard in earlier segments, and ``shards`` those of
all earlier shards.  Spark writes and reads both, on any
storage it reaches, and commits a task's files only once the task has ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.llm.arrow import batches, texts
from trailhead.llm.wordbpe import word_tokenizer

BLOCK_IDS = 1 << 15
SEGMENT_IDS = 1 << 18

SEGMENT = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("planes", pa.string()), ("block_ids", pa.int32()),
    ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("plane_ends", pa.list_(pa.int64())), ("payload", pa.binary())])
SEGMENT_DDL = ("shard int, segment int, planes string, block_ids int, before long, n_ids long, "
               "doc_ids array<long>, doc_tokens array<long>, plane_ends array<long>, payload binary")
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def split_planes(ids: np.ndarray, planes: str = "byte") -> list[bytes]:
    """The 4 byte planes or 32 bit planes of unsigned 32-bit ids, lowest first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == "bit":
        return [row.tobytes() for row in np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1)]
    return [row.tobytes() for row in rows.T]


def join_planes(parts: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``split_planes`` took apart."""
    rows = np.array([np.frombuffer(part, np.uint8) for part in parts])
    if len(parts) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def write_token_store(documents: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      planes: str = "byte") -> None:
    """Encode every text, append ``end_id`` to each document and store all ids at ``path``.

    Documents lie in ascending ``doc_id`` order over the whole store, a null
    id first, equal ids by text; a null text is an empty one.  Other columns
    are not read.  A range shuffle of the texts puts them in order, so a task
    holds one stretch of documents and writes it as one shard.
    """
    spark = documents.sparkSession

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        shard = TaskContext.get().partitionId()
        documents = ((doc_id.as_py(), tokenizer.encode(text) + end)
                     for batch in rows for doc_id, text in zip(batch.column(0), texts(batch.column(1))))
        return batches(_segments(documents, shard, planes), SEGMENT)

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SEGMENT_DDL).write.parquet(f"{path}/segments"))
    totals = spark.read.parquet(f"{path}/segments").groupBy("shard").agg(
        F.sum("n_ids").alias("n_ids"), F.sum(F.size("doc_ids")).alias("n_documents"))
    # One row per shard, that is per task of the write above.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (totals.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
     .write.parquet(f"{path}/shards"))


def _segments(documents: Iterator[tuple[int, bytes]], shard: int, planes: str) -> Iterator[tuple[tuple, int]]:
    """Rows of the segments table, each with its size."""
    number, before, held, keys, lengths, size = 0, 0, [], [], [], 0
    for doc_id, ids in documents:
        held.append(ids)
        keys.append(doc_id)
        lengths.append(len(ids) // 4)
        size += lengths[-1]
        if size >= SEGMENT_IDS:
            yield _segment(shard, number, before, planes, keys, lengths, held)
            number, before, held, keys, lengths, size = number + 1, before + size, [], [], [], 0
    if held:
        yield _segment(shard, number, before, planes, keys, lengths, held)


def _segment(shard: int, number: int, before: int, planes: str, keys: list, lengths: list,
             held: list) -> tuple[tuple, int]:
    ids = np.frombuffer(b"".join(held), "<u4")
    compress = zstandard.ZstdCompressor(level=3).compress
    parts = [compress(plane) for i in range(0, len(ids), BLOCK_IDS)
             for plane in split_planes(ids[i:i + BLOCK_IDS], planes)]
    payload = b"".join(parts)
    ends = np.cumsum([len(part) for part in parts])
    return (shard, number, planes, BLOCK_IDS, before, len(ids), keys, lengths, ends, payload), len(payload)


def segment_ids(planes: str, block_ids: int, n_ids: int, plane_ends: list[int], payload: bytes) -> np.ndarray:
    """All ids of one row of the segments table."""
    decompress = zstandard.ZstdDecompressor().decompress
    per_block = 32 if planes == "bit" else 4
    starts = [0, *plane_ends[:-1]]
    parts = [decompress(payload[a:b]) for a, b in zip(starts, plane_ends)]
    blocks = [join_planes(parts[i * per_block:(i + 1) * per_block], min(block_ids, n_ids - i * block_ids))
              for i in range(len(parts) // per_block)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before; ``ids`` are packed
    little-endian unsigned 32-bit integers.  Segments are read on their own,
    without a shuffle.
    """
    def decode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches(_documents(rows), DOCUMENT)

    shards = spark.read.parquet(f"{path}/shards").select("shard", "start")
    # One small row per task that wrote the store.
    return (spark.read.parquet(f"{path}/segments").join(F.broadcast(shards), "shard")
            .select((F.col("start") + F.col("before")).alias("start"), "planes", "block_ids", "n_ids", "doc_ids",
                    "doc_tokens", "plane_ends", "payload")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def _documents(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int]]:
    for batch in rows:
        for i in range(batch.num_rows):
            start, planes, block_ids, n_ids, keys, lengths, ends, payload = (
                column[i].as_py() for column in batch.columns)
            ids, at = segment_ids(planes, block_ids, n_ids, ends, payload).tobytes(), 0
            for doc_id, n in zip(keys, lengths):
                yield (doc_id, start + at, n, ids[4 * at:4 * (at + n)]), 4 * n
                at += n
