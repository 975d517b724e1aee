"""Pack documents into as few training sequences as possible, large ones first.

Pieces longer than a third of a sequence fit in at most two at a time, so they
are matched in pairs, each of the largest with the largest one that still
fits.  Smaller pieces then go, longest first, where they leave the least room.

Only lengths matter for that, and there are no more lengths than a sequence
has tokens.  Spark counts the pieces of each length over all documents, the
plan is made from those counts, and every piece finds its place from its length
and its number among the pieces of that length.  So one plan covers the whole
table while no task sees more than its own documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead.llm.arrow import batches, texts
from trailhead.llm.links import broadcast_if_small
from trailhead.llm.wordbpe import word_tokenizer
from trailhead.session import stored

LIMIT = 2048
RANKS = 1 << 48  # more than there are pieces of one length

PIECE = pa.schema([("part", pa.int32()), ("nth", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                   ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])

Bins = tuple[int, list[tuple[int, int]]]  # how many equal sequences, and the (length, number) of pieces in each


def matched_pairs(counts: Counter, limit: int) -> Iterator[Bins]:
    """Sequences for all lengths above a third of ``limit``: the largest goes with the largest that fits beside it."""
    left = {length: n for length, n in counts.items() if 3 * length > limit}
    lengths = sorted(left)
    while lengths:
        length = lengths[-1]
        fits = bisect_left(lengths, limit - length + 1) - 1
        if fits == len(lengths) - 1 and left[length] == 1:
            fits -= 1  # it cannot go with itself
        if fits < 0:
            yield left[length], [(length, 1)]
            lengths.pop()
            continue
        other = lengths[fits]
        if other == length:
            n, pieces = left[length] // 2, [(length, 2)]
        else:
            n, pieces = min(left[length], left[other]), [(length, 1), (other, 1)]
        yield n, pieces
        for used, times in pieces:
            left[used] -= n * times
            if not left[used]:
                lengths.remove(used)


def plan_sequences(counts: Counter, limit: int) -> list[Bins]:
    """Sequences that hold ``counts[length]`` pieces of each length, equal ones together.

    The work and the plan depend on how many lengths there are, not on the number of pieces.
    """
    by_gap: dict[int, list[Bins]] = {}
    gaps: list[int] = []

    def put(n: int, pieces: list[tuple[int, int]], gap: int) -> None:
        if n and gap not in by_gap:
            insort(gaps, gap)
        if n:
            by_gap.setdefault(gap, []).append((n, pieces))

    for n, pieces in matched_pairs(counts, limit):
        put(n, pieces, limit - sum(length * times for length, times in pieces))
    for length in sorted((length for length in counts if 3 * length <= limit), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                n, pieces = by_gap[gap].pop()
                if not by_gap[gap]:
                    del by_gap[gap], gaps[at]
            else:
                gap, n, pieces = limit, -(-left // (limit // length)), []
            # The tightest sequence stays the tightest until nothing more fits.
            times = min(gap // length, left)
            filled = min(n, left // times)
            put(n - filled, pieces, gap)
            put(filled, [*pieces, (length, times)], gap - times * length)
            left -= filled * times
    return [bins for gap in gaps for bins in by_gap[gap]]


class Places:
    """Where the plan puts each piece, given its length and its number among all pieces of that length."""

    def __init__(self, plan: list[Bins]):
        seen: Counter = Counter()
        sequence, rows = 0, []
        for n, pieces in plan:
            offset = 0
            for length, times in pieces:
                rows.append((length * RANKS + seen[length], sequence, times, offset))
                seen[length] += n * times
                offset += length * times
            sequence += n
        self.first, self.sequence, self.times, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T.copy()

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """sequence_id and offset."""
        key = length * RANKS + rank
        at = np.searchsorted(self.first, key, side="right") - 1
        bins, nth = np.divmod(key - self.first[at], self.times[at])
        return self.sequence[at] + bins, self.offset[at] + nth * length


def pack_best_fit(documents: DataFrame, tokenizer_file: str, end_id: int, limit: int = LIMIT) -> DataFrame:
    """Place every document in as few sequences of at most ``limit`` tokens as possible, cutting only longer ones.

    A document's ids are those of its text and ``end_id``; a null text is an
    empty one, and other columns than ``doc_id`` and ``text`` are not read.
    Returns one row per piece: doc_id, piece (from 0), start and length within
    the document, its ids (packed little-endian unsigned 32-bit), doc_tokens of
    the whole document, sequence_id and the piece's offset in that sequence.
    Rows with equal ids are documents of their own, and no documents give no rows.

    The texts are read once and never shuffled.  The counts per task and length
    are joined to the pieces, by broadcast while they are few.
    """
    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()

        def pieces() -> Iterator[tuple[tuple, int]]:
            for batch in rows:
                for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                    ids = tokenizer.encode(text) + end
                    total = len(ids) // 4
                    for number, start in enumerate(range(0, total, limit)):
                        length = min(limit, total - start)
                        yield ((part, seen[length], doc_id, number, start, length, total, ids[4 * start:4 * (start + length)]),
                               4 * length)
                        seen[length] += 1

        return batches(pieces(), PIECE)

    pieces = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(
        encode, "part int, nth long, doc_id long, piece int, start long, length long, doc_tokens long, ids binary"), "cut-documents")
    # At most one row for each task and length.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-lengths")
    # At most ``limit`` rows.
    totals = Counter({row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()})
    places = Places(plan_sequences(totals, limit))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), places.find(length.to_numpy(), rank.to_numpy()))))

    numbered = pieces.join(broadcast_if_small(counts.drop("n")), ["part", "length"])
    return (numbered.withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids", "doc_tokens", "place.sequence_id", "place.offset"))
