"""Pack documents, in order, into training sequences of bounded length.

The ids of a run of documents form one stream; a sequence is a window of it.
Dynamic programming chooses the windows' ends among document ends, sentence
ends and, where neither is near, plain positions.  A window shorter than the
limit is padded to it, unless its length is a power of two; an end inside a
document costs ``SENTENCE_CUT`` or ``WORD_CUT`` tokens' worth of padding.  With
``best[e]`` the least cost of the stream up to end ``e``,

    best[e] = cut(e) + min(min over s in [e - limit, e) of best[s] + limit - (e - s),
                           min over powers of two p of best[e - p])

The first minimum slides with ``e``: a monotone queue holds its candidates.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.arrow import batches, texts
from trailhead.llm.wordbpe import word_tokenizer

LIMIT = 4096
SENTENCE_CUT = 4
WORD_CUT = 24
# Sentence ends closer than this to the end before add nothing but work.
GRAIN = 32
# Without an end for so long, plain positions become candidates.
LONGEST_GAP = 128
STREAM_IDS = 1 << 18
SENTENCE_ENDS = (".", "!", "?", "。", "...", "?!", ".\"")

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def candidate_ends(doc_ends: np.ndarray, sentence_ends: np.ndarray, limit: int, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, ascending, and what an end there costs.

    ``last`` says that the stream ends here: then any position of the last
    ``limit`` ids may end a window, so the rest can go into powers of two.
    """
    total = int(doc_ends[-1])
    sparse = sentence_ends[np.diff(sentence_ends // GRAIN, prepend=-1) > 0] if len(sentence_ends) else sentence_ends
    ends = np.union1d(doc_ends, sparse)
    gaps = np.diff(ends, prepend=0)
    step = min(LONGEST_GAP, limit)
    plain = [np.arange(e - g + step, e, step) for e, g in zip(ends[gaps > step].tolist(), gaps[gaps > step].tolist())]
    if last:
        plain.append(np.arange(max(1, total - limit), total))
    at = np.unique(np.concatenate([ends, *plain]))
    cost = np.where(np.isin(at, sparse), SENTENCE_CUT, WORD_CUT)
    return at, np.where(np.isin(at, doc_ends), 0, cost)


def window_ends(at: np.ndarray, cost: np.ndarray, limit: int, last: bool) -> list[int]:
    """The ends of the cheapest windows over a stream of ``at[-1]`` ids.

    Full windows are as free of padding as short powers of two; those below a
    quarter of ``limit`` matter only where the stream ends.
    """
    ends = [0, *at.tolist()]
    cuts = [0, *cost.tolist()]
    best, came_from = [0] * len(ends), [0] * len(ends)
    exact: dict[int, list[int]] = {}
    power = limit // 4 if not last else 1
    while power < limit:
        starts = np.concatenate([[0], at[:-1]])
        found = np.searchsorted(at, starts + power)
        hit = np.flatnonzero(at[np.minimum(found, len(at) - 1)] == starts + power)
        for start, end in zip(hit.tolist(), (found[hit] + 1).tolist()):
            exact.setdefault(end, []).append(start)
        power *= 2
    queue = deque([(0, 0)])  # (best[s] + position of s, s), both ascending
    for e in range(1, len(ends)):
        end = ends[e]
        while ends[queue[0][1]] < end - limit:
            queue.popleft()
        value, start = queue[0]
        value += limit
        if e in exact:
            for s in exact[e]:
                if best[s] + end <= value:
                    value, start = best[s] + end, s
        value += cuts[e]
        best[e], came_from[e] = value - end, start
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, e))
    windows, e = [], len(ends) - 1
    while e:
        windows.append(ends[e])
        e = came_from[e]
    return windows[::-1]


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, limit: int = LIMIT) -> DataFrame:
    """Place every token of every document in exactly one sequence.

    A document's ids are those of its text and ``end_id``; a null text is an
    empty one, and other columns than ``doc_id`` and ``text`` are not read.
    Returns one row per piece: doc_id, start and length within the document,
    its ids (packed little-endian unsigned 32-bit), doc_tokens of the whole
    document, sequence_id and the piece's offset in that sequence.  Documents
    keep the order in which they are stored; rows with equal ids are packed
    as documents of their own.  Each task packs its own stretch of documents
    as one stream, so nothing is shuffled, and a lost task yields the same
    sequences again.
    """
    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        ends = [i for i in map(_end_token(tokenizer.tokenizer), SENTENCE_ENDS) if i is not None]
        coded = ((doc_id.as_py(), np.frombuffer(tokenizer.encode(text) + end, "<u4"))
                 for batch in rows for doc_id, text in zip(batch.column(0), texts(batch.column(1))))
        first = TaskContext.get().partitionId() << 40
        return batches(_pieces(coded, np.array(ends, "<u4"), limit, first), PIECE)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _end_token(tokenizer):
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    return lambda mark: tokenizer.token_to_id(mark + suffix)


def _pieces(documents: Iterator[tuple[int, np.ndarray]], marks: np.ndarray, limit: int,
            sequence: int) -> Iterator[tuple[tuple, int]]:
    """Pack the documents stretch by stretch; the last few windows of a stretch are planned again with the next."""
    held: list[tuple] = []  # (doc_id, ids not yet placed, ids placed before, ids of the document)
    size = 0
    for doc_id, ids in documents:
        held.append((doc_id, ids, 0, len(ids)))
        size += len(ids)
        if size >= STREAM_IDS:
            windows = _plan(held, marks, limit, last=False)[:-4]
            if windows:
                yield from _cut(held, windows, sequence)
                sequence += len(windows)
                held = _rest(held, windows[-1])
                size -= windows[-1]
    if held:
        yield from _cut(held, _plan(held, marks, limit, last=True), sequence)


def _plan(held: list[tuple], marks: np.ndarray, limit: int, last: bool) -> list[int]:
    stream = np.concatenate([ids for _, ids, _, _ in held])
    doc_ends = np.cumsum([len(ids) for _, ids, _, _ in held])
    sentence_ends = np.flatnonzero(np.isin(stream, marks)) + 1
    return window_ends(*candidate_ends(doc_ends, sentence_ends, limit, last), limit, last)


def _cut(held: list[tuple], windows: list[int], sequence: int) -> Iterator[tuple[tuple, int]]:
    """The pieces of the documents up to the last window's end."""
    w, begin, position = 0, 0, 0
    for doc_id, ids, placed, total in held:
        taken = 0
        while taken < len(ids) and w < len(windows):
            n = min(len(ids) - taken, windows[w] - position)
            yield (doc_id, placed + taken, n, ids[taken:taken + n].tobytes(), total, sequence + w,
                   position - begin), 4 * n
            taken += n
            position += n
            if position == windows[w]:
                w, begin = w + 1, position


def _rest(held: list[tuple], done: int) -> list[tuple]:
    rest = []
    for doc_id, ids, placed, total in held:
        if done < len(ids):
            rest.append((doc_id, ids[done:], placed + done, total))
        done = max(0, done - len(ids))
    return rest
