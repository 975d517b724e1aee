"""Align the tokens of two tokenizers over the same texts.

Both cut a text into byte ranges.  Where two ranges end at the same byte, the
tokens since the last such place form a group, and the two that end there are
linked.  How often two ids are linked over all documents tells which id of one
vocabulary stands for an id of the other.

Most links join tokens of the same bytes.  An array from each id of the first
vocabulary to the second one's id of the same bytes finds them at once; they
are counted in one array as long as the vocabulary, and only the other links
are shuffled as pairs of ids.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailhead.llm.arrow import batches, texts
from trailhead.llm.bytebpe import SPLIT_PATTERN, encode_text
from trailhead.llm.links import broadcast_if_small
from trailhead.llm.wordbpe import token_bytes
from trailhead.session import stored

ENCODED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("a_ids", pa.binary()), ("b_ids", pa.binary())])
GROUPS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string())])
PAIRS = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
LINKS = pa.schema([("row", pa.int64()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64()), ("n_best", pa.int64()),
                   ("count_sum", pa.int64())])
PAIR_ROWS = 1 << 20


class TokenizerPair:
    """A byte-level BPE file (A) and a sentencepiece model (B), and which of their tokens have the same bytes."""

    def __init__(self, a_file: str, b_file: str):
        ranks = {token_bytes(token): i for token, i in Tokenizer.from_file(a_file).get_vocab(with_added_tokens=False).items()}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        self.b_tokens = [self._b_bytes(i) for i in range(self.b.vocab_size())]
        self.a_lengths = np.zeros(self.a.n_vocab, np.int64)
        self.same = np.full(self.a.n_vocab, -1)
        by_bytes = {token: i for i, token in reversed(list(enumerate(self.b_tokens))) if token}
        for token, i in ranks.items():
            self.a_lengths[i] = len(token)
            self.same[i] = by_bytes.get(token, -1)
        self.b_lengths = np.array(list(map(len, self.b_tokens)))
        self.type = np.min_scalar_type(max(self.a.n_vocab, len(self.b_tokens)) - 1).newbyteorder("<")

    def _b_bytes(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Packed ids of both; none where either one's tokens do not spell a space and the text."""
        ids = self.b.encode(text, num_threads=1) if text else []
        if not ids or b"".join(map(self.b_tokens.__getitem__, ids)) != b" " + text.encode():
            return b"", b""
        return encode_text(self.a, " " + text).astype(self.type).tobytes(), np.array(ids, self.type).tobytes()

    def ends(self, a_ids: bytes, b_ids: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids of both, and the indexes of the tokens that end where one of the other tokenizer does."""
        a, b = np.frombuffer(a_ids, self.type), np.frombuffer(b_ids, self.type)
        a_ends, b_ends = self.a_lengths[a].cumsum(), self.b_lengths[b].cumsum()
        ends_there = np.zeros((2, a_ends[-1] + 1 if len(a) else 1), bool)
        ends_there[0, a_ends], ends_there[1, b_ends] = True, True
        return a, b, np.flatnonzero(ends_there[1, a_ends]), np.flatnonzero(ends_there[0, b_ends])


@functools.lru_cache(maxsize=2)
def tokenizer_pair(a_file: str, b_file: str) -> TokenizerPair:
    """Both tokenizers, loaded once in each Python process."""
    return TokenizerPair(a_file, b_file)


def encode_with_both(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Encode every text by both tokenizers and keep the ids in a written table: row, doc_id, a_ids and b_ids.

    Reads ``doc_id`` and ``text``.  ``row`` is a number of its own for each
    document, so rows with equal or null ids stay apart.  Strings that look
    like special tokens are ordinary text.  A text that is null or empty, or
    that one tokenizer does not give back byte for byte, has no tokens.
    """
    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, first = tokenizer_pair(a_file, b_file), TaskContext.get().partitionId() << 40

        def documents() -> Iterator[tuple[tuple, int]]:
            row = first
            for batch in rows:
                for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                    a_ids, b_ids = pair.encode(text)
                    yield (row, doc_id, a_ids, b_ids), len(a_ids) + len(b_ids)
                    row += 1

        return batches(documents(), ENCODED)

    return stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(
        encode, "row long, doc_id long, a_ids binary, b_ids binary"), "encoded-twice")


def token_groups(encoded: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Cut each document into groups: row, doc_id, n_a, n_b, n_groups, n_links and groups.

    ``groups`` lists the decimal ids of both in order, such as
    ``a1,a2|b1;a3|b2,b3``.  Every group has one link, between its last tokens.
    """
    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_file, b_file)
        n = max(len(pair.same), len(pair.b_tokens))
        # Every id before each of the signs that can follow it.
        written = [f"{i}{sign}" for sign in ",|;" for i in range(n)]

        def documents() -> Iterator[tuple[tuple, int]]:
            for row, doc_id, a_ids, b_ids in _values(rows):
                a, b, a_last, b_last = pair.ends(a_ids, b_ids)
                # A group's tokens of A come behind those of B in all groups before, and the other way round.
                order = np.zeros(len(a) + len(b), np.int64)
                order[np.arange(len(a)) + np.repeat(np.append(0, b_last + 1)[:-1], np.diff(a_last, prepend=-1))] = a
                order[np.arange(len(b)) + np.repeat(a_last + 1, np.diff(b_last, prepend=-1))] = b
                order[a_last + np.append(0, b_last + 1)[:-1]] += n
                order[b_last + a_last + 1] += 2 * n
                groups = "".join(map(written.__getitem__, order.tolist()))[:-1]
                yield (row, doc_id, len(a), len(b), len(a_last), len(a_last), groups), len(groups)

        return batches(documents(), GROUPS)

    return encoded.mapInArrow(cut, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string")


def link_support(encoded: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How well the corpus supports each document's links: row, n_best and count_sum.

    A pair of ids counts as often as it is linked in all documents.
    ``count_sum`` adds up the counts of a document's links, and ``n_best`` says
    how many of them have the highest count of all pairs with their B id.
    """
    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_file, b_file)
        same, others, held = np.zeros(len(pair.same), np.int64), [], 0
        for _, _, a_ids, b_ids in _values(rows):
            a, b, is_same = _linked(pair, a_ids, b_ids)
            same += np.bincount(a[is_same], minlength=len(same))
            others.append(_keys(a[~is_same], b[~is_same]))
            held += len(others[-1])
            if held > PAIR_ROWS:
                yield _pair_rows(*np.unique(np.concatenate(others), return_counts=True))
                others, held = [], 0
        seen = np.flatnonzero(same)
        yield _pair_rows(_keys(seen, pair.same[seen]), same[seen])
        if held:
            yield _pair_rows(*np.unique(np.concatenate(others), return_counts=True))

    counts = encoded.mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("count"))
    # An id of B has at most as many partners as A has ids.
    highest = F.max("count").over(Window.partitionBy("b"))
    counts = stored(counts.withColumn("best", (F.col("count") == highest).cast("long")), "link-counts")

    pair = tokenizer_pair(a_file, b_file)
    totals, best = np.zeros((2, len(pair.same)), np.int64)
    known = encoded.sparkSession.createDataFrame([(i, b) for i, b in enumerate(pair.same.tolist()) if b >= 0], "a int, b int")
    # At most one row for each id of A.
    for row in counts.join(F.broadcast(known), ["a", "b"]).collect():
        totals[row.a], best[row.a] = row["count"], row.best

    def look_up(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_file, b_file)

        def links() -> Iterator[tuple[tuple, int]]:
            for row, _, a_ids, b_ids in _values(rows):
                a, b, is_same = _linked(pair, a_ids, b_ids)
                yield (row, None, None, 0, int(best[a[is_same]].sum()), int(totals[a[is_same]].sum())), 0
                for key, n in zip(*map(np.ndarray.tolist, np.unique(_keys(a[~is_same], b[~is_same]), return_counts=True))):
                    yield (row, key >> 32, key & 0xFFFFFFFF, n, 0, 0), 0

        return batches(links(), LINKS)

    found = encoded.mapInArrow(look_up, "row long, a int, b int, n long, n_best long, count_sum long")
    return (found.join(broadcast_if_small(counts), ["a", "b"], "left").groupBy("row")
            .agg(F.sum(F.col("n_best") + F.coalesce(F.col("n") * F.col("best"), F.lit(0))).alias("n_best"),
                 F.sum(F.col("count_sum") + F.coalesce(F.col("n") * F.col("count"), F.lit(0))).alias("count_sum")))


def _values(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in rows:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _linked(pair: TokenizerPair, a_ids: bytes, b_ids: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of each link, and whether both stand for the same bytes by the identity map."""
    a, b, a_last, b_last = pair.ends(a_ids, b_ids)
    a, b = a[a_last], b[b_last]
    return a, b, pair.same[a] == b


def _keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b.astype(np.int64)


def _pair_rows(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys >> 32, pa.int32()), pa.array(keys & 0xFFFFFFFF, pa.int32()),
                                       pa.array(n, pa.int64())], schema=PAIRS)
