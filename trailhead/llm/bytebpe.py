"""Byte-level BPE encoding and decoding by a local rank file."""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.arrow import batches, texts

# How a text falls apart before its pieces are merged into tokens.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
PART_CHARS = 1 << 16
# What the pattern takes for white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No match of the pattern reaches over the start of a run of white space.
SAFE_CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
# The pattern's own engine gives up on runs of about a million.
LONG_SPACE = re.compile(f"[{SPACE}]{{{PART_CHARS},}}")

ENCODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
DECODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.string()), ("content", pa.binary())])


@functools.lru_cache(maxsize=2)
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file (a token in base64 and its rank on each line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where no match of the split pattern can be cut; a stretch without white space stays whole."""
    start = 0
    while len(text) - start > part_chars:
        cut = SAFE_CUT.search(text, start + part_chars)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text, as if encoded in one go.

    A very long run of white space is one match of the pattern, up to the
    last character before more text, and is merged without searching for it.
    """
    found, start = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) > PART_CHARS else ():
        end = run.end() - (run.end() < len(text))
        found += [encoding.encode_to_numpy(part, disallowed_special=()) for part in parts(text[start:run.start()])]
        found.append(np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32))
        start = end
    found += [encoding.encode_to_numpy(part, disallowed_special=()) for part in parts(text[start:])]
    return found[0] if len(found) == 1 else np.concatenate(found)


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text: doc_id, n_tokens and ids (packed little-endian unsigned 32-bit).

    A null text is an empty one and has no tokens; strings that look like
    special tokens are ordinary text.  Rows with equal ids stay separate rows,
    and other columns than ``doc_id`` and ``text`` are not read.
    """
    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(rank_file)
        coded = ((doc_id.as_py(), encode_text(encoding, text).astype("<u4"))
                 for batch in rows for doc_id, text in zip(batch.column(0), texts(batch.column(1))))
        return batches((((doc_id, len(ids), ids.tobytes()), 4 * len(ids)) for doc_id, ids in coded), ENCODED)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Turn packed ids back into bytes: doc_id, n_tokens, ids (decimal, joined by one space) and content.

    Tokens are joined as bytes, so one that ends inside a character does no
    harm; null ids give an empty content.
    """
    def decode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(rank_file)
        names = list(map(str, range(encoding.n_vocab)))

        def documents() -> Iterator[tuple[tuple, int]]:
            for batch in rows:
                for doc_id, packed in zip(batch.column(0), batch.column(1)):
                    ids = np.frombuffer(packed.as_py() or b"", "<u4").tolist()
                    written, content = " ".join(map(names.__getitem__, ids)), encoding.decode_bytes(ids)
                    yield (doc_id.as_py(), len(ids), written, content), len(written) + len(content)

        return batches(documents(), DECODED)

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, n_tokens long, ids string, content binary")
