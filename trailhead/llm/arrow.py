"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH_BYTES = 4 << 20


def batches(rows: Iterable[tuple[tuple, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack (row, size in bytes) pairs into record batches of about ``BATCH_BYTES``."""
    held, size = [], 0
    for row, n_bytes in rows:
        held.append(row)
        size += n_bytes + 8 * len(row)
        if size >= BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def texts(column: pa.Array) -> Iterator[str]:
    """The column's texts one by one, null as the empty text."""
    for value in column:
        yield value.as_py() or ""
