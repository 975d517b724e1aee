"""Near duplicates among vectors by a subspace pigeonhole join.

Unit vectors of cosine c lie at squared distance 2 - 2c.  After a rotation,
the dimensions fall into blocks; over all blocks two vectors so close cannot
exceed that distance, so in at least one block they stay within its share.
Each block is joined on a range of its first coordinate, its candidates are
those within the block's share, and the union of candidates is checked by the
exact cosine in double precision.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.links import finite, found_links, in_block_pairs, linked_groups

SUBSPACES = 4
SEED = 20250105
# Room for rounding in the block distances; the exact check follows.
SLACK = 1e-9


@functools.lru_cache(maxsize=8)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads any direction over all blocks."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def subspaces(dimensions: int) -> list[slice]:
    """Consecutive blocks of nearly equal width."""
    ends = np.linspace(0, dimensions, min(SUBSPACES, dimensions) + 1).astype(int).tolist()
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as the rows of a double-precision matrix."""
    values = vectors.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``.

    Takes vec_id, embedding and label; returns per vec_id: n_links, how many
    other vectors it is linked with directly, component_id, the smallest
    vec_id it reaches by links, and kept, whether that is its own.  A vector
    without a label, without a length, or with null or non-finite components
    links with nothing, as does one of another dimension.  Rows that share a
    vec_id count as one vector, the smallest of them.
    """
    whole = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct("label", "embedding")).alias("_first")).select("vec_id", "_first.*")
    sound = (whole.filter(finite(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
                          & F.exists("embedding", lambda x: x != 0))
             .withColumn("dimensions", F.size("embedding")))
    reach = 2 - 2 * min_cosine

    def spread(batches):
        """A row for each subspace and each range of its first coordinate that the vector can have partners in."""
        for batch in batches:
            vectors = batch.column("embedding")
            sizes = batch.column("dimensions").to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                matrix = np.array(vectors.take(pa.array(rows)).to_pylist(), np.float64)
                turned = (matrix / np.abs(matrix).max(1)[:, None])
                turned = turned / np.linalg.norm(turned, axis=1)[:, None] @ rotation(int(size))
                part = batch.take(pa.array(rows))
                for k, block in enumerate(subspaces(int(size))):
                    width = np.sqrt(reach * (block.stop - block.start) / size) + SLACK
                    home = np.floor(turned[:, block.start] / width).astype(np.int32)
                    for guest in (0, 1):
                        yield pa.RecordBatch.from_arrays(
                            [*part.columns, pa.array(np.full(len(rows), k, np.int32)), pa.array(home + np.int32(guest)),
                             pa.array(np.full(len(rows), bool(guest)))],
                            names=[*part.schema.names, "subspace", "range", "guest"])

    kind = sound.schema["embedding"].dataType.simpleString()
    label = sound.schema["label"].dataType.simpleString()
    ranges = sound.select("vec_id", "label", "dimensions", "embedding").mapInArrow(
        spread, f"vec_id long, label {label}, dimensions int, embedding {kind}, subspace int, range int, guest boolean")
    group = ["label", "dimensions", "subspace", "range"]

    def compare(table: pa.Table) -> pa.Table:
        ids, guest = table["vec_id"].to_numpy(), table["guest"].to_numpy(zero_copy_only=False)
        matrix, block = as_matrix(table["embedding"]), table["block"].to_numpy()
        a, b, subspace = table["block_a"][0].as_py(), table["block_b"][0].as_py(), table["subspace"][0].as_py()
        matrix /= np.abs(matrix).max(1)[:, None]
        units = matrix / np.linalg.norm(matrix, axis=1)[:, None]
        turned, size = units @ rotation(units.shape[1]), units.shape[1]
        left, right = np.flatnonzero(block == a), np.flatnonzero(block == b)
        linked = ~(guest[left][:, None] & guest[right][None, :])
        if a == b:
            linked &= ids[left][:, None] < ids[right][None, :]
        # A pair within the share of several subspaces belongs to the first of them.
        for k, dims in enumerate(subspaces(size)[:subspace + 1]):
            x, y = turned[left, dims], turned[right, dims]
            distance = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * x @ y.T
            near = distance <= reach * (dims.stop - dims.start) / size + SLACK
            linked &= near if k == subspace else ~near
        rows = linked.any(1)
        linked[rows] &= units[left[rows]] @ units[right].T >= min_cosine
        found = found_links(ids[left], ids[right], linked)
        return pa.table(dict(zip(("id", "n_links", "low"), found)))

    found = (in_block_pairs(ranges, group, "vec_id").groupBy(*group, "block_a", "block_b")
             .applyInArrow(compare, "id long, n_links long, low long"))
    links = linked_groups(found).withColumnRenamed("id", "vec_id")
    return (whole.select("vec_id").join(links, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
