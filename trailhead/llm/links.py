"""From blocks of compared rows to link counts and components, without a table of pairs.

A group of n similar rows has about n * n / 2 links.  A task that compares two
blocks of rows returns one row for each of them: how many partners it found
and the smallest row it hangs together with there.  Sums of the first and
components of the second over all tasks say as much as the pairs would.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.operators.graphs import connected_components
from trailhead.session import stored

BLOCK_ROWS = 512
FARTHEST = np.iinfo(np.int64).max


def found_links(left: np.ndarray, right: np.ndarray, linked: np.ndarray, left_weight: np.ndarray | int = 1,
                right_weight: np.ndarray | int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ids, link counts and smallest connected ids of the rows of two blocks with at least one link.

    ``linked[i, j]`` links ``left[i]`` and ``right[j]``.  A partner counts by its weight.
    """
    rows, columns = linked.any(1), linked.any(0)
    linked, left, right = linked[np.ix_(rows, columns)], left[rows], right[columns]
    n_left = (linked * (right_weight[columns] if np.ndim(right_weight) else right_weight)).sum(1)
    n_right = (linked.T * (left_weight[rows] if np.ndim(left_weight) else left_weight)).sum(1)
    low_left, low_right = left.copy(), right.copy()
    while len(left):
        before = low_right
        low_left = np.minimum(low_left, np.where(linked, low_right[None, :], FARTHEST).min(1))
        low_right = np.minimum(low_right, np.where(linked, low_left[:, None], FARTHEST).min(0))
        if np.array_equal(before, low_right):
            break
    return np.concatenate([left, right]), np.concatenate([n_left, n_right]), np.concatenate([low_left, low_right])


def in_block_pairs(rows: DataFrame, group: list[str], key: str, sized: DataFrame | None = None,
                   weight: str | None = None, block_weight: int = 0) -> DataFrame:
    """Deal each group's rows into blocks, and each block to every pair of blocks it belongs to.

    Adds ``block_a`` <= ``block_b`` and ``block`` (the row's own).  Grouped by
    ``group``, ``block_a`` and ``block_b``, any two rows of a group meet in
    exactly one task, and no task gets much more than two blocks.  Blocks hold
    about ``BLOCK_ROWS`` rows, or fewer where their ``weight`` would exceed
    ``block_weight``.  ``sized`` holds the same rows in a form cheaper to count.
    """
    blocks = F.count(F.lit(1)) / BLOCK_ROWS
    if weight:
        blocks = F.greatest(blocks, F.sum(weight) / block_weight)
    sizes = ((rows if sized is None else sized).groupBy(*group)
             .agg(F.count(F.lit(1)).alias("_n"), F.ceil(blocks).cast("int").alias("_blocks"))
             .filter("_n > 1").drop("_n"))
    dealt = (rows.join(sizes, group)
             .withColumn("block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    return (dealt.withColumn("block_a", F.least("block", "_other")).withColumn("block_b", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))


def broadcast_if_small(table: DataFrame, weight: Column | None = None, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a written table for broadcast if it has at most ``max_rows`` narrow rows; else leave the join to Spark.

    ``weight`` says how many narrow rows a row with arrays amounts to.
    """
    rows = table.count() if weight is None else table.agg(F.sum(weight)).first()[0] or 0
    return F.broadcast(table) if rows <= max_rows else table


def linked_groups(found: DataFrame) -> DataFrame:
    """Sum up what the tasks found (id, n_links, low): id, n_links and component_id of each linked row."""
    found = stored(found, "found-links")
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found, "id", "low").select(
        F.col("v").alias("id"), F.col("label").alias("component_id"))
    return counts.join(components, "id")


def finite(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & (F.size(vector) > 0), F.lit(False))
