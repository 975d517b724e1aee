"""The running result of a stream, stored as the rows that each micro-batch changed.

A batch costs as much as it changes, not as much as the whole result holds, and
never touches what earlier batches wrote: readers keep a full answer while a
batch is being written, and after one that stopped midway.  Every
``MERGE_EVERY`` batches the newest rows of all keys are written together, so a
reader opens at most that many batches besides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailhead.sources.storage import child_dirs, exists

MERGE_EVERY = 100


def write_changes(batch: DataFrame, batch_id: int, keys: list[str], out: str, merge_every: int = MERGE_EVERY) -> None:
    """Write the changed result rows of one micro-batch; a repeated batch replaces its own first attempt."""
    batch.write.mode("overwrite").parquet(f"{out}/changed/batch={batch_id}")
    if (batch_id + 1) % merge_every == 0:
        merged = read_latest(batch.sparkSession, out, batch.schema, keys, until=batch_id)
        merged.write.mode("overwrite").parquet(f"{out}/merged/batch={batch_id}")


def read_latest(spark: SparkSession, out: str, schema: StructType, keys: list[str], until: int | None = None) -> DataFrame:
    """The newest row of each key over all completed batches; no rows before the first one.

    With ``until``, only batches before that one's merge count: its own changes do, its merged table does not.
    """
    merged = [b for b in _completed(spark, f"{out}/merged") if until is None or b < until]
    start = max(merged, default=-1)
    changed = [b for b in _completed(spark, f"{out}/changed") if b > start and (until is None or b <= until)]
    parts = [(f"{out}/merged", [start])] * bool(merged) + [(f"{out}/changed", changed)] * bool(changed)
    if not parts:
        return spark.createDataFrame([], schema)
    rows = None
    for folder, batches in parts:
        found = (spark.read.schema(StructType(schema.fields).add("batch", "long")).option("basePath", folder)
                 .parquet(*[f"{folder}/batch={b}" for b in batches]))
        rows = found if rows is None else rows.unionByName(found)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = F.max_by(F.struct(*values), "batch")
    return (rows.groupBy(*keys).agg(newest.alias("_newest"))
            .select(*[F.col(c) if c in keys else F.col(f"_newest.{c}").alias(c) for c in schema.fieldNames()]))


def _completed(spark: SparkSession, folder: str) -> list[int]:
    return [int(d.removeprefix("batch=")) for d in child_dirs(spark, folder)
            if d.startswith("batch=") and exists(spark, f"{folder}/{d}/_SUCCESS")]
