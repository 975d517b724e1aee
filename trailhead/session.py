"""Session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from trailhead import __version__

# Settings the jobs are tuned for.  AQE re-plans joins at runtime (broadcasting
# a side only when its measured size is under the threshold, splitting skewed
# partitions of sort-merge joins) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files once the DataFrame read from them is gone, so
    # intermediates written by cut_lineage do not pile up in the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(app_name: str = "trailhead", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the recommended settings and no UI."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Jobs write checkpoints, stream state and output tables below it.  On a
    cluster the setting must name shared storage; only a local-mode session
    without the setting gets a fresh temporary folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="trailhead-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of ``job`` for one input location.

    Reruns over the same input reuse the folder, so writes there replace or
    merge rather than pile up, and streams resume from their checkpoints.  The
    library version is part of the path: a new version never resumes state
    (stream checkpoints, fingerprints, snapshots) written by an older one.
    """
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/trailhead/{__version__}/{job}/{tag}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return it read from there.

    A plain eager checkpoint computes its input twice (once for the action,
    once to write the files); persisting first lets the checkpoint write from
    the cached blocks, and the cache is dropped once the files exist.  Lost
    cached blocks are recomputed from the lineage, so executor loss is
    survived.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder path below the shared one, grouped by application.

    Whatever an application left there can go once it has ended.
    """
    return f"{shared_dir(spark)}/trailhead/runs/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as a compressed Parquet table in the shared folder and read it back.

    Cuts the lineage like ``cut_lineage``, for results too large to cache
    beside their files; Spark also learns the table's size, so a small one is
    broadcast without a measured shuffle.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
