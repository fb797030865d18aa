"""Session settings and lineage helpers.

The library never creates a session behind the caller's back; ``build_session``
is offered for scripts and tests. The settings matter at scale: adaptive query
execution coalesces small shuffle partitions and splits skewed join partitions
(one house account may hold a large share of all contract rows), and the
session time zone is pinned so date arithmetic is reproducible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

# Settings every job in this package relies on.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "churnwise", extra: dict | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # In local mode the driver JVM runs every task.
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    return d or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only where none is set.

    Meant for tests and single-machine runs: on a cluster the shared folder is
    configured with ``spark.checkpoint.dir`` and is used as it is.
    """
    d = checkpoint_dir(spark)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return d
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder for what one run of a job keeps."""
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError(f"{name} needs spark.checkpoint.dir (a shared folder)")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage for reuse by many later jobs.

    With a checkpoint folder configured the rows are written there
    (``checkpoint``), so a lost executor never forces the whole preparation to
    rerun. Without one the rows are persisted in memory and on disk; lost
    blocks are then recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def store(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, like ``materialize``, but keep it in compressed columns.

    A checkpoint holds whole rows uncompressed, several times the size of the
    sources. Stored rows come back in other partitions and in another order;
    ``keep_placed`` is for rows whose places matter.
    """
    if not checkpoint_dir(df.sparkSession):
        return materialize(df)
    path = new_run_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_placed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep every row in its partition and place, compressed on the executors' disks.

    Lost blocks are computed again, so ``df`` should start from stored rows.
    """
    out = df.persist(StorageLevel.DISK_ONLY)
    out.count()
    return out
