"""Spark session settings and the shared work folder used for checkpoints and stored tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution (runtime coalescing and skew-join
# splitting), a fixed UTC session clock, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def shuffle_partitions_for(input_bytes: int, total_cores: int,
                           target_bytes: int = 200 * 1024 * 1024) -> int:
    """A shuffle partition count for jobs reading ``input_bytes``.

    Enough partitions that each holds about ``target_bytes`` of shuffled data (so a task's
    share fits in executor memory without heavy spilling), and at least two waves of tasks
    over all cores; adaptive execution then coalesces the small ones.  At 100 TB of input and
    4,000 cores this gives about 524,000 partitions before coalescing.
    """
    by_size = -(-int(input_bytes) // int(target_bytes))
    return max(by_size, 2 * int(total_cores), 1)


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (local runs and tests)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    On a cluster it is the folder named by ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder, so a single-machine run still works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shelfwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    import uuid

    base = work_dir(spark)
    path = f"{base}/shelfwise/{name}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
