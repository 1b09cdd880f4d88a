"""Session helpers: a ready-made session for local runs and the shared work folder.

Stored tables and stream checkpoints live under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage so that any executor, and a
restarted job, can read what an earlier stage wrote. Only when the session names none (a local
run or a test) do we create a private one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# SQL settings every job relies on: wall-clock timestamps are formatted without any zone shift,
# and adaptive execution may coalesce small shuffles and split skewed join partitions.
SESSION_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

_RUN_TOKEN = uuid.uuid4().hex[:12]


def build_session(master: str = "local[*]", app: str = "cordon", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in SESSION_SQL_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the per-session SQL settings the jobs rely on (idempotent)."""
    for key, value in SESSION_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def open_folders(spark: SparkSession, folders: int) -> Iterator[None]:
    """Writes begun inside keep a file open in each of up to ``folders`` partition folders.

    Otherwise every task first sorts its rows by folder, which takes memory and disk for whole rows.
    Spark begins to sort as soon as the number of open files reaches its limit, so that is one more.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(folders + 1))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Writes begun inside remove the files that they shuffled as soon as they end.

    Otherwise these stay on the executors' disks until the session collects the write's plan as garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"  # known from Spark 4.1 on, ignored before
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a private one where it is unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a random sub-folder; its parent is the folder that was named.
        return os.path.dirname(current.rstrip("/"))
    local = tempfile.mkdtemp(prefix="cordon-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for this process's stored tables, unique per process, under the checkpoint root."""
    return "/".join([checkpoint_root(spark), f"cordon-{_RUN_TOKEN}", *parts])
