"""Where jobs keep the tables they publish.

Published tables, merge stores and streaming checkpoints live under one shared
folder.  It is taken from the session: ``spark.regiostat.store.dir`` when set, else
the cluster's ``spark.checkpoint.dir``.  Only a local-mode session with neither
setting gets a fresh temporary folder of its own; on a cluster an unset store
is an error, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STORE_CONF = "spark.regiostat.store.dir"

#: Files that a task may hold open at once instead of sorting its rows by partition: enough for every indicator table.
OPEN_FILES_CONF, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", "32"
#: The session's unsorted writes under way, and its own setting of open files.
WRITES_CONF, _writes_lock = "spark.regiostat.unsorted.writes", threading.Lock()


def store_root(spark: SparkSession) -> str:
    """The shared folder under which published tables are written."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/") + "/regiostat"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {STORE_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    root = tempfile.mkdtemp(prefix="regiostat-")
    spark.conf.set(STORE_CONF, root)
    return root


def new_table_path(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, for one published table of this run."""
    return f"{store_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping a configured folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(store_root(spark) + "/checkpoints")


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Write partitioned tables without sorting their rows first; the session's setting is back after the last such write."""
    def count(change: int) -> None:
        with _writes_lock:
            writes, before = spark.conf.get(WRITES_CONF, f"0 {spark.conf.get(OPEN_FILES_CONF)}").split()
            left = int(writes) + change
            spark.conf.set(WRITES_CONF, f"{left} {before}")
            spark.conf.set(OPEN_FILES_CONF, OPEN_FILES if left else before)
            if not left:
                spark.conf.unset(WRITES_CONF)

    count(1)
    try:
        yield
    finally:
        count(-1)
