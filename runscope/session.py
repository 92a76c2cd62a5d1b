"""Session settings the jobs rely on, and where jobs keep their own state."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Start shuffles with many partitions and let adaptive execution merge
    # small ones toward the advisory size; skewed join partitions are split.
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sort-merge joins whose small side proves small at run time become
    # broadcast joins; the threshold bounds what is broadcast.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}

# Target input per shuffle partition when sizing a job up front.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, minimum: int = 200) -> int:
    """Initial shuffle partitions for an input of this size: about 256 MB per
    partition before adaptive coalescing, so partitions fit executor memory.
    The sliced running aggregates use the same number of slices."""
    return max(minimum, -(-input_bytes // TARGET_PARTITION_BYTES))


def build_session(master: str | None = None, app_name: str = "runscope", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Streaming progress, lineage cuts and job state go there, never to a
    machine-local folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return root.rstrip("/")


# Scratch folders made inside an open `scratch_scope`, innermost scope last.
_SCOPES: list[list[str]] = []


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if _SCOPES:
        _SCOPES[-1].append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Removes, on leaving, the scratch folders made inside the block (and only
    those). For jobs that write their results inside the block: once the
    writes are done, no plan reads the scratch copies any more."""
    made: list[str] = []
    _SCOPES.append(made)
    try:
        yield
    finally:
        _SCOPES.pop()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            fs = p.getFileSystem(conf)
            if fs.exists(p):
                fs.delete(p, True)
