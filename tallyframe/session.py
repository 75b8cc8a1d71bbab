"""Spark session defaults and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC session time, adaptive execution with
# skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Shuffle partitions of about 256 MB after adaptive coalescing; scans split
    # files into 256 MB pieces.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}

TARGET_PARTITION_BYTES = 256 << 20


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``.

    Adaptive execution coalesces small partitions afterwards, so starting with
    one partition per ``target_bytes`` of input keeps each shuffle partition
    within executor memory even when a stage shuffles most of its input.
    """
    return max(8, -(-int(input_bytes) // int(target_bytes)))


def build_session(
    master: str | None = None,
    app_name: str = "tallyframe",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    expected_input_bytes: int | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``expected_input_bytes`` (the size of the largest table a job reads) sizes
    the initial shuffle partitions with :func:`shuffle_partitions_for`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if expected_input_bytes and not shuffle_partitions:
        shuffle_partitions = shuffle_partitions_for(expected_input_bytes)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only a local-mode session without that setting
    gets a fresh folder of its own, so tests and laptops work unchanged.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tallyframe-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder of the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "tallyframe", purpose, uuid.uuid4().hex)
