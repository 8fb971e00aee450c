"""Reliable checkpointing of intermediate results, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import urlparse

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from termtide.scaling.partitions import deal_by_key


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, setting it if needed.

    Only local mode may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if (
        configured_dir
        and f"{urlparse(configured_dir).path.rstrip('/')}/" not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="termtide-")).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_rdd(spark: SparkSession, rows: RDD) -> RDD:
    """Eagerly checkpoint an RDD, preserving its partitioner. Call before any action on it."""
    _get_checkpoint_dir(spark)
    rows.checkpoint()
    # The checkpoint is written after the first job; a zero-partition job avoids recomputation.
    spark.sparkContext.runJob(rows, list, partitions=[])
    return rows


def materialize_by_key(
    spark: SparkSession,
    pairs: RDD,
    n_keys: int,
    combine: Callable[[Iterator], Iterable] = iter,
) -> RDD:
    """Send key ``n`` to partition ``n``, apply ``combine`` per partition, and checkpoint.

    Upstream shuffle files are cleaned up immediately so they do not accumulate in a loop.
    """
    partitioned = deal_by_key(pairs, n_keys)
    result = materialize_rdd(
        spark, partitioned.mapPartitions(combine, preservesPartitioning=True)
    )
    partitioned.cleanShuffleDependencies()
    return result
