"""Helpers for partitioning, salting and parallelism."""

import re

from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

_MIN_TASK_BYTES = 128 << 10
_FULL_TASK_BYTES = 4 << 20
_MAX_KEY_TASKS = 10_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_slots(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even before all executors are allocated."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def deterministic_salt(df: DataFrame, n_salts: Column) -> Column:
    """Return a per-row salt in ``[0, n_salts)`` that is stable across task retries.

    Doubles are excluded from the hash because their low-order bits can depend on summation order.
    Types that Spark cannot hash are also excluded.
    """
    hash_columns = [
        name for name, dtype in df.dtypes if not re.search("double|map<|variant", dtype)
    ]
    return pmod(xxhash64(*hash_columns), n_salts)


def select_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Select key columns and cap the partition count so merging per-partition top keys is cheap."""
    return df.select(*keys).coalesce(_MAX_KEY_TASKS)


def deal_by_key(pair_rdd: RDD, n_partitions: int) -> RDD:
    """Partition a pair RDD so that records with key ``n`` go to partition ``n``."""
    partitioned = pair_rdd.partitionBy(n_partitions, int)
    # Shuffled batches use the standard pickle format. Reset the deserializer so that a union does
    # not start a second Python worker per task just to reserialize them.
    partitioned._jrdd_deserializer = pair_rdd.context.serializer
    return partitioned


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across idle cores before expensive per-row processing.

    Spark's file splits are at least 4 MB, which takes seconds to decode or hash. Streaming inputs
    and inputs already large enough to use every core are returned unchanged.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_partitions = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < n_cores * _FULL_TASK_BYTES
        else df
    )
