"""Skew-tolerant window operations that never need an entire group in one task.

A standard window sends each group to a single task. Here, rows are range-partitioned into blocks
of similar size and each block is aggregated independently. The aggregate of the preceding blocks
is then joined in from a table with one row per group and block.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from termtide.scaling.partitions import deterministic_salt, get_shuffle_partitions

_BLOCKS_PER_TASK = 16
_MAX_RANGE_BOUNDARIES = (1 << 16) - 1
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
}


def _cuts(keys: DataFrame) -> list[str]:
    """Return sorted, hash-sampled range boundaries as JSON. They affect balance, never results."""
    n_boundaries = min(
        _BLOCKS_PER_TASK * get_shuffle_partitions(keys.sparkSession) - 1,
        _MAX_RANGE_BOUNDARIES,
    )
    sample_hash = pmod(xxhash64(*keys.columns), lit(keys.count() + 1))
    sampled_keys = (
        keys.filter(sample_hash < 2 * n_boundaries)
        .orderBy(sample_hash)
        .limit(n_boundaries)
    )
    sorted_keys = sampled_keys.sortWithinPartitions(keys.columns)
    return [
        row[0]
        for row in sorted_keys.select(
            to_json(struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS)
        ).collect()
    ]


def with_range_block(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``_block`` by binary search over the range boundaries, with one projection per step.

    The block depends only on the row's key, so it is deterministic across scans and task retries.
    """
    keys = rows.select(*key_columns)
    boundaries = _cuts(keys)
    key = struct(*key_columns)
    block = col("_block")
    boundary_schema = ArrayType(keys.schema).simpleString()
    result = rows.withColumn("_block", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = from_json(
            lit(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]"),
            boundary_schema,
        )
        in_upper_half = when(get(midpoints, block) <= key, 1).otherwise(0)
        result = result.withColumn("_block", block * 2 + in_upper_half)
    return result


def _scan(
    rows: DataFrame,
    aggregate: Callable[[Column], Column],
    value: Column,
    order_by: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add aggregates over preceding blocks, the current block up to each row, and the whole group."""
    with_blocks = with_range_block(rows, [*group_by, *order_by])
    block_key = [*group_by, "_block"]
    group_window = Window.partitionBy(*group_by).orderBy("_block")
    merged_partials = aggregate(col("_part"))
    block_aggregates = (
        with_blocks.groupBy(block_key)
        .agg(aggregate(value).alias("_part"))
        .select(
            *block_key,
            merged_partials.over(
                group_window.rowsBetween(Window.unboundedPreceding, -1)
            ).alias("_before"),
            merged_partials.over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ).alias("_whole"),
        )
    )
    running_window = (
        Window.partitionBy(block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_blocks.withColumn("_within", aggregate(value).over(running_window))
        .join(block_aggregates.hint("merge"), block_key, "left")
        .drop("_block")
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``line_no``, the 1-based row number within each group, and ``group_size``.

    ``order_by`` must be unique within each group, and ``group_by`` columns must not be null.
    ``rows`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    return _scan(rows, F.sum, lit(1), order_by, group_by).select(
        *rows.columns,
        (zeroifnull("_before") + col("_within")).alias("line_no"),
        col("_whole").alias("group_size"),
    )


def with_running_sum(
    rows: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum of ``value_col``. See ``with_row_number`` for requirements."""
    return _scan(rows, F.sum, col(value_col), order_by, group_by).select(
        *rows.columns, (zeroifnull("_before") + zeroifnull("_within")).alias(output_col)
    )


def with_running_max(
    rows: DataFrame, output_col: str, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add an inclusive running max of ``value_col``. See ``with_row_number`` for requirements."""
    return _scan(rows, F.max, col(value_col), order_by, ()).select(
        *rows.columns, greatest("_before", "_within").alias(output_col)
    )


def prefilter_top_k(
    rows: DataFrame, k: int, group_col: str, order_by: Sequence[tuple[str, str]]
) -> DataFrame:
    """Keep the top ``k`` rows per ``group_col`` value within each Arrow batch.

    ``top_k`` sorts all rows in a partition. When a group's rows are contiguous, this reduces its
    input to about ``k`` rows per group, and never drops a row that it would keep. ``order_by``
    pairs each column with ``ascending`` or ``descending``. These columns must have no null or NaN.
    """

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        group_ids = pc.dictionary_encode(
            batch[group_col], null_encoding="encode"
        ).indices
        keyed_batch = batch.append_column("_group", group_ids)
        sorted_indices = pc.sort_indices(
            keyed_batch, [("_group", "ascending"), *order_by]
        ).to_numpy()
        group_sizes = np.bincount(group_ids.to_numpy())
        ranks = np.arange(len(batch)) - (group_sizes.cumsum() - group_sizes).repeat(
            group_sizes
        )
        return batch.take(sorted_indices[ranks < k])

    return rows.mapInArrow(lambda batches: map(filter_batch, batches), rows.schema)


def top_k(
    rows: DataFrame, k: int, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark's window group limit keeps only ``k`` rows per group and partition before the shuffle,
    but only applies to a small ``k``. For a larger ``k``, salted groups are prefiltered instead.
    """
    spark = rows.sparkSession

    def rank_and_limit(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = rank_and_limit(
            rows,
            *group_by,
            deterministic_salt(rows, lit(get_shuffle_partitions(spark))),
        )
    return rank_and_limit(rows, *group_by)
