"""Per-row element counts for array columns.

Exploding and then grouping by row would shuffle every distinct element of every document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_remove,
    arrays_zip,
    col,
    concat,
    inline,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)


def _with_run_bounds(rows: DataFrame, array_col: str) -> DataFrame:
    """Sort and deduplicate ``array_col``, adding the start and end offsets of each value's run.

    The projections are separate so that only the lambda is interpreted rather than compiled. The
    lambda references no columns, because Spark could inline one and re-sort for every element.
    """
    next_values = F.slice(array_col, 2, size(array_col)).alias("following")
    ends = transform(
        arrays_zip(col(array_col).alias("value"), next_values),
        lambda pair, index: when(pair["value"] == pair["following"], 0).otherwise(
            index + 1
        ),
    )
    starts = F.slice(array_prepend("_ends", 0), 1, size("_ends"))
    return (
        rows.withColumn(array_col, sort_array(array_col))
        .withColumn("_ends", array_remove(ends, 0))
        .withColumns({array_col: array_distinct(array_col), "_starts": starts})
    )


def with_counts(rows: DataFrame, array_col: str) -> DataFrame:
    """Sort and deduplicate ``array_col``, adding the occurrence ``counts`` as doubles."""
    counts = zip_with(
        "_ends", "_starts", lambda end, start: (end - start).cast("double")
    )
    return (
        _with_run_bounds(rows, array_col)
        .withColumn("counts", counts)
        .drop("_starts", "_ends")
    )


def explode_counts(rows: DataFrame, array_col: str, value_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per distinct value, with its occurrence count ``tf``."""
    other_cols = [name for name in rows.columns if name != array_col]
    runs = inline(arrays_zip(array_col, "_starts", "_ends")).alias(
        value_col, "_start", "_end"
    )
    tf = (col("_end") - col("_start")).cast("long").alias("tf")
    return (
        _with_run_bounds(rows, array_col)
        .select(*other_cols, runs)
        .select(*other_cols, value_col, tf)
    )


def explode_partial_counts(
    rows: DataFrame, array_col: str, value_col: str, tf_condition: Column | None = None
) -> DataFrame:
    """Explode ``array_col`` into partial document (``df``) and term (``tf``) frequency counts.

    Summed per value, ``df`` is the number of arrays containing it and ``tf`` its total occurrences.
    This is cheaper than ``explode_counts`` when only the sums are needed. ``tf`` is counted only
    for rows matching ``tf_condition``, and is null where there is nothing to add.
    """
    other_cols = [name for name in rows.columns if name != array_col]
    tf_values = (
        col(array_col)
        if tf_condition is None
        else when(tf_condition, col(array_col)).otherwise(array())
    )
    entries = posexplode(concat(tf_values, array_distinct(array_col))).alias(
        "_place", value_col
    )
    is_tf_entry = col("_place") < col("_n_repeats")
    return (
        rows.withColumn("_n_repeats", size(tf_values))
        .select(*other_cols, "_n_repeats", entries)
        .withColumns({"df": (~is_tf_entry).cast("int"), "tf": when(is_tf_entry, 1)})
        .drop("_n_repeats", "_place")
    )
