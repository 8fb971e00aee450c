"""Sparse vectors represented as ``struct<size int, indices array<int>, values array<double>>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    exists,
    format_string,
    get,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    map_zip_with,
    raise_error,
    sort_array,
    struct,
    when,
    zip_with,
)

from termtide.functions.arrays import bind_once


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector from its size, strictly increasing indices and their values."""
    return struct(
        size.alias("size"),
        indices.alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def vector_fields(vector: Column) -> list[Column]:
    """Flatten a vector into the columns ``vec_size``, ``vec_indices`` and ``vec_values``."""
    return [
        vector[field].alias(f"vec_{field}") for field in ("size", "indices", "values")
    ]


def vector_validation_error(vector: Column) -> Column:
    """Return a vector's first validation error, or null if it is valid."""
    size = vector["size"]
    indices = vector["indices"]
    values = vector["values"]
    is_increasing = zip_with(
        indices, F.slice(indices, 2, F.size(indices)), lambda a, b: a < b
    )
    return (
        when(vector.isNull(), "null_vector")
        .when(size.isNull() | indices.isNull() | values.isNull(), "null_field")
        .when(exists(indices, isnull) | exists(values, isnull), "null_element")
        .when(size <= 0, "size_not_positive")
        .when(F.size(indices) != F.size(values), "unequal_lengths")
        .when(
            (array_min(indices) < 0) | (array_max(indices) >= size),
            "index_out_of_range",
        )
        .when(array_contains(is_increasing, False), "indices_not_rising")
        # Spark orders NaN above infinity, so one comparison catches both.
        .when(
            exists(values, lambda value: F.abs(value) >= float("inf")),
            "value_not_finite",
        )
    )


def sparse_add(a: Column, b: Column) -> Column:
    """Add two valid vectors, keeping explicit zeros. A size mismatch raises an error."""
    sums = map_zip_with(
        map_from_arrays(a["indices"], a["values"]),
        map_from_arrays(b["indices"], b["values"]),
        lambda _, x, y: coalesce(x, lit(0.0)) + coalesce(y, lit(0.0)),
    )
    total = bind_once(
        sort_array(map_entries(sums)),
        lambda e: sparse_vector(a["size"], e["key"], e["value"]),
    )
    error_message = format_string(
        "cannot add vectors of sizes %d and %d", a["size"], b["size"]
    )
    return when(a["size"] == b["size"], total).otherwise(raise_error(error_message))


def sparse_get(vector: Column, index: Column) -> Column:
    """Return the value of a valid vector at ``index``, or 0.0 if it has no entry there."""
    array_pos = array_position(vector["indices"], index).cast("int")
    return coalesce(get(vector["values"], array_pos - 1), lit(0.0))
