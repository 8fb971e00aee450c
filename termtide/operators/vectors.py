"""DataFrame operations on externally supplied sparse vectors, which are validated before use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
)

from termtide.functions import vectors
from termtide.functions.terms import constant_hash


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the rows with a valid ``vec``."""
    return df.filter(vectors.vector_validation_error(col("vec")).isNull())


def filter_invalid_vectors(df: DataFrame) -> DataFrame:
    """Return the rows with an invalid ``vec``, adding the validation error as ``reason``."""
    with_reason = df.withColumn("reason", vectors.vector_validation_error(col("vec")))
    return with_reason.filter(col("reason").isNotNull())


def unpack_vectors(df: DataFrame) -> DataFrame:
    """Explode each valid ``vec`` to one ``vec_size, entry_no, idx, weight`` row per stored entry."""
    passthrough_cols = [name for name in df.columns if name != "vec"]
    entries = posexplode(arrays_zip("vec.indices", "vec.values")).alias(
        "entry_no", "entry"
    )
    return (
        filter_valid_vectors(df)
        .select(*passthrough_cols, col("vec.size").alias("vec_size"), entries)
        .withColumns({"idx": col("entry.indices"), "weight": col("entry.values")})
        .drop("entry")
    )


def pack_vectors(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``vec_size, idx, weight`` rows into one ``vec`` per key.

    Indices must be unique per key, so the vector size bounds the number of rows collected.
    """
    sorted_entries = sort_array(collect_list(struct("idx", "weight"))).alias("entries")
    vec = vectors.sparse_vector(
        col("vec_size"), col("entries.idx"), col("entries.weight")
    )
    return (
        entries.groupBy(*keys, "vec_size")
        .agg(sorted_entries)
        .select(*keys, vec.alias("vec"))
    )


def sum_vectors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum valid vectors element-wise by key and vector size, returning one row per entry."""
    return (
        unpack_vectors(df)
        .groupBy(*keys, "vec_size", "idx")
        .agg(F.sum("weight").alias("total"), count("*").alias("n_vectors"))
    )


def add_pairs(pairs: DataFrame, strict: bool = False) -> DataFrame:
    """Add a validation ``status`` and, where it is ``ok``, the sum of ``a`` and ``b`` as ``vec``.

    With ``strict``, a size mismatch between valid vectors fails the job instead of being flagged.
    """
    a = col("a")
    b = col("b")
    status = col("status")
    error = coalesce(
        vectors.vector_validation_error(a), vectors.vector_validation_error(b)
    )
    status_expr = (
        when(error.isNotNull(), "invalid")
        .when(a["size"] != b["size"], "size_mismatch")
        .otherwise("ok")
    )
    should_add = status != "invalid" if strict else status == "ok"
    with_status = pairs.withColumn("status", status_expr)
    return with_status.withColumn("vec", when(should_add, vectors.sparse_add(a, b)))


def lookup_term_weights(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Look up each term in each valid ``vec``, adding its ``idx``, ``is_stored`` and ``weight``."""
    hashes = map_from_arrays(
        lit(list(terms)), lit([constant_hash(term) for term in terms])
    )
    vec, idx = col("vec"), col("idx")
    return (
        filter_valid_vectors(df)
        .select("*", explode(hashes).alias("term", "hash"))
        .withColumn("idx", pmod("hash", vec["size"]))
        .withColumn("is_stored", array_contains(vec["indices"], idx))
        .withColumn("weight", vectors.sparse_get(vec, idx))
        .drop("vec", "hash")
    )
