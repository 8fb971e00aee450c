"""Joins between a large table with potentially skewed keys and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, coalesce, col, explode, lit, sequence

from termtide.scaling.partitions import deterministic_salt, get_shuffle_partitions
from termtide.scaling.scratch import materialize

BROADCAST_ROWS_SETTING = "spark.termtide.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 2_000_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Join to a narrow lookup table: a broadcast join if it is small enough, otherwise a salted join.

    ``at_most`` is a guaranteed upper bound on the lookup's row count, such as the number of
    buckets. If it is missing or exceeds the broadcast threshold, the lookup is materialized and
    counted first. The threshold is lower for lookups with string columns.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    threshold //= 1 + 2 * sum(dtype == "string" for _, dtype in lookup.dtypes)
    if at_most is None or at_most > threshold:
        lookup = materialize(lookup)
        if lookup.count() > threshold:
            return salted_join(df, lookup, on, how)
    return df.join(broadcast(lookup), list(on), how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting keys with more rows in ``df`` than an average shuffle partition.

    Only the lookup rows for those hot keys are replicated. Because of this replication, ``how``
    cannot be a right or full join.
    """
    on = list(on)
    key_counts = materialize(df.groupBy(on).count())
    rows_per_partition = key_counts.select(
        F.sum("count")
    ).scalar() / get_shuffle_partitions(df.sparkSession)
    # There are always fewer hot keys than shuffle partitions, which bounds the broadcast size.
    hot_keys = key_counts.select(
        *on, ceil(col("count") / rows_per_partition).alias("_salts")
    ).filter("_salts > 1")
    hot_keys = broadcast(materialize(hot_keys))
    n_salts = coalesce("_salts", lit(1))

    salted = df.join(hot_keys, on, "left").select(
        *df.columns, deterministic_salt(df, n_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(hot_keys, on, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
