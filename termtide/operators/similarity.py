"""Exact nearest-neighbour search across account models.

Nearly every pair of models shares a common term, so a self-join on bucket would shuffle one row per
pair and shared term. Instead, the models are partitioned into blocks of bounded size. Each task
compares two blocks, using dense matrix multiplication for common buckets and an inverted index for
rare ones, and emits only the top ``k`` neighbours per account.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
)

from termtide.functions.weights import RANKING_DECIMALS
from termtide.scaling.ordered import top_k
from termtide.scaling.partitions import get_shuffle_partitions
from termtide.scaling.scratch import materialize

_BLOCK_ENTRIES = 4_000_000
_DENSE_COLUMNS = 2_048
# A bucket is common if more than one in this many pairs share it; a dense product is then faster.
_PAIRS_PER_POSTING = 500
_RARE_COLUMNS = 512
_NEIGHBOUR_SCHEMA = (
    "account_id bigint, other_account_id bigint, cosine double, level double"
)


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's buckets, row indices and normalized weights, sorted by bucket."""
    entries = block["entries"].combine_chunks()
    buckets, scores = (field.to_numpy() for field in entries.flatten().flatten())
    rows = entries.value_parent_indices().to_numpy()
    order = np.argsort(buckets, kind="stable")
    return buckets[order], rows[order], (scores / block["norm"].to_numpy()[rows])[order]


def _to_dense_matrix(
    entries: tuple[np.ndarray, ...], n_rows: int, target_buckets: np.ndarray
) -> np.ndarray:
    """Build a dense weight matrix with one column for each of the sorted ``target_buckets``."""
    span = slice(
        *np.searchsorted(entries[0], [target_buckets[0], target_buckets[-1] + 1])
    )
    buckets, rows, values = (array[span] for array in entries)
    columns = np.searchsorted(target_buckets, buckets)
    is_match = target_buckets[columns] == buckets
    matrix = np.zeros((n_rows, len(target_buckets)))
    matrix[rows[is_match], columns[is_match]] = values[is_match]
    return matrix


def _accumulate_sparse_products(
    cosines: np.ndarray, a: tuple, b: tuple, target_buckets: np.ndarray
) -> None:
    """Add two blocks' dot products over the sorted ``target_buckets`` to ``cosines`` in place."""
    a_start, a_stop = np.searchsorted(a[0], [target_buckets[0], target_buckets[-1] + 1])
    a_idx = a_start + np.flatnonzero(np.isin(a[0][a_start:a_stop], target_buckets))
    b_starts, b_stops = (
        np.searchsorted(b[0], a[0][a_idx], side) for side in ("left", "right")
    )
    n_matches = b_stops - b_starts
    b_idx = np.arange(n_matches.sum()) + (b_stops - n_matches.cumsum()).repeat(
        n_matches
    )
    flat_idx = (a[1][a_idx] * cosines.shape[1]).repeat(n_matches) + b[1][b_idx]
    np.add.at(cosines.ravel(), flat_idx, a[2][a_idx].repeat(n_matches) * b[2][b_idx])


def _compute_cosines(left: pa.Table, right: pa.Table) -> np.ndarray:
    a, b = _unpack_block(left), _unpack_block(right)
    (a_buckets, a_counts), (b_buckets, b_counts) = (
        np.unique(side[0], return_counts=True) for side in (a, b)
    )
    shared, a_idx, b_idx = np.intersect1d(
        a_buckets, b_buckets, assume_unique=True, return_indices=True
    )
    cosines = np.zeros((len(left), len(right)))
    is_common = a_counts[a_idx] * b_counts[b_idx] * _PAIRS_PER_POSTING > cosines.size
    common = shared[is_common]
    rare = shared[~is_common]
    for start in range(0, len(common), _DENSE_COLUMNS):
        chunk = common[start : start + _DENSE_COLUMNS]
        cosines += (
            _to_dense_matrix(a, len(left), chunk)
            @ _to_dense_matrix(b, len(right), chunk).T
        )
    for start in range(0, len(rare), _RARE_COLUMNS):
        _accumulate_sparse_products(cosines, a, b, rare[start : start + _RARE_COLUMNS])
    return cosines


def _select_top_k_neighbours(
    cosines: np.ndarray, ids: np.ndarray, other_ids: np.ndarray, k: int
) -> pa.Table:
    """Select each row's top ``k`` columns. ``other_ids`` must be ascending to break ties by id."""
    # Keep k + 1 candidates to allow for a self-match, plus any that may tie after rounding.
    kth = max(len(other_ids) - k - 1, 0)
    thresholds = (
        np.partition(cosines, kth, axis=1)[:, kth : kth + 1] - 10.0**-RANKING_DECIMALS
    )
    rows, columns = np.nonzero(
        (cosines >= thresholds) & (cosines > 0) & (ids[:, None] != other_ids)
    )
    rounded_cosines = cosines[rows, columns].round(RANKING_DECIMALS)
    top_idx = np.lexsort((-rounded_cosines, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    return pa.table(
        {
            "account_id": ids[rows[top_idx]],
            "other_account_id": other_ids[columns[top_idx]],
            "cosine": cosines[rows[top_idx], columns[top_idx]],
            "level": rounded_cosines[top_idx],
        }
    )


def _compare_blocks(
    block_pair: pa.Table, low_block: int, high_block: int, k: int
) -> pa.Table:
    block_pair = block_pair.sort_by("account_id")
    left, right = (
        block_pair.filter(block_pair["block"].to_numpy() == block)
        for block in (low_block, high_block)
    )
    left_ids = left["account_id"].to_numpy()
    right_ids = right["account_id"].to_numpy()
    cosines = _compute_cosines(left, right)
    neighbours = [_select_top_k_neighbours(cosines, left_ids, right_ids, k)]
    if low_block != high_block:
        neighbours.append(_select_top_k_neighbours(cosines.T, right_ids, left_ids, k))
    return pa.concat_tables(neighbours)


def similar_accounts(
    models: DataFrame, k: int, block_accounts: int = 2_000
) -> DataFrame:
    """Return each account's ``k`` nearest neighbours with positive model cosine similarity."""
    vectors = materialize(
        models.filter("score > 0")
        .groupBy("account_id")
        .agg(
            # The list is bounded: at most one entry per bucket, regardless of mailbox size.
            collect_list(struct("bucket", "score")).alias("entries"),
            sqrt(F.sum(col("score") * col("score"))).alias("norm"),
        )
    )
    n_accounts, n_entries = vectors.agg(count("*"), F.sum(size("entries"))).first()
    n_partitions = get_shuffle_partitions(models.sparkSession)
    # Each model is replicated once per block, so use the fewest blocks that fit in memory and
    # still provide enough parallelism.
    n_blocks = math.ceil(
        max(
            math.sqrt(n_partitions),
            n_accounts / block_accounts,
            (n_entries or 0) / _BLOCK_ENTRIES,
        )
    )

    def compare_block_pair(
        key: tuple[pa.Scalar, ...], block_pair: pa.Table
    ) -> pa.Table:
        return _compare_blocks(block_pair, key[0].as_py(), key[1].as_py(), k)

    candidates = (
        vectors.withColumn("block", pmod(xxhash64("account_id"), lit(n_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        # An explicit count stops AQE from coalescing these small but compute-heavy partitions.
        .repartition(n_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(compare_block_pair, _NEIGHBOUR_SCHEMA)
    )
    neighbours = top_k(
        candidates, k, ["account_id"], [desc("level"), "other_account_id"]
    )
    return neighbours.select("account_id", "rank", "other_account_id", "cosine")
