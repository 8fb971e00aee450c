"""Approximate maximum inner product search over learned partitions.

A router is fitted on a bounded sample. It assigns every row to its most probable partition and
routes each query to several of its most probable partitions, where rows are ranked exactly. The
number of probes per query is tuned by measuring recall against brute-force search.

Input tables have ``vec_id`` and ``embedding``. A row is dropped if its id is null, or if its vector
is null, zero, or has a null or non-finite component. Shorter vectors are treated as zero-padded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from termtide.llm.arrays import Ragged, lengths_to_offsets
from termtide.llm.routing import Router, fit_router
from termtide.llm.tasks import (
    Columns,
    draw,
    map_groups,
    map_slices,
    map_arrow_partitions,
)
from termtide.scaling.ordered import top_k
from termtide.scaling.scratch import materialize

N_PARTITIONS = 64
SAMPLE_ROWS = 16_384
TARGET_RECALL = 0.95
RECALL_QUERIES = 256
BLOCK_ROWS = 4_096

_MIN_SAMPLE_PER_PARTITION = 16
_QUERIES_PER_PRODUCT = 256
_ROUTED_SCHEMA = "vec_id bigint, embedding array<double>, partitions array<int>"


class VectorIndex(NamedTuple):
    """The router, all valid rows with their ``partition``, and the row count per partition."""

    router: Router
    rows: DataFrame
    sizes: list[int]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    df = vectors.select(col("vec_id").cast("bigint"), vector.cast("array<double>"))
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the longest)."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix[:, :width]


def _find_top_k(
    query_ids: np.ndarray, queries: np.ndarray, rows: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and inner products for each query's top ``k`` rows.

    Rounding in a matrix product varies by position, so it is only used to select candidates with a
    tolerance. These are rescored by summing left to right, so that equal vectors tie exactly.
    """
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["embedding"], queries.shape[1])
    approx_scores = queries @ vectors.T
    not_self = query_ids[:, None] != ids
    approx_scores[~not_self] = -np.inf
    kth_score = np.partition(approx_scores, max(len(ids) - k, 0), axis=1)[
        :, max(len(ids) - k, 0)
    ]
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_idx, row_idx = np.nonzero(
        not_self & (approx_scores >= (kth_score - tolerance)[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_components, row_components in zip(queries.T, vectors.T):
        scores += query_components[query_idx] * row_components[row_idx]
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    top_idx = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return query_idx[top_idx], row_idx[top_idx], scores[top_idx]


def _route_to_partitions(
    vectors: DataFrame, router: Router, n_probes: int
) -> DataFrame:
    """Route each vector to its ``n_probes`` most probable partitions, materialising the routing."""

    def route(batch: pa.RecordBatch) -> Columns:
        ranked = router.ranking(_to_matrix(batch["embedding"], len(router.hidden)))[
            :, :n_probes
        ]
        assigned = Ragged(
            ranked.ravel(), lengths_to_offsets(np.full(len(ranked), ranked.shape[1]))
        )
        return batch["vec_id"], batch["embedding"], assigned.to_lists()

    routed = materialize(map_slices(vectors, route, _ROUTED_SCHEMA, by="embedding"))
    return routed.select(
        "vec_id", "embedding", explode("partitions").alias("partition")
    )


def _partition_sizes(routed: DataFrame, router: Router) -> list[int]:
    counts = dict(routed.groupBy("partition").count().collect())
    return [counts.get(partition, 0) for partition in range(len(router.bias))]


def build_index(
    vectors: DataFrame, n_partitions: int = N_PARTITIONS, sample_rows: int = SAMPLE_ROWS
) -> VectorIndex:
    """Fit the router on at most ``sample_rows`` rows and assign every row to a partition.

    The partition count is reduced if the sample has fewer than 16 rows per partition.
    """
    valid_df = _filter_valid_vectors(vectors)
    sample = _to_matrix(
        draw(valid_df, sample_rows, "vec_id", "embedding").toArrow()["embedding"]
    )
    n_partitions = max(1, min(n_partitions, len(sample) // _MIN_SAMPLE_PER_PARTITION))
    router = fit_router(sample if len(sample) else np.ones((1, 1)), n_partitions)
    routed = _route_to_partitions(valid_df, router, 1)
    sizes = _partition_sizes(routed, router)
    # Mask empty partitions so that no probes are wasted on them.
    return VectorIndex(
        router._replace(bias=np.where(sizes, router.bias, -np.inf)), routed, sizes
    )


def recall_curve(
    index: VectorIndex, queries: DataFrame, k: int, n_queries: int = RECALL_QUERIES
) -> np.ndarray:
    """Measure recall at 1, 2, ... probes against brute force, using up to ``n_queries`` queries."""
    sample = draw(_deduplicate_queries(queries), n_queries, "vec_id").toArrow()
    ids = sample["vec_id"].to_numpy()
    vectors = _to_matrix(sample["embedding"])

    def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch[start : start + BLOCK_ROWS]
                query_idx, row_idx, scores = _find_top_k(ids, vectors, block, k)
                yield query_idx, block["partition"].take(row_idx), block["vec_id"].take(
                    row_idx
                ), scores

    schema = "query int, partition int, vec_id bigint, score double"
    candidates = map_arrow_partitions(index.rows, search_brute_force, schema)
    exact = top_k(candidates, k, ["query"], [desc("score"), "vec_id"]).toArrow()
    if not len(exact):
        return np.ones(len(index.sizes))
    ranking = index.router.ranking(
        _to_matrix(sample["embedding"], len(index.router.hidden))
    )
    ranks = np.argsort(ranking, axis=1)[
        exact["query"].to_numpy(), exact["partition"].to_numpy()
    ]
    return np.cumsum(np.bincount(ranks, minlength=len(index.sizes))) / len(ranks)


def _n_blocks(sizes: list[int], block_rows: int) -> Column:
    return lit([max(1, -(-size // block_rows)) for size in sizes])[col("partition")]


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``.

    By default, a query probes enough partitions to reach a measured recall of 0.95. It always
    probes enough to cover ``k`` other rows. Each partition's rows and queries are split into blocks
    of about ``block_rows``, which spreads a hot partition across many tasks.

    Ties are broken by ascending ``vec_id``. Rows with the query's id are excluded; other duplicate
    rows count separately. Queries are deduplicated by id, keeping the smallest vector. Other
    columns are ignored, and the result is empty if there are no queries or indexed rows.
    """
    if n_probes is None:
        n_probes = 1 + int(
            np.searchsorted(recall_curve(index, queries, k), TARGET_RECALL)
        )
    min_rows_probed = np.cumsum(sorted(filter(None, index.sizes)))
    n_probes = max(n_probes, 1 + int(np.searchsorted(min_rows_probed, k + 1)))
    probes = _route_to_partitions(_deduplicate_queries(queries), index.router, n_probes)
    n_blocks = {
        "row_block": _n_blocks(index.sizes, block_rows),
        "query_block": _n_blocks(_partition_sizes(probes, index.router), block_rows),
    }

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.select(
            "*",
            lit(salt_col == "query_block").alias("asks"),
            pmod(xxhash64("vec_id"), n_blocks[salt_col]).cast("int").alias(salt_col),
            explode(sequence(lit(0), n_blocks[replica_col] - 1)).alias(replica_col),
        )

    def rerank(tile: pa.RecordBatch) -> Columns:
        tile_queries = tile.filter(tile["asks"])
        rows = tile.filter(pc.invert(tile["asks"]))
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start in range(
            0, len(tile_queries) if len(rows) else 0, _QUERIES_PER_PRODUCT
        ):
            batch = tile_queries[start : start + _QUERIES_PER_PRODUCT]
            ids = batch["vec_id"].to_numpy()
            query_idx, row_idx, scores = _find_top_k(
                ids, _to_matrix(batch["embedding"]), rows, k
            )
            results.append((ids[query_idx], rows["vec_id"].to_numpy()[row_idx], scores))
        return list(map(np.concatenate, zip(*results)))

    tiles = assign_tiles(index.rows, "row_block", "query_block").unionByName(
        assign_tiles(probes, "query_block", "row_block")
    )
    schema = "query_id bigint, vec_id bigint, score double"
    candidates = map_groups(tiles, ["partition", *n_blocks], rerank, schema)
    neighbours = top_k(candidates, k, ["query_id"], [desc("score"), "vec_id"])
    return neighbours.select("query_id", "rank", "vec_id", "score")
