"""Exact Jaccard self-join on word shingles, using pigeonhole filtering on parity sketches.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Filter out documents that share too few sketch segments with the whole corpus to have a match.
   This removes most documents.
3. Bucket the candidates by their rarest segments. A document that needs n matching segments can
   skip its n - 1 most frequent ones, which prevents boilerplate from forming buckets.
4. Verify each document against a few bucket pivots. This connects large groups of near-duplicates
   in linear time.
5. Split buckets that still span several components into bounded tiles, and compare only pairs
   from different components. Pairs within the Hamming bound are verified immediately, and only
   edges that merge two components are emitted.

There are no false negatives: every matching pair shares a bucket and is verified unless it is
already connected.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termtide.llm.arrays import Ragged, mix64, run_offsets
from termtide.llm.components import connected_components
from termtide.llm.parity import Similarity, fold_sketch, hamming_distances, shingle_sets
from termtide.llm.tasks import (
    Columns,
    document_texts,
    map_groups,
    map_slices,
    map_arrow_partitions,
    anti_join,
)
from termtide.scaling.joins import lookup_join
from termtide.scaling.ordered import top_k
from termtide.scaling.partitions import task_slots
from termtide.scaling.scratch import materialize

NEAR_DUPLICATE = Similarity()
TILE_ROWS = 2_048

_PIVOTS_PER_DOCUMENT = 3
_KEYS_PER_SCREEN = 1 << 20
_TILE_SHINGLES = 1 << 19


def _summarize_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the size and 128-bit digest of each row's shingle set."""

    def summarize(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(batch["text"], similarity.n_words)
        return (
            batch["doc_id"],
            shingles.lengths(),
            list(map(xxhash.xxh3_128_digest, shingles.rows())),
        )

    return map_slices(
        texts, summarize, "doc_id bigint, n_shingles bigint, digest binary"
    )


def _pack_by_hash(hashes: np.ndarray, n_groups: int, *columns: np.ndarray) -> Columns:
    """Hash-partition entries into groups and return one row of compressed arrays per group."""
    groups = ((hashes >> np.uint64(32)) % np.uint64(n_groups)).astype(
        np.min_scalar_type(n_groups)
    )
    order = np.argsort(groups, kind="stable")
    offsets = run_offsets(groups[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = (
        [compress(row) for row in Ragged(c[order], offsets).rows()] for c in columns
    )
    return groups[order[offsets[:-1]]], *packed


def _unpack_group(group: pa.RecordBatch, *dtypes: type) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = (
        b"".join(map(decompress, column.to_pylist())) for column in group.columns[1:]
    )
    return list(map(np.frombuffer, buffers, dtypes))


def _sum_counts_by_document(
    doc_ids: np.ndarray, need: np.ndarray, n: np.ndarray
) -> list[np.ndarray]:
    """Group by ``doc_ids`` and ``need`` (the required number of shared keys) and sum ``n``."""
    entries = pa.table({"doc_id": doc_ids, "need": need, "n": n})
    totals = entries.group_by(["doc_id", "need"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return [totals[name].to_numpy() for name in ("doc_id", "need", "n_sum")]


def _find_candidate_ids(
    texts: DataFrame, similarity: Similarity, n_groups: int
) -> DataFrame:
    """Return the ids of documents that share the required number of keys with other rows.

    Keys are packed for the shuffle and truncated to 32 bits within their group; collisions only
    cause false positives. Two postings are enough to show that a key is shared, so each slice sends
    two postings of a hot key to its group and the rest to one salted group, where they match each
    other.
    """

    def build_postings(batch: pa.RecordBatch) -> Columns:
        sketches = similarity.sketches(shingle_sets(batch["text"], similarity.n_words))
        keys = sketches.keys.values
        sketch_idx = sketches.keys.row_numbers()
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        counts = np.diff(offsets)
        needs_salt = np.arange(len(keys)) >= np.repeat(
            offsets[:-1] + np.where(counts < 4, 3, 2), counts
        )
        partition_keys = keys.copy()
        partition_keys[order[needs_salt]] = mix64(keys[order[needs_salt]] + keys.sum())
        doc_ids = batch["doc_id"].to_numpy()[sketches.rows]
        min_shared = sketches.need.astype(np.int32)
        return _pack_by_hash(
            partition_keys,
            n_groups,
            doc_ids[sketch_idx],
            min_shared[sketch_idx],
            keys.astype(np.uint32),
        )

    def count_shared_keys(group: pa.RecordBatch) -> Columns:
        doc_ids, min_shared, keys = _unpack_group(group, np.int64, np.int32, np.uint32)
        indices = np.arange(len(keys), dtype=np.uint64)
        sorted_postings = np.sort(keys.astype(np.uint64) << np.uint64(32) | indices)
        counts = np.diff(run_offsets(sorted_postings >> np.uint64(32)))
        shared_idx = np.sort(
            sorted_postings[np.repeat(counts > 1, counts)].astype(np.uint32)
        )
        doc_ids, min_shared, n_shared = _sum_counts_by_document(
            doc_ids[shared_idx],
            min_shared[shared_idx],
            np.ones(len(shared_idx), np.int64),
        )
        return _pack_by_hash(
            mix64(doc_ids.view(np.uint64)), n_groups, doc_ids, min_shared, n_shared
        )

    def filter_candidates(group: pa.RecordBatch) -> Columns:
        doc_ids, min_shared, n_shared = _sum_counts_by_document(
            *_unpack_group(group, np.int64, np.int32, np.int64)
        )
        return [np.unique(doc_ids[n_shared >= min_shared])]

    schema = "part int, doc_ids binary, need binary"
    postings = map_slices(texts, build_postings, f"{schema}, keys binary")
    shared_counts = map_groups(
        postings, ["part"], count_shared_keys, f"{schema}, n binary"
    )
    return map_groups(shared_counts, ["part"], filter_candidates, "doc_id bigint")


def _assign_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``key``, ``band`` and ``doc_id`` rows such that every matching pair shares a key.

    Similar documents share hundreds of segments. To limit repeated comparisons, segments with the
    same minimum-hash document are merged into one bucket.
    """

    def compute_segment_keys(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(batch["text"], similarity.n_words)
        rows, bands, min_shared, keys = similarity.sketches(shingles)
        keys = Ragged(keys.values.view(np.int64), keys.offsets)
        return (
            batch["doc_id"].take(rows),
            keys.sums(np.int64),
            bands,
            min_shared,
            keys.to_lists(),
        )

    schema = "doc_id bigint, sketch bigint, band int, need int, key array<bigint>"
    postings = map_slices(texts, compute_segment_keys, schema).withColumn(
        "key", explode("key")
    )
    shared_keys = materialize(postings.groupBy("key").count().filter("count > 1"))
    # Sort keys by descending frequency, breaking ties by key so all sketches use the same order.
    sorted_keys = sort_array(collect_list(struct("count", "key")), asc=False)["key"]
    sketches = postings.join(shared_keys, "key").groupBy(
        "doc_id", "sketch", "band", "need"
    )
    rarest_keys = sketches.agg(
        F.slice(sorted_keys, "need", count("*").cast("int")).alias("key")
    )
    members = materialize(rarest_keys).select(
        explode("key").alias("key"), "band", "doc_id"
    )

    anchors = members.groupBy("key").agg(
        F.min(xxhash64("doc_id", "band")).alias("anchor")
    )
    merged = members.join(materialize(anchors), "key")
    return merged.select(col("anchor").alias("key"), "band", "doc_id").distinct()


def _pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each document with a few hash-sampled bucket pivots, preferring larger buckets."""
    pivot_exprs = [
        min_by("doc_id", xxhash64("key", "doc_id", lit(seed))) for seed in range(3)
    ]
    pivots = buckets.groupBy("key").agg(
        array(pivot_exprs).alias("pivots"), count("*").alias("n")
    )
    candidate_pairs = buckets.join(materialize(pivots), "key").select(
        "*", posexplode(array_except("pivots", array("doc_id"))).alias("draw", "pivot")
    )
    top_pairs = top_k(
        candidate_pairs, _PIVOTS_PER_DOCUMENT, ["doc_id"], ["draw", desc("n"), "key"]
    )
    return top_pairs.select(least("doc_id", "pivot"), greatest("doc_id", "pivot"))


def _assign_tiles(buckets: DataFrame, roots: DataFrame, tile_rows: int) -> DataFrame:
    """Assign the members of multi-component buckets to tiles (``key``, ``row``, ``column``).

    A bucket's largest component needs no self-comparison, so only members outside it are marked
    ``probe``. Probes are partitioned across the rows of a grid, and all members are partitioned
    across its columns as ``target``.
    """
    with_roots = buckets.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    members = materialize(with_roots.withColumn("root", coalesce("root", "doc_id")))
    sizes = members.groupBy("key", "root").count().groupBy("key")
    agg_exprs = F.sum("count").alias("n"), F.max(struct("count", "root")).alias(
        "largest"
    )
    members = members.join(
        materialize(sizes.agg(*agg_exprs).filter("n > largest.count")), "key"
    )

    # Use smaller tiles for large shingle sets so that tile size in bytes is also bounded.
    tile_size = least(lit(tile_rows), ceil(_TILE_SHINGLES / F.pow(2, "band")))
    n_rows = ceil((col("n") - col("largest.count")) / tile_size)
    n_columns = ceil(col("n") / tile_size)
    probe_row, target_column = (
        pmod(xxhash64("doc_id"), n) for n in (n_rows, n_columns)
    )
    is_probe = col("root") != col("largest.root")
    in_probe_row = is_probe & (col("row") == probe_row)
    columns = when(in_probe_row, sequence(lit(0), n_columns - 1)).otherwise(
        array(target_column)
    )
    return (
        members.withColumn("row", explode(sequence(lit(0), n_rows - 1)))
        .withColumn("column", explode(columns))
        .withColumns({"probe": in_probe_row, "target": col("column") == target_column})
        .drop("n", "largest")
    )


def _find_tile_edges(
    members: pa.StructArray, band: int, similarity: Similarity
) -> Iterator[tuple]:
    """Yield edges that merge components, verifying each probe's closest sketches first."""
    *metadata, texts = members.flatten()
    doc_ids, roots, is_probe, is_target = (np.array(column) for column in metadata)
    shingles = list(shingle_sets(texts, similarity.n_words).rows())
    sizes = np.array(list(map(len, shingles)))
    sketches = np.stack([fold_sketch(row, band) for row in shingles])
    for probe in np.flatnonzero(is_probe):
        targets = np.flatnonzero(is_target & (roots != roots[probe]))
        bounds = similarity.max_difference(sizes[probe], sizes[targets])
        excess = hamming_distances(sketches[probe], sketches[targets]) - bounds
        candidates = targets[excess <= 0][np.argsort(excess[excess <= 0])]
        while candidates.size:
            target, candidates = candidates[0], candidates[1:]
            if similarity.linked(shingles[probe], shingles[target]):
                yield doc_ids[probe], doc_ids[target]
                roots[roots == roots[probe]] = roots[target]
                candidates = candidates[roots[candidates] != roots[probe]]


def _tile_links(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a spanning forest of each tile's matches, with fewer edges than it has members."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch_tiles = zip(batch["members"], batch["band"].to_pylist())
            tile_edges = (
                _find_tile_edges(members.values, band, similarity)
                for members, band in batch_tiles
            )
            if edges := set(chain.from_iterable(tile_edges)):
                yield list(zip(*edges))

    members = collect_list(struct("doc_id", "root", "probe", "target", "text"))
    grouped = tiles.join(texts, "doc_id").groupBy("key", "band", "row", "column")
    return map_arrow_partitions(
        grouped.agg(members.alias("members")), compare_tiles, "a bigint, b bigint"
    )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs whose Jaccard similarity meets the threshold."""

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        shingles = (
            shingle_sets(batch[side], similarity.n_words).rows()
            for side in ("of_a", "of_b")
        )
        return (
            batch.select(["a", "b"])
            .filter(list(map(similarity.linked, *shingles)))
            .columns
        )

    with_text_a = pairs.toDF("a", "b").distinct().join(texts.toDF("a", "of_a"), "a")
    return map_slices(
        with_text_a.join(texts.toDF("b", "of_b"), "b"),
        verify_pairs,
        "a bigint, b bigint",
        "of_a",
    )


def _find_component_edges(
    texts: DataFrame, similarity: Similarity, tile_rows: int
) -> DataFrame:
    """Return edges with the same connected components as the full similarity graph of ``texts``."""
    buckets = materialize(_assign_buckets(texts, similarity))
    roots = connected_components(_verified(_pivot_pairs(buckets), texts, similarity))
    return roots.union(
        _tile_links(_assign_tiles(buckets, roots, tile_rows), texts, similarity)
    )


def jaccard_components(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id).

    Text is split on ASCII whitespace and A-Z is lowercased; shingles are compared by 64-bit hash.
    The similarity threshold is inclusive. Null or blank text has no shingles and matches nothing.
    Rows sharing an id are treated as one document with the matches of all its texts. Rows with a
    null id are excluded from matching and get a null component. Long texts are not truncated,
    duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    texts = document_texts(docs)
    summaries = materialize(_summarize_shingle_sets(texts, similarity))
    valid_docs = summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(
        valid_docs.groupBy("digest").agg(F.min("doc_id").alias("original"))
    )
    duplicates = valid_docs.join(representatives, "digest").filter("doc_id != original")

    n_shingles = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    n_groups = max(2 * task_slots(docs.sparkSession), n_shingles // _KEYS_PER_SCREEN)
    texts = texts.filter(col("doc_id").isNotNull())
    candidate_ids = representatives.select(col("original").alias("doc_id")).join(
        _find_candidate_ids(texts, similarity, n_groups), "doc_id", "left_semi"
    )
    texts = materialize(
        lookup_join(texts, candidate_ids, ["doc_id"], "left_semi").distinct()
    )
    edges = _find_component_edges(texts, similarity, tile_rows).union(
        duplicates.select("doc_id", "original")
    )
    roots = connected_components(edges).toDF("doc_id", "root")
    return summaries.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    If several rows share that id, keep the one whose text sorts first. Rows with null ids are kept.
    """
    row_counts = (
        jaccard_components(docs, similarity).groupBy("doc_id", "component_id").count()
    )
    duplicates = materialize(
        row_counts.filter("doc_id != component_id OR count > 1").dropna()
    )
    doc_id = col("doc_id").cast("bigint")
    unique_docs = anti_join(docs, duplicates.select("doc_id"), [doc_id])
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rows = docs.select(doc_id, struct("*").alias("row"))
    first_row = min_by("row", struct("row.text")).alias("row")
    deduplicated = (
        lookup_join(rows, repeated_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))
