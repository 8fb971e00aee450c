"""A distributed sparse document-term matrix whose rows stay on the executors.

Documents are distributed once into partitions (lanes), one per task, and parameters are split by
column into shards (pieces). Each pass shuffles to every partition the parameters for its active
columns (those its documents use), multiplies locally, and sums the partial results in a second
shuffle. The driver collects only a few aggregates per pass.

Documents and parameters are RDDs because RDDs preserve their partitioning across a checkpoint, so
a pass neither shuffles nor sorts the documents.
"""

import copy
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit
from pyspark.sql.types import ArrayType, StructField, StructType

from termtide.learning.parameters import Vectors, concat_partitions
from termtide.operators.counting import with_counts
from termtide.operators.weighting import document_frequencies, hash_documents, with_idf
from termtide.scaling.partitions import deal_by_key, repartition_small_input, task_slots
from termtide.scaling.scratch import materialize, materialize_by_key, materialize_rdd
from termtide.settings import DEFAULT_MODEL, ModelSettings

# Columns per parameter shard, reduced if one copy per partition would total over _PIECE_COPIES.
_PIECE = 1 << 15
_PIECE_COPIES = 1 << 20
# Matrix entries per block, and per part (the record in which documents are shuffled). On both sides
# of a shuffle, PySpark buffers ten records per partition, up to a thousand, regardless of size.
_BLOCK_ENTRIES = 1 << 17
_PART_ENTRIES = 1 << 9


class NotConvergedError(RuntimeError):
    """Raised when a fit does not converge within ``max_passes``. Nothing is saved."""

    def __init__(self, max_passes: int) -> None:
        super().__init__(
            f"the fit has not converged in {max_passes} passes; raise max_passes"
        )


class Block(NamedTuple):
    """A block of documents as row-major sparse entries. ``values`` are L2-normalized per row.

    Parameter matrices have one row per column of the document matrix.
    """

    doc_ids: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    values: np.ndarray

    def slabs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, padded entry indices and a validity mask for rows of similar length.

        Padding turns sparse products into batched dense products, which are several times faster.
        """
        starts = self.sizes.cumsum() - self.sizes
        nonempty_rows = np.flatnonzero(self.sizes)
        size_bins = np.ceil(3 * np.log2(self.sizes[nonempty_rows]))
        for size_bin in np.unique(size_bins):
            rows = nonempty_rows[size_bins == size_bin]
            offsets = np.arange(self.sizes[rows].max())
            valid_mask = offsets < self.sizes[rows, None]
            yield rows, starts[rows, None] + offsets * valid_mask, valid_mask

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the documents' unit vectors by a parameter matrix."""
        products = np.zeros((len(self.sizes), matrix.shape[1]))
        for rows, entry_indices, valid_mask in self.slabs():
            values = (self.values[entry_indices] * valid_mask)[:, None]
            products[rows] = (
                values @ matrix.take(self.columns[entry_indices], axis=0)
            )[:, 0]
        return products

    def scatter(
        self, entries: np.ndarray, factors: np.ndarray, totals: np.ndarray
    ) -> None:
        """Scatter-add each entry times its row's ``k``-th factor into ``totals[k]``, by column."""
        for total, factor in zip(totals, factors.T):
            np.add.at(total, self.columns, entries * factor.repeat(self.sizes))


class _Part(NamedTuple):
    """A shuffle record with the per-bucket token counts of a few documents, in row-major order."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


_STORED_AS = _Part(np.int64, np.int64, np.int32, np.int32)


def _batch_by_size(
    items: Iterable, size: Callable[[Any], int], limit: int
) -> Iterator[list]:
    """Batch consecutive items, closing each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _rows_to_parts(documents: Iterable[tuple]) -> Iterator[_Part]:
    """Pack ``(doc_id, buckets, counts)`` rows into small ``_Part`` records."""
    for batch in _batch_by_size(
        documents, lambda document: len(document[1]) + 1, _PART_ENTRIES
    ):
        doc_ids, bucket_lists, count_lists = zip(*batch)
        fields = (
            doc_ids,
            map(len, bucket_lists),
            chain(*bucket_lists),
            chain(*count_lists),
        )
        yield _Part(*map(np.fromiter, fields, _STORED_AS))


def _to_tfidf_block(part: _Part, buckets: np.ndarray, idf: np.ndarray) -> Block:
    """Convert token counts to L2-normalized TF-IDF vectors, dropping entries not in ``buckets``."""
    columns = np.searchsorted(buckets, part.buckets)
    has_weight = np.append(buckets, np.int32(-1))[columns] == part.buckets
    rows = np.arange(len(part.sizes)).repeat(part.sizes)[has_weight]
    columns = columns[has_weight].astype(np.int32)
    counts = part.counts[has_weight]
    values = counts * idf[columns]
    values /= np.sqrt(np.bincount(rows, values**2))[rows]
    sizes = np.bincount(rows, minlength=len(part.sizes))
    return Block(part.doc_ids, sizes, columns, counts, values)


def _concat_parts(rows: Iterator[tuple[int, _Part]]) -> Iterator[tuple[int, _Part]]:
    for batch in _batch_by_size(
        rows, lambda row: len(row[1].buckets) + len(row[1].sizes), _BLOCK_ENTRIES
    ):
        partition_ids, parts = zip(*batch)
        yield partition_ids[0], _Part(*map(np.concatenate, zip(*parts)))


def _split_by_piece(
    active_columns: np.ndarray, spans: list[slice]
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield each shard's index, its slice of ``active_columns``, and their offsets in the shard."""
    for index, span in enumerate(spans):
        active_slice = slice(*np.searchsorted(active_columns, [span.start, span.stop]))
        yield index, active_slice, active_columns[active_slice] - span.start


def _load_lane(
    rows: Iterator[tuple], n_shards: int
) -> tuple[np.ndarray, np.ndarray, Iterator[Block]]:
    """Return a partition's active columns, their parameters, and its blocks reindexed to match."""
    records = (record for _, record in rows)
    active_columns, parameters = next(records), None
    for active_slice, shard_params in islice(records, n_shards):
        if parameters is None:
            parameters = np.empty((len(active_columns), len(shard_params)))
        parameters[active_slice] = shard_params.T
    local_indices = np.zeros(active_columns.max(initial=0) + 1, np.int32)
    local_indices[active_columns] = np.arange(len(active_columns))
    return (
        active_columns,
        parameters,
        (block._replace(columns=local_indices[block.columns]) for block in records),
    )


def _batches_to_dataframe(spark: SparkSession, batches: RDD, schema: str) -> DataFrame:
    """Build a DataFrame from batches of one NumPy array per column. Masked values become null."""
    fields = StructType.fromDDL(schema)
    array_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in fields]
    )
    column_lists = batches.map(lambda batch: [column.tolist() for column in batch])
    packed = spark.createDataFrame(column_lists, array_schema, verifySchema=False)
    return packed.select(inline(arrays_zip(*fields.names)))


class DocumentMatrix:
    """The TF-IDF vectors of a corpus, with one column per bucket of positive IDF."""

    def __init__(
        self, documents: DataFrame, settings: ModelSettings = DEFAULT_MODEL
    ) -> None:
        self.spark = documents.sparkSession
        self.settings = settings
        self.n_docs = documents.count()
        hashed = hash_documents(
            repartition_small_input(documents).select("doc_id", "text"), settings
        )
        self._counted = materialize(with_counts(hashed, "buckets"))
        self.idf = materialize(
            with_idf(document_frequencies(self._counted), lit(self.n_docs))
        )

        columns = (
            self.idf.filter("idf > 0")
            .select("bucket", "idf")
            .toArrow()
            .sort_by("bucket")
        )
        self.buckets = columns["bucket"].to_numpy()
        self.width = len(columns)
        self.weights = columns["idf"].to_numpy()
        self._columns = self.spark.sparkContext.broadcast((self.buckets, self.weights))
        n_partitions = max(
            1, min(self._counted.rdd.getNumPartitions(), task_slots(self.spark))
        )
        shard_width = min(_PIECE, _PIECE_COPIES // n_partitions + 1)
        starts = range(0, max(self.width, 1), shard_width)
        self._spans = [
            slice(start, min(start + shard_width, self.width)) for start in starts
        ]
        self._deal(n_partitions)

    def _deal(self, max_partitions: int) -> None:
        """Partition the documents and record, per shard, which columns each partition needs."""
        columns = self._columns
        spans = self._spans
        width = self.width
        documents = self._counted.select("doc_id", "buckets", "counts").rdd
        n_partitions = max(1, min(documents.getNumPartitions(), max_partitions))

        def to_keyed_parts(
            input_partition_id: int, rows: Iterator[tuple]
        ) -> Iterator[tuple[int, _Part]]:
            return (
                (input_partition_id % n_partitions, part)
                for part in _rows_to_parts(rows)
            )

        def build_blocks(
            rows: Iterator[tuple[int, _Part]],
        ) -> Iterator[tuple[int, Block]]:
            return (
                (partition_id, _to_tfidf_block(part, *columns.value))
                for partition_id, part in _concat_parts(rows)
            )

        def find_active_columns(
            partition_id: int, rows: Iterator[tuple[int, Block]]
        ) -> list[tuple]:
            is_active = np.zeros(width, bool)
            for _, block in rows:
                is_active[block.columns] = True
            return [(partition_id, np.flatnonzero(is_active).astype(np.int32))]

        def build_requests(row: tuple[int, np.ndarray]) -> list[tuple]:
            partition_id, active_columns = row
            return [
                (index, (partition_id, *request))
                for index, *request in _split_by_piece(active_columns, spans)
            ]

        parts = documents.mapPartitionsWithIndex(to_keyed_parts)
        self._blocks = materialize_by_key(self.spark, parts, n_partitions, build_blocks)
        active_columns = self._blocks.mapPartitionsWithIndex(
            find_active_columns, preservesPartitioning=True
        )
        self._held = materialize_rdd(self.spark, active_columns)
        self._requests = materialize_by_key(
            self.spark, self._held.flatMap(build_requests), len(spans)
        )

    def _lanes(self, parameters: Vectors) -> RDD:
        """Co-locate each partition with its parameters, in the order ``_load_lane`` expects."""

        def serve_requests(rows: Iterable[tuple]) -> Iterator[tuple]:
            records = (record for _, record in rows)
            shard = next(records, None)
            return (
                (partition_id, (active_slice, shard[:, offsets]))
                for partition_id, active_slice, offsets in records
            )

        responses = parameters.pieces(self._requests).mapPartitions(serve_requests)
        partitioned_params = deal_by_key(responses, self._blocks.getNumPartitions())
        return concat_partitions(self._held, partitioned_params, self._blocks)

    def subset(self, selected_docs: DataFrame) -> "DocumentMatrix":
        """Return the rows whose ``doc_id`` is in ``selected_docs``, keeping columns and weights."""
        submatrix = copy.copy(self)
        submatrix._counted = self._counted.join(selected_docs, "doc_id", "left_semi")
        submatrix._deal(self._blocks.getNumPartitions())
        return submatrix

    def vectors(self, make_shard: Callable[[slice], Any]) -> Vectors:
        """Build vectors over the matrix's columns by calling ``make_shard`` on each column span."""
        return Vectors.build(self.spark, self._spans, make_shard)

    def random_vectors(
        self,
        count: int,
        seed: int,
        sample: Callable[[np.random.Generator, int], np.ndarray],
    ) -> Vectors:
        """Sample ``count`` vectors from one seeded generator, independently of the sharding."""
        width = self.width

        def make_shard(span: slice) -> np.ndarray:
            rng = np.random.default_rng(seed)
            return np.array([sample(rng, width)[span].copy() for _ in range(count)])

        return self.vectors(make_shard)

    def map(
        self,
        func: Callable[[Block, np.ndarray], Sequence[np.ndarray]],
        parameters: Vectors,
        schema: str,
    ) -> DataFrame:
        """Build a DataFrame by applying ``func`` to each block to get one array per column."""
        n_shards = len(self._spans)

        def map_partition(rows: Iterator[tuple]) -> Iterator[Sequence[np.ndarray]]:
            _, local_params, blocks = _load_lane(rows, n_shards)
            return (func(block, local_params) for block in blocks)

        return _batches_to_dataframe(
            self.spark, self._lanes(parameters).mapPartitions(map_partition), schema
        )

    def total(
        self,
        accumulate: Callable[[Block, np.ndarray, np.ndarray], Any],
        parameters: Vectors,
        count: int,
    ) -> tuple[Vectors, Any]:
        """Aggregate the corpus into ``count`` vectors in one pass.

        ``accumulate`` adds each block's contribution in place. It may also return a scalar or a
        small array; these are summed and returned with the vectors.
        """
        spans = self._spans

        def aggregate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            active_columns, local_params, blocks = _load_lane(rows, len(spans))
            partial_sum = np.zeros((count, len(active_columns)))
            block_stats = (
                accumulate(block, local_params, partial_sum) for block in blocks
            )
            stats = sum(x for x in block_stats if x is not None)
            for index, active_slice, offsets in _split_by_piece(active_columns, spans):
                yield index, (offsets, partial_sum[:, active_slice], stats)

        def merge_partials(partials: Iterator[tuple]) -> list[tuple]:
            shard, total_stats = None, 0
            for index, (offsets, partial_sum, stats) in partials:
                if shard is None:
                    shard = np.zeros((count, spans[index].stop - spans[index].start))
                shard[:, offsets] += partial_sum
                total_stats += stats
            return [] if shard is None else [(index, (shard, total_stats))]

        partials = self._lanes(parameters).mapPartitions(aggregate_partition)
        sums = materialize_by_key(self.spark, partials, len(spans), merge_partials)
        (stats,) = sums.mapValues(lambda merged: merged[1]).lookup(0)
        return Vectors(self.spark, sums).map(lambda merged: merged[0]), stats

    def vectors_of(self, doc_ids: list[int]) -> Vectors:
        """Return the unit vectors of a small set of documents, in ascending ID order."""
        sorted_ids = np.sort(doc_ids)

        def accumulate(block: Block, _: np.ndarray, vectors: np.ndarray) -> None:
            match_mask = block.doc_ids[:, None] == sorted_ids
            if match_mask.any():
                block.scatter(block.values, match_mask, vectors)

        empty_params = self.vectors(lambda span: np.zeros((0, span.stop - span.start)))
        return self.total(accumulate, empty_params, len(sorted_ids))[0]

    def to_table(self, vectors: Vectors, number: str, value_col: str) -> DataFrame:
        """Convert learned vectors to a long-format DataFrame with one row per vector and bucket.

        ``number`` names the zero-based vector index column and ``value_col`` the value column.
        """
        columns, spans = self._columns, self._spans

        def shard_to_batches(
            row: tuple[int, np.ndarray],
        ) -> Iterator[Sequence[np.ndarray]]:
            index, shard = row
            buckets = columns.value[0][spans[index]]
            return (
                (np.full(len(buckets), n), buckets, vector)
                for n, vector in enumerate(shard)
            )

        schema = f"{number} int, bucket int, {value_col} double"
        return _batches_to_dataframe(
            self.spark, vectors.pieces().flatMap(shard_to_batches), schema
        )
