"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with g free tokens. Each piece is placed to minimise the
sum of N(g)^2. This keeps a range of gap sizes available, so later pieces can fit tightly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    crc32,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from termtide.llm.arrays import Ragged, lengths_to_offsets
from termtide.llm.bpe import shared_encoder
from termtide.llm.tasks import Columns, document_texts, map_groups, map_slices
from termtide.scaling.scratch import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_POOL = 20_000

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint"


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and offset.

    Ties are broken by tightest fit, with a new bin as the last choice.
    """
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum from adding or removing a bin per gap size. Full and empty bins are ignored.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[0] = remove_cost[capacity] = n_bins = 0
    for item, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            bins_by_gap[gap].append(n_bins)
            n_bins += 1
        bins_by_gap[new_gap].append(bins_by_gap[gap].pop())
        bins[item], offsets[item] = bins_by_gap[new_gap][-1], capacity - gap
        for size in {gap, new_gap} - {0, capacity}:
            count = len(bins_by_gap[size])
            add_cost[size], remove_cost[size] = 2 * count + 1, (
                1 - 2 * count if count else np.inf
            )
    return bins, offsets


def pack_pool(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run ``pack_sum_of_squares``, then repeatedly repack the items in partially filled bins.

    The algorithm reserves gaps for future items, which wastes space once the input ends. Open bins
    are therefore emptied and repacked for as long as that saves bins or fills more of them.
    """
    bins, offsets = pack_sum_of_squares(lengths, capacity)
    n_pending = len(lengths)
    while (
        0
        < len(pending := np.flatnonzero(np.bincount(bins, lengths)[bins] < capacity))
        < n_pending
    ):
        new_bins, new_offsets = pack_sum_of_squares(lengths[pending], capacity)
        open_bins = np.unique(bins[pending])
        n_pending = len(pending)
        if new_bins.max() < len(open_bins):
            bins[pending], offsets[pending] = open_bins[new_bins], new_offsets
    return bins, offsets


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` as little-endian 32-bit
    integers. A null or empty text produces one piece containing only the end id.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def tokenize(batch: pa.RecordBatch) -> Columns:
        ids = encoder().encode(batch["text"], end_id)
        n_pieces = -(-ids.lengths() // capacity)
        doc = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece = np.arange(len(doc)) - lengths_to_offsets(n_pieces)[doc]
        tokens = Ragged(
            ids.values, np.append(ids.offsets[doc] + piece * capacity, len(ids.values))
        )
        return (
            batch["doc_id"].take(doc),
            piece,
            piece * capacity,
            tokens.lengths(),
            tokens.to_binary(),
        )

    return map_slices(document_texts(docs), tokenize, f"{_PIECES_SCHEMA}, ids binary")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset``.

    Pieces are contiguous from offset 0, and ``ids`` is replaced by its checksum, ``ids_crc32``.
    Pieces are hash-partitioned into pools of about ``pieces_per_pool``, so each pool reflects the
    corpus's length distribution regardless of sources or duplicates. Each pool is packed by one
    task, longest piece first. Lengths are shuffled, but token ids are not.

    Length ties are broken by ``doc_id`` and ``piece``, so the result is independent of
    partitioning. Duplicate rows and null ids are packed normally, a null or empty text as its end
    id, and a long text as several pieces. Other columns are ignored; empty input returns no rows.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_path, end_id, capacity)
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    columns = pieces.columns
    counts = materialize(pieces.groupBy(columns).count())
    n_pools = 1 + (counts.agg(F.sum("count")).first()[0] or 0) // pieces_per_pool
    pooled = counts.withColumn("copy", explode(sequence(lit(1), "count"))).select(
        *columns, pmod(xxhash64(*columns, "copy"), lit(n_pools)).alias("pool")
    )

    def pack(pool: pa.RecordBatch) -> Columns:
        pool = pool.sort_by(
            [("length", "descending"), *((name, "ascending") for name in columns)]
        )
        bins, offsets = pack_pool(pool["length"].to_numpy(), capacity)
        return (
            *pool.select(columns).columns,
            bins * n_pools + pool["pool"].to_numpy(),
            offsets,
        )

    schema = f"{_PIECES_SCHEMA}, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return map_groups(pooled, ["pool"], pack, schema)


def assemble_sequences(pieces: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join pieces to their assignments and concatenate the ``ids`` for each ``sequence_id``.

    ``pieces`` comes from ``tokenize_into_pieces`` and ``assignments`` from ``pack_documents``.
    """
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    tokens = (
        pieces.withColumn("ids_crc32", crc32("ids")).select(join_key, "ids").distinct()
    )
    joined = assignments.select(join_key, "sequence_id", "offset").join(tokens, "key")
    parts = sort_array(collect_list(struct("offset", "ids")))["ids"]
    ids = aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))
    return joined.groupBy("sequence_id").agg(ids.alias("ids"))
