"""Storage for a corpus's token ids as grammar-compressed shards with random access.

``<path>/shards`` is a Parquet table with one row per shard: document ids, document lengths and
token ids as a serialized ``Grammar``. This lets Spark's commit protocol handle task failures on any
file system. ``<path>/index`` is written last and stores each shard's offset in the token stream.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from termtide.llm.arrays import Ragged, lengths_to_offsets
from termtide.llm.bpe import shared_encoder
from termtide.llm.grammar import Grammar, compress
from termtide.llm.tasks import (
    Columns,
    map_arrow_partitions,
    slice_batches,
    sanitized_text,
)
from termtide.scaling.joins import lookup_join
from termtide.scaling.ordered import with_running_sum

SHARD_TOKENS = 750_000

_SHARD_SCHEMA = "shard bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<int>, grammar binary"
_INDEX_SCHEMA = "shard bigint, start bigint, stop bigint"
# Each shard is a single value of about 1 MB; by default Parquet would write 100 per page.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def _group_into_shards(
    chunks: Iterable[tuple[pa.Array, Ragged]], min_tokens: int
) -> Iterator[list]:
    """Group consecutive chunks into shards, flushing once a shard reaches ``min_tokens``."""
    buffer, buffered_tokens = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_tokens += len(chunk[1].values)
        if buffered_tokens >= min_tokens:
            yield buffer
            buffer, buffered_tokens = [], 0
    if buffer:
        yield buffer


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each text's token ids followed by ``end_id``, in ascending ``doc_id`` order.

    ``path`` must be unused. Shards hold whole documents and are flushed on reaching
    ``shard_tokens``. Null or empty texts produce only ``end_id``. Null ids sort first, and ties
    are broken by text hash. Duplicate rows are all written, other columns are ignored, and empty
    input produces no shards.
    """
    spark = docs.sparkSession
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = (
            (b["doc_id"], get_encoder().encode(b["text"], end_id))
            for b in slice_batches(batches)
        )
        first_shard = TaskContext.get().partitionId() << 32
        for shard_id, chunks in enumerate(
            _group_into_shards(encoded, shard_tokens), first_shard
        ):
            doc_ids = [
                doc_id for id_column, _ in chunks for doc_id in id_column.to_pylist()
            ]
            lengths = np.concatenate([tokens.lengths() for _, tokens in chunks])
            ids = np.concatenate([tokens.values for _, tokens in chunks])
            yield [shard_id], [len(ids)], [doc_ids], [lengths], [
                compress(ids).to_bytes()
            ]

    sort_keys = "doc_id", xxhash64("text")
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = map_arrow_partitions(sorted_texts, compress_shards, _SHARD_SCHEMA)
    shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{path}/shards")

    sizes = _read(spark, path, "shards").select("shard", "n_tokens")
    index = with_running_sum(sizes, "stop", "n_tokens", ["shard"])
    start = (col("stop") - col("n_tokens")).alias("start")
    index.select("shard", start, "stop").write.parquet(f"{path}/index")


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(
        {"shards": _SHARD_SCHEMA, "index": _INDEX_SCHEMA}[table]
    ).parquet(f"{path}/{table}")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids packed as little-endian 32-bit integers.
    """

    def expand_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _iter_rows(batches):
            ids = Ragged(
                Grammar.from_bytes(row["grammar"]).expand(),
                lengths_to_offsets(row["lengths"]),
            )
            yield row["doc_ids"], row["start"] + ids.offsets[:-1], row[
                "lengths"
            ], ids.to_binary()

    shards = lookup_join(
        _read(spark, path, "shards"), _read(spark, path, "index"), ["shard"]
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_arrow_partitions(shards, expand_shards, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read stream positions ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

    Only overlapping shards are read, and only overlapping grammar rules are expanded.
    """

    def expand_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _iter_rows(batches):
            local_start = max(start - row["start"], 0)
            ids = Grammar.from_bytes(row["grammar"]).expand(
                local_start, stop - row["start"]
            )
            yield [row["start"] + local_start], [ids.tobytes()]

    index = _read(spark, path, "index").filter(
        (col("start") < stop) & (col("stop") > start)
    )
    first_shard, last_shard = index.agg(F.min("shard"), F.max("shard")).first()
    shards = _read(spark, path, "shards").filter(
        col("shard").between(first_shard, last_shard)
    )
    overlapping_shards = lookup_join(
        shards.select("shard", "grammar"), index, ["shard"]
    )
    return map_arrow_partitions(
        overlapping_shards, expand_range, "start bigint, ids binary"
    )
