"""Exact SentencePiece token counts using a two-tier map-side lookup.

A text's token count is the sum over its pre-tokens, whose boundaries no piece can cross. The first
tier is a broadcast hash table of token counts for the corpus's frequent pre-tokens. The second is
a per-worker cache populated by SentencePiece. Pre-tokens are never shuffled as individual rows.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termtide.llm.arrays import Ragged
from termtide.llm.pieces import PieceVocabulary
from termtide.llm.pretokens import PreTokenCache, PreTokenIndex, fixed_keys
from termtide.llm.tasks import (
    Columns,
    document_texts,
    map_slices,
    map_arrow_partitions,
    broadcast_worker_state,
    slice_batches,
)
from termtide.scaling.partitions import task_slots

MAX_TABLE_ENTRIES = 1 << 16

_KEY_BYTES = 16
_SUMMARIES_PER_MERGE = 16
_SUMMARY_SCHEMA = "pre_tokens array<binary>, counts array<bigint>"


class TokenCountTable(NamedTuple):
    """Lookup table from short pre-tokens, stored as 16-byte keys, to their token counts."""

    keys: np.ndarray
    lengths: np.ndarray


def _merge_heavy_hitters(
    summaries: Iterable[tuple[pa.Array, np.ndarray]], size: int
) -> Iterator[Columns]:
    """Merge (pre-tokens, counts) pairs into one summary row of the ``size`` most frequent."""
    candidates = pa.array([], pa.large_binary())
    totals = np.zeros(0)
    for pre_tokens, counts in summaries:
        merged = pa.concat_arrays(
            [candidates, pre_tokens.cast(candidates.type)]
        ).dictionary_encode()
        totals = np.bincount(merged.indices.to_numpy(), np.append(totals, counts))
        top_indices = np.argsort(-totals, kind="stable")[: 2 * size]
        candidates = merged.dictionary.take(top_indices)
        totals = totals[top_indices]
    if len(candidates):
        yield [candidates[:size].to_pylist()], [totals[:size].astype(np.int64)]


def build_token_count_table(
    docs: DataFrame, model_path: str, size: int = MAX_TABLE_ENTRIES
) -> TokenCountTable:
    """Build a token count table for the ``size`` most frequent short pre-tokens in ``docs``.

    Each task keeps a fixed-size summary, and the summaries are merged by tree aggregation.
    Selection is approximate near the frequency cutoff, which only affects performance. The table
    can be reused for other corpora.
    """
    spark = docs.sparkSession
    model = Path(model_path).read_bytes()
    get_vocabulary = broadcast_worker_state(spark, PieceVocabulary, model)

    def count_pre_tokens(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        pre_tokens = get_vocabulary().pre_tokens(
            get_vocabulary().normalize(batch["text"])
        )
        is_short = Ragged.from_binary(pre_tokens.distinct).lengths() < _KEY_BYTES
        return (
            pre_tokens.distinct.filter(is_short),
            np.bincount(pre_tokens.texts.values)[is_short],
        )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _merge_heavy_hitters(map(count_pre_tokens, slice_batches(batches)), size)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return _merge_heavy_hitters(
            ((b[0].flatten(), b[1].flatten().to_numpy()) for b in batches), size
        )

    n_tasks = task_slots(spark)
    summaries = map_arrow_partitions(
        document_texts(docs).select("text").coalesce(n_tasks),
        summarize,
        _SUMMARY_SCHEMA,
    )
    while n_tasks > _SUMMARIES_PER_MERGE:
        n_tasks = -(-n_tasks // _SUMMARIES_PER_MERGE)
        summaries = map_arrow_partitions(
            summaries.repartition(n_tasks), merge, _SUMMARY_SCHEMA
        )
    frequent = [p for (row,), _ in merge(summaries.toArrow().to_batches()) for p in row]
    encoded = PieceVocabulary(model).library_ids(
        [pre_token.decode() for pre_token in frequent]
    )
    lengths = np.array([len(ids) for ids in encoded], np.uint8)
    return TokenCountTable(
        fixed_keys(pa.array(frequent, pa.large_binary()), _KEY_BYTES), lengths
    )


class TokenCounter:
    """Per-worker token counter that checks the broadcast table, then a local cache."""

    def __init__(self, model: bytes, keys: np.ndarray, lengths: np.ndarray) -> None:
        self.vocabulary = PieceVocabulary(model)
        self.lengths = lengths
        self.index, self.cache = PreTokenIndex(keys, len(keys)), PreTokenCache(
            self._encode
        )

    def _encode(self, pre_tokens: list[str]) -> Ragged:
        lengths = np.fromiter(
            map(len, self.vocabulary.library_ids(pre_tokens)), np.int64
        )
        return Ragged(lengths, np.arange(len(lengths) + 1))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens = self.vocabulary.pre_tokens(self.vocabulary.normalize(texts))
        positions = self.index.find(fixed_keys(pre_tokens.distinct, _KEY_BYTES))
        is_hit = positions >= 0
        lengths = np.zeros(len(positions), np.int64)
        lengths[is_hit] = self.lengths[positions[is_hit]]
        packed_lengths = self.cache.lookup(pre_tokens.distinct.filter(~is_hit))
        lengths[~is_hit] = Ragged.from_binary(packed_lengths, np.int64).values
        return pre_tokens.spread(lengths).sums(np.int64)


def count_tokens(
    docs: DataFrame, model_path: str, table: TokenCountTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, excluding BOS and EOS.

    ``table`` must be built with the same model; by default it is built from ``docs``. Null or
    empty texts have 0 bytes and 0 tokens. Duplicate rows and rows with null ids are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    table = table or build_token_count_table(docs, model_path)
    get_counter = broadcast_worker_state(
        docs.sparkSession, TokenCounter, Path(model_path).read_bytes(), *table
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        return (
            batch["doc_id"],
            Ragged.from_binary(texts).lengths(),
            get_counter().count(texts),
        )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_slices(document_texts(docs), count_batch, schema)
