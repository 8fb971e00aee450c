"""SentencePiece encoding and decoding, with large documents encoded across multiple tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    encode,
    explode,
    flatten,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    sort_array,
    split,
    startswith,
    struct,
    substr,
    substring,
    transform,
)

from termtide.functions.arrays import bind_once
from termtide.llm.max_plus import Chunk, PieceEncoder, best_exit_states
from termtide.llm.pieces import PieceVocabulary
from termtide.llm.tasks import (
    Columns,
    document_texts,
    map_groups,
    map_slices,
    map_arrow_partitions,
    broadcast_worker_state,
)
from termtide.scaling.partitions import task_slots
from termtide.scaling.scratch import materialize

LARGE_TEXT_BYTES = 32_768
CHUNK_CHARS = 8_192

_SPACE_MARKER = "▁"
_BYTE_CHARSET = "iso-8859-1"

SharedEncoder = Callable[[], PieceEncoder]


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    large_text_bytes: int = LARGE_TEXT_BYTES,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and the SentencePiece ``ids`` of each text, using a max-plus parallel scan.

    A text over ``large_text_bytes`` is split every ``chunk_chars`` characters, even mid-word. Each
    chunk yields a transfer matrix between its entry and exit states. A text's matrices are combined
    to resolve those states, and each chunk is then backtraced independently. A shorter text is a
    single chunk with known boundaries and is backtraced without a shuffle. The size parameters
    never change a BPE result; for a unigram model they only affect ties between equal-weight paths.

    A null or empty text has no ids. Duplicate rows and rows with null ids are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    encoder = broadcast_worker_state(
        docs.sparkSession, PieceEncoder, Path(model_path).read_bytes()
    )
    texts = document_texts(docs)
    is_large = octet_length("text") > large_text_bytes

    def backtrace_texts(batch: pa.RecordBatch) -> Columns:
        normalized = encoder().vocabulary.normalize(batch["text"])
        return batch["doc_id"], encoder().encode(normalized).to_lists()

    small_df = map_slices(
        texts.filter(~is_large), backtrace_texts, "doc_id bigint, ids array<int>"
    )
    chunks = materialize(
        _split_into_chunks(texts.filter(is_large), encoder, chunk_chars)
    )
    boundaries = _scan(_transfer_matrices(chunks, encoder))
    return small_df.unionByName(
        _backtrace(chunks.join(boundaries, ["key", "chunk"]), encoder)
    )


def _split_into_chunks(
    texts: DataFrame, encoder: SharedEncoder, chunk_chars: int
) -> DataFrame:
    """Split texts into chunks, then repartition and deduplicate them, counting the ``copies``.

    The last chunk of each text includes the remainder.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vocabulary = encoder().vocabulary
            overlap = vocabulary.longest
            size = max(chunk_chars, 2 * overlap)
            for doc_id, key, raw_text in zip(*batch.columns):
                text = vocabulary.library.normalize(raw_text.as_py())
                bounds = [0, *range(size, len(text) - size + 1, size), len(text)]
                rows = []
                for chunk_idx, (begin, end) in enumerate(pairwise(bounds)):
                    offset = max(begin - overlap, 0)
                    span = text[offset : end + overlap], begin - offset, end - offset
                    rows.append((doc_id.as_py(), key.as_py(), chunk_idx, *span))
                yield list(zip(*rows))

    key = concat_ws(":", sha2("text", 256), "doc_id").alias("key")
    schema = "doc_id bigint, key string, chunk int, window string, begin int, end int"
    chunks = map_arrow_partitions(
        texts.select("doc_id", key, "text"), split_texts, schema
    )
    repartitioned = chunks.repartition(task_slots(texts.sparkSession), "key", "chunk")
    return repartitioned.groupBy(chunks.columns).agg(
        count("*").cast("int").alias("copies")
    )


def _transfer_matrices(chunks: DataFrame, encoder: SharedEncoder) -> DataFrame:
    """Compute each chunk's transfer matrix and how far each exit state extends past the chunk."""

    def compute_matrices(batch: pa.RecordBatch) -> Columns:
        spans = zip(*(batch[name].to_pylist() for name in ("window", "begin", "end")))
        batch_chunks = [Chunk(encoder().vocabulary, *span) for span in spans]
        matrices = [
            matrix.tobytes() for matrix in encoder().transfer_matrices(batch_chunks)
        ]
        return (
            batch["key"],
            batch["chunk"],
            matrices,
            [c.exits.ends - c.end for c in batch_chunks],
        )

    schema = "key string, chunk int, matrix binary, overhangs array<int>"
    return map_slices(chunks, compute_matrices, schema, by="window")


def _scan(matrices: DataFrame) -> DataFrame:
    """Compute how far the best path's pieces extend past each chunk's start and end boundaries.

    Each group holds the matrices of one text, a few hundred bytes per chunk.
    """

    def combine(group: pa.RecordBatch) -> Columns:
        group = group.sort_by("chunk")
        overhangs = group["overhangs"].to_pylist()
        packed = zip(group["matrix"].to_pylist(), overhangs)
        states = best_exit_states(
            [np.frombuffer(m).reshape(-1, len(exits)) for m, exits in packed]
        )
        best_overhangs = [exits[state] for exits, state in zip(overhangs, states)]
        return group["key"], group["chunk"], [0, *best_overhangs[:-1]], best_overhangs

    return map_groups(
        matrices, ["key"], combine, "key string, chunk int, skip int, overhang int"
    )


def _backtrace(chunks: DataFrame, encoder: SharedEncoder) -> DataFrame:
    """Encode each chunk between its entry and exit states and concatenate the ids per document."""

    def backtrace_chunks(batch: pa.RecordBatch) -> Columns:
        return *batch.columns[:-1], encoder().encode(batch["text"]).to_lists()

    begin = col("begin") + col("skip")
    end = col("end") + col("overhang")
    chunk_text = substring("window", begin + 1, end - begin).alias("text")
    encoded = map_slices(
        chunks.select("key", "doc_id", "copies", "chunk", chunk_text),
        backtrace_chunks,
        "key string, doc_id bigint, copies int, chunk int, ids array<int>",
    )
    ordered = sort_array(collect_list(struct("chunk", "ids")))
    merged = encoded.groupBy("key", "doc_id", "copies").agg(
        flatten(ordered["ids"]).alias("ids")
    )
    return merged.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id", "ids"
    )


def _piece_bytes_lookup(vocabulary: PieceVocabulary) -> Column:
    """Build an id-to-bytes lookup as an array of strings with one character per byte."""

    def to_bytes(piece_id: int, piece: str) -> bytes:
        if vocabulary.library.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if piece in vocabulary.ids:
            return piece.replace(_SPACE_MARKER, " ").encode()
        return vocabulary.library.decode([piece_id]).encode()

    strings = (
        to_bytes(*entry).decode(_BYTE_CHARSET) for entry in enumerate(vocabulary.pieces)
    )
    return split(lit(_SPACE_MARKER.join(strings)), _SPACE_MARKER)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ids entirely in the JVM, returning ``doc_id``, ``ids`` and ``text``.

    Null ids, null lists, control ids and out-of-range ids decode to an empty string; invalid UTF-8
    bytes become U+FFFD. As in SentencePiece, U+2581 in the original text decodes to a space.
    """
    vocabulary = PieceVocabulary(Path(model_path).read_bytes())
    lookup = _piece_bytes_lookup(vocabulary)
    ids = col("ids").cast("array<int>")
    concatenated = concat_ws("", transform(ids, lambda piece_id: get(lookup, piece_id)))
    raw = encode(concatenated, _BYTE_CHARSET)
    if vocabulary.library.normalize("a").startswith(_SPACE_MARKER):
        raw = bind_once(
            raw, lambda b: substr(b, startswith(b, lit(b" ")).cast("int") + 1)
        )
    text = make_valid_utf8(raw.cast("string")).alias("text")
    return encoded.select(col("doc_id").cast("bigint"), ids, text)
