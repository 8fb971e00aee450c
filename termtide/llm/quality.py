"""Document selection by importance resampling (Xie et al., 2023).

Two hashed bag-of-n-grams models are fitted: one on target documents known to be high quality,
and one on the full raw corpus. A document's importance weight is the ratio of its probabilities
under the two models. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from termtide.llm.arrays import GOLDEN_GAMMA, Ragged, mix64
from termtide.llm.pretokens import byte_class, word_hashes
from termtide.llm.tasks import (
    Columns,
    document_texts,
    draw,
    map_slices,
    map_arrow_partitions,
    slice_batches,
    sanitized_text,
    anti_join,
)
from termtide.scaling.ordered import with_running_sum
from termtide.scaling.scratch import materialize

BUCKET_BITS = 16
TARGET_DOCUMENTS = 100_000
EXAMPLE_TOKENS = 128

# Additive smoothing for both models, expressed as extra n-grams per target bucket.
_PRIOR_COUNT = 10.0
_REPEAT_TOKEN_HASH = np.uint64(1)
# A token is a run of punctuation (class 2) or of other visible bytes (class 1).
_BYTE_KINDS = np.where(
    byte_class(string.punctuation.encode()), 2, np.arange(256) > 32
).astype(np.uint8)


def _ngram_buckets(texts: pa.Array, bucket_bits: int) -> Ragged:
    """Return two hash buckets per token: one for its unigram and one for the bigram it ends.

    A token equal to its predecessor is replaced with a sentinel hash, so repetition is detected
    even for words that were never repeated in the training data.
    """
    tokens, offsets = word_hashes(Ragged.from_binary(texts), _BYTE_KINDS)
    prev_tokens = np.append(np.uint64(0), tokens)
    prev_tokens[offsets] = 0
    prev_tokens = prev_tokens[:-1]
    is_repeat = tokens == prev_tokens
    tokens[is_repeat] = prev_tokens[is_repeat] = _REPEAT_TOKEN_HASH
    ngrams = np.stack([tokens, mix64(prev_tokens * GOLDEN_GAMMA + tokens)], axis=1)
    return Ragged((ngrams >> np.uint64(64 - bucket_bits)).view(np.int64), offsets)


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, marked ``good`` if all non-null ``quality`` labels are 1."""
    valid_labels = labels.select(col("doc_id").cast("bigint"), "quality").dropna()
    return valid_labels.groupBy("doc_id").agg(
        bool_and(col("quality") == 1).alias("good")
    )


def fit_log_ratios(
    docs: DataFrame,
    labels: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    max_target_docs: int = TARGET_DOCUMENTS,
) -> np.ndarray:
    """Compute each bucket's target-to-raw log probability ratio, or zeros if the target is empty.

    The raw model is fitted on all documents. The target model is fitted on documents labelled
    with ``quality`` 1, downsampled by hash to at most ``max_target_docs``.
    """
    doc_ids = docs.select(col("doc_id").cast("bigint"))
    positives = (
        _aggregate_labels(labels).filter("good").join(doc_ids, "doc_id", "left_semi")
    )
    target = draw(materialize(positives), max_target_docs, "doc_id")
    flagged_docs = (
        document_texts(docs)
        .join(broadcast(target), "doc_id", "left")
        .fillna(False, "good")
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        raw_counts, target_counts = np.zeros((2, 1 << bucket_bits), np.int64)
        for batch in slice_batches(batches):
            buckets = _ngram_buckets(batch["text"], bucket_bits)
            in_target = np.repeat(np.array(batch["good"]), 2 * buckets.lengths())
            raw_counts += np.bincount(buckets.values.ravel(), minlength=len(raw_counts))
            target_counts += np.bincount(
                buckets.values.ravel()[in_target], minlength=len(raw_counts)
            )
        bucket_ids = np.flatnonzero(raw_counts)
        yield bucket_ids, raw_counts[bucket_ids], target_counts[bucket_ids]

    counts = map_arrow_partitions(
        flagged_docs, count_ngrams, "bucket int, raw bigint, target bigint"
    )
    totals = counts.groupBy("bucket").sum("raw", "target").toArrow()
    raw_counts, target_counts = np.zeros((2, 1 << bucket_bits))
    bucket_ids = totals[0].to_numpy()
    raw_counts[bucket_ids], target_counts[bucket_ids] = (
        totals[1].to_numpy(),
        totals[2].to_numpy(),
    )
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT))


def _row_hash() -> Column:
    return xxhash64(col("doc_id").cast("bigint"), sanitized_text())


def importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``row_hash`` (of id and text), ``n_tokens`` and ``log_weight`` per row.

    The log weight covers the full text. Texts longer than 128 tokens are normalized to that
    length so that length does not dominate quality.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    bucket_bits = len(log_ratios).bit_length() - 1

    def compute_weights(batch: pa.RecordBatch) -> Columns:
        buckets = _ngram_buckets(batch["text"], bucket_bits)
        ratios = Ragged(
            broadcast_ratios.value.take(buckets.values.ravel()), 2 * buckets.offsets
        )
        weights = ratios.sums(np.float64) / np.maximum(
            buckets.lengths() / EXAMPLE_TOKENS, 1
        )
        return batch["doc_id"], batch["row_hash"], buckets.lengths(), weights

    schema = "doc_id bigint, row_hash bigint, n_tokens bigint, log_weight double"
    return map_slices(
        document_texts(docs, _row_hash().alias("row_hash")), compute_weights, schema
    )


def _estimate_good_count(weights: DataFrame, labels: DataFrame) -> int:
    """Count the rows above the weight threshold that best separates good rows from bad ones.

    Assumes the labelled documents are a random sample. Only the weights of negative examples
    guide the threshold, since the target model overestimates its own training documents. Log
    weights span a few thousand at most, which bounds the histogram collected to the driver.
    """
    labelled = weights.filter("n_tokens > 0").join(
        _aggregate_labels(labels), "doc_id", "left"
    )
    counts = count("*"), count("good"), count_if(~col("good"))
    histogram = sorted(
        labelled.groupBy(floor("log_weight")).agg(*counts).collect(), reverse=True
    )
    _, n_above, n_labelled, n_bad = np.cumsum([(0, 0, 0, 0), *histogram], axis=0).T
    good_minus_bad = n_above - 2 * n_bad * (n_above[-1] / max(n_labelled[-1], 1))
    return int(n_above[good_minus_bad.argmax()])


def resample_documents(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the ``importance_weights`` columns plus a sampling ``rank`` and a ``kept`` flag.

    Keeps ``k`` rows, by default the number of good rows estimated from ``labels``. The noise is a
    hash of id, text and seed, so task retries are deterministic. Duplicate rows share a rank and
    are kept or rejected together. Texts without tokens, including nulls, have log weight 0, rank
    last and are never kept. If there are no labels, all other rows are kept. Ties are broken by
    ``row_hash``, other columns are ignored, and empty input returns no rows.
    """
    weights = materialize(importance_weights(docs, fit_log_ratios(docs, labels)))
    k = _estimate_good_count(weights, labels) if k is None else k
    uniform = (shiftrightunsigned(xxhash64("row_hash", lit(seed)), 12) + 0.5) / 2**52
    gumbel_score = when(col("n_tokens") > 0, col("log_weight") - log(-log(uniform)))
    distinct = weights.groupBy(weights.columns).agg(count("*").alias("copies"))
    keyed = materialize(
        distinct.withColumn("key", -coalesce(gumbel_score, lit(-1e300)))
    )
    ranked = with_running_sum(keyed, "through", "copies", ["key", "row_hash"])
    rank = col("through") - col("copies") + 1
    return ranked.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *weights.columns,
        rank.alias("rank"),
        ((rank <= k) & (col("n_tokens") > 0)).alias("kept"),
    )


def filter_resampled(
    docs: DataFrame, labels: DataFrame, k: int | None = None
) -> DataFrame:
    """Filter ``docs`` to the rows selected by ``resample_documents``, preserving all columns."""
    doc_id = zeroifnull(col("doc_id").cast("bigint"))
    rejected = resample_documents(docs, labels, k).filter(~col("kept"))
    return anti_join(docs, rejected.select(doc_id, "row_hash"), [doc_id, _row_hash()])
