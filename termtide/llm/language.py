"""Language identification using unigram models marginalised over segmentations.

Each language has its own piece probabilities over a shared vocabulary. The likelihood of a text is
the sum over all its segmentations, computed with the forward algorithm. The probabilities are
fitted by expectation maximisation (EM); the vocabulary stays fixed.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from termtide.llm.arrays import Ragged
from termtide.llm.pieces import Lattice, PieceVocabulary
from termtide.llm.pretokens import PreTokenCache, PreTokens
from termtide.llm.tasks import (
    Columns,
    document_texts,
    map_arrow_partitions,
    broadcast_worker_state,
    slice_batches,
    iter_bounded_slices,
    configure_arrow_batch_size,
    sanitized_text,
)
from termtide.scaling.partitions import repartition_small_input
from termtide.scaling.scratch import materialize

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2_000
EM_PASSES = 3
MIN_SCORE = 0.65
MAX_LANGUAGES = 1_000

_PRIOR_COUNT = 0.05
_MAX_PRETOKEN_BYTES = 1_024
_LATTICE_BYTES = 1 << 17
_LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    """A serialised vocabulary, sorted languages, and their log priors and piece log probabilities."""

    vocabulary: bytes
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def _pretokenize(vocabulary: PieceVocabulary, texts: pa.Array) -> PreTokens:
    """Lowercase texts and split them into pre-tokens at boundaries where the likelihood factorises.

    Pre-tokens over 1,024 bytes are also split every 1,024 characters, because the lattice
    processes all pre-tokens in lockstep.
    """
    data = Ragged.from_binary(vocabulary.normalize(pc.utf8_lower(texts)))
    is_boundary = np.append(vocabulary.barriers(data.values), True)
    is_boundary[data.offsets] = True
    starts = np.flatnonzero(is_boundary)
    for i in np.flatnonzero(np.diff(starts) > _MAX_PRETOKEN_BYTES):
        char_offsets = np.flatnonzero(
            data.values[starts[i] : starts[i + 1]] & 0xC0 != 0x80
        )
        is_boundary[starts[i] + char_offsets[::_MAX_PRETOKEN_BYTES]] = True
    return PreTokens.cut(data, is_boundary[:-1])


def forward(lattice: Lattice, log_probs: np.ndarray) -> np.ndarray:
    """Return the log of the total probability of all paths into each lattice cell, per language."""
    log_alpha = np.full(
        (len(lattice.codes), *log_probs.shape[1:]), -np.inf, log_probs.dtype
    )
    log_alpha[lattice.first] = 0.0
    for starts, ends, pieces in lattice.steps:
        incoming = log_alpha.take(starts, 0) + log_probs.take(pieces, 0)
        current = log_alpha.take(ends, 0)
        log_alpha[ends] = np.maximum(incoming, current) + np.log(
            1 + np.exp(-np.abs(incoming - current))
        )
    return log_alpha


def expected_counts(
    lattice: Lattice, log_probs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return expected piece counts for one language, given each text's frequency in ``weights``."""
    log_alpha = forward(lattice, log_probs)
    log_beta = np.full(len(lattice.codes), -np.inf)
    log_beta[lattice.final] = np.log(weights) - log_alpha[lattice.final]
    for starts, ends, pieces in reversed(lattice.steps):
        np.logaddexp.at(log_beta, starts, log_beta[ends] + log_probs[pieces])
    starts, ends, pieces = map(np.concatenate, zip(*lattice.steps))
    edge_counts = np.exp(log_alpha[starts] + log_probs[pieces] + log_beta[ends])
    return np.bincount(pieces, edge_counts, len(log_probs))


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Hash-sample about ``sample_size`` texts per language and add the language index."""
    language_idx = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
    hash_bucket = pmod(
        xxhash64("doc_id", "text"), lit(list(doc_counts.values()))[language_idx]
    )
    return document_texts(
        labelled.filter(hash_bucket < sample_size), language_idx.alias("language")
    )


def fit_languages(
    labelled: DataFrame,
    model_path: str,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    passes: int = EM_PASSES,
) -> LanguageModel:
    """Fit a model on ``text`` and non-null ``lang`` using a SentencePiece vocabulary.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many.
    The texts are read once; each of the EM ``passes`` uses counts of distinct pre-tokens.
    """
    spark = labelled.sparkSession
    model_bytes = Path(model_path).read_bytes()
    labelled = labelled.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset="lang"
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, too many models to broadcast"
        )
    shape = PieceVocabulary(model_bytes).size, len(doc_counts)
    log_probs = np.full(shape, -np.log(shape[0]))
    if not doc_counts:
        return LanguageModel(model_bytes, [], np.zeros(0), log_probs)
    get_vocabulary = broadcast_worker_state(spark, PieceVocabulary, model_bytes)

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for language, batch in _split_by_language(slice_batches(batches)):
            pretokens = _pretokenize(get_vocabulary(), batch["text"])
            yield [language] * len(pretokens.distinct), pretokens.distinct, np.bincount(
                pretokens.texts.values
            )

    def run_expectation_step(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for language, batch in _split_by_language(batches):
            for chunk in iter_bounded_slices(batch["run"], _LATTICE_BYTES):
                lattice = Lattice(get_vocabulary(), batch["run"][chunk].to_pylist())
                weights = batch["n"][chunk].to_numpy()
                counts[:, language] += expected_counts(
                    lattice, log_probs_bc.value[:, language], weights
                )
        yield *counts.nonzero(), counts[counts.nonzero()]

    sample = _sample_per_language(labelled, doc_counts, documents_per_language)
    pretoken_counts = map_arrow_partitions(
        sample, count_pretokens, "language int, run string, n bigint"
    )
    pretoken_counts = materialize(
        pretoken_counts.groupBy("language", "run").agg(F.sum("n").alias("n"))
    )
    for _ in range(passes):
        log_probs_bc = spark.sparkContext.broadcast(log_probs)
        partial_counts = map_arrow_partitions(
            pretoken_counts, run_expectation_step, "piece int, language int, n double"
        )
        piece, language, n = map(
            np.array, partial_counts.groupBy("piece", "language").sum("n").toArrow()
        )
        counts = np.full(shape, _PRIOR_COUNT)
        counts[piece, language] += n
        log_probs = np.log(counts / counts.sum(axis=0))
    log_priors = np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values()))
    return LanguageModel(
        model_bytes, list(doc_counts), log_priors, log_probs.astype(np.float32)
    )


class LanguageScorer:
    """Score texts with a per-worker copy of the model, caching pre-token log likelihoods."""

    def __init__(self, *fields) -> None:
        self.model = LanguageModel(*fields)
        self.vocabulary = PieceVocabulary(self.model.vocabulary)
        self.cache = PreTokenCache(
            self._score_runs, result_bytes=4 * len(self.model.languages)
        )

    def _score_runs(self, pretokens: list[str]) -> Ragged:
        lattice = Lattice(self.vocabulary, pretokens)
        groups = np.array_split(
            self.model.log_probs, 1 + len(self.model.languages) // 32, axis=1
        )
        scores = np.hstack(
            [forward(lattice, group.copy())[lattice.final] for group in groups]
        )
        return Ragged(scores.ravel(), np.arange(len(pretokens) + 1) * scores.shape[1])

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log likelihood of each full text under each language."""
        pretokens = _pretokenize(self.vocabulary, texts)
        scores = Ragged.from_binary(
            self.cache.lookup(pretokens.distinct), np.float32
        ).values
        by_language = scores.reshape(-1, len(self.model.languages)).T.copy()
        return np.stack(
            [pretokens.spread(row).sums(np.float64) for row in by_language], axis=1
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.model.languages:
            has_letter = np.array(
                [bool(_LETTER.search(text)) for text in texts.to_pylist()], bool
            )
            log_joint = (
                self.log_likelihoods(texts.filter(has_letter)) + self.model.log_priors
            )
            labels[has_letter] = np.array(self.model.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    configure_arrow_batch_size(spark)
    get_scorer = broadcast_worker_state(spark, LanguageScorer, *model)

    @arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [get_scorer().predict(texts[chunk]) for chunk in iter_bounded_slices(texts)]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return predict_language.asNondeterministic()(text).alias("found")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior ``score`` per row, using only the text.

    Text that is null or has no letters gets ``und`` and a score of 0, as does all text if the model
    has no languages. Ties are broken alphabetically.
    """
    prediction = _prediction_column(docs.sparkSession, model, col("text"))
    scored_docs = document_texts(docs).select("doc_id", prediction)
    return scored_docs.select(
        "doc_id", col("found.lang").alias("lang_pred"), "found.score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    All columns are preserved, and ``languages`` defaults to every language in the model. If the
    model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(_LETTER.pattern))
    prediction = _prediction_column(docs.sparkSession, model, sanitized_text())
    allowed_languages = list(model.languages if languages is None else languages)
    scored_docs = repartition_small_input(docs).select(
        struct("*").alias("row"), prediction
    )
    is_match = col("found.lang").isin(allowed_languages) & (
        col("found.score") >= min_score
    )
    return scored_docs.filter(is_match).select("row.*")
