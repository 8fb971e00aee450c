"""Incremental model rebuilds that process only the new documents of a stored corpus.

A model depends on two corpus summaries: per-bucket document frequencies and the document window.
Both are stored alongside the corpus and updated from the appends they do not yet cover.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from termtide.operators.model import score, count_window_tokens
from termtide.operators.weighting import hash_documents, explode_distinct_buckets
from termtide.operators.windows import select_corpus_window
from termtide.scaling.joins import lookup_join
from termtide.scaling.partitions import repartition_small_input
from termtide.settings import DEFAULT_MODEL, ModelSettings
from termtide.sources.corpus import Corpus
from termtide.sources.models import SavedArtifact, load, load_model, save, save_model
from termtide.sources.notes import Metadata


def _load_summary(corpus: Corpus, name: str, schema: str) -> tuple[DataFrame, Metadata]:
    """Load the latest summary (empty if none is saved) and the corpus extent it covers."""
    try:
        summary, _, saved_extent = load(corpus.spark, corpus.path, name)
    except FileNotFoundError:
        return corpus.spark.read.schema(schema).parquet(), {"n_appends": 0, "n_docs": 0}
    return summary, saved_extent


def _update_frequencies(
    corpus: Corpus, extent: Metadata, settings: ModelSettings
) -> DataFrame:
    name = f"frequencies/{settings.num_features}-{settings.min_token_length}"
    saved_counts, saved_extent = _load_summary(corpus, name, "bucket int, df bigint")
    if saved_extent == extent:
        return saved_counts
    texts = repartition_small_input(corpus.read(saved_extent["n_appends"])).select(
        "text"
    )
    new_counts = explode_distinct_buckets(hash_documents(texts, settings)).withColumn(
        "df", lit(1)
    )
    totals = (
        new_counts.union(saved_counts).groupBy("bucket").agg(F.sum("df").alias("df"))
    )
    return save(totals, corpus.path, name, settings, **extent).rows


def _update_window(
    corpus: Corpus, extent: Metadata, settings: ModelSettings
) -> DataFrame:
    name = f"windows/{settings.window_side}-{settings.window_size}"
    saved_window, saved_extent = _load_summary(
        corpus, name, "position string, text string"
    )
    is_full = (
        settings.window_side == "first"
        and saved_extent["n_docs"] >= settings.window_size
    )
    if (
        saved_extent == extent
        or is_full
        and corpus.opens_section(saved_extent["n_appends"])
    ):
        return saved_window
    start_append = saved_extent["n_appends"]
    if settings.window_side == "latest":
        start_append = max(start_append, corpus.start_of_latest(settings.window_size))
    new_documents = corpus.read(start_append).select("position", "text")
    window = select_corpus_window(
        new_documents.union(saved_window), settings, "position"
    )
    return save(window, corpus.path, name, settings, **extent).rows


def _get_corpus_extent(corpus: Corpus) -> Metadata:
    return {"n_appends": corpus.n_appends(), "n_docs": corpus.state()["n_docs"]}


def rebuild_model(
    corpus: Corpus, model_path: str, settings: ModelSettings = DEFAULT_MODEL
) -> SavedArtifact:
    """Rebuild the model from the corpus and overwrite the one at ``model_path``."""
    extent = _get_corpus_extent(corpus)
    counts = count_window_tokens(
        hash_documents(_update_window(corpus, extent, settings), settings)
    )
    frequencies = _update_frequencies(corpus, extent, settings)
    model = (
        lookup_join(frequencies, counts, ["bucket"], at_most=settings.num_features)
        .withColumn("n_docs", lit(extent["n_docs"]).cast("long"))
        .select("bucket", score().alias("score"), "n_docs")
    )
    return save_model(model, model_path, settings, corpus=corpus.path, **extent)


def model_is_current(corpus: Corpus, model_path: str, settings: ModelSettings) -> bool:
    """Return whether the saved model is up to date with the corpus and settings."""
    try:
        saved = load_model(corpus.spark, model_path)
    except FileNotFoundError:
        return False
    return saved.settings == settings and saved.facts == {
        "corpus": corpus.path,
        **_get_corpus_extent(corpus),
    }
