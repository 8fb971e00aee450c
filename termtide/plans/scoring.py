"""Scoring and search queries based on relevance models and TF-IDF weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termtide.functions.weights import quantize_score
from termtide.operators import evaluation, mail, search
from termtide.operators.accounts import account_models
from termtide.operators.model import relevance_model
from termtide.operators.scoring import score_terms, score_texts
from termtide.operators.weighting import hash_bodies, hash_documents
from termtide.plans.accounts import read_documents_and_accounts
from termtide.plans.models import save_and_reload_model
from termtide.scaling.ordered import top_k
from termtide.scaling.partitions import repartition_small_input
from termtide.settings import LATEST_MODEL, NUM_FEATURES
from termtide.sources.tables import read_table


def _read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_lookups").drop("asked_at").distinct()


def term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each term lookup against the saved full-corpus model."""
    saved_model = save_and_reload_model(spark, data_dir)
    scored = score_terms(
        _read_lookups(spark, data_dir),
        saved_model.rows,
        saved_model.settings.num_features,
    )
    return scored.select("lookup_id", "term", "bucket", "score")


def account_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each term lookup against the requesting account's model."""
    models = account_models(*read_documents_and_accounts(spark, data_dir))
    scored = score_terms(_read_lookups(spark, data_dir), models, NUM_FEATURES)
    return scored.select("lookup_id", "account_id", "in_model", "score")


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw message with a decodable body against the saved model."""
    saved_model = save_and_reload_model(spark, data_dir)
    cleaned = mail.clean_messages(read_table(spark, data_dir, "mail_messages"))
    hashed = hash_documents(cleaned, saved_model.settings)
    scored = score_texts(
        hashed,
        saved_model.rows,
        saved_model.settings.num_features,
        ["msg_id", "batch_id"],
    )
    return mail.deduplicate_messages(scored).drop("batch_id")


def top_messages_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top 10 new message bodies, scored by its latest-window model."""
    models = account_models(*read_documents_and_accounts(spark, data_dir), LATEST_MODEL)
    hashed = hash_bodies(
        repartition_small_input(read_table(spark, data_dir, "mail_bodies"))
    )
    scored = score_texts(hashed, models, NUM_FEATURES, ["account_id", "body_id"])
    order_by = [quantize_score(col("mean_score")).desc(), "body_id"]
    top_messages = top_k(scored.filter("n_tokens > 0"), 10, ["account_id"], order_by)
    return top_messages.selectExpr(
        "account_id", "rank", "body_id", "mean_score AS score"
    )


def relevance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of document relevance per account."""
    documents = read_table(spark, data_dir, "corpus_docs")
    hashed = hash_documents(repartition_small_input(documents))
    model = relevance_model(documents)
    scored = score_texts(hashed, model, NUM_FEATURES, ["account_id", "doc_id"])
    return evaluation.compute_score_quantiles(scored, (50, 90, 99))


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 terms in each document by TF-IDF weight."""
    return search.document_keywords(read_table(spark, data_dir, "corpus_docs"), k=5)


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top 10 documents for every term or phrase it looked up."""
    lookups = read_table(spark, data_dir, "term_lookups")
    return search.search_corpus(
        read_table(spark, data_dir, "corpus_docs"), lookups, k=10
    )
