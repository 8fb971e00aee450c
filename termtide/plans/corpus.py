"""Queries that read, append to, export and recover corpora, and select their windows."""

from pyspark.sql import DataFrame, SparkSession

from termtide.jobs.quarantine import migrate_framed_files
from termtide.operators.mail import clean_messages, filter_by_folder
from termtide.operators.windows import select_corpus_window, rank_within_accounts
from termtide.scaling.ordered import with_row_number
from termtide.scaling.scratch import materialize, new_scratch_path
from termtide.settings import LATEST_MODEL
from termtide.sources import framed_files, text_files
from termtide.sources.corpus import (
    Corpus,
    assign_document_positions,
    assign_mail_positions,
)
from termtide.sources.tables import read_table, table_path


def create_imported_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Create a stored corpus seeded with the documents in ``data_dir``."""
    corpus = Corpus(spark, new_scratch_path(spark, "corpus"))
    corpus.append_documents(read_table(spark, data_dir, "corpus_docs"))
    return corpus


def _read_cleaned_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_messages(
        filter_by_folder(read_table(spark, data_dir, "mail_messages"))
    )


def _with_line_numbers(documents: DataFrame) -> DataFrame:
    ranked = with_row_number(documents, ["position"])
    return ranked.select("line_no", "doc_id", "msg_id", "batch_id", "text")


def append_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned mail folder to a stored corpus and return the corpus with line numbers."""
    corpus = create_imported_corpus(spark, data_dir)
    corpus.append_mail(_read_cleaned_mail(spark, data_dir))
    return _with_line_numbers(corpus.read())


def merge_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the result of ``append_corpus`` without copying the existing documents."""
    existing_docs = assign_document_positions(
        read_table(spark, data_dir, "corpus_docs"), section=0
    )
    new_docs = materialize(
        assign_mail_positions(_read_cleaned_mail(spark, data_dir), section=1)
    )
    return _with_line_numbers(
        existing_docs.unionByName(new_docs, allowMissingColumns=True)
    )


def scan_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the plain-text corpus files, numbered within each file."""
    lines = text_files.read_text_corpus(spark, table_path(data_dir, "corpus_files"))
    return lines.select("file_id", "line_no", "text")


def export_corpus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each account's corpus to text files, one document per line, and read them back."""
    path = new_scratch_path(spark, "export")
    text_files.write_account_texts(read_table(spark, data_dir, "corpus_docs"), path)
    return text_files.read_account_texts(spark, path)


def migrate_framed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover documents from the length-prefixed corpus files."""
    files = framed_files.read_framed_files(spark, table_path(data_dir, "corpus_files"))
    recovered = migrate_framed_files(files, new_scratch_path(spark, "migration"))
    return recovered.select("file_id", "append_no", "line_no", "text")


def first_n_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in the corpus's first window."""
    return select_corpus_window(read_table(spark, data_dir, "corpus_docs")).select(
        "doc_id", "text"
    )


def latest_n_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in the corpus's latest window."""
    documents = read_table(spark, data_dir, "corpus_docs")
    return select_corpus_window(documents, LATEST_MODEL).select("doc_id", "text")


def window_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in each account's first or latest window."""
    documents = read_table(spark, data_dir, "corpus_docs")
    ranked = rank_within_accounts(
        documents, read_table(spark, data_dir, "mail_accounts")
    )
    return ranked.filter("in_first OR in_latest").select(
        "doc_id", "account_id", "line_no", "in_first", "in_latest"
    )
