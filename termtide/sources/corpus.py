"""Corpus storage: cleaned mail and imported documents, in append order."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    unix_micros,
    zeroifnull,
)

from termtide.functions.positions import position
from termtide.sources.appends import AppendTable
from termtide.sources.notes import Metadata

CORPUS_SCHEMA = (
    "position string, doc_id bigint, msg_id bigint, account_id bigint, batch_id bigint,"
    " received_at timestamp, text string, fully_filtered boolean"
)


def assign_document_positions(documents: DataFrame, section: int) -> DataFrame:
    """Prefix ``position`` with the section number, deriving it from ``doc_id`` if absent."""
    sort_key = (
        col("position") if "position" in documents.columns else position(col("doc_id"))
    )
    return documents.withColumn("position", concat(lit(f"{section:08x}."), sort_key))


def assign_mail_positions(cleaned_df: DataFrame, section: int) -> DataFrame:
    """Assign positions in a section by batch, received time and ID, unique even for duplicates."""
    sort_cols = [col("batch_id"), unix_micros("received_at"), col("msg_id")]
    sort_key = position(*sort_cols, monotonically_increasing_id())
    return assign_document_positions(
        cleaned_df.withColumn("position", sort_key), section
    )


def _mail_metric_columns() -> list[Column]:
    return [
        count("*").alias("n_appended"),
        count_if("fully_filtered").alias("n_fully_filtered"),
        zeroifnull(F.sum(length("text") + 1)).alias("chars_appended"),
    ]


class Corpus:
    """An append-only corpus, created on the first append.

    Documents are ordered by the unique string ``position``, which starts with a section number.
    An append starts a new section, so it needs neither a sort nor a scan of existing rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._table = AppendTable(spark, f"{path}/documents", CORPUS_SCHEMA)

    def n_appends(self) -> int:
        """Return the number of committed appends."""
        return self._table.ledger.count()

    def state(self) -> Metadata:
        """Return the running total ``n_docs`` and the latest append's metrics and labels."""
        return {"n_docs": 0, **self._table.ledger.last()}

    def read(self, since: int = 0, until: int | None = None) -> DataFrame:
        """Read documents from the appends in ``[since, until)``; ``until`` defaults to the end."""
        return self._table.read(since, until)

    def message_ids(self, since: int = 0) -> DataFrame:
        """Return each ``msg_id`` in ``read(since)``, skipping imports that precede all mail."""
        first_mail_append = self.state().get("first_mail_append", self.n_appends())
        return self.read(max(since, first_mail_append)).select("msg_id").dropna()

    def opens_section(self, append_id: int) -> bool:
        """Return whether the append starts a section, which sorts after all earlier documents."""
        return self._table.ledger.note(append_id)["section"] == append_id

    def start_of_latest(self, n_docs: int) -> int:
        """Return an append number from which a read covers the latest ``n_docs`` documents.

        Uses only commit metadata; no rows are scanned.
        """
        state = self.state()
        section = state.get("section", 0)
        n_preceding = self._table.ledger.note(section - 1)["n_docs"] if section else 0
        return section if state["n_docs"] - n_preceding >= n_docs else 0

    def append_documents(self, documents: DataFrame) -> None:
        """Append documents whose ``text`` is already in corpus form, without cleaning it."""
        section = self.n_appends()
        df = assign_document_positions(documents, section)
        self._append(df, [count("*").alias("n_appended")], section, {})

    def append_mail(
        self, cleaned_df: DataFrame, stream: str | None = None, **labels: object
    ) -> None:
        """Append the output of ``clean_messages`` and record ``labels`` in the state.

        Consecutive appends from the same ``stream`` share a section, so message order does not
        depend on micro-batch boundaries.
        """
        state = self.state()
        is_same_stream = stream is not None and state.get("stream") == stream
        section = state["section"] if is_same_stream else self.n_appends()
        df = assign_mail_positions(cleaned_df, section)
        first_mail_append = state.get("first_mail_append", self.n_appends())
        labels = {**labels, "stream": stream, "first_mail_append": first_mail_append}
        self._append(df, _mail_metric_columns(), section, labels)

    def _append(
        self, df: DataFrame, metrics: list[Column], section: int, labels: Metadata
    ) -> None:
        """Append rows and commit the ``metrics`` observed during the write."""
        n_docs = self.state()["n_docs"]
        observation = Observation()

        def build_metadata(_: DataFrame) -> Metadata:
            counts = observation.get
            totals = {"section": section, "n_docs": n_docs + counts["n_appended"]}
            return {"stream": None, **labels, **counts, **totals}

        self._table.append(
            df.to(self._table.schema).observe(observation, *metrics), build_metadata
        )
