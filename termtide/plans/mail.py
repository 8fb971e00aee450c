"""Queries on raw messages."""

from pyspark.sql import DataFrame, SparkSession

from termtide.jobs import quarantine
from termtide.jobs.loads import DeduplicatedMailStore, split_into_loads
from termtide.operators import mail, mail_audits
from termtide.scaling.scratch import new_scratch_path
from termtide.sources.tables import read_table


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_messages")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message into its top-level MIME parts and decode the text parts."""
    return mail.explode_message_parts(_read_messages(spark, data_dir)).select(
        "msg_id",
        "batch_id",
        "is_multipart",
        "part_idx",
        "mime_type",
        "text",
        "decode_error",
    )


def multipart_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body (last top-level plain-text part) of each multipart message that has one."""
    bodies = mail.with_body(_read_messages(spark, data_dir)).filter(
        "status = 'ok' AND is_multipart"
    )
    return bodies.select("msg_id", "batch_id", "body")


def singlepart_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full payload of each single-part message with a plain-text, HTML or XML body."""
    bodies = mail.with_body(_read_messages(spark, data_dir)).filter(
        "status = 'ok' AND NOT is_multipart"
    )
    return bodies.select("msg_id", "batch_id", "body")


def drop_undecodable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that are not lost to an unknown charset, with their status."""
    decodable = mail.with_body(_read_messages(spark, data_dir)).filter(
        "status != 'undecodable'"
    )
    return decodable.select("msg_id", "batch_id", "status")


def extract_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's body, or its quarantine reason if it has no body."""
    bodies = quarantine.extract_bodies(
        _read_messages(spark, data_dir), new_scratch_path(spark, "bodies")
    )
    return bodies.select("msg_id", "batch_id", "status", "body")


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each message body to one line, dropping quoted, markup and attribution lines."""
    cleaned = mail.clean_messages(_read_messages(spark, data_dir))
    return cleaned.select("msg_id", "batch_id", "text", "fully_filtered")


def sync_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the mail folder into a deduplicated message table."""
    store = DeduplicatedMailStore(spark, new_scratch_path(spark, "synced"))
    for load in split_into_loads(
        mail.filter_by_folder(_read_messages(spark, data_dir))
    ):
        store.merge(load)
    return store.read()


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mail folder's fetched, refetched, dropped and appended messages per fetch run."""
    runs = read_table(spark, data_dir, "fetch_runs")
    return mail_audits.compute_ingest_stats(_read_messages(spark, data_dir), runs)


def lost_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetched messages whose body text is nested or overridden by a later text part."""
    return mail_audits.audit_lost_text(_read_messages(spark, data_dir))


def charset_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile content types, charsets and transfer encodings, showing which cause text loss."""
    return mail_audits.compute_charset_stats(_read_messages(spark, data_dir))
