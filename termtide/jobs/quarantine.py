"""Jobs that process valid records and quarantine invalid ones unchanged, with a failure reason."""

from pyspark.sql import DataFrame

from termtide.operators import mail, vectors
from termtide.sources import framed_files
from termtide.sources.tables import write_table


def extract_bodies(messages: DataFrame, path: str) -> DataFrame:
    """Write each message's ``status`` and ``body`` to ``path/bodies`` and return the saved table.

    Messages without a body go to the partition ``destination=quarantine`` with their raw content.
    """
    routed = mail.with_destination(mail.with_body(messages))
    return write_table(routed, path, "bodies", "destination")


def unpack_vectors(df: DataFrame, path: str) -> DataFrame:
    """Write invalid vectors to ``path/quarantine`` and return the entries of the valid ones."""
    write_table(vectors.filter_invalid_vectors(df), path, "quarantine")
    return vectors.unpack_vectors(df)


def migrate_framed_files(files: DataFrame, path: str) -> DataFrame:
    """Write the documents from length-prefixed files to ``path/recovered`` and return them.

    Unreadable trailing bytes are written to ``path/quarantine`` with their byte offset.
    """
    write_table(framed_files.find_unreadable_remainders(files), path, "quarantine")
    return write_table(framed_files.recover_documents(files), path, "recovered")
