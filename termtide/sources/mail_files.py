"""Readers for exported mail: one ``.eml`` file per message, or a table of raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    sha2,
    xxhash64,
    zeroifnull,
)

from termtide.operators.mail import filter_by_folder
from termtide.scaling.partitions import task_slots
from termtide.settings import MAIL_FOLDER
from termtide.sources import folders, notes, tables

# <account_id>_<batch_id>_<msg_id>.eml
_FILE_NAME_PATTERN = r"^(-?\d+)_(-?\d+)_(-?\d+)\.eml$"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_TASKS_PER_SLOT = 4


def read_eml_folder(
    spark: SparkSession,
    export_dir: str,
    folder: str = MAIL_FOLDER,
    streaming: bool = False,
) -> DataFrame:
    """Read the ``.eml`` files directly under ``export_dir/folder`` as ``mail_messages`` rows.

    IDs are parsed from names of the form ``<account_id>_<batch_id>_<msg_id>.eml``. Other files
    default to account 0 and batch 0, with a hash of the name as ``msg_id``. ``received_at`` is the
    modification time. A missing folder raises ``FileNotFoundError``. Files are never modified.

    Streaming reads include files of any age. Spark fails on names containing a colon and skips
    names starting with ``_`` or ``.``; a warning lists the skipped files.
    """
    path = f"{export_dir}/{folder}"
    if not notes.exists(spark, path):
        raise FileNotFoundError(f"no mail folder at {path}")
    folders.warn_hidden_files(spark, path, ".eml")
    # Recursive lookup disables partition discovery for subdirectories such as "year=2024".
    files = (spark.readStream if streaming else spark.read).load(
        folders.escape_glob(path),
        "binaryFile",
        _FILE_SCHEMA,
        pathGlobFilter="*.eml",
        recursiveFileLookup=True,
        **tables.UNLIMITED_FILE_AGE_OPTIONS,
    )
    is_top_level = ~folders.relative_file_path(spark, path).contains("/")
    name = col("_metadata.file_name")
    account_id, batch_id, msg_id = (
        regexp_extract(name, _FILE_NAME_PATTERN, group).try_cast("long")
        for group in (1, 2, 3)
    )
    # Coalesce to limit small output files: Spark packs only about 30 small input files per task.
    top_level_files = files.filter(is_top_level).coalesce(
        _TASKS_PER_SLOT * task_slots(spark)
    )
    return top_level_files.select(
        coalesce(msg_id, xxhash64(name)).alias("msg_id"),
        zeroifnull(account_id).alias("account_id"),
        lit(folder).alias("folder"),
        zeroifnull(batch_id).alias("batch_id"),
        col("modificationTime").alias("received_at"),
        "content",
    )


def read_mail(
    spark: SparkSession, path: str, folder: str = MAIL_FOLDER, streaming: bool = False
) -> DataFrame:
    """Read one mail folder from a table if ``path`` ends in ``.parquet``, otherwise from files."""
    if not tables.is_table(path):
        return read_eml_folder(spark, path, folder, streaming)
    read_fn = tables.stream_as if streaming else tables.read_as
    return filter_by_folder(read_fn(spark, path, "mail_messages"), folder)


def build_file_manifest(messages: DataFrame) -> DataFrame:
    """Return each message's size and SHA-256, to verify an export against its source server."""
    return messages.select(
        "msg_id",
        "batch_id",
        "received_at",
        length("content").cast("long").alias("n_bytes"),
        sha2("content", 256).alias("content_sha256"),
    )
