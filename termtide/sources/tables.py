"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

_VECTOR_TYPE = "struct<size: int, indices: array<int>, values: array<double>>"

# By default, a file stream silently skips files more than a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}

SCHEMAS = {
    # One row per fetch of a raw message. Rows with the same msg_id and batch_id are duplicates.
    "mail_messages": "msg_id bigint, account_id bigint, folder string, batch_id bigint,"
    " received_at timestamp, content binary",
    # One row per corpus document; doc_id increases in append order.
    "corpus_docs": "doc_id bigint, account_id bigint, batch_id bigint, received_at timestamp,"
    " text string",
    # Decoded message bodies, before cleaning.
    "mail_bodies": "body_id bigint, account_id bigint, received_at timestamp, body string",
    # Raw corpus file contents; framed files have a length prefix before each append.
    "corpus_files": "file_id bigint, account_id bigint, framed boolean, content binary",
    # Term score requests. Rows with the same lookup_id are duplicates.
    "term_lookups": "lookup_id bigint, account_id bigint, asked_at timestamp, term string",
    "term_vectors": f"vector_id bigint, account_id bigint, vec {_VECTOR_TYPE}",
    "vector_pairs": f"pair_id bigint, a {_VECTOR_TYPE}, b {_VECTOR_TYPE}",
    # Readers' relevance labels for corpus documents; null if the label was withdrawn.
    "reader_marks": "doc_id bigint, marked_at timestamp, relevant boolean",
    "mail_accounts": "account_id bigint, address string, folder string, window_size int",
    # Mail fetch runs; finished_at is when a run's model was saved.
    "fetch_runs": "batch_id bigint, started_at timestamp, finished_at timestamp",
    # Arbitrary text to process as mail bodies.
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def is_table(path: str) -> bool:
    """Return whether a path names a Parquet table rather than a directory of raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_as(spark, table_path(data_dir, name), name)


def stream_as(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the table at ``folder/name`` and return a DataFrame over the written files."""
    path = f"{folder}/{name}"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
