"""Readers and writers for line-delimited corpora: text files with one document per line."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
    zeroifnull,
)

from termtide.functions.file_contents import text_file_lines
from termtide.functions.positions import file_number, line_position
from termtide.scaling.joins import lookup_join
from termtide.scaling.partitions import repartition_small_input, get_shuffle_partitions
from termtide.sources import folders, tables
from termtide.sources.notes import CommitLog

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in order.
_MAX_EXPORT_TASKS = 100_000
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _scan_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under a directory, with a split ID and a ``serial`` increasing per split.

    Spark may split files differently each time it plans a scan. Round-tripping through the scan's
    RDD inside the JVM pins the split boundaries for all passes without materializing the text.
    """
    file_name = folders.relative_file_path(spark, folder)
    account_id = regexp_extract("_metadata.file_path", r".*/account_id=(-?\d+)/", 1)
    scan_df = spark.read.text(folder, recursiveFileLookup=True).select(
        make_valid_utf8("value").alias("text"),
        (octet_length("value") + 1).alias("n_bytes"),
        zeroifnull(account_id.try_cast("long")).alias("account_id"),
        file_name.alias("file_name"),
        "_metadata.file_size",
        "_metadata.file_block_start",
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
    )
    pinned_jdf = spark._jsparkSession.createDataFrame(
        scan_df._jdf.rdd(), scan_df._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark).withColumn(
        "serial", monotonically_increasing_id()
    )


def _number_lines(lines: DataFrame, group_col: str) -> DataFrame:
    """Add ``line_no`` within ``group_col``, using per-split offsets to avoid shuffling text.

    Also adds ``opens_file``, true for a file's first line, and ``unread_bytes``, the file size
    minus the bytes in its lines and one terminator byte per line.
    """
    file_key = list(dict.fromkeys([group_col, "file_name"]))
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("file_name", "file_block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bytes_read = F.sum("n_bytes").over(Window.partitionBy(file_key))
    split_offsets = (
        lines.groupBy(*file_key, "file_size", "file_block_start", "split")
        .agg(
            count("*").alias("n_lines"),
            F.min("serial").alias("first_serial"),
            F.sum(octet_length("text") + 1).alias("n_bytes"),
        )
        .select(
            "split",
            "first_serial",
            zeroifnull(F.sum("n_lines").over(preceding_window)).alias("n_earlier"),
            (col("file_size") - bytes_read).alias("unread_bytes"),
        )
    )
    index_in_split = col("serial") - col("first_serial")
    return lookup_join(lines, split_offsets, ["split"]).withColumns(
        {
            "line_no": col("n_earlier") + index_in_split + 1,
            "opens_file": (col("file_block_start") == 0) & (index_in_split == 0),
        }
    )


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_id, file_name, line_no, text, account_id)`` for every line under a directory.

    ``file_name`` is the relative path, and ``file_id`` is its numeric prefix, if any. Files under
    ``account_id=<n>`` belong to that account; all others default to account 0. Large files are
    split across tasks. A warning lists files that Spark cannot read.
    """
    folders.warn_hidden_files(spark, folder, depth=folders.DEFAULT_SCAN_DEPTH)
    numbered_df = _number_lines(_scan_splits(spark, folder), "file_name")
    file_id = file_number(col("file_name")).alias("file_id")
    return numbered_df.select(file_id, "file_name", "line_no", "text", "account_id")


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode the unframed files of a ``corpus_files`` table into one row per line.

    The output has the same columns as ``read_text_folder``, with an empty ``file_name``.
    """
    lines = posexplode(text_file_lines(col("content"))).alias("index", "text")
    line_no = (col("index") + 1).cast("long").alias("line_no")
    return (
        repartition_small_input(files.filter(~col("framed")))
        .select("file_id", "account_id", lines)
        .select("file_id", lit("").alias("file_name"), line_no, "text", "account_id")
    )


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from a directory of text files or a Parquet ``corpus_files`` table.

    ``position`` orders them by file number, then file name, then line.
    """
    if tables.is_table(path):
        lines = explode_file_lines(tables.read_as(spark, path, "corpus_files"))
    else:
        lines = read_text_folder(spark, path)
    return lines.withColumn("position", line_position())


def _build_line_writer(
    documents: DataFrame, order_by: str, **partition_spec: str
) -> DataFrameWriter:
    line = coalesce(regexp_replace("text", r"[\r\n]", " "), lit(""))
    n_tasks = min(get_shuffle_partitions(documents.sparkSession), _MAX_EXPORT_TASKS)
    return (
        documents.withColumns(
            {name: lit(value) for name, value in partition_spec.items()}
        )
        .repartitionByRange(n_tasks, "account_id", order_by)
        .sortWithinPartitions("account_id", *partition_spec, order_by)
        .select("account_id", *partition_spec, line.alias("value"))
        .write.partitionBy("account_id", *partition_spec)
    )


def write_account_texts(
    documents: DataFrame, path: str, order_by: str = "doc_id"
) -> None:
    """Overwrite the text export at ``path/accounts``, partitioned by account.

    Reading an account's files in name order yields its documents in corpus order. Range
    partitioning spreads large accounts across tasks. Embedded line breaks become spaces.
    """
    writer = _build_line_writer(documents, order_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").text(f"{path}/accounts")


def append_account_texts(
    documents: DataFrame, path: str, order_by: str = "doc_id"
) -> None:
    """Append documents to an export, creating it if missing. Existing files are not modified.

    Each account gets a numbered subpartition whose name sorts after all of its earlier files.
    """
    append_log = CommitLog(documents.sparkSession, f"{path}/accounts/_sequels")
    append_id = append_log.count()
    append_log.add({}, append_id)
    writer = _build_line_writer(documents, order_by, sequel=f"{append_id:010d}")
    writer.mode("append").text(f"{path}/accounts")


def read_account_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and its appends as ``(account_id, line_no, text)``."""
    numbered_df = _number_lines(_scan_splits(spark, f"{path}/accounts"), "account_id")
    # Spark strips a file's leading U+FEFF. Exports have no BOM, so restore it as part of the text.
    bom_stripped = col("opens_file") & (col("unread_bytes") > 0)
    text = when(bom_stripped, concat(lit(_BYTE_ORDER_MARK), "text")).otherwise(
        col("text")
    )
    return numbered_df.select("account_id", "line_no", text.alias("text"))
