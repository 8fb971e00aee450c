"""Readers for framed corpus files, in which each append has a binary length prefix.

When read as plain text, the prefix corrupts the first document of each append. These files also
contain the literal ``null`` for every message whose lines were all filtered out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    flatten,
    length,
    lit,
    posexplode,
    struct,
    substr,
    transform,
    when,
)

from termtide.functions.file_contents import split_frames, split_lines, decode_utf8
from termtide.functions.positions import file_number, line_position
from termtide.sources import folders, tables

_FULLY_FILTERED_MARKER = "null"
_FILE_COLUMNS = ("file_id", "file_name", "account_id")


def read_framed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read framed files from a directory (assigned to account 0) or a ``corpus_files`` table.

    Length prefixes must be parsed sequentially, so each file is read whole and limited to 2 GB.
    """
    if tables.is_table(path):
        framed_df = tables.read_as(spark, path, "corpus_files").filter("framed")
        return framed_df.withColumn("file_name", lit("")).select(
            *_FILE_COLUMNS, "content"
        )
    folders.warn_hidden_files(spark, path, depth=folders.DEFAULT_SCAN_DEPTH)
    file_name = folders.relative_file_path(spark, path)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    projected_df = files.select(
        file_number(file_name), file_name, lit(0).cast("long"), "content"
    )
    return projected_df.toDF(*_FILE_COLUMNS, "content")


def _with_frames(files: DataFrame) -> DataFrame:
    return files.withColumn("frames", split_frames(col("content")))


def _parse_append_lines(append: Column, index: Column) -> Column:
    append_no = (index + 1).cast("long").alias("append_no")
    lines = split_lines(decode_utf8(append), "\n")
    return transform(lines, lambda line: struct(append_no, line.alias("text")))


def recover_documents(files: DataFrame) -> DataFrame:
    """Return ``append_no, line_no, text`` and ``position`` for each line of a readable append."""
    lines = flatten(transform("frames.appends", _parse_append_lines))
    text = col("line.text")
    return (
        _with_frames(files)
        .select(*_FILE_COLUMNS, posexplode(lines).alias("index", "line"))
        .select(
            *_FILE_COLUMNS,
            "line.append_no",
            (col("index") + 1).cast("long").alias("line_no"),
            when(text == _FULLY_FILTERED_MARKER, "").otherwise(text).alias("text"),
        )
        .withColumn("position", line_position())
    )


def find_unreadable_remainders(files: DataFrame) -> DataFrame:
    """Return ``byte_offset`` and ``remainder`` for each file with unreadable trailing bytes."""
    offset = col("frames.readable_bytes")
    remainder = substr("content", (offset + 1).cast("int")).alias("remainder")
    return (
        _with_frames(files)
        .filter(offset < length("content"))
        .select(*_FILE_COLUMNS, offset.alias("byte_offset"), remainder)
    )
