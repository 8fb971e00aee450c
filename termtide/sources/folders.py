"""Helpers for scanning directories of raw files with Spark's file sources."""

import re
import warnings

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
    replace,
    url_decode,
)

from termtide.sources.notes import resolve_hadoop_path

DEFAULT_SCAN_DEPTH = 3

# Metadata files that Hadoop and desktop operating systems write alongside data.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc|\.DS_Store")
_MAX_REPORTED_FILES = 10


class SkippedFilesWarning(UserWarning):
    """A directory contains data files that Spark will not read."""


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def relative_file_path(spark: SparkSession, base_dir: str) -> Column:
    """Return a column with each row's source file path, relative to ``base_dir``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, base_dir)
    depth = file_system.makeQualified(hadoop_path).depth()
    encoded = regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?+(/[^/]*){{{depth}}}/?", ""
    )
    relative_path = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return coalesce(nullif(relative_path, lit("")), col("_metadata.file_name"))


def warn_hidden_files(
    spark: SparkSession, base_dir: str, suffix: str = "", depth: int = 0
) -> None:
    """Warn about files whose names start with ``_`` or ``.``, up to ``depth`` subdirectories deep.

    Spark's file sources skip these files regardless of reader options.
    """
    hidden = []
    for level in range(depth + 1):
        file_system, pattern = resolve_hadoop_path(
            spark, f"{escape_glob(base_dir)}/{'*/' * level}[_.]*{suffix}"
        )
        statuses = file_system.globStatus(pattern) or []
        names = (status.getPath().getName() for status in statuses if status.isFile())
        hidden += [name for name in names if not _METADATA_FILE_PATTERN.fullmatch(name)]
    if hidden:
        sample = ", ".join(sorted(hidden)[:_MAX_REPORTED_FILES])
        message = f"{len(hidden)} files in {base_dir} are not read until they are renamed: {sample}"
        warnings.warn(message, SkippedFilesWarning, stacklevel=3)
