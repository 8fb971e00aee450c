"""JSON metadata files stored alongside tables, on any file system Spark supports."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

Metadata = dict[str, Any]


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def read_metadata(spark: SparkSession, path: str) -> Metadata:
    """Read and parse a JSON metadata file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: Metadata) -> None:
    """Atomically create a JSON metadata file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    _, tmp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(tmp_path)
    try:
        stream.write(f"{json.dumps(note)}\n".encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(tmp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


class CommitLog:
    """A log of metadata files numbered consecutively from 0. Writing an entry commits a step."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._known = 0

    def _note_path(self, number: int) -> str:
        return f"{self.path}/{number:010d}.json"

    def count(self) -> int:
        """Return the number of commits, using exponential search to avoid a directory listing."""
        stride = 1
        while stride:
            if exists(self.spark, self._note_path(self._known + stride - 1)):
                self._known, stride = self._known + stride, stride * 2
            else:
                stride //= 2
        return self._known

    def note(self, number: int) -> Metadata:
        """Return the metadata of commit ``number``."""
        return read_metadata(self.spark, self._note_path(number))

    def last(self) -> Metadata:
        """Return the latest commit's metadata, or an empty dict if the log is empty."""
        count = self.count()
        return self.note(count - 1) if count else {}

    def add(self, note: Metadata, number: int | None = None) -> None:
        """Write the next commit. Pass the expected ``number`` to fail on a concurrent commit."""
        write_note(
            self.spark,
            self._note_path(self.count() if number is None else number),
            note,
        )
