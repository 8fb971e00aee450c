"""Atomic table replacement: data is written to new directories, then published by a commit."""

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from termtide.sources import notes
from termtide.sources.notes import CommitLog, Metadata

# Directories written by this process, keyed by table path. Only these are ever deleted.
_owned_folders: dict[str, set[str]] = defaultdict(set)


class VersionStore:
    """Versioned data directories under ``path``; the latest commit lists the current ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.ledger = CommitLog(spark, f"{path}/_ledger")

    def write(self, df: DataFrame) -> str:
        """Write rows to a new directory, invisible until committed, and return its name."""
        name = f"version-{uuid.uuid4().hex}"
        _owned_folders[self.path].add(name)
        df.write.parquet(f"{self.path}/{name}")
        return name

    def read(self, folders: list[str], schema: str) -> DataFrame:
        """Read the given version directories."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def commit(self, folders: list[str], metadata: Metadata) -> None:
        """Commit ``folders`` as the current version.

        The previous version is retained for in-flight readers. Older directories are deleted if
        this process wrote them, which bounds the directory count for long-running streams.
        """
        retained = {*folders, *self.ledger.last().get("folders", [])}
        self.ledger.add({**metadata, "folders": folders})
        for name in _owned_folders[self.path] - retained:
            file_system, hadoop_path = notes.resolve_hadoop_path(
                self.spark, f"{self.path}/{name}"
            )
            file_system.delete(hadoop_path, True)
        _owned_folders[self.path] &= retained
