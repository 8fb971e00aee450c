"""Atomic appends to a Parquet table, so an interrupted job can be rerun safely."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termtide.sources.notes import CommitLog, Metadata


class AppendTable:
    """An append-only table with one numbered directory per append.

    An append becomes visible once it is in the commit log. Partial output from an interrupted job
    is never read, and the next append overwrites it. Each commit's metadata is merged over the
    previous commit's, so the latest commit tells a job where to resume.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.ledger = CommitLog(spark, f"{path}/_ledger")

    def _read(self, append_ids: range) -> DataFrame:
        paths = [f"{self.path}/append={append_id}" for append_id in append_ids]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, since: int = 0, until: int | None = None) -> DataFrame:
        """Read any appends in ``[since, until)``; ``until`` defaults to the end of the log."""
        return self._read(range(since, self.ledger.count() if until is None else until))

    def read_last(self) -> DataFrame:
        """Read only the latest append, for tables where each append supersedes the previous one."""
        return self.read(max(self.ledger.count() - 1, 0))

    def append(
        self, df: DataFrame, metadata: Metadata | Callable[[DataFrame], Metadata]
    ) -> None:
        """Append rows and commit ``metadata``, which may be a function of the written rows."""
        append_id = self.ledger.count()
        df.to(self.schema).write.mode("overwrite").parquet(
            f"{self.path}/append={append_id}"
        )
        updates = (
            metadata(self._read(range(append_id, append_id + 1)))
            if callable(metadata)
            else metadata
        )
        self.ledger.add({**self.ledger.last(), **updates}, append_id)
