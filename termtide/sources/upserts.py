"""Upserts into a Parquet table without rewriting the rows of unaffected keys."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termtide.scaling.joins import lookup_join
from termtide.scaling.scratch import materialize
from termtide.sources.notes import Metadata
from termtide.sources.versions import VersionStore

_MAX_FOLDERS = 16
_MAX_LISTED_KEYS = 1_000


class Keys(NamedTuple):
    """Distinct key values, their count and, for small sets, a list collected to the driver."""

    rows: DataFrame
    count: int
    listed: list | None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Keys":
        """Return the distinct values of ``key`` in ``df``."""
        distinct_df = materialize(df.select(key).distinct())
        values = [row[0] for row in distinct_df.take(_MAX_LISTED_KEYS + 1)]
        if len(values) > _MAX_LISTED_KEYS:
            return cls(distinct_df, distinct_df.count(), None)
        return cls(distinct_df, len(values), values)

    def choose(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these keys. Small key sets are pushed down to skip files and pages."""
        if self.listed is None:
            return lookup_join(
                df, self.rows, self.rows.columns, "left_semi", at_most=self.count
            )
        return df.filter(col(self.rows.columns[0]).isin(self.listed))


class KeyedTable:
    """A merge-on-read table with atomic upserts that replace all rows of a key.

    Each upsert writes one directory, sorted by key, containing the new rows and one tombstone per
    key that invalidates the key's older rows. The newest directories are compacted periodically.

    Rows are clustered by ``kinds`` within each file, so a scan for one kind skips the Parquet pages
    of the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        kinds: Sequence[Column] = (),
    ) -> None:
        self.key = key
        self._kinds = kinds
        self._versions = VersionStore(spark, path)
        self.ledger = self._versions.ledger
        self._schema = f"{schema}, version bigint, is_mark boolean"

    def _scan(self, folders: list[str]) -> DataFrame:
        return self._versions.read(folders, self._schema)

    def _folders(self) -> list[str]:
        return self.ledger.last().get("folders", [])

    def _unvoided(self, df: DataFrame, n_keys: int | None) -> DataFrame:
        tombstones = (
            df.filter("is_mark").groupBy(self.key).agg(F.max("version").alias("newest"))
        )
        joined_df = lookup_join(df, tombstones, [self.key], "left", at_most=n_keys)
        return joined_df.filter("newest IS NULL OR version >= newest").select(
            df.columns
        )

    def _current(
        self,
        folders: list[str],
        key_filter: Callable[[DataFrame], DataFrame],
        n_keys: int | None,
    ) -> DataFrame:
        stored_df = key_filter(self._scan(folders))
        current_df = (
            self._unvoided(stored_df, n_keys) if len(folders) > 1 else stored_df
        )
        return current_df.filter("is_mark IS NULL").drop("version", "is_mark")

    def _write(self, df: DataFrame) -> str:
        partitioned_df = df.to(self._scan([]).schema).repartitionByRange(self.key)
        return self._versions.write(
            partitioned_df.sortWithinPartitions(*self._kinds, self.key)
        )

    def _merged(self, folders: list[str]) -> list[str]:
        """Compact the newest directories, stopping at one larger than all newer ones combined."""
        row_counts = [self._scan([folder]).count() for folder in folders]
        start = len(folders) - 2
        while start and row_counts[start - 1] <= sum(row_counts[start:]):
            start -= 1
        return [
            *folders[:start],
            self._write(self._unvoided(self._scan(folders[start:]), None)),
        ]

    def read(self, keys: Keys | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``keys``."""
        if keys is None:
            return self._current(self._folders(), lambda df: df, None)
        return self._current(self._folders(), keys.choose, keys.count)

    def read_updated(self, keys: Keys) -> DataFrame:
        """Read rows for the keys of the latest upsert, scanning only the newest directory."""
        return self._current(self._folders()[-1:], keys.choose, keys.count)

    def read_key(self, value: object) -> DataFrame:
        """Read the current rows for a single key."""
        return self._current(
            self._folders(), lambda df: df.filter(col(self.key) == value), 1
        )

    def overwrite(self, df: DataFrame, metadata: Metadata) -> None:
        """Overwrite the entire table."""
        versioned_df = df.withColumn("version", lit(self.ledger.count()))
        self._versions.commit([self._write(versioned_df)], metadata)

    def update(
        self,
        keys: Keys,
        update_fn: Callable[[DataFrame], DataFrame],
        metadata: Metadata,
    ) -> None:
        """Upsert ``keys``, replacing their rows with ``update_fn(current_rows)``.

        If ``metadata`` matches the latest commit, the upsert was already applied and is skipped.
        """
        if self.ledger.count() and metadata.items() <= self.ledger.last().items():
            return
        folders = self._folders()
        df = update_fn(self.read(keys))
        if folders:
            tombstones = keys.rows.withColumn("is_mark", lit(True))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        folders.append(self._write(df.withColumn("version", lit(self.ledger.count()))))
        if len(folders) > _MAX_FOLDERS:
            folders = self._merged(folders)
        self._versions.commit(folders, metadata)
