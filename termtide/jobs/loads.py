"""Incrementally loaded tables, where each load consists of complete batches.

Merges are idempotent and never reread previously merged text.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
    zeroifnull,
)

from termtide.functions.terms import term_bucket, tokens
from termtide.operators.counting import explode_partial_counts
from termtide.operators.mail import clean_messages
from termtide.operators.weighting import hash_documents, with_idf
from termtide.scaling.partitions import repartition_small_input
from termtide.settings import DEFAULT_MODEL, DEFAULT_RULES, CleaningRules, ModelSettings
from termtide.sources.appends import AppendTable
from termtide.sources.models import require_matching_settings

# A sketch with 2^14 registers takes 8 kB and has a standard error of 0.8 %.
_SKETCH_BITS = 14


def batch_ids(df: DataFrame) -> list[int]:
    """Return the sorted distinct batch IDs. Each fetch run is one batch, regardless of size."""
    return sorted(row.batch_id for row in df.select("batch_id").distinct().collect())


def split_into_loads(df: DataFrame, n_loads: int = 3) -> Iterator[DataFrame]:
    """Yield up to ``n_loads`` ascending batch ranges, so an interruption loses only one load."""
    batches = batch_ids(df)
    step = max(math.ceil(len(batches) / n_loads), 1)
    for start in range(0, len(batches), step):
        load_batches = batches[start : start + step]
        yield df.filter(col("batch_id").between(load_batches[0], load_batches[-1]))


class DeduplicatedMailStore:
    """Cleaned mail, deduplicated by ``msg_id`` across repeated fetches.

    Each load appends only a delta: new messages with their text, and additional fetch counts for
    existing ones. Deltas are merged on read. Loads must arrive in ascending batch order.
    """

    _SCHEMA = (
        "msg_id bigint, account_id bigint, first_batch_id bigint, last_batch_id bigint,"
        " n_fetches bigint, text string"
    )

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self._changes = AppendTable(spark, f"{path}/messages", self._SCHEMA)
        self._rules = rules

    def merge(self, messages: DataFrame) -> None:
        """Upsert messages: insert new ones and increment the fetch counts of existing ones."""
        watermarks = (
            self._changes.read()
            .groupBy("msg_id")
            .agg(F.max("last_batch_id").alias("known"))
        )
        is_new = col("known").isNull()
        batches = col("batches")
        changes = (
            clean_messages(messages, self._rules)
            .groupBy("msg_id")
            .agg(
                min_by(struct("account_id", "batch_id", "text"), "batch_id").alias(
                    "first"
                ),
                collect_set("batch_id").alias("batches"),
            )
            .join(watermarks, "msg_id", "left")
            .withColumn("first", when(is_new, col("first")))
            .withColumn(
                "batches", F.filter(batches, lambda b: is_new | (b > col("known")))
            )
            .filter(size(batches) > 0)
            .select(
                "msg_id",
                "first.account_id",
                col("first.batch_id").alias("first_batch_id"),
                array_max(batches).alias("last_batch_id"),
                size(batches).alias("n_fetches"),
                "first.text",
            )
        )
        self._changes.append(changes, {})

    def read(self) -> DataFrame:
        """Return one row per message, with the account and text from its first fetch."""
        changes = self._changes.read()
        is_insert = col("first_batch_id").isNotNull()
        updates = (
            changes.filter(~is_insert)
            .groupBy("msg_id")
            .agg(
                F.max("last_batch_id").alias("latest"),
                F.sum("n_fetches").alias("n_later"),
            )
        )
        updated_columns = {
            "last_batch_id": greatest("last_batch_id", "latest"),
            "n_fetches": col("n_fetches") + zeroifnull("n_later"),
        }
        merged = changes.filter(is_insert).join(updates, "msg_id", "left")
        return merged.withColumns(updated_columns).select(changes.columns)


class _IncrementalSummary:
    """Base class for corpus summaries that track merged batches and skip them on later loads."""

    def __init__(self, table: AppendTable, settings: ModelSettings) -> None:
        self._table, self._settings = table, settings
        require_matching_settings(table.ledger.last(), settings)

    def _summarize(self, documents: DataFrame) -> DataFrame:
        raise NotImplementedError

    def merged_batches(self) -> list[int]:
        """Return the IDs of the batches already merged."""
        return self._table.ledger.last().get("batches", [])

    def n_docs(self) -> int:
        """Return the number of documents in the merged batches."""
        return self._table.ledger.last().get("n_docs", 0)

    def merge(self, documents: DataFrame) -> None:
        """Add ``documents`` to the summary, skipping batches that are already merged."""
        merged_ids = self.merged_batches()
        new_documents = documents.filter(~col("batch_id").isin(merged_ids))
        batch_sizes = dict(new_documents.groupBy("batch_id").count().collect())
        if batch_sizes:
            metadata = {
                "batches": sorted([*merged_ids, *batch_sizes]),
                "n_docs": self.n_docs() + sum(batch_sizes.values()),
                "settings": asdict(self._settings),
            }
            self._table.append(
                self._summarize(
                    repartition_small_input(new_documents).select("batch_id", "text")
                ),
                metadata,
            )


class BucketCounts(_IncrementalSummary):
    """Document and token counts per bucket. Each load writes a full snapshot of the totals."""

    _SCHEMA = "bucket int, df bigint, n_tokens bigint, first_batch_id bigint, last_batch_id bigint"

    def __init__(
        self, spark: SparkSession, path: str, settings: ModelSettings = DEFAULT_MODEL
    ):
        super().__init__(
            AppendTable(spark, f"{path}/bucket_counts", self._SCHEMA), settings
        )

    def _summarize(self, documents: DataFrame) -> DataFrame:
        hashed = hash_documents(documents, self._settings)
        new_counts = explode_partial_counts(hashed, "buckets", "bucket").select(
            "bucket",
            "df",
            col("tf").alias("n_tokens"),
            col("batch_id").alias("first_batch_id"),
            col("batch_id").alias("last_batch_id"),
        )
        return (
            new_counts.unionByName(self._table.read_last())
            .groupBy("bucket")
            .agg(
                F.sum("df").alias("df"),
                F.sum("n_tokens").alias("n_tokens"),
                F.min("first_batch_id").alias("first_batch_id"),
                F.max("last_batch_id").alias("last_batch_id"),
            )
        )

    def read(self) -> DataFrame:
        """Return the counts, deriving ``n_docs`` and ``idf`` because every load changes them."""
        return with_idf(self._table.read_last(), lit(self.n_docs()))


class VocabularySketches(_IncrementalSummary):
    """Per-batch HyperLogLog sketches of the distinct terms and buckets."""

    _SCHEMA = "batch_id bigint, n_docs bigint, terms binary, buckets binary"

    def __init__(
        self, spark: SparkSession, path: str, settings: ModelSettings = DEFAULT_MODEL
    ):
        super().__init__(AppendTable(spark, f"{path}/sketches", self._SCHEMA), settings)

    def _summarize(self, documents: DataFrame) -> DataFrame:
        terms = posexplode_outer(tokens(col("text"), self._settings)).alias(
            "index", "term"
        )
        return (
            documents.select("batch_id", terms)
            .withColumn("bucket", term_bucket(col("term"), self._settings.num_features))
            .groupBy("batch_id")
            .agg(
                count_if(zeroifnull("index") == 0).alias("n_docs"),
                hll_sketch_agg("term", _SKETCH_BITS).alias("terms"),
                hll_sketch_agg("bucket", _SKETCH_BITS).alias("buckets"),
            )
        )

    def growth(self) -> DataFrame:
        """Return cumulative counts by batch: documents and estimated distinct terms and buckets."""
        cumulative_window = Window.orderBy("batch_id").rowsBetween(
            Window.unboundedPreceding, 0
        )
        estimates = [
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"approx_{name}"
            )
            for name in ("terms", "buckets")
        ]
        n_docs = F.sum("n_docs").over(cumulative_window).alias("n_docs")
        return self._table.read().select("batch_id", n_docs, *estimates)
