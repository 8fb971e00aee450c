"""Parameter vectors kept on the executors, split by column into bounded-size shards (pieces)."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain
from typing import Any

from pyspark import RDD
from pyspark.sql import SparkSession

from termtide.scaling.scratch import materialize_by_key, materialize_rdd


def concat_partitions(*rdds: RDD) -> RDD:
    """Concatenate the corresponding partitions of the RDDs, in argument order.

    The RDDs must be co-partitioned, which lets Spark combine them without a shuffle.
    """
    combined = reduce(RDD.union, rdds)
    if combined.partitioner is None:
        raise ValueError("the parts are not partitioned alike")
    return combined


class Vectors:
    """A few high-dimensional vectors, stored as indexed shards with one row per vector.

    Partition ``n`` of each RDD in ``rdds`` holds one pair with key ``n``. ``read`` combines these
    into ``(n, shard)``, so chained transformations need only one Python worker per task.
    Any partitions after the last shard are empty.
    """

    def __init__(
        self, spark: SparkSession, *rdds: RDD, read: Callable[[Iterator], tuple] = next
    ) -> None:
        self._spark = spark
        self._stored = rdds
        self._read = read

    @classmethod
    def build(
        cls, spark: SparkSession, spans: list[slice], make_shard: Callable[[slice], Any]
    ) -> "Vectors":
        """Build vectors by calling ``make_shard`` on each consecutive column span."""
        indexed_spans = spark.sparkContext.parallelize(
            list(enumerate(spans)), len(spans)
        )
        return cls(
            spark,
            materialize_by_key(spark, indexed_spans.mapValues(make_shard), len(spans)),
        )

    def map(self, func: Callable[..., Any], *others: "Vectors") -> "Vectors":
        """Lazily apply ``func`` to each shard and the corresponding shards of ``others``.

        The result is recomputed on every use unless it is materialized.
        """
        readers = [operand._read for operand in (self, *others)]

        def read(rows: Iterator[tuple]) -> tuple:
            indices, shards = zip(*[read_operand(rows) for read_operand in readers])
            return indices[0], func(*shards)

        rdds = [rdd for operand in (self, *others) for rdd in operand._stored]
        return Vectors(self._spark, *rdds, read=read)

    def pieces(self, *extra_rdds: RDD) -> RDD:
        """Return ``(n, shard)`` in partition ``n``, followed by that partition of each extra RDD."""
        read = self._read

        def read_partition(rows: Iterator[tuple]) -> Iterable[tuple]:
            first = next(rows, None)
            return [] if first is None else [read(chain([first], rows)), *rows]

        return concat_partitions(*self._stored, *extra_rdds).mapPartitions(
            read_partition, preservesPartitioning=True
        )

    def summaries(self, summarize: Callable[..., Any], *others: "Vectors") -> list:
        """Collect a small summary of each shard to the driver, in column order."""
        return self.map(summarize, *others).pieces().values().collect()

    def materialize(self) -> "Vectors":
        """Compute the shards once and store them in the shared checkpoint directory."""
        return Vectors(self._spark, materialize_rdd(self._spark, self.pieces()))
