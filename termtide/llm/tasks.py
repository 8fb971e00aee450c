"""Running Arrow code over documents in slices of bounded size, with state kept per worker."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termtide.llm.arrays import bounded_slices
from termtide.scaling.joins import lookup_join
from termtide.scaling.partitions import repartition_small_input

SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3840 << 10

State = TypeVar("State")
Columns = Sequence[Any]


def sanitized_text() -> Column:
    """The ``text`` column, empty for null, with U+FFFD for bytes that are no UTF-8."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def document_texts(docs: DataFrame, *more: Column | str) -> DataFrame:
    """``doc_id``, the whole ``text`` and any further columns, in enough tasks to use all cores."""
    doc_id = col("doc_id").cast("bigint")
    return repartition_small_input(
        docs.select(doc_id, sanitized_text().alias("text"), *more)
    )


def draw(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """At most ``n_rows`` rows, drawn by a hash of ``keys``. A filter leaves few to be ranked."""
    lot = pmod(xxhash64(*keys), lit(rows.count() + 1))
    return rows.where(lot < 2 * n_rows).orderBy(lot, *keys).limit(n_rows)


def broadcast_worker_state(
    spark: SparkSession, build: Callable[..., State], *data: Any
) -> Callable[[], State]:
    """Broadcast ``data``; the returned function gives a task its worker's ``build(*data)``.

    The state hangs on the worker's copy of the broadcast, so later tasks of the stage find their
    caches warm, and Spark frees it when the worker moves on. A new worker simply builds it again.
    """
    shared = spark.sparkContext.broadcast({"data": data})

    def state() -> State:
        copy = shared.value
        if "state" not in copy:
            copy["state"] = build(*copy["data"])
        return copy["state"]

    return state


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark send Python two slices at a time, unless the session has chosen a batch size.

    A batch is held several times outside the heap, which at the default size of 64 MB takes more
    than an executor's usual overhead. The size never changes a result.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def iter_bounded_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Row ranges that hold about ``limit`` bytes, or list elements, of a column."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return bounded_slices(measure(values).fill_null(0).to_numpy(), limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the working arrays of one slice stay small."""
    return (
        batch[part] for batch in batches for part in iter_bounded_slices(batch[column])
    )


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """A function that turns Arrow, numpy or list columns into a batch of this Spark schema."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def build(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(kind)
                if isinstance(column, pa.Array)
                else pa.array(column, kind)
            )
            for column, kind in zip(columns, fields.types, strict=True)
        ]
        return pa.record_batch(arrays, schema=fields)

    return build


def map_arrow_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns in the order of ``schema``."""
    configure_arrow_batch_size(rows.sparkSession)
    build = make_batch_builder(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(build, work(batches))

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``work`` to slices that hold a bounded amount of the column ``by``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(work, slice_batches(batches, by))

    run.__name__ = work.__name__
    return map_arrow_partitions(rows, run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each group as one batch. The caller must have bounded the groups."""
    build = make_batch_builder(schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [build(work(pa.concat_batches(group.to_batches())))]
        )

    run.__name__ = work.__name__
    return rows.groupBy(*keys).applyInArrow(run, schema)


def anti_join(
    docs: DataFrame, unwanted: DataFrame, keys: Sequence[Column]
) -> DataFrame:
    """``docs`` with all its columns, less the rows whose ``keys`` equal a row of ``unwanted``."""
    names = [f"key_{n}" for n in range(len(keys))]
    keyed = docs.select(struct("*"), *keys).toDF("row", *names)
    return lookup_join(keyed, unwanted.toDF(*names), names, "left_anti").select("row.*")
