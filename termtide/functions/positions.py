"""Encode multiple ordering columns as a single string sort key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, lpad, regexp_extract


def position(*cols: Column) -> Column:
    """Build a string sort key that orders by the integer columns, left to right, nulls first.

    Selecting a document window is then a single-column range filter that can be pruned using
    Parquet statistics.
    """
    unsigned = [F.hex(col.cast("long").bitwiseXOR(lit(-(2**63)))) for col in cols]
    return concat_ws(".", *[coalesce(lpad(n, 16, "0"), lit("-")) for n in unsigned])


def file_number(file_name: Column) -> Column:
    """Extract the leading integer from a file name, or null if there is none."""
    return regexp_extract(file_name, r"^-?\d+", 0).try_cast("long")


def line_position() -> Column:
    """Build a corpus line's sort key from ``file_id``, ``file_name`` and ``line_no``."""
    return concat_ws(
        "\0", position(F.col("file_id")), "file_name", position(F.col("line_no"))
    )
