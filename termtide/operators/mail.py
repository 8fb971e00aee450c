"""Parse and clean raw messages into corpus lines without a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    when,
)

from termtide.functions import bodies, lines
from termtide.functions.mime import parse_message
from termtide.scaling.partitions import repartition_small_input
from termtide.settings import DEFAULT_RULES, MAIL_FOLDER, CleaningRules


def filter_by_folder(messages: DataFrame, folder: str = MAIL_FOLDER) -> DataFrame:
    """Filter messages to ``folder``. The match is case-sensitive and excludes subfolders."""
    return messages.filter(col("folder") == folder)


def explode_message_parts(messages: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per top-level MIME part, decoding the text parts."""
    other_cols = [name for name in messages.columns if name != "content"]
    return (
        repartition_small_input(messages)
        .withColumn("message", parse_message(col("content")))
        .select(
            *other_cols,
            "message.is_multipart",
            posexplode("message.parts").alias("part_idx", "part"),
        )
        .select(*other_cols, "is_multipart", "part_idx", "part.*")
    )


def _is_first_in_batch(key_cols: Sequence[str]) -> Column:
    """Flag the first occurrence of each key within an Arrow batch."""

    @arrow_udf("boolean")
    def first_in_batch(keys: pa.Array) -> pa.Array:
        _, first_indices = np.unique(
            keys.dictionary_encode().indices, return_index=True
        )
        return pa.array(np.isin(np.arange(len(keys)), first_indices))

    return first_in_batch.asNondeterministic()(to_json(struct(*key_cols)))


def with_body(messages: DataFrame, thinned_by: Sequence[str] = ()) -> DataFrame:
    """Add ``is_multipart``, ``status`` and, where the status is ``ok``, the text ``body``.

    If ``thinned_by`` is set, rows are deduplicated on those columns within each Arrow batch.
    """
    message = parse_message(col("content"), ("text/plain",))
    keep_row = _is_first_in_batch(thinned_by) if thinned_by else lit(True)
    candidates = col("candidates")
    status = col("status")
    return (
        repartition_small_input(messages)
        .withColumns({"message": message, "stays": keep_row})
        .filter("stays")
        .withColumn("candidates", bodies.body_candidates(col("message")))
        .withColumn("status", bodies.body_status(col("content"), candidates))
        .select(
            *messages.columns,
            "message.is_multipart",
            "status",
            when(status == "ok", bodies.last_candidate_text(candidates)).alias("body"),
        )
    )


def with_destination(rows: DataFrame) -> DataFrame:
    """Add ``destination`` (``accepted`` or ``quarantine``); only quarantine keeps raw content."""
    is_accepted = col("status") == "ok"
    return rows.withColumns(
        {
            "content": when(~is_accepted, col("content")),
            "destination": when(is_accepted, "accepted").otherwise("quarantine"),
        }
    )


def with_clean_text(rows: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean ``body`` into ``text``, adding ``n_lines``, ``n_kept`` and ``fully_filtered``."""
    kept_lines = col("kept_lines")
    text = when(
        size(kept_lines) > 0,
        lines.replace_non_alphanumeric(lines.join_lines(kept_lines)),
    ).when(col("body").isNotNull(), rules.empty_text)
    return (
        rows.withColumn("lines", lines.split_lines(col("body")))
        .withColumn("kept_lines", lines.drop_lines(col("lines"), rules.drop_prefixes))
        .select(
            *rows.columns,
            text.alias("text"),
            size("lines").cast("long").alias("n_lines"),
            size(kept_lines).cast("long").alias("n_kept"),
            (size(kept_lines) == 0).alias("fully_filtered"),
        )
    )


def drop_empty_bodies(rows: DataFrame) -> DataFrame:
    """Drop rows whose ``body`` is null or empty. Whitespace-only bodies are kept."""
    return rows.filter(col("body") != "")


def clean_bodies(rows: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Apply ``with_clean_text`` to already decoded bodies, dropping the empty ones."""
    return with_clean_text(repartition_small_input(drop_empty_bodies(rows)), rules)


def clean_messages(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep messages that have a body, replacing content with ``text`` and ``fully_filtered``."""
    other_cols = [name for name in messages.columns if name != "content"]
    accepted = with_body(messages).filter(col("status") == "ok")
    return with_clean_text(accepted, rules).select(
        *other_cols, "text", "fully_filtered"
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate on ``msg_id``, keeping the row with the lowest ``batch_id``."""
    other_cols = [name for name in messages.columns if name != "msg_id"]
    first_fetch = min_by(struct(*other_cols), "batch_id").alias("fetch")
    return messages.groupBy("msg_id").agg(first_fetch).select("msg_id", "fetch.*")


def explode_body_lines(rows: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per ``line``, with a one-based ``line_no``."""
    other_cols = [name for name in rows.columns if name != "body"]
    indexed_lines = posexplode(lines.split_lines(col("body"))).alias("index", "line")
    line_no = (col("index") + 1).cast("long").alias("line_no")
    return rows.select(*other_cols, indexed_lines).select(*other_cols, line_no, "line")
