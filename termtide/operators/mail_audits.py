"""Data quality reports on the content that ingestion keeps, drops and misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    regexp_extract,
    size,
    try_element_at,
    when,
    zeroifnull,
)

from termtide.functions import bodies, lines
from termtide.functions.mime import parse_message
from termtide.functions.terms import ascii_words
from termtide.operators import mail
from termtide.scaling.partitions import repartition_small_input
from termtide.settings import (
    DEFAULT_RULES,
    LINE_PREFIXES,
    MAIL_FOLDER,
    MIN_TOKEN_LENGTH,
    CleaningRules,
)

_INGEST_COUNT_COLUMNS = (
    "n_fetched",
    "n_refetched",
    "n_appended",
    "n_fully_filtered",
    "chars_appended",
    "n_undecodable",
    "n_no_body",
)


def compute_ingest_stats(
    messages: DataFrame,
    runs: DataFrame,
    folder: str = MAIL_FOLDER,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count ingestion outcomes per batch for ``folder``. Batches with no messages report zeros."""
    batches = runs.select("batch_id").union(messages.select("batch_id"))
    fetched = mail.filter_by_folder(messages, folder)
    status = col("status")
    outcome_counts = (
        mail.with_clean_text(mail.with_body(fetched), rules)
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_fetched"),
            count_if(status == "ok").alias("n_appended"),
            count_if((status == "ok") & col("fully_filtered")).alias(
                "n_fully_filtered"
            ),
            F.sum(length("text") + 1).alias("chars_appended"),
            count_if(status == "undecodable").alias("n_undecodable"),
            count_if(~status.isin("ok", "undecodable")).alias("n_no_body"),
        )
    )
    new_counts = mail.deduplicate_messages(
        fetched.groupBy("msg_id", "batch_id").agg(count("*").alias("n_new"))
    ).drop("msg_id")
    partial_counts = outcome_counts.unionByName(
        new_counts, allowMissingColumns=True
    ).unionByName(batches, allowMissingColumns=True)
    totals = [
        zeroifnull(F.sum(name)).alias(name) for name in partial_counts.columns[1:]
    ]
    return (
        partial_counts.groupBy("batch_id")
        .agg(*totals)
        .withColumn("n_refetched", col("n_fetched") - col("n_new"))
        .select("batch_id", *_INGEST_COUNT_COLUMNS)
    )


def compute_charset_stats(messages: DataFrame) -> DataFrame:
    """Count parts and decoding failures by declared MIME type, charset and transfer encoding."""
    encoding_cols = [
        when(col(name) != "", col(name)).otherwise("none").alias(name)
        for name in ("charset", "transfer_encoding")
    ]
    return (
        mail.explode_message_parts(messages)
        .groupBy("mime_type", *encoding_cols)
        .agg(
            count("*").alias("n_parts"),
            count_distinct("msg_id").alias("n_messages"),
            count_if("decode_error").alias("n_undecodable"),
            count_if(col("text").contains("\N{REPLACEMENT CHARACTER}")).alias(
                "n_garbled"
            ),
        )
    )


def audit_lost_text(messages: DataFrame) -> DataFrame:
    """Find fetched multipart messages with plain-text parts that body extraction ignores."""
    message = col("message")
    plain_parts = bodies.body_candidates(message)
    n_top = col("n_top")
    n_nested = col("n_nested")
    has_multiple_plain_parts = n_top + n_nested > 1
    finding = (
        when((n_top == 0) & (n_nested > 0), "nested_only")
        .when(has_multiple_plain_parts & col("body_is_attachment"), "attachment_wins")
        .when(has_multiple_plain_parts, "other_text_ignored")
    )
    nested_count = aggregate(
        "message.parts.n_nested_plain", lit(0), lambda acc, n: acc + n
    )
    return (
        repartition_small_input(messages)
        .withColumn("message", parse_message(col("content"), ()))
        .filter(message["is_multipart"])
        .select(
            "msg_id",
            "batch_id",
            size(plain_parts).alias("n_top"),
            nested_count.alias("n_nested"),
            try_element_at(plain_parts, lit(-1))["is_attachment"].alias(
                "body_is_attachment"
            ),
        )
        .select("msg_id", "batch_id", "n_top", "n_nested", finding.alias("finding"))
        .filter(col("finding").isNotNull())
        .distinct()
    )


def audit_attribution_rule(rows: DataFrame) -> DataFrame:
    """Count the lines and tokens removed by the attribution rule, grouped by first word.

    Only lines ending in ``wrote:`` introduce a quoted reply; the rest are false positives.
    """
    line = col("line")
    return (
        mail.explode_body_lines(rows)
        .filter(lines.starts_with_any(line, [LINE_PREFIXES["attribution"]]))
        .groupBy(regexp_extract(line, "[a-zA-Z]+", 0).alias("first_word"))
        .agg(
            count("*").alias("n_lines"),
            count_distinct("body_id").alias("n_bodies"),
            count_if(line.rlike(rf"wrote:{lines.WHITESPACE_PATTERN}\z")).alias(
                "n_wrote"
            ),
            F.sum(size(ascii_words(line, MIN_TOKEN_LENGTH))).alias("tokens_lost"),
        )
    )
