"""Queries on decoded message bodies: the full cleaning pipeline and its individual steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from termtide.functions import lines
from termtide.operators import mail, mail_audits
from termtide.settings import LINE_PREFIXES
from termtide.sources.tables import read_table


def _read_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_bodies").select("body_id", "body")


def _drop_lines_of_kind(kind: str) -> Column:
    return lines.drop_lines(
        lines.split_lines(col("body")), [LINE_PREFIXES[kind]]
    ).alias("lines")


def clean_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each non-empty body into one corpus line, with line counts before and after."""
    cleaned = mail.clean_bodies(_read_bodies(spark, data_dir))
    return cleaned.select("body_id", "text", "n_lines", "n_kept")


def classify_body_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each body line with the rule that removes it, or ``kept`` if none does."""
    body_lines = mail.explode_body_lines(_read_bodies(spark, data_dir))
    return body_lines.withColumn("kind", lines.classify_line(col("line")))


def attribution_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much ordinary text the reply attribution rule removes, grouped by first word."""
    return mail_audits.audit_attribution_rule(_read_bodies(spark, data_dir))


def drop_empty_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out empty bodies, keeping those that become documents."""
    return mail.drop_empty_bodies(_read_bodies(spark, data_dir))


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each body into an array of lines."""
    lines_col = lines.split_lines(col("body"))
    return _read_bodies(spark, data_dir).select("body_id", lines_col.alias("lines"))


def drop_quoted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each body's lines, excluding those quoted from earlier messages."""
    return _read_bodies(spark, data_dir).select(
        "body_id", _drop_lines_of_kind("quoted")
    )


def drop_markup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each body's lines, excluding those that start with a markup tag."""
    return _read_bodies(spark, data_dir).select(
        "body_id", _drop_lines_of_kind("markup")
    )


def drop_attribution_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each body's lines, excluding those that look like reply attributions."""
    return _read_bodies(spark, data_dir).select(
        "body_id", _drop_lines_of_kind("attribution")
    )


def strip_line_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per body line, stripping a trailing form feed."""
    body_lines = mail.explode_body_lines(_read_bodies(spark, data_dir))
    return body_lines.withColumn("line", lines.strip_line_end(col("line")))


def join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each body's retained lines into one line, preserving punctuation."""
    text = lines.join_lines(lines.kept_lines(col("body")))
    return _read_bodies(spark, data_dir).select("body_id", text.alias("text"))


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each body, including quoted lines, to ASCII letters, digits and spaces."""
    return _read_bodies(spark, data_dir).select(
        "body_id", lines.replace_non_alphanumeric(col("body")).alias("text")
    )
