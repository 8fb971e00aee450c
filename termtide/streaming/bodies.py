"""Apply saved IDF weights and models to a stream of decoded message bodies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_micros
from pyspark.sql.streaming import StreamingQuery

from termtide.operators.scoring import score_texts
from termtide.operators.weighting import apply_idf, hash_bodies, term_frequencies
from termtide.scaling.partitions import repartition_small_input
from termtide.scaling.scratch import materialize
from termtide.settings import DEFAULT_RULES, REFRESH_INTERVAL, CleaningRules
from termtide.sources.appends import AppendTable
from termtide.sources.models import load_idf, load_model
from termtide.sources.notes import Metadata
from termtide.sources.upserts import KeyedTable, Keys
from termtide.streaming.triggers import start_foreach_batch, require_same_stream

_DAY_MICROS = 86_400_000_000


def score_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table that ``score_bodies`` appends to."""
    schema = "body_id bigint, n_tokens bigint, score double"
    return AppendTable(spark, f"{path}/body_scores", schema)


def score_bodies(
    bodies: DataFrame,
    model_path: str,
    path: str,
    *,
    interval: str | None = REFRESH_INTERVAL,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Write each body's mean token score, using the model loaded at job start."""
    saved_model = load_model(bodies.sparkSession, model_path)
    # Materialize a snapshot so the job keeps running if the saved model is overwritten.
    model_df = materialize(saved_model.rows.select("bucket", "score"))
    settings = saved_model.settings

    def score_batch(batch_df: DataFrame, batch_metadata: Metadata) -> None:
        table = score_table(batch_df.sparkSession, path)
        require_same_stream(table.ledger, batch_metadata)
        if table.ledger.last() != batch_metadata:
            hashed_df = hash_bodies(repartition_small_input(batch_df), settings, rules)
            scored_df = score_texts(
                hashed_df, model_df, settings.num_features, ["body_id"]
            )
            table.append(
                scored_df.withColumnRenamed("mean_score", "score"), batch_metadata
            )

    return start_foreach_batch(
        bodies, score_batch, f"{path}/checkpoints/body_scores", interval
    )


def daily_model_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that ``maintain_daily_models`` upserts into, sorted by day."""
    schema = "received_day date, bucket int, tf bigint, n_bodies bigint, score double"
    return KeyedTable(spark, f"{path}/daily_scores", schema, "received_day")


def maintain_daily_models(
    bodies: DataFrame,
    idf_path: str,
    path: str,
    *,
    interval: str | None = REFRESH_INTERVAL,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain one relevance vector per UTC day of receipt, using the IDF loaded at job start.

    Each micro-batch rewrites only the days it contains, no matter how late the data arrives.
    """
    saved_idf = load_idf(bodies.sparkSession, idf_path)
    idf_df = materialize(saved_idf.rows.select("bucket", "idf"))
    settings = saved_idf.settings

    def upsert_batch(batch_df: DataFrame, batch_metadata: Metadata) -> None:
        batch_tf_df = term_frequencies(
            hash_bodies(repartition_small_input(batch_df), settings, rules)
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            totals_df = (
                batch_tf_df.withColumn("n_bodies", lit(1))
                .unionByName(existing_df.drop("score"))
                .groupBy("received_day", "bucket")
                .agg(F.sum("tf").alias("tf"), F.sum("n_bodies").alias("n_bodies"))
            )
            weighted_df = apply_idf(
                totals_df, idf_df, saved_idf.facts["n_docs"], settings.num_features
            )
            return weighted_df.withColumnRenamed("tfidf", "score")

        table = daily_model_table(batch_df.sparkSession, path)
        require_same_stream(table.ledger, batch_metadata)
        table.update(Keys.of(batch_df, "received_day"), merge, batch_metadata)

    # Compute days since the epoch, because a cast to date would depend on the session time zone.
    micros = unix_micros("received_at")
    day = date_from_unix_date(
        ((micros - pmod(micros, _DAY_MICROS)) / _DAY_MICROS).cast("int")
    )
    dated_df = bodies.select(day.alias("received_day"), "body").dropna()
    return start_foreach_batch(
        dated_df, upsert_batch, f"{path}/checkpoints/daily_scores", interval
    )
