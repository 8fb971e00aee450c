"""Persistence for models and IDF weights, along with the settings needed to use them."""

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termtide.settings import ModelSettings
from termtide.sources import notes
from termtide.sources.notes import Metadata
from termtide.sources.upserts import KeyedTable
from termtide.sources.versions import VersionStore

_ACCOUNT_MODEL_SCHEMA = (
    "account_id bigint, bucket int, score double, n_docs bigint, window_size int"
)


class SavedArtifact(NamedTuple):
    """A loaded table, the settings it was built with, and any additional saved metadata."""

    rows: DataFrame
    settings: ModelSettings
    facts: Metadata


def save(
    df: DataFrame, path: str, name: str, settings: ModelSettings, **facts: object
) -> SavedArtifact:
    """Atomically overwrite the table ``path/name``.

    Settings are stored in the commit metadata, so they are preserved even for an empty table.
    Readers see the previous version until the commit is written, even if the job fails.
    """
    store = VersionStore(df.sparkSession, f"{path}/{name}")
    metadata = {
        "settings": asdict(settings),
        "facts": facts,
        "schema": df.schema.toDDL(),
    }
    store.commit([store.write(df)], metadata)
    return load(df.sparkSession, path, name)


def load(spark: SparkSession, path: str, name: str) -> SavedArtifact:
    """Load an artifact written by ``save``. Raise ``FileNotFoundError`` if none is committed."""
    store = VersionStore(spark, f"{path}/{name}")
    metadata = store.ledger.last()
    if not metadata:
        raise FileNotFoundError(f"nothing is saved at {store.path}")
    df = store.read(metadata["folders"], metadata["schema"])
    return SavedArtifact(df, ModelSettings(**metadata["settings"]), metadata["facts"])


def save_model(
    model: DataFrame, path: str, settings: ModelSettings, **facts: object
) -> SavedArtifact:
    """Overwrite the relevance model at ``path``, adding the settings as columns for SQL users."""
    model_df = model.withColumns(
        {name: lit(value) for name, value in asdict(settings).items()}
    )
    return save(model_df, path, "scores", settings, **facts)


def load_model(spark: SparkSession, path: str) -> SavedArtifact:
    """Load the relevance model at ``path``."""
    return load(spark, path, "scores")


def _report_path(spark: SparkSession, path: str) -> str:
    (version_dir,) = VersionStore(spark, f"{path}/scores").ledger.last()["folders"]
    return f"{path}/scores/{version_dir}/_report.json"


def save_report(spark: SparkSession, path: str, report: Metadata) -> None:
    """Save a report with the current model version at ``path``; a new version replaces both."""
    notes.write_note(spark, _report_path(spark, path), report)


def load_report(spark: SparkSession, path: str) -> Metadata:
    """Load the report from the update that saved the model at ``path``."""
    return notes.read_metadata(spark, _report_path(spark, path))


def save_idf(
    idf: DataFrame, path: str, settings: ModelSettings, n_docs: int
) -> SavedArtifact:
    """Overwrite the IDF weights at ``path``. ``n_docs`` determines the weight of unseen buckets."""
    return save(idf, path, "idf", settings, n_docs=n_docs)


def load_idf(
    spark: SparkSession, path: str, num_features: int | None = None
) -> SavedArtifact:
    """Load the IDF weights at ``path``. Raise ``ValueError`` on a ``num_features`` mismatch."""
    artifact = load(spark, path, "idf")
    if num_features not in (None, artifact.settings.num_features):
        raise ValueError(
            f"the weights at {path} have {artifact.settings.num_features} buckets, not {num_features}"
        )
    return artifact


def account_model_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-account models at ``path``."""
    return KeyedTable(
        spark, f"{path}/account_scores", _ACCOUNT_MODEL_SCHEMA, "account_id"
    )


def save_account_models(
    models: DataFrame, path: str, settings: ModelSettings
) -> SavedArtifact:
    """Overwrite the models of all accounts."""
    account_model_table(models.sparkSession, path).overwrite(
        models, {"settings": asdict(settings)}
    )
    return load_account_models(models.sparkSession, path)


def load_account_models(
    spark: SparkSession, path: str, account_id: int | None = None
) -> SavedArtifact:
    """Load all account models, or a single one using predicate pushdown to skip other pages."""
    table = account_model_table(spark, path)
    metadata = table.ledger.last()
    if not metadata:
        raise FileNotFoundError(f"no account models at {path}")
    df = table.read() if account_id is None else table.read_key(account_id)
    return SavedArtifact(df, ModelSettings(**metadata["settings"]), metadata)


def require_matching_settings(metadata: Metadata, settings: ModelSettings) -> None:
    """Refuse to add to stored results that were built with other settings."""
    stored_settings = metadata.get("settings", asdict(settings))
    if stored_settings != asdict(settings):
        raise ValueError(
            f"the stored results were built with {stored_settings}; choose a new path"
        )
