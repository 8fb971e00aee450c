"""Predefined queries that run each operator with production settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from termtide.llm import (
    extraction,
    jaccard,
    language,
    layouts,
    neighbours,
    packing,
    piece_coding,
    quality,
    token_counts,
    token_files,
)
from termtide.llm.pretokens import tokenizer_file
from termtide.scaling.scratch import new_scratch_path
from termtide.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

CONTEXT_TOKENS = 4096


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, their ``decoded`` text and ``n_tokens``."""
    model_path = tokenizer_file(PIECE_MODEL)
    encoded = piece_coding.encode_pieces(read(spark, data_dir, "documents"), model_path)
    decoded = piece_coding.decode_pieces(encoded, model_path).withColumnRenamed(
        "text", "decoded"
    )
    return decoded.withColumn("n_tokens", size("ids").cast("bigint"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on the pages' prose in known layouts."""
    pages = read(spark, data_dir, "pages")
    return extraction.extract_text(
        pages, extraction.fit_extractor(layouts.generate_labelled_pages(pages))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate top-20 inner-product neighbours for embeddings with ids divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, setting ``over_limit`` above a 4,096-token context."""
    docs = read(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_file(PIECE_MODEL))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def pack_with_defaults(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER), end_id=0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``pack_with_defaults`` to all documents."""
    return pack_with_defaults(read(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    docs = read(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_file(BYTE_TOKENIZER), end_id=2)
    stored = token_files.read_token_files(spark, path)
    return stored.withColumn("ids_crc32", crc32("ids")).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components at Jaccard threshold 0.75 on five-word shingles."""
    return jaccard.jaccard_components(read(spark, data_dir, "documents"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample towards documents labelled high quality, returning weights and a ``kept`` flag."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    return quality.resample_documents(docs, labels).drop("row_hash")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of them ``held_out`` from training."""
    docs = read(spark, data_dir, "documents")
    model = language.fit_languages(
        docs.filter(~_is_held_out()), tokenizer_file(PIECE_MODEL)
    )
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )
