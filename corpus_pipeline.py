"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
regardless of column names. Texts are not truncated, rows with a null id are filtered normally but
never treated as duplicates, and every stage accepts an empty DataFrame.

Run it as ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termtide.llm import jaccard, language, quality, queries
from termtide.llm.pretokens import tokenizer_file
from termtide.scaling.scratch import new_scratch_path
from termtide.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards documents labelled as high quality, dropping null and blank texts."""
    return quality.filter_resampled(docs, queries.read(spark, sf_dir, "labels"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a corpus language, regardless of their ``lang``."""
    model = language.fit_languages(docs, tokenizer_file(queries.PIECE_MODEL))
    return language.filter_by_language(docs, model)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the smallest id per group."""
    return jaccard.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of 2,048 tokens."""
    return queries.pack_with_defaults(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to shared scratch storage as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages and write the packed pieces as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args(argv)
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
