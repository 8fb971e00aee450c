import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from termtide.llm.pretokens import tokenizer_file
from termtide.llm.queries import PIECE_MODEL
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def model_path():
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="session")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="session", params=["supplied", "odd", "empty"])
def corpus(request, spark, supplied_dir):
    """Return (id, text) rows and their DataFrame for the supplied, edge-case or empty corpus."""
    if request.param == "supplied":
        path = f"{supplied_dir}/documents.parquet"
        rows = [(row["doc_id"], row["text"]) for row in pq.read_table(path).to_pylist()]
        return rows, spark.read.parquet(path)
    rows = EDGE_CASE_ROWS if request.param == "odd" else []
    return rows, documents(spark, rows)
