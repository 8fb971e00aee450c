"""End-to-end pipeline tests on synthetic documents designed to trigger each filtering stage."""

import corpus_pipeline
from tests.llm.corpora import LONG_TEXT, documents, prose
from tests.support import assert_rows_equal, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def write_tables(spark, data_dir, rows, labels):
    documents(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    texts = {n: prose(n, 200) for n in range(30)} | {
        30: LONG_TEXT,
        None: prose("no id", 200),
    }
    texts |= {40: "buy " * 200, 41: "now " * 300, 42: None, 43: ""}
    texts |= {
        50: " ".join(map(str, range(200))),
        60: texts[1].upper(),
        61: f"{texts[2]} more",
    }
    rows = [(n, text, None if n == 3 else "aa", None) for n, text in texts.items()]
    rows.append(rows[4])
    write_tables(
        spark, tmp_path, rows, [*((n, 1) for n in (*range(15), 50, 60)), (40, 0)]
    )
    inputs = []

    def record_input(stage):
        return lambda spark, docs, data_dir: inputs.append(docs) or stage(
            spark, docs, data_dir
        )

    stages = [(name, record_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    ids = [
        {row.doc_id for row in docs.select("doc_id").collect()}
        for docs in [*inputs, packed_df]
    ]
    assert [a - b for a, b in zip(ids, ids[1:])] == [
        {40, 41, 42, 43},
        {50},
        {60, 61},
        set(),
    ]
    assert all(docs.dtypes == inputs[0].dtypes for docs in inputs)
    assert packed_df.filter("doc_id = 4").count() == 1


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/packed"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/packed"), [])
