"""Tests that training keeps vectors distributed and bounds per-task vector and corpus memory."""

import random
from uuid import uuid4
from weakref import WeakValueDictionary

import numpy as np
from pyspark import RDD

from termtide.learning import clusters, matrix, themes, topics
from termtide.learning.matrix import DocumentMatrix
from termtide.scaling import partitions, scratch
from tests.support import assert_rows_equal, make_corpus_df, collect_rows


def generate_large_vocabulary_texts(n_texts, n_words):
    """Generate synthetic texts on two topics, padded with random words that rarely repeat."""
    rng = random.Random(0)
    return [
        f"subject{n % 3 % 2} " * n_words
        + " ".join(str(rng.random()) for _ in range(n_words))
        for n in range(n_texts)
    ]


def measure_task_result_bytes(spark, action):
    """Return the total result size, in bytes, of all tasks triggered by ``action``."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(store.lastStageAttempt(stage).resultSize() for stage in stages)


def test_topics_are_not_collected_to_driver(spark, tmp_path):
    documents = make_corpus_df(
        spark, generate_large_vocabulary_texts(6, 10_000)
    ).coalesce(2)
    result_bytes = measure_task_result_bytes(
        spark, lambda: topics.topic_mixtures(documents, str(tmp_path))
    )
    assert 0 < result_bytes < np.zeros((10, 60_000)).nbytes


def test_themes_are_not_collected_to_driver(spark, tmp_path):
    documents = make_corpus_df(
        spark, generate_large_vocabulary_texts(6, 10_000)
    ).coalesce(2)
    result_bytes = measure_task_result_bytes(
        spark, lambda: themes.learn_themes(documents, str(tmp_path))
    )
    assert 0 < result_bytes < np.zeros((10, 60_000)).nbytes


def test_themes_do_not_depend_on_column_partitioning(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    texts = [" ".join(f"word{rng.randrange(70)}" for _ in range(9)) for _ in range(60)]
    documents = make_corpus_df(spark, texts)
    expected = collect_rows(
        themes.learn_themes(documents.coalesce(1), f"{tmp_path}/whole")
    )
    monkeypatch.setattr(matrix, "_PIECE", 17)
    assert_rows_equal(
        themes.learn_themes(documents.repartition(3), f"{tmp_path}/cut"), expected
    )


def test_task_loads_bounded_blocks_and_only_required_columns(spark, monkeypatch):
    monkeypatch.setattr(partitions, "_FULL_TASK_BYTES", 0)
    subsets = [
        make_corpus_df(spark, generate_large_vocabulary_texts(1, 3000) * 100),
        make_corpus_df(spark, ["aaa"], first_id=100),
    ]
    corpus = DocumentMatrix(subsets[0].coalesce(1).union(subsets[1].coalesce(1)))
    ones = corpus.vectors(lambda span: np.ones((1, span.stop - span.start)))

    def measure_block(block, parameters):
        return np.array([[len(block.columns)], [len(parameters)]])

    schema = "entries bigint, width bigint"
    sizes = [
        entries for entries, _ in collect_rows(corpus.map(measure_block, ones, schema))
    ]
    assert sum(sizes) == 100 * (corpus.width - 1) + 1
    assert max(sizes) < sum(sizes) / 2
    assert_rows_equal(
        corpus.subset(subsets[1]).map(measure_block, ones, schema), [(1, 1)]
    )


def test_task_memory_stays_bounded_with_many_partitions(spark, monkeypatch):
    total_peak_bytes = spark.sparkContext.accumulator(0)

    def track_peak_memory(pairs):
        live_arrays, peak_bytes = WeakValueDictionary(), 0
        for key, fields in pairs:
            live_arrays.update(
                {id(field): field for field in fields if isinstance(field, np.ndarray)}
            )
            peak_bytes = max(
                peak_bytes, sum(field.nbytes for field in live_arrays.values())
            )
            yield key, fields
        total_peak_bytes.add(peak_bytes)

    def partition_with_memory_tracking(pairs, n_keys):
        return partitions.deal_by_key(pairs.mapPartitions(track_peak_memory), n_keys)

    monkeypatch.setattr(scratch, "deal_by_key", partition_with_memory_tracking)
    monkeypatch.setattr(partitions, "_FULL_TASK_BYTES", 0)
    monkeypatch.setattr(matrix, "task_slots", lambda _: 16)
    large_df = make_corpus_df(
        spark, generate_large_vocabulary_texts(1, 100) * 10_000
    ).coalesce(1)
    small_df = make_corpus_df(spark, ["aaa"] * 15, first_id=10_000).repartition(15)
    DocumentMatrix(large_df.union(small_df))
    assert 0 < total_peak_bytes.value < np.zeros((10_000, 100)).nbytes / 2


def test_clusters_do_not_depend_on_column_partitioning(spark, tmp_path, monkeypatch):
    documents = make_corpus_df(spark, generate_large_vocabulary_texts(20, 3))
    expected = collect_rows(
        clusters.cluster_documents(documents.coalesce(1), f"{tmp_path}/whole", 3)
    )
    monkeypatch.setattr(matrix, "_PIECE", 17)
    assert_rows_equal(
        clusters.cluster_documents(documents.repartition(3), f"{tmp_path}/cut", 3),
        expected,
    )


def test_matrix_pass_ignores_empty_partitions(spark, monkeypatch):
    partition_by = RDD.partitionBy
    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda rdd, _, partitioner: partition_by(rdd, 3, partitioner),
    )
    corpus = DocumentMatrix(make_corpus_df(spark, ["aaa", "bbb"]).coalesce(1))
    assert corpus.vectors_of([0, 1]).summaries(np.ndarray.tolist) == [[[1, 0], [0, 1]]]
