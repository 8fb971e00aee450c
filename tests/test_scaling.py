"""Tests for the skew-handling utilities and the physical plans of performance-critical queries."""

import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, nullif, zeroifnull

from termtide import ModelSettings
from termtide.operators import search
from termtide.operators.history import model_history
from termtide.operators.mail import with_body
from termtide.operators.model import relevance_model
from termtide.plans import learning, mail, models, scoring, weights
from termtide.scaling import joins, ordered, partitions
from termtide.scaling.partitions import repartition_small_input
from termtide.scaling.scratch import new_scratch_path
from termtide.sources.tables import read_table
from tests import plain
from tests.support import (
    assert_rows_equal,
    configured,
    make_corpus_df,
    make_df,
    get_physical_plan,
    collect_rows,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and some values are null."""
    return spark.range(20_000).selectExpr(
        "hash(id) * 100000L + id AS id",
        "if(id % 2 = 0, 0, id % 301) AS key",
        "nullif(id % 7, 3) AS value",
    )


def get_max_partition_fraction(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_row_numbers_match_native_window(skewed, group_by):
    window = Window.partitionBy(*group_by)
    row_number = F.row_number().over(window.orderBy("id"))
    group_size = count("*").over(window)
    expected_df = skewed.select("*", row_number, group_size)
    assert_rows_equal(
        ordered.with_row_number(skewed, ["id"], group_by), collect_rows(expected_df)
    )


def test_running_aggregates_match_native_window(skewed):
    running_window = Window.partitionBy("key").orderBy("id")
    sum_df = skewed.select("*", zeroifnull(F.sum("value").over(running_window)))
    assert_rows_equal(
        ordered.with_running_sum(skewed, "total", "value", ["id"], ["key"]),
        collect_rows(sum_df),
    )
    max_df = skewed.select("*", F.max("key").over(Window.orderBy("value", "id")))
    assert_rows_equal(
        ordered.with_running_max(skewed, "top", "key", ["value", "id"]),
        collect_rows(max_df),
    )


def test_row_numbering_distributes_hot_key_across_partitions(spark, skewed):
    with configured(spark, NO_COALESCE_CONF):
        assert (
            get_max_partition_fraction(ordered.with_row_number(skewed, ["id"], ["key"]))
            < 0.25
        )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k(skewed, k):
    ranked_df = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows_equal(
        ordered.top_k(skewed, k, ["key"], ["id"]),
        collect_rows(ranked_df.filter(f"rank <= {k}")),
    )


def test_top_k_applies_partial_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        ordered.top_k(skewed, 3, ["key"], ["id"])
    ).partition("Exchange")[2]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_prefiltering_batches_does_not_change_top_k(spark, skewed, batch_rows):
    df = skewed.withColumn("key", nullif(col("key") % 5, lit(1)))
    expected = collect_rows(ordered.top_k(df, 3, ["key"], [desc("id")]))
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        prefiltered_df = ordered.prefilter_top_k(df, 3, "key", [("id", "descending")])
        assert_rows_equal(
            ordered.top_k(prefiltered_df, 3, ["key"], [desc("id")]), expected
        )


def test_document_keywords_ranks_only_prefiltered_candidates(spark):
    text = " ".join(f"word{n:03}" for n in range(200))
    documents_df = make_corpus_df(
        spark, [text, f"{text} \U0001f600aa \uffeeaa zzz", None]
    )
    with patch.object(search, "top_k", wraps=ordered.top_k) as top_k_spy:
        keywords_df = search.document_keywords(documents_df, 2)
    assert top_k_spy.call_args.args[0].count() == 4
    expected = [(0, 1, "word000"), (0, 2, "word001"), (1, 1, "zzz"), (1, 2, "\uffeeaa")]
    assert_rows_equal(keywords_df.select("doc_id", "rank", "term"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = skewed.withColumn("key", nullif("key", lit(7)))
    lookup_df = spark.range(300).selectExpr("id % 200 AS key", "id AS extra")
    expected = collect_rows(df.join(lookup_df, "key", how))
    assert_rows_equal(joins.salted_join(df, lookup_df, ["key"], how), expected)


def test_large_lookup_is_salted_instead_of_broadcast(spark, skewed):
    lookup_df = spark.range(301).toDF("key")
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup_join(skewed, lookup_df, ["key"])
    )
    with configured(spark, {joins.BROADCAST_ROWS_SETTING: "300", **NO_COALESCE_CONF}):
        joined_df = joins.lookup_join(skewed, lookup_df, ["key"], at_most=1000)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert get_max_partition_fraction(joined_df) < 0.25


def test_large_inputs_are_not_repartitioned(spark):
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(spark.range(10**10))
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def test_mail_is_parsed_once(spark, supplied_dir):
    assert (
        get_physical_plan(mail.clean_messages(spark, supplied_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_folder_filter_is_pushed_down_to_scan(spark, supplied_dir):
    assert "EqualTo(folder,Inbox/test)" in get_physical_plan(
        mail.ingest_stats(spark, supplied_dir)
    )


def test_weighting_shuffles_only_by_bucket(spark, supplied_dir):
    model_df = relevance_model(read_table(spark, supplied_dir, "corpus_docs"))
    for plan in (
        get_physical_plan(model_df),
        get_physical_plan(weights.tfidf(spark, supplied_dir)),
    ):
        assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {"bucket"}
        assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.fixture
def executed_plans(spark, supplied_dir, monkeypatch):
    """Provide a function that runs a query as if its tables were large and returns all executed plans."""
    monkeypatch.setattr(partitions, "_FULL_TASK_BYTES", 0)
    status_store = spark._jsparkSession.sharedState().statusStore()
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }

    def next_execution_id():
        spark.range(0).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def capture_plans(query):
        start_id = next_execution_id()
        with configured(spark, large_table_conf):
            query(spark, supplied_dir).write.format("noop").mode("append").save()
        executions = map(status_store.execution, range(start_id, next_execution_id()))
        return "\n\n".join(
            option.get().physicalPlanDescription()
            for option in executions
            if option.isDefined()
        )

    return capture_plans


@pytest.mark.parametrize(
    ("query", "unwanted"),
    [
        (models.evaluate_relevance, "text|buckets"),
        (scoring.score_messages, "text|content|buckets"),
        (weights.sparse_vector, "text|doc_id"),
        (learning.spread_relevance, "text|buckets"),
    ],
)
def test_no_text_is_shuffled(executed_plans, query, unwanted):
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", executed_plans(query))
    assert shuffle_inputs
    assert not re.search(rf"\b({unwanted})#", "".join(shuffle_inputs))


@pytest.mark.parametrize(
    "query", [models.relevance_model_from_bodies, models.relevance_model_from_files]
)
def test_model_runs_at_most_two_full_scans_of_text(executed_plans, query):
    plans = executed_plans(query)
    scan_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*(?:text|content):", plans
    )
    assert (
        0
        < len([filters for filters in scan_filters if "LessThanOrEqual" not in filters])
        <= 2
    )


def test_messages_are_deduplicated_and_decoded_in_one_pass(spark):
    messages_df = make_df(
        spark, "mail_messages", [(n % 2, 1, "", 1, None, b"x") for n in range(99)]
    )
    deduplicated_df = with_body(
        messages_df.coalesce(1), thinned_by=["msg_id", "batch_id"]
    )
    assert get_physical_plan(deduplicated_df).count("ArrowEvalPython") == 1
    assert_rows_equal(deduplicated_df.select("msg_id", "body"), [(0, "x"), (1, "x")])


@pytest.mark.parametrize("disorder", [0, 15, 1000])
def test_model_history_windows_handle_out_of_order_ids(spark, disorder):
    rng = random.Random(disorder)
    batch_ids = [(n + rng.randint(0, disorder)) // 4 % 25 for n in range(80)]
    rows = [
        (n, 1, batch_id, None, f"doc{n} all") for n, batch_id in enumerate(batch_ids)
    ]
    expected = [
        (batch_id, *entry)
        for batch_id in set(batch_ids)
        for entry in plain.model(
            [r[4] for r in rows if r[2] <= batch_id], 6, True
        ).items()
    ]
    history_df = model_history(
        make_df(spark, "corpus_docs", rows), ModelSettings(window_size=6)
    )
    assert_rows_equal(history_df.drop("n_docs"), expected)
