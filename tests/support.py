"""Test helpers for building inputs, comparing results and injecting failures."""

import math
from collections import Counter
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import duckdb
import pytest

from termtide.sources import notes
from termtide.sources.tables import SCHEMAS, table_path
from tests.samples import FOLDER, make_arrow_table


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _values_match(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(df, expected):
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual, expected = sorted(collect_rows(df), key=_sort_key), sorted(
        expected, key=_sort_key
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        result = conn.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows_equal(df, result.fetchall())


def make_df(spark, schema, rows):
    """Create a DataFrame from rows. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_mail_df(spark, contents, batch_id=1, account_id=1):
    rows = [
        (n, account_id, FOLDER, batch_id, None, raw) for n, raw in enumerate(contents)
    ]
    return make_df(spark, "mail_messages", rows)


def make_corpus_df(spark, texts, account_id=1, batch_id=1, first_id=0):
    rows = [
        (n, account_id, batch_id, None, text) for n, text in enumerate(texts, first_id)
    ]
    return make_df(spark, "corpus_docs", rows)


def write_files(base_dir, contents):
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)


@contextmanager
def stopped_at_note(number, written=False):
    """Inject a failure at the ``number``-th metadata write and assert that the job fails.

    The failure occurs after the corresponding data is written. If ``written`` is true, the
    metadata is also written first.
    """
    write_note = notes.write_note
    call_counter = count(1)

    def fail_once(*args):
        should_fail = next(call_counter) == number
        if written or not should_fail:
            write_note(*args)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(notes, "write_note", fail_once):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def metered(spark):
    """Yield a Counter that is populated on exit with the block's Spark stage metrics.

    ``read`` counts input records and ``shuffled`` counts shuffle write records.
    """
    sc, metrics = spark.sparkContext, Counter()
    no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)

    def iter_stages_newest_first():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        store = sc._jsc.sc().statusStore()
        return store.stageList(None, False, False, no_quantiles, None).iterator()

    spark.range(1).collect()
    baseline_stage_id = iter_stages_newest_first().next().stageId()
    yield metrics
    stages = iter_stages_newest_first()
    while (stage := stages.next()).stageId() > baseline_stage_id:
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
