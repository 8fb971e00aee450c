"""End-to-end CLI tests, from input files to printed scores. All messages are synthetic."""

import json
import math
import os
import time
from datetime import datetime

import pytest

from termtide.cli import main
from termtide.sources.corpus import Corpus
from termtide.sources.models import load_report
from tests.samples import UNKNOWN_CHARSET_CONTENT_TYPE, part
from tests.support import assert_rows_equal, make_corpus_df, write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns stdout."""

    def run_command(line):
        main(line.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("line", ["", "update", "update @mail @corpus"])
def test_missing_arguments_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)


def test_import_update_lookup_and_export(spark, run, tmp_path):
    files = {
        "old/corpus.txt": b"the old one\n",
        "mail/Inbox/test/0_1_1.eml": part("The Spark!\n> the quote"),
        "mail/Inbox/test/0_2_2.eml": part("> only a quote"),
        "mail/Inbox/test/0_2_3.eml": part("lost", UNKNOWN_CHARSET_CONTENT_TYPE),
    }
    write_files(tmp_path, files)
    assert json.loads(run("import @old @corpus")) == {"n_appended": 1, "n_docs": 1}
    report = json.loads(run("update @mail @corpus @model"))
    counts = dict(
        n_appended=2, n_fully_filtered=1, chars_appended=12, n_docs=3, n_entries=4
    )
    assert report.items() >= counts.items()
    saved_report = load_report(spark, f"{tmp_path}/model")
    assert saved_report.items() < report.items()
    assert saved_report["retrieval_seconds"] > 0 < saved_report["extraction_seconds"]
    assert (
        0
        <= time.time() - datetime.fromisoformat(saved_report["updated_at"]).timestamp()
        < 600
    )
    probe_scores = [report[f"score_{name}"] for name in ("spark", "the", "absent")]
    assert probe_scores == pytest.approx([math.log(2), 2 * math.log(4 / 3), 0])
    scores = json.loads(run("lookup @model spark Spark"))
    assert scores == pytest.approx({"spark": math.log(2), "Spark": 0})
    run("export @corpus @text")
    exported = "".join(
        file.read_text() for file in sorted(tmp_path.glob("text/*/*/part-*"))
    )
    assert exported == "the old one\nThe Spark \n\n"
    assert {name: (tmp_path / name).read_bytes() for name in files} == files


def test_refresh_reads_only_new_files(run, tmp_path):
    write_files(
        tmp_path / "mail/News", {"a.eml": part("spark"), "old/c.eml": part("skipped")}
    )
    run("refresh @mail @corpus @model --folder News --drain")
    write_files(tmp_path, {"mail/News/b.eml": part("other")})
    for _ in range(2):
        run("refresh @mail @corpus @model --folder News --drain")
    assert json.loads(run("lookup @model spark")) == pytest.approx(
        {"spark": math.log(3 / 2)}
    )


def test_refresh_ingests_files_exactly_once_regardless_of_age(spark, run, tmp_path):
    write_files(tmp_path, {"mail/Inbox/test/1_1_1.eml": part("on time")})
    run("refresh @mail @corpus @model --drain")
    for msg_id, mtime in [(2, time.time() - 30 * 86_400), (3, 0)]:
        write_files(tmp_path, {f"mail/Inbox/test/1_2_{msg_id}.eml": part("late")})
        os.utime(tmp_path / f"mail/Inbox/test/1_2_{msg_id}.eml", (mtime, mtime))
    for _ in range(2):
        run("refresh @mail @corpus @model --drain")
    assert_rows_equal(
        Corpus(spark, f"{tmp_path}/corpus").read().select("msg_id"), [(1,), (2,), (3,)]
    )


def test_incremental_export_and_import_preserve_accounts_and_order(
    spark, run, tmp_path
):
    corpus = Corpus(spark, f"{tmp_path}/corpus")
    texts = [f"text {n}" for n in range(30)]
    corpus.append_documents(
        make_corpus_df(spark, texts[:20], 1).union(make_corpus_df(spark, ["b", ""], -2))
    )
    n_appends = json.loads(run("export @corpus @text"))["n_appends"]
    corpus.append_documents(
        make_corpus_df(spark, texts[20:], 1).union(make_corpus_df(spark, ["c"], 3))
    )
    run(f"export @corpus @text --append-from {n_appends}")
    run("import @text @copy")
    imported_df = (
        Corpus(spark, f"{tmp_path}/copy").read().orderBy("account_id", "position")
    )
    expected = [(-2, "b"), (-2, ""), *((1, text) for text in texts), (3, "c")]
    assert imported_df.select("account_id", "text").collect() == expected


def test_import_framed_corpus_and_rebuild_model(run, tmp_path):
    write_files(tmp_path, {"old/corpus": b"\x06spark\n\x05null\n"})
    run("import @old @corpus --format framed")
    run("rebuild @corpus @model --window-size 1")
    scores = json.loads(run("lookup @model spark null"))
    assert scores == pytest.approx({"spark": math.log(3 / 2), "null": 0})


def test_updates_from_tables(run, odd_dir):
    messages = f"{odd_dir}/mail_messages.parquet"
    accounts = f"{odd_dir}/mail_accounts.parquet"
    reports = run(f"update-batches {messages} @corpus @model").splitlines()
    assert [json.loads(report)["batch_id"] for report in reports] == [10, 11, 13, 14]
    assert "density_pct" in run(f"update-accounts {messages} {accounts} @other @models")


@pytest.mark.parametrize(
    "line", ["update @none @c @m", "rebuild @none @m", "lookup @none spark"]
)
def test_missing_inputs_fail_before_anything_is_written(run, tmp_path, line):
    with pytest.raises(FileNotFoundError):
        run(line)
    assert not list(tmp_path.iterdir())


def test_command_propagates_write_failure(run, tmp_path):
    write_files(
        tmp_path, {"mail/Inbox/test/a.eml": part("spark"), "model": b"not a folder"}
    )
    with pytest.raises(Exception, match="model"):
        run("update @mail @corpus @model")
