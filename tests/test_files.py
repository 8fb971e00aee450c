"""Tests for mail export and corpus file I/O. All messages and corrupted bytes are synthetic."""

import os

import pytest

from termtide import ModelSettings
from termtide.jobs.build import build_model_from_files
from termtide.jobs.quarantine import migrate_framed_files
from termtide.scaling.partitions import task_slots
from termtide.sources import text_files
from termtide.sources.folders import SkippedFilesWarning
from termtide.sources.framed_files import read_framed_files
from termtide.sources.mail_files import read_eml_folder
from tests import plain, samples
from tests.support import assert_rows_equal, configured, make_corpus_df, write_files


def test_reads_only_top_level_eml_files(spark, tmp_path):
    skipped = [
        "Inbox/Test/1_1_1.eml",
        "Inbox/test/old/1_1_2.eml",
        "Inbox/test/year=2024/1_1_3.eml",
    ]
    skipped += ["Inbox/test/1_1_4.txt", "Inbox/test/Inbox/test/1_1_5.eml"]
    write_files(
        tmp_path,
        {"Inbox/test/7_61_-9.eml": b"\xffraw", **dict.fromkeys(skipped, b"no")},
    )
    os.utime(tmp_path / "Inbox/test/7_61_-9.eml", (0, samples.at(1).timestamp()))
    expected = [(-9, 7, "Inbox/test", 61, samples.at(1), b"\xffraw")]
    assert_rows_equal(read_eml_folder(spark, str(tmp_path)), expected)


def test_supports_arbitrary_file_and_folder_names(spark, tmp_path):
    write_files(
        tmp_path,
        {"[Mail]/All {1}/re 1.eml": b"same", "[Mail]/All {1}/re 2.eml": b"same"},
    )
    messages = read_eml_folder(spark, tmp_path.as_uri(), "[Mail]/All {1}").collect()
    assert len({row.msg_id for row in messages}) == 2
    assert {(row.account_id, row.batch_id) for row in messages} == {(0, 0)}


def test_small_mail_files_are_combined_into_fewer_partitions(spark, tmp_path):
    n_files = 10 * task_slots(spark)
    write_files(tmp_path, {f"Inbox/test/{n}.eml": b"x" for n in range(n_files)})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        messages = read_eml_folder(spark, str(tmp_path))
        assert messages.rdd.getNumPartitions() < messages.count() == n_files


def test_missing_mail_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_eml_folder(spark, str(tmp_path))
    (tmp_path / "Inbox/test").mkdir(parents=True)
    assert read_eml_folder(spark, str(tmp_path)).isEmpty()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    contents = [
        *samples.TEXT_FILE_CONTENTS,
        b"".join(b"line %d\r\n\n" % n for n in range(400)),
    ]
    write_files(
        tmp_path, {f"{file_id}.txt": raw for file_id, raw in enumerate(contents)}
    )
    expected = [
        (file_id, line_no, line, 0)
        for file_id, raw in enumerate(contents)
        for line_no, line in enumerate(plain.decode_file_lines(raw), 1)
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "311"}):
        assert_rows_equal(
            text_files.read_text_folder(spark, str(tmp_path)).drop("file_name"),
            expected,
        )


@pytest.mark.parametrize(
    "read", [read_eml_folder, text_files.read_text_folder, read_framed_files]
)
def test_warns_about_hidden_files_skipped_by_spark(spark, tmp_path, read):
    names = ["_a.eml", ".b.eml", "c.eml", "_SUCCESS", ".gone.crc"]
    write_files(tmp_path / "Inbox/test", dict.fromkeys(names, b"x"))
    with pytest.warns(SkippedFilesWarning, match=r"2 files .*: \.b\.eml, _a\.eml$"):
        assert read(spark, str(tmp_path)).count() == 1


def test_reads_text_files_recursively_with_per_file_line_numbers(spark, tmp_path):
    names = ["a.txt", "x y+%20/a.txt", "year=2024/deep/a.txt"]
    write_files(tmp_path, dict.fromkeys(names, b"one\ntwo"))
    lines = text_files.read_text_folder(spark, str(tmp_path)).select(
        "file_name", "line_no"
    )
    assert_rows_equal(lines, [(name, line_no) for name in names for line_no in (1, 2)])


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    write_files(tmp_path, {"1.txt": b"".join(b"%d\n" % n for n in range(1, 500))})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "311"}):
        lines = text_files.read_text_folder(spark, f"{tmp_path}/1.txt")
    assert_rows_equal(
        lines.select("file_id", "line_no", "text"),
        [(1, n, str(n)) for n in range(1, 500)],
    )


def test_corpus_window_uses_numeric_file_order(spark, tmp_path):
    write_files(
        tmp_path,
        {"in/10.txt": b"third\n" + b"later\n" * 50, "in/9.txt": b"first\nsecond"},
    )
    settings = ModelSettings(window_size=3)
    saved = build_model_from_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/model", settings
    )
    expected = plain.model(["first", "second", "third"] + ["later"] * 50, 3)
    assert_rows_equal(saved.rows.select("bucket", "score"), expected.items())


def test_export_overwrites_previous_output_and_preserves_order(spark, tmp_path):
    texts = [f' "text" {n} ' for n in range(300)]
    path = tmp_path / "new/folder"
    text_files.write_account_texts(
        make_corpus_df(spark, ["gone"], account_id=2), str(path)
    )
    text_files.write_account_texts(
        make_corpus_df(spark, texts).repartition(5), str(path)
    )
    files = sorted(path.glob("accounts/*/part-*"))
    assert len(files) > 1
    assert "".join(file.read_text() for file in files) == "".join(
        f"{text}\n" for text in texts
    )


def test_corrupt_framed_file_tails_are_quarantined_with_byte_offset(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {str(n): raw for n, raw in enumerate(samples.FRAMED_FILE_CONTENTS)},
    )
    recovered_df = migrate_framed_files(
        read_framed_files(spark, f"{tmp_path}/in"), str(tmp_path)
    )
    texts = [row.text for row in recovered_df.orderBy("position").collect()]
    assert texts == ["", "abc", "x" * 127, "a\r", "", "ok", "ok"]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    expected = [
        (1, 3, b"\x8e\x01\x00cut short"),
        (2, 3, b"\x90rest"),
        (3, 0, b"\x8d\x00"),
    ]
    assert_rows_equal(
        quarantined_df.select("file_id", "byte_offset", "remainder"), expected
    )
