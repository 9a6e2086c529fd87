"""Tests for watching a folder as files are added, overwritten, partially copied and deleted."""

import os
import time
from collections import Counter

import pytest

from paytally import FolderWatch
from paytally.model import RESULT_COLUMNS
from paytally.sources import folders
from paytally.sources.folders import list_folder, read_folder, read_listed_files
from paytally.sources.stored import StoredTable
from paytally.sources.workspace import stage
from tests.builders import timestamp_at, build_xlsx_from_rows
from tests.support import assert_same_rows, to_multiset, settings
from tests.worked_example import (
    EXPECTED_RESULTS,
    UNIMED,
    ExampleMonth,
    write_month_files,
)

MARCH_PARTITION_PATH = "in/empresa_id=1/ciclo=2026-03"


@pytest.fixture
def job(spark, tmp_path) -> FolderWatch:
    write_month_files(ExampleMonth(), tmp_path / MARCH_PARTITION_PATH)
    return FolderWatch(spark, f"{tmp_path}/in", f"{tmp_path}/job", every="1 second")


def build_invoice_xlsx(deduction: int) -> bytes:
    content = build_xlsx_from_rows(
        {"unimed": [ExampleMonth().unimed[0], [101, deduction, 1]]}
    )
    # Zip files allow trailing padding, so pad every version to the same size.
    return content.ljust(3000, b"\0")


def test_refresh_reaudits_only_runs_with_overwritten_partial_or_deleted_files(
    job, tmp_path
):
    write_month_files(ExampleMonth(), tmp_path / "in/empresa_id=2/ciclo=2026-03")
    new_invoice_path = tmp_path / MARCH_PARTITION_PATH / "unimed 2.xlsx"

    def write_invoice(content: bytes) -> None:
        new_invoice_path.write_bytes(content)
        os.utime(new_invoice_path, (0, timestamp_at(60).timestamp()))

    def refresh_and_get_billed() -> list[tuple]:
        assert job.refresh() == 1
        rows = job.results.read().where("empresa_id = 1 AND matricula = 101").collect()
        return [
            (row.desconto_fatura, row.invoice_file)
            for row in rows
            if row.fornecedor == UNIMED
        ]

    write_invoice(build_invoice_xlsx(99)[:700])
    assert job.refresh() == 2
    assert to_multiset(job.errors.read().select("empresa_id", "code")) == {
        (1, "INVOICE_UNREADABLE"): 1
    }
    write_invoice(build_invoice_xlsx(99))
    assert (
        refresh_and_get_billed() == [(99, new_invoice_path.name)]
        and job.errors.read().isEmpty()
    )
    write_invoice(build_invoice_xlsx(10))
    assert refresh_and_get_billed() == [(10, new_invoice_path.name)]
    assert job.refresh() == 0
    new_invoice_path.unlink()
    assert refresh_and_get_billed() == [(50, "fatura_unimed.xlsx")]


def test_running_watch_retries_failed_refresh(job, monkeypatch):
    def fail_write(*_, **__):
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "replace", fail_write)
        job.refresh()
    [query], deadline = job.start(), time.monotonic() + 300
    while query.isActive and not query.recentProgress and time.monotonic() < deadline:
        time.sleep(0.2)
    query.stop()
    expected = Counter((1, "2026-03", *row) for row in EXPECTED_RESULTS)
    assert to_multiset(job.results.read().select(RESULT_COLUMNS)) == expected


def test_filtered_out_files_are_not_opened(spark, job, tmp_path):
    (tmp_path / MARCH_PARTITION_PATH / "too large to open").write_bytes(bytes(20_000))
    listing_df = stage(
        list_folder(spark, f"{tmp_path}/in").where("file_name LIKE '%unimed%'")
    )
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "10000"}):
        [file] = read_listed_files(f"{tmp_path}/in", listing_df).collect()
    assert (
        file.content
        == (tmp_path / MARCH_PARTITION_PATH / "fatura_unimed.xlsx").read_bytes()
    )


def test_many_small_files_use_few_partitions_and_skip_filtered_out_files(
    spark, tmp_path
):
    for empresa_id in range(1200):
        (tmp_path / f"empresa_id={empresa_id}").mkdir()
        (tmp_path / f"empresa_id={empresa_id}/wanted").write_bytes(b"%d" % empresa_id)
    (tmp_path / "too large to open").write_bytes(bytes(20_000))
    listing_df = list_folder(spark, str(tmp_path))
    for df in (listing_df, read_folder(spark, str(tmp_path))):
        assert df.rdd.getNumPartitions() <= 8 and len(df.inputFiles()) < 20
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "10000"}):
        files_df = read_listed_files(
            str(tmp_path), stage(listing_df.where("file_name = 'wanted'"))
        )
        actual = to_multiset(files_df.select("empresa_id", "content"))
    assert actual == Counter(
        (empresa_id, b"%d" % empresa_id) for empresa_id in range(1200)
    )


def test_executor_listing_matches_spark_file_source(spark, tmp_path, monkeypatch):
    visible_paths = ["a", "b/c/d/e/Férias 1% [2]", "b/f", "_g=1/h", "ciclo=2026-03/i"]
    for name in [*visible_paths, ".j/k", "_l/m", "b/.n", "b/_o", "p._COPYING_"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "empty").touch()
    (tmp_path / "link").symlink_to(tmp_path / "b/c")
    (tmp_path / "dangling").symlink_to(tmp_path / "gone")
    monkeypatch.setattr(folders, "_FOLDERS_PER_TASK", 1)
    listing_df = list_folder(spark, str(tmp_path))
    files_df = read_folder(spark, str(tmp_path))
    monkeypatch.setattr(folders, "_mounted_root", lambda *_: None)
    assert files_df.count() == len(visible_paths) + 1
    assert_same_rows(listing_df, list_folder(spark, str(tmp_path)))
    assert_same_rows(files_df, read_folder(spark, str(tmp_path)))
    assert_same_rows(
        files_df, read_listed_files(str(tmp_path), listing_df).select(files_df.columns)
    )


def test_files_modified_or_deleted_after_listing_are_skipped(spark, tmp_path):
    for name in ("kept", "changed", "removed"):
        (tmp_path / name).write_text(name)
    listing_df = list_folder(spark, str(tmp_path))
    (tmp_path / "changed").write_text("saved again")
    (tmp_path / "removed").unlink()
    assert to_multiset(
        read_listed_files(str(tmp_path), listing_df).select("content")
    ) == {(b"kept",): 1}
