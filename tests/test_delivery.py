"""Test delivery end to end, from an input folder to the output tables, reports and Excel files."""

import csv
import io
import os
from collections import Counter
from datetime import date

import pytest

from paytally import audit_folder, audit_sheets
from paytally.plans.delivery import (
    export_workbooks,
    read_exported_workbooks,
    write_divergence_report,
)
from paytally.sources.folders import archive_workbooks, partition_folder, read_folder
from tests.builders import as_cell_tables, as_workbooks, timestamp_at, table
from tests.support import assert_same_rows, to_multiset
from tests.worked_example import (
    DENTAL,
    HEALTH,
    EXPECTED_RESULTS,
    EXPECTED_SUMMARY,
    UNIMED,
    ExampleMonth,
    write_month_files,
)

RUN_DATE = date(2026, 4, 2)
TABLES = {"results", "summary", "divergences", "errors", "unrecognized", "not_ready"}


def test_unpartitioned_folder_is_audited_as_one_run_using_latest_file(spark, tmp_path):
    month = ExampleMonth()
    month.upload("unimed", "z_unimed.xlsx")
    month.upload("again", "a_unimed.xlsx", unimed=month.unimed)
    month.upload("hidden", "._unimed.xlsx")
    month.upload("stray", "Bradesco_Saúde.xlsx")
    input_dir = write_month_files(month, tmp_path / "março [1]")
    output_dir = tmp_path / "out [1]"

    delivery = audit_folder(spark, input_dir, str(output_dir), RUN_DATE)

    assert to_multiset(delivery.results) == Counter(
        (0, "2026-04", *row) for row in EXPECTED_RESULTS
    )
    assert to_multiset(delivery.summary) == Counter(
        (0, "2026-04", *row, "02/04/2026") for row in EXPECTED_SUMMARY
    )
    assert delivery.divergences.count() == 6
    assert [row.file_name for row in delivery.unrecognized.collect()] == [
        "Bradesco_Saúde.xlsx"
    ]
    assert {path.name for path in output_dir.iterdir()} == TABLES


def test_job_completes_when_every_supplier_fails(spark, tmp_path):
    unreadable_month = ExampleMonth()
    incomplete_month = ExampleMonth()
    unreadable_month.files["ledger"].sheets = None
    del incomplete_month.files["ledger"]
    write_month_files(unreadable_month, tmp_path / "in/empresa_id=1")
    write_month_files(incomplete_month, tmp_path / "in/empresa_id=2")

    delivery = audit_folder(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", export=True, report=True
    )

    assert delivery.results.isEmpty() and delivery.summary.isEmpty()
    assert to_multiset(delivery.errors.select("empresa_id", "code")) == {
        (1, "LEDGER_UNREADABLE"): 3
    }
    assert [row.empresa_id for row in delivery.not_ready.collect()] == [2]


def test_does_not_overwrite_existing_output(spark, tmp_path):
    input_dir = write_month_files(ExampleMonth(), tmp_path / "in")
    with pytest.raises(FileExistsError):
        audit_folder(spark, input_dir, input_dir)
    assert len(os.listdir(input_dir)) == 4


def test_export_splits_run_across_files_at_row_limit(spark, tmp_path):
    audit = audit_sheets(as_cell_tables(spark, [*ExampleMonth().files.values()]))
    export_workbooks(audit, str(tmp_path), RUN_DATE, rows_per_file=8)

    rows = (
        read_exported_workbooks(spark, str(tmp_path), 8).orderBy("position").collect()
    )
    expected_in_upload_order = sorted(
        EXPECTED_RESULTS, key=lambda row: [UNIMED, DENTAL, HEALTH].index(row[0])
    )
    assert [row[3:] for row in rows] == [
        (position, *row) for position, row in enumerate(expected_in_upload_order, 1)
    ]
    assert Counter(row.file_name for row in rows) == {
        "conciliacao_042026.xlsx": 8,
        "conciliacao_042026_2.xlsx": 8,
        "conciliacao_042026_3.xlsx": 4,
    }


def test_archive_preserves_file_names_and_prevents_path_traversal(spark, tmp_path):
    visible_names = [
        "a.xlsx",
        "a.xlsx",
        "Férias 100% [1] %20+{x}*?#.XLSX",
        "às 10:30",
        "a/../../../../../b",
    ]
    visible_names += [
        "ciclo=1999-01",
        "é" * 300,
        " a ",
        "a\nb",
        "a.gz",
        "a._COPYING_",
        "c\\d",
    ]
    hidden_names = [".a", "_a", "_a=1", "_metadata", "../a"]
    files = [
        {"file_id": -i, "file_name": name, "arrived_at": timestamp_at(i / 7)}
        | {"empresa_id": -5, "ciclo": "2026/03 +%", "content": b"%d" % i}
        for i, name in enumerate(visible_names + hidden_names)
    ]
    empty_file = {"file_id": 99, "file_name": "empty", "content": b""}

    archive_workbooks(
        table(spark, "workbooks", [*files, empty_file]), f"{tmp_path}/archive"
    )

    assert os.listdir(tmp_path) == ["archive"]
    expected_df = table(spark, "workbooks", files[: len(visible_names)])
    assert_same_rows(read_folder(spark, f"{tmp_path}/archive"), expected_df)


def test_accented_file_names_are_not_silently_dropped_in_ascii_locale(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("paytally.sources.folders._sees_only_ascii", lambda *_: True)
    month = ExampleMonth()
    month.upload("unimed", "Cobrança Unimed.xlsx")
    with pytest.raises(OSError, match="UTF-8 locale"):
        read_folder(spark, write_month_files(month, tmp_path / "plain"))

    workbooks_df = as_workbooks(spark, [*month.files.values()]).table
    archive_workbooks(workbooks_df, f"{tmp_path}/archive")
    assert_same_rows(read_folder(spark, f"{tmp_path}/archive"), workbooks_df)


def test_report_csv_file_names_sort_in_row_order(spark, tmp_path):
    month = ExampleMonth()
    [sheet] = month.files["ledger"].sheets.values()
    for row in sheet:
        row[:] = [' Zé, "B"\n' if cell == "Pessoa B" else cell for cell in row]
    audit = audit_sheets(as_cell_tables(spark, [*month.files.values()]))
    report_df = write_divergence_report(audit, str(tmp_path), rows_per_file=3).orderBy(
        "position"
    )

    files = sorted((tmp_path / "empresa_id=1/ciclo=2026-03").iterdir())
    assert [file.suffix for file in files] == [".csv"] * 3 and (
        tmp_path / "_SUCCESS"
    ).exists()
    parts = [list(csv.reader(io.StringIO(file.read_text("utf-8")))) for file in files]
    assert {part[0][1] for part in parts} == {"Matrícula"}
    no_divergence_row, *rows = (row for part in parts for row in part[1:])
    assert (
        no_divergence_row == [HEALTH, *[""] * 6, "✅ Sem divergências"]
        and rows[0][2] == ' Zé, "B"\n'
    )
    expected = [
        ["" if value is None else str(value) for value in row[3:]]
        for row in report_df.collect()
    ]
    assert rows == expected


def test_partition_folder_names_match_spark_output(spark, tmp_path):
    months = ["2026-03", "", None, "março 26+", "../a", "\"#%'*/:=?\\\x7f{}[]^\t"]
    df = spark.createDataFrame(enumerate(months), "number int, ciclo string")
    df.write.partitionBy("ciclo").csv(f"{tmp_path}/out")
    expected_names = {folder.name for folder in tmp_path.glob("out/ciclo=*")}
    assert {
        row[0] for row in df.select(partition_folder("ciclo")).collect()
    } == expected_names
