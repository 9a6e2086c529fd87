"""Compare workbook queries with the sheet SQL, run on cells from a simple, independent parser."""

import io
import re
import zipfile
from pathlib import Path
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from paytally.queries import sheets_sql, streams, workbooks
from paytally.queries.feeds_sql import ACCOUNT_KEYS, INVOICE_KEYS, IS_OK
from paytally.queries.sheets_sql import WITH_SHEETS
from tests.builders import write_tables
from tests.support import assert_same_rows, run_sql


def format_amount_sql(amount_sql: str, plus_sign: str = "") -> str:
    rounded_sql = f"round_even({amount_sql}, 2)"
    return (
        f"CASE WHEN {rounded_sql} >= 0 THEN '{plus_sign}' ELSE '' END || {rounded_sql}"
    )


def parse_sheets_reference(content: bytes) -> dict[str, dict[int, list]] | None:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        Path(name).name: minidom.parse(archive.open(name))
        for name in archive.namelist()
    }

    def find_tags(name: str, *roots) -> list:
        return [
            tag
            for part in roots or parts.values()
            for tag in part.getElementsByTagName(name)
        ]

    def get_text(node, name: str) -> str:
        return "".join(
            child.data for tag in find_tags(name, node) for child in tag.childNodes
        )

    targets = {
        tag.getAttribute("Id"): tag.getAttribute("Target")
        for tag in find_tags("Relationship")
    }
    shared_strings = [get_text(item, "t") for item in find_tags("si")]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in find_tags("xf", *find_tags("cellXfs"))
    ]
    date_format_ids = {
        "14",
        *(
            tag.getAttribute("numFmtId")
            for tag in find_tags("numFmt")
            if "yy" in tag.toxml()
        ),
    }

    def parse_cell(cell) -> dict:
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v") or get_text(cell, "t")
        value = shared_strings[int(value)] if cell_type == "s" else value
        if not value:
            return {"kind": "empty"}
        if cell_type not in ("", "b"):
            return {"kind": "text", "text": value}
        is_date = format_ids[int(cell.getAttribute("s") or 0)] in date_format_ids
        return {
            "kind": "bool" if cell_type else "date" if is_date else "num",
            "num": float(value),
        }

    def parse_row(row) -> list:
        cells = []
        for cell in find_tags("c", row):
            letters = re.sub(r"\d", "", cell.getAttribute("r"))[::-1]
            column_number = sum(
                (int(letter, 36) - 9) * 26**power
                for power, letter in enumerate(letters)
            )
            cells += [{"kind": "empty"}] * (column_number - 1 - len(cells)) + [
                parse_cell(cell)
            ]
        return cells

    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r") or row_number) - 1: parse_row(row)
            for row_number, row in enumerate(
                find_tags("row", parts[Path(targets[sheet.getAttribute("r:id")]).name]),
                start=1,
            )
        }
        for sheet in find_tags("sheet")
    }


def write_reference_sheet_tables(files: list[dict], folder: Path) -> str:
    uploads, sheet_rows = [], []
    for file in files:
        sheets = parse_sheets_reference(file["content"])
        uploads.append(file | {"sheet_names": sheets and list(sheets)})
        sheet_rows += [
            {
                "file_id": file["file_id"],
                "sheet": sheet,
                "row_idx": row_idx,
                "cells": cells,
            }
            for sheet, rows in (sheets or {}).items()
            for row_idx, cells in rows.items()
        ]
    return write_tables(folder, uploads=uploads, sheet_rows=sheet_rows)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def files(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()


@pytest.fixture(scope="module")
def check(spark, data_dir, files, tmp_path_factory):
    reference_dir = write_reference_sheet_tables(
        files, tmp_path_factory.mktemp("split")
    )

    def assert_matches_sql(query, sql: str) -> None:
        assert_same_rows(
            query(spark, data_dir).drop("message"), run_sql(reference_dir, sql)
        )

    return assert_matches_sql


def test_scan_sheet_cells(check):
    sql = """
    SELECT file_id, sheet, row_idx, col_idx, cell.* FROM (
        SELECT *, unnest(cells) AS cell, unnest(range(len(cells))) AS col_idx FROM sheet_rows)
    WHERE cell.kind <> 'empty'
    """
    check(workbooks.scan_sheet_cells, sql)


@pytest.mark.parametrize(
    "query, suppliers",
    [
        (workbooks.read_invoice_workbooks, "%"),
        (workbooks.invoice_bradesco_dental, "Bradesco Dental"),
        (workbooks.invoice_bradesco_saude, "Bradesco Saude"),
        (workbooks.invoice_unimed, "Unimed"),
    ],
)
def test_read_invoice_workbooks(check, query, suppliers):
    sql = f"""{WITH_SHEETS}
    SELECT {ACCOUNT_KEYS}, file_id, sum(desconto) AS desconto_fatura, sum(custo) AS custo_fatura,
        count(*) AS qtd_vidas
    FROM sound_lines WHERE fornecedor LIKE '{suppliers}' GROUP BY ALL
    """
    check(query, sql)


def test_read_ledger_workbooks(check):
    check(workbooks.read_ledger_workbooks, sheets_sql.LEDGER_EXPECTED)


@pytest.mark.parametrize(
    "query", [workbooks.audit_workbooks, streams.stream_audit_workbooks]
)
def test_audit(check, query):
    check(query, sheets_sql.RECONCILE_ALL_SUPPLIERS)


def test_audit_workbook_errors(check):
    sql = f"SELECT * EXCLUDE (row_idx) FROM ({sheets_sql.SUPPLIER_ERROR_CODES})"
    check(workbooks.audit_workbook_errors, sql)


def test_audit_divergence_report(check):
    sql = f"""
    SELECT empresa_id, ciclo,
        row_number() OVER (PARTITION BY empresa_id, ciclo ORDER BY r.position) AS position,
        fornecedor, matricula, nome, qtd_vidas AS vidas,
        {format_amount_sql("desconto_esperado")} AS esperado, {format_amount_sql("desconto_fatura")} AS fatura,
        {format_amount_sql("diferenca", "+")} AS diferenca, status
    FROM ({sheets_sql.ORDERED_RESULTS}) r WHERE NOT {IS_OK}
    """
    check(workbooks.audit_divergence_report, sql)


def test_export_workbooks(check):
    sql = f"""
    SELECT empresa_id, ciclo, 'conciliacao_042026.xlsx' AS file_name, * EXCLUDE (empresa_id, ciclo)
    FROM ({sheets_sql.ORDERED_RESULTS})
    """
    check(workbooks.export_workbooks, sql)


def test_audit_backfill_resume(check):
    sql = f"""{WITH_SHEETS},
    runs AS (
        SELECT empresa_id, ciclo, count(DISTINCT slot = 'ledger') = 2 AS ready
        FROM routed GROUP BY ALL),
    failures AS (
        SELECT empresa_id, ciclo, count(*) AS failed FROM ({sheets_sql.SUPPLIER_ERROR_CODES})
        GROUP BY ALL)
    SELECT empresa_id, ciclo,
        CASE WHEN NOT ready THEN 'not_ready' WHEN count(status) = 0 THEN 'failed'
             WHEN failed > 0 THEN 'partial' ELSE 'complete' END AS outcome,
        count(DISTINCT fornecedor) AS suppliers_ok, coalesce(failed, 0) AS suppliers_failed,
        count(status) AS result_rows, count(*) FILTER (NOT {IS_OK}) AS qtd_div,
        coalesce(sum(diferenca), 0) AS diferenca
    FROM runs LEFT JOIN failures USING (empresa_id, ciclo)
    LEFT JOIN results USING (empresa_id, ciclo) GROUP BY empresa_id, ciclo, ready, failed
    """
    check(workbooks.audit_backfill_resume, sql)


def test_audit_folder(spark, data_dir, files, tmp_path):
    visible_files = [
        file for file in files if file["content"] and file["file_name"][0] not in "._"
    ]
    difference_sql = "sum(desconto_fatura) - sum(desconto_esperado)"
    sql = f"""{WITH_SHEETS}
    SELECT {INVOICE_KEYS}, count(*) FILTER (desconto_esperado > 0) AS colaboradores,
        count(*) FILTER ({IS_OK}) AS qtd_ok, count(*) FILTER (NOT {IS_OK}) AS qtd_div,
        'R$ ' || {format_amount_sql("sum(desconto_fatura)")} AS fatura,
        'R$ ' || {format_amount_sql("sum(desconto_esperado)")} AS esperado,
        'R$ ' || {format_amount_sql(difference_sql, "+")} AS diferenca, abs({difference_sql}) > 0.05 AS total_mismatch,
        '02/04/2026' AS report_date
    FROM results GROUP BY ALL
    """
    expected = run_sql(write_reference_sheet_tables(visible_files, tmp_path), sql)
    assert_same_rows(workbooks.audit_folder(spark, data_dir), expected)
