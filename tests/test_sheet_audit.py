"""Test the worked example and its variations in a single audit, with one employer per case."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from paytally import audit_sheets
from paytally.model import STATUS_AMOUNT_MISMATCH, STATUS_OK
from tests.builders import as_cell_tables, as_workbooks
from tests.worked_example import (
    DENTAL,
    HEALTH,
    EXPECTED_RESULTS,
    UNIMED,
    ExampleMonth,
    to_decimals,
)


def set_cells(sheet: str, row_idx: int, col_idx: int, *values):
    def mutate(month: ExampleMonth) -> None:
        cells = getattr(month, sheet)[row_idx]
        cells += [None] * (col_idx - len(cells))
        cells[col_idx : col_idx + len(values)] = values

    return mutate


def cut(sheet: str, num_rows: int):
    def mutate(month: ExampleMonth) -> None:
        del getattr(month, sheet)[num_rows:]

    return mutate


def rename_sheet(file_key: str, new_name: str | None):
    def mutate(month: ExampleMonth) -> None:
        month.files[file_key].sheets = new_name and {new_name: getattr(month, file_key)}

    return mutate


def errors_for_all_suppliers(code: str) -> dict[str, str]:
    return dict.fromkeys((DENTAL, HEALTH, UNIMED), code)


FAILURE_CASES = {
    "decimal comma": (
        [set_cells("dental", 3, 3, "12,50")],
        {DENTAL: "INVOICE_BAD_AMOUNT"},
    ),
    "date as cost": (
        [set_cells("health", 3, 1, date(2026, 3, 1))],
        {HEALTH: "INVOICE_BAD_AMOUNT"},
    ),
    "bad cost on a dropped row": ([set_cells("dental", 5, 2, "-")], {}),
    "unreadable invoice": (
        [rename_sheet("unimed", None)],
        {UNIMED: "INVOICE_UNREADABLE"},
    ),
    "invoice sheet": (
        [rename_sheet("unimed", "Unimed")],
        {UNIMED: "INVOICE_SHEET_MISSING"},
    ),
    "accent": (
        [set_cells("health", 0, 0, "Matrícula Titular")],
        {HEALTH: "INVOICE_HEADER_MISSING"},
    ),
    "required cost": (
        [set_cells("unimed", 0, 2, "Custo")],
        {UNIMED: "INVOICE_COLUMNS_MISSING"},
    ),
    "no deductions": (
        [set_cells("dental", 1, 3, None)],
        {DENTAL: "INVOICE_COLUMNS_MISSING"},
    ),
    "empty invoice": ([cut("dental", 3)], {DENTAL: "INVOICE_EMPTY"}),
    "unreadable ledger": (
        [rename_sheet("ledger", None)],
        errors_for_all_suppliers("LEDGER_UNREADABLE"),
    ),
    "ledger sheet": (
        [rename_sheet("ledger", "Total")],
        errors_for_all_suppliers("LEDGER_SHEET_MISSING"),
    ),
    "earlier header": (
        [set_cells("ledger", 0, 0, "Mat", "Nome")],
        errors_for_all_suppliers("LEDGER_BLOCK_MISSING"),
    ),
    "no subheader": (
        [cut("ledger", 2)],
        errors_for_all_suppliers("LEDGER_COLUMNS_MISSING"),
    ),
    "last block short": (
        [set_cells("ledger", 2, 10, None)],
        {UNIMED: "LEDGER_COLUMNS_MISSING"},
    ),
    "eleventh column": (
        [set_cells("ledger", 2, 10, None), set_cells("ledger", 2, 18, "Custo")],
        {UNIMED: "LEDGER_COLUMNS_MISSING"},
    ),
    "empty ledger": ([cut("ledger", 3)], errors_for_all_suppliers("LEDGER_EMPTY")),
    "both broken": (
        [cut("ledger", 3), cut("unimed", 1)],
        errors_for_all_suppliers("LEDGER_EMPTY") | {UNIMED: "INVOICE_EMPTY"},
    ),
    "broken resend": (
        [lambda month: month.upload("again", "unimed_v2.xlsx")],
        {UNIMED: "INVOICE_UNREADABLE"},
    ),
}

EDGE_CASE_KEYS = (0, 0.5, -7, True, date(2026, 3, 1))
VARIATIONS = {
    "unchanged": [],
    "resend": [
        lambda month: month.upload("again", "UNIMED (1).xlsx", unimed=month.unimed[:2])
    ],
    "no unimed": [lambda month: month.files.pop("unimed")],
    "no ledger": [lambda month: month.files.pop("ledger")],
    "doubled headings": [
        set_cells("dental", 1, 4, "desconto colaborador", "Custo"),
        set_cells("dental", 3, 4, 7, 70),
    ],
    "no cost column": [set_cells("dental", 1, 2, None)],
    "borrowed cost": [set_cells("ledger", 2, 4, None)],
    "tenth column": [
        set_cells("ledger", 2, 10, None),
        set_cells("ledger", 2, 17, "Custo"),
        set_cells("ledger", 3, 17, 9),
    ],
    "odd keys": [
        lambda month: month.unimed.extend([key, 1, 1] for key in EDGE_CASE_KEYS)
    ],
    "text zero": [set_cells("dental", 5, 3, "0")],
    "listed twice": [lambda month: month.ledger.append(month.ledger[3])],
    **{
        f"billed {amount}": [set_cells("dental", 6, 3, amount)]
        for amount in (9.95, 10.05004, 10.0501)
    },
    **{name: mutations for name, (mutations, _) in FAILURE_CASES.items()},
}


class AuditResult:
    def __init__(self) -> None:
        self.rows, self.errors = [], {}

    def of(self, supplier: str, matricula: int):
        [row] = [row for row in self.rows if row[2:4] == (supplier, matricula)]
        return row

    def is_the_example_without(self, suppliers) -> bool:
        expected = Counter(row for row in EXPECTED_RESULTS if row[0] not in suppliers)
        return Counter(row[2:] for row in self.rows) == expected


@pytest.fixture(scope="module", params=[as_cell_tables, as_workbooks])
def outcomes(spark, request) -> dict[str, AuditResult]:
    files, case_names = [], list(VARIATIONS)
    for empresa_id, name in enumerate(case_names):
        month = ExampleMonth(empresa_id=empresa_id)
        for mutate in VARIATIONS[name]:
            mutate(month)
        files += month.files.values()
    audit = audit_sheets(request.param(spark, files))
    results = defaultdict(AuditResult)
    for row in audit.results.collect():
        results[case_names[row.empresa_id]].rows.append(row)
    for row in audit.errors.collect():
        assert (
            results[case_names[row.empresa_id]].errors.setdefault(row.fornecedor, row)
            is row
        )
    return results


def test_worked_example(outcomes):
    assert outcomes["unchanged"].is_the_example_without([])
    assert not outcomes["unchanged"].errors


@pytest.mark.parametrize("name", FAILURE_CASES)
def test_failure_reports_one_error_without_affecting_other_suppliers(outcomes, name):
    _, expected_codes = FAILURE_CASES[name]
    errors = outcomes[name].errors
    assert {
        supplier: error.code for supplier, error in errors.items()
    } == expected_codes
    assert outcomes[name].is_the_example_without(expected_codes)
    assert all(
        ".xlsx" in error.message and "null" not in error.message
        for error in errors.values()
    )


def test_error_messages_identify_row_column_or_sheet(outcomes):
    bad_amount = outcomes["decimal comma"].errors[DENTAL]
    assert bad_amount.row_idx == 3 and "row 4" in bad_amount.message
    assert "'custo empresa'" in outcomes["required cost"].errors[UNIMED].message
    assert "'Total'" in outcomes["ledger sheet"].errors[UNIMED].message


def test_latest_upload_replaces_earlier_file(outcomes):
    assert outcomes["resend"].of(UNIMED, 101).qtd_vidas == 1
    assert outcomes["resend"].of(UNIMED, 103).qtd_vidas is None


def test_supplier_without_invoice_has_no_rows_or_errors(outcomes):
    assert outcomes["no unimed"].is_the_example_without([UNIMED])
    assert not outcomes["no unimed"].errors


def test_run_without_ledger_is_not_audited(outcomes):
    assert not outcomes["no ledger"].rows and not outcomes["no ledger"].errors


def test_duplicate_headings_use_rightmost_deduction_and_leftmost_cost(outcomes):
    row = outcomes["doubled headings"].of(DENTAL, 101)
    assert (row.desconto_fatura, row.custo_fatura) == to_decimals(7, 5)


def test_missing_optional_cost_column_defaults_to_zero(outcomes):
    assert outcomes["no cost column"].of(DENTAL, 101).custo_fatura == 0


def test_ledger_block_spans_ten_columns_and_can_overlap_next_block(outcomes):
    assert outcomes["borrowed cost"].of(DENTAL, 101).custo_esperado == 200
    assert outcomes["tenth column"].of(UNIMED, 101).custo_esperado == 9


def test_ids_are_nonzero_numbers_truncated_toward_zero(outcomes):
    ids = {
        row.matricula for row in outcomes["odd keys"].rows if row.fornecedor == UNIMED
    }
    assert ids - set(range(101, 107)) == {0, -7, 1}


def test_text_zero_counts_as_invoice_line_unlike_numeric_zero(outcomes):
    row = outcomes["text zero"].of(DENTAL, 101)
    assert (row.qtd_vidas, row.custo_fatura) == (3, 15)


def test_duplicate_ledger_rows_each_join_to_full_invoice_total(outcomes):
    rows = [row for row in outcomes["listed twice"].rows if row.fornecedor == DENTAL]
    assert sum(row.desconto_fatura for row in rows) == Decimal("105.14")


@pytest.mark.parametrize(
    "amount, status",
    [(9.95, STATUS_OK), (10.05004, STATUS_OK), (10.0501, STATUS_AMOUNT_MISMATCH)],
)
def test_tolerance_is_inclusive_and_applies_after_rounding(outcomes, amount, status):
    assert outcomes[f"billed {amount}"].of(DENTAL, 102).status == status


def test_tolerance_is_configurable(spark):
    audit = audit_sheets(
        as_cell_tables(spark, [*ExampleMonth().files.values()]), tolerance=Decimal(30)
    )
    assert {row[2:4] for row in audit.results.collect() if row.status != STATUS_OK} == {
        (UNIMED, 102),
        (UNIMED, 103),
    }
