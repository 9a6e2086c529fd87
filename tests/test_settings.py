"""Test configuring suppliers, the ledger and the tolerance from a JSON file."""

import json
from collections import Counter
from dataclasses import replace

import pytest

from paytally import BUILT_IN, audit_sheets, read_settings
from paytally.model import STATUS_OK, TOLERANCE
from paytally.queries import workbooks
from paytally.settings import SettingsError
from tests.builders import (
    Upload,
    as_cell_tables,
    as_workbooks,
    build_workbook_rows,
    write_tables,
)
from tests.support import to_multiset
from tests.worked_example import DENTAL, HEALTH, EXPECTED_RESULTS, UNIMED, ExampleMonth


@pytest.fixture
def settings_of(tmp_path):
    def load_settings(config: dict | str):
        path = tmp_path / "settings.json"
        path.write_text(config if isinstance(config, str) else json.dumps(config))
        return read_settings(str(path))

    return load_settings


def test_omitted_settings_use_defaults(settings_of):
    defaults = settings_of({})
    assert (list(defaults.registry), defaults.tolerance) == (list(BUILT_IN), TOLERANCE)
    new_supplier = dict(
        keywords=["N"],
        ledger_label="n",
        sheet="n",
        key_header="a",
        deduction_header="b",
    )
    registry = settings_of(
        {"suppliers": {"Nova": new_supplier, HEALTH: {"keywords": ["B"]}}}
    ).registry
    dental, health, unimed = BUILT_IN
    assert list(registry)[:3] == [dental, replace(health, keywords=("b",)), unimed]
    assert (registry.names, registry.ledger) == (
        [*BUILT_IN.names, "Nova"],
        BUILT_IN.ledger,
    )


@pytest.mark.parametrize(
    "given, complaint",
    [
        ("{", "line 1"),
        ("[]", "must be a JSON object"),
        ({"tolerence": 1}, "no setting 'tolerence'"),
        ({"tolerance": "0,10"}, "tolerance must be"),
        ({"tolerance": -1}, "tolerance must be"),
        ('{"tolerance": NaN}', "tolerance must be"),
        ({"ledger": {"sheets": "total"}}, "sheets must be a list"),
        ({"ledger": {"keywords": []}}, "keywords must not be empty"),
        ({"ledger": {"block_width": True}}, "block_width must be a whole number"),
        ({"ledger": {"block_headings": ["a"]}}, "must stand for fatura"),
        ({"suppliers": {UNIMED: {"reader": "x"}}}, "no setting 'reader'"),
        ({"suppliers": {UNIMED: {"row_policy": "x"}}}, "row_policy must be"),
        ({"suppliers": {"Unimd": {"sheet": "x"}}}, "Unimd is none of"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(settings_of, given, complaint):
    with pytest.raises(SettingsError, match=f"settings.json: .*{complaint}"):
        settings_of(given)


@pytest.mark.parametrize("source_of", [as_cell_tables, as_workbooks])
def test_audits_ledger_with_custom_headings_and_sheet_names(
    spark, settings_of, source_of
):
    month = ExampleMonth()
    month.ledger[1][:2] = "ID", "Employee"
    month.ledger[2][2:] = ["Price", "Deducted", "Our share"] * 3
    month.unimed[0][2] = "Employer"
    sheets = {
        "last": month.ledger[:4],
        "total": ExampleMonth().ledger,
        "next": month.ledger,
    }
    month.files["ledger"] = Upload("PAYROLL unimed.xlsx", sheets)
    ledger_config = {
        "keywords": ["Payroll"],
        "sheets": ["first", "next", "last"],
        "id_headings": ["mat", "ID"],
        "name_headings": ["employee"],
        "block_headings": ["price", "deducted", "share"],
        "block_width": 3,
    }
    supplier_config = {UNIMED: {"cost_headers": ["employer"]}}
    settings = settings_of({"ledger": ledger_config, "suppliers": supplier_config})
    audit = audit_sheets(source_of(spark, [*month.files.values()]), settings.registry)
    assert to_multiset(audit.results) == Counter(
        (1, "2026-03", *row) for row in EXPECTED_RESULTS
    )


def test_audit_applies_example_settings(spark, tmp_path):
    ledger = [
        ["Matrícula", "Nome", "Bradesco Dental"],
        [None, None, "Fatura", "Desconto", *[None] * 8, "Custo"],
        [999, "Pessoa A", 2, 1.1],
    ]
    files = [
        Upload("bradesco dental.xlsx", {"bradesco": ExampleMonth().dental[:3]}),
        Upload("descontos.xlsx", {"Planilha1": ledger}),
    ]
    data_dir = write_tables(tmp_path, workbooks=build_workbook_rows(files))
    [row] = workbooks.audit_with_settings(spark, data_dir).collect()
    assert (row.fornecedor, float(row.diferenca), row.status) == (
        DENTAL,
        -0.1,
        STATUS_OK,
    )
