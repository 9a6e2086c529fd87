"""Tests for the supplier registry, file name routing and custom readers."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from paytally import (
    BUILT_IN,
    Registry,
    Supplier,
    audit_sheets,
    match_and_classify,
    read_active_invoices,
    read_active_ledgers,
)
from paytally.extra_suppliers import QUILVARA, ZEFIRA_ODONTO, read_family_sections
from paytally.operators.routing import route_files
from paytally.sources.tables import read_registry
from tests.builders import as_cell_tables, as_workbooks
from tests.support import to_multiset
from tests.worked_example import (
    DENTAL,
    EXPECTED_RESULTS,
    UNIMED,
    ExampleMonth,
    to_decimals,
)


def test_spec_table_matches_built_in_suppliers(spark, data_root):
    assert list(read_registry(spark, str(data_root / "sf0.001"))) == list(BUILT_IN)


def test_register_returns_new_registry_and_derives_name_from_keywords():
    assert BUILT_IN.register(ZEFIRA_ODONTO).names == [*BUILT_IN.names, "Zefira Odonto"]
    assert len(BUILT_IN.names) == 3


def test_registration_is_case_insensitive():
    mixed_case_supplier = replace(
        ZEFIRA_ODONTO, keywords=["ZEFIRA", "Odonto"], key_header="Registro Titular"
    )
    assert mixed_case_supplier == ZEFIRA_ODONTO


@pytest.mark.parametrize(
    "make",
    [
        lambda: BUILT_IN.register(replace(ZEFIRA_ODONTO, name=UNIMED)),
        lambda: Registry(replace(ZEFIRA_ODONTO, name="ledger")),
        lambda: replace(ZEFIRA_ODONTO, row_policy="lenient"),
        lambda: replace(ZEFIRA_ODONTO, keywords="zefira"),
        lambda: Supplier(("nova",), "nova", "folha"),
    ],
)
def test_invalid_registration_raises_value_error(make):
    with pytest.raises(ValueError):
        make()


def test_routing_is_case_insensitive_but_accent_sensitive(spark):
    expected_slots = {
        "FATURA_UNIMED.pdf": UNIMED,
        "bradesco_saude_dental.xlsx": DENTAL,
        "Bradesco_Saúde.xlsx": None,
        "uni med.xlsx": None,
        "proventos_descontos_unimed.xlsx": "ledger",
    }
    files_df = spark.createDataFrame(
        [(name,) for name in expected_slots], "file_name string"
    )
    assert dict(route_files(files_df, BUILT_IN).collect()) == expected_slots


@pytest.mark.parametrize("supplier", BUILT_IN.names)
def test_reads_and_matches_invoices_for_single_supplier(spark, supplier):
    source = as_workbooks(spark, [*ExampleMonth().files.values()])
    totals_df = read_active_invoices(source, suppliers=[supplier]).accepted_rows
    ledger_df = read_active_ledgers(source).accepted_rows.where(
        F.col("fornecedor") == supplier
    )
    expected = Counter(row[1:] for row in EXPECTED_RESULTS if row[0] == supplier)
    assert (
        to_multiset(match_and_classify(totals_df, ledger_df, keys=["matricula"]))
        == expected
    )


def build_uploads_with_policy(empresa_id: int, first_employee_id: int) -> list:
    month = ExampleMonth(empresa_id=empresa_id)
    month.ledger[1] += [None, None, "Seguro Quilvara"]
    month.ledger[2] += ["Fatura", "Desconto", "Custo"]
    month.ledger[3] += [20, 15, 5]
    policy_rows = [
        ["Vida", "above any section", 999],
        ["Titular", first_employee_id],
        ["Vida", "Pessoa A", 1000, 500],
        ["Vida", "Pessoa G", 500, "-"],
        ["Titular", "102"],
        ["Vida", "Pessoa B", 700, 100],
    ]
    month.upload("policy", "quilvara.xlsx", apolice=policy_rows)
    return [*month.files.values()]


def run_audit_with_reader(
    spark, reader, build_source=as_cell_tables
) -> tuple[list, dict]:
    """Return Quilvara's billed rows and errors, asserting that other suppliers are unaffected."""
    source = build_source(
        spark, build_uploads_with_policy(1, 101) + build_uploads_with_policy(2, 666)
    )
    audit = audit_sheets(source, BUILT_IN.register(replace(QUILVARA, reader=reader)))
    rows = audit.results.collect()
    errors = audit.errors.collect()
    assert Counter(row[2:] for row in rows if row.fornecedor != "Quilvara") == Counter(
        EXPECTED_RESULTS * 2
    )
    assert all(error.code == "INVOICE_READER_FAILED" for error in errors)
    quilvara_rows = [row for row in rows if row.fornecedor == "Quilvara"]
    assert {row.empresa_id for row in quilvara_rows} ^ {
        error.empresa_id for error in errors
    } == {1, 2}
    return sorted(row for row in quilvara_rows if row.qtd_vidas), {
        row[0]: row.message for row in errors
    }


@pytest.mark.parametrize("build", [as_cell_tables, as_workbooks])
def test_audits_supplier_with_custom_reader(spark, build):
    billed_rows, errors = run_audit_with_reader(spark, read_family_sections, build)
    assert not errors
    assert [(row.matricula, *row[8:12]) for row in billed_rows] == [
        to_decimals(101, 15, 5, 2, 0),
        to_decimals(666, 15, 5, 2, 15),
    ]


def raises_at_once(rows):
    raise ValueError("no such layout")


def raises_in_a_task(rows):
    return read_family_sections(rows).withColumn(
        "qtd_vidas", F.raise_error("torn").cast("int")
    )


def lacks_a_column(rows):
    return read_family_sections(rows).drop("custo_fatura")


def repeats_employees(rows):
    return read_family_sections(rows).union(read_family_sections(rows))


@pytest.mark.parametrize(
    "reader, reason",
    [
        (raises_at_once, "no such layout"),
        (raises_in_a_task, "torn"),
        (lacks_a_column, "custo_fatura"),
        (repeats_employees, "several rows"),
    ],
)
def test_reader_failure_is_isolated_to_its_supplier(spark, reader, reason):
    _, errors = run_audit_with_reader(spark, reader)
    assert set(errors) == {1, 2} and all(
        reason in message for message in errors.values()
    )


def test_reader_can_reject_single_file(spark):
    def reader(rows):
        fault = F.when(F.col("matricula") == 666, "unlucky id")
        return read_family_sections(rows).withColumn("fault", fault)

    billed_rows, errors = run_audit_with_reader(spark, reader)
    assert [row.matricula for row in billed_rows] == [101] and "unlucky id" in errors[2]
