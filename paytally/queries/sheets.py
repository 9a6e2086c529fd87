"""Queries over sheets already parsed into cells: the audit, its steps, and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.extra_suppliers import QUILVARA, ZEFIRA_ODONTO
from paytally.operators import extraction, layout, routing, sheet_checks
from paytally.operators import layout_families as families
from paytally.operators.reading import read_invoices
from paytally.plans.sheet_audit import (
    SheetAudit,
    audit_sheets,
    open_active_files,
    open_all_files,
    validate_files,
)
from paytally.queries.inputs import load_cell_tables
from paytally.sources.tables import read_registry, write_table
from paytally.sources.workspace import new_temp_path, stage
from paytally.suppliers import LEDGER_SLOT, NUMERIC, TRUTHY

_LINE_COLUMNS = ["file_id", "row_idx", "fornecedor", "matricula", "desconto", "custo"]


def reconcile_all_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit across all employers, months and suppliers."""
    registry = read_registry(spark, data_dir)
    return _quarantine_errors(audit_sheets(load_cell_tables(spark, data_dir), registry))


def supplier_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one error code for each invoiced supplier whose sheets cannot be audited."""
    return audit_sheets(
        load_cell_tables(spark, data_dir), read_registry(spark, data_dir)
    ).errors


def ordered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined results of all suppliers, numbered per run in analyst review order."""
    registry = read_registry(spark, data_dir)
    return audit_sheets(load_cell_tables(spark, data_dir), registry).ordered_results()


def validate_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors for each active file, whether or not its run is ready to audit."""
    return validate_files(
        load_cell_tables(spark, data_dir), read_registry(spark, data_dir)
    )


def custom_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit with an additional supplier registered using only a layout spec."""
    registry = read_registry(spark, data_dir).register(ZEFIRA_ODONTO)
    return _quarantine_errors(audit_sheets(load_cell_tables(spark, data_dir), registry))


def custom_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a supplier registered with a custom reader."""
    registry = read_registry(spark, data_dir).register(QUILVARA)
    slot_filter = routing.resolve_slot(F.col("file_name"), registry).isin(
        LEDGER_SLOT, QUILVARA.name
    )
    return _quarantine_errors(
        audit_sheets(load_cell_tables(spark, data_dir).where(slot_filter), registry)
    )


def invoice_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and column positions of each invoice file, or the detection error."""
    layouts = _load_all_invoice_layouts(spark, data_dir)
    return layouts.select(
        "file_id", "fornecedor", *layout.INVOICE_INDEX_COLUMNS, "problem"
    )


def ledger_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's block position in each ledger file, or the detection error."""
    registry = read_registry(spark, data_dir)
    sheets = open_all_files(load_cell_tables(spark, data_dir), registry, [LEDGER_SLOT])
    layouts = layout.detect_ledger_layout(sheets.files, registry)
    return layouts.select(
        "file_id", "fornecedor", *layout.LEDGER_INDEX_COLUMNS, "problem"
    )


def lines_truthy_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines for suppliers whose policy drops zero deductions and accepts numeric text."""
    return _extract_lines_for_policy(TRUTHY, spark, data_dir).select(
        *_LINE_COLUMNS, "bad_amount"
    )


def lines_numeric_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines for suppliers whose policy accepts only numeric cells, including zero."""
    return _extract_lines_for_policy(NUMERIC, spark, data_dir).select(_LINE_COLUMNS)


def ledger_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the active ledgers into one table of expected amounts per supplier and employee."""
    return extraction.parse_expected_amounts(_load_active_ledger_cells(spark, data_dir))


def dropped_invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows dropped from active invoices, with the reason and amount."""
    dropped_rows = sheet_checks.find_dropped_invoice_rows(
        _load_active_invoice_cells(spark, data_dir)
    )
    return write_table(dropped_rows, new_temp_path(spark, "quarantine"))


def footer_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the lines parsed from each active invoice sum to its footer total."""
    return sheet_checks.check_invoice_footer_totals(
        _load_active_invoice_cells(spark, data_dir)
    )


def ignored_ledger_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts in active ledgers that are skipped or parsed as 0, usually from text cells."""
    return sheet_checks.find_ignored_ledger_amounts(
        _load_active_ledger_cells(spark, data_dir)
    )


def ledger_footer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the deductions parsed from each ledger block sum to its footer total."""
    return sheet_checks.check_ledger_footer_totals(
        _load_active_ledger_cells(spark, data_dir)
    )


def borrowed_ledger_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers whose expected amounts come from an adjacent block of the active ledger."""
    registry = read_registry(spark, data_dir)
    sheets = open_active_files(
        load_cell_tables(spark, data_dir), registry, [LEDGER_SLOT]
    )
    return sheet_checks.find_misattributed_ledger_columns(
        stage(layout.detect_ledger_layout(sheets.files, registry))
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active invoices whose layout differs from the supplier's previous invoice."""
    registry = read_registry(spark, data_dir)
    sheets = open_active_files(
        load_cell_tables(spark, data_dir), registry, registry.names
    )
    return sheet_checks.detect_layout_drift(
        layout.detect_invoice_layout(sheets.files, registry)
    )


def layout_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster invoice files by header similarity to identify the distinct formats."""
    return families.cluster_layouts(_load_all_invoice_layouts(spark, data_dir))


def replaced_invoice_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each re-uploaded invoice with its previous version, per employee."""
    registry = read_registry(spark, data_dir)
    source = load_cell_tables(spark, data_dir)
    versions = sheet_checks.get_latest_two_files(
        routing.route_files(source.files, registry)
    )
    sheets = layout.locate_headers(source, versions, registry, registry.names)
    return sheet_checks.diff_invoice_versions(read_invoices(sheets, registry), versions)


def _quarantine_errors(audit: SheetAudit) -> DataFrame:
    write_table(audit.errors, new_temp_path(audit.errors.sparkSession, "errors"))
    return audit.results


def _load_all_invoice_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_registry(spark, data_dir)
    sheets = open_all_files(load_cell_tables(spark, data_dir), registry, registry.names)
    return layout.detect_invoice_layout(sheets.files, registry)


def _load_active_invoice_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_registry(spark, data_dir)
    sheets = open_active_files(
        load_cell_tables(spark, data_dir), registry, registry.names
    )
    layouts = stage(layout.detect_invoice_layout(sheets.files, registry))
    return extraction.extract_invoice_cells(sheets.rows, layouts, registry)


def _load_active_ledger_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = read_registry(spark, data_dir)
    sheets = open_active_files(
        load_cell_tables(spark, data_dir), registry, [LEDGER_SLOT]
    )
    layouts = stage(layout.detect_ledger_layout(sheets.files, registry))
    return extraction.extract_ledger_cells(sheets.rows, layouts, registry)


def _extract_lines_for_policy(
    policy: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    registry = read_registry(spark, data_dir)
    slots = [supplier.name for supplier in registry if supplier.row_policy == policy]
    sheets = open_all_files(load_cell_tables(spark, data_dir), registry, slots)
    layouts = stage(layout.detect_invoice_layout(sheets.files, registry))
    return extraction.invoice_lines(
        extraction.extract_invoice_cells(sheets.rows, layouts, registry)
    )
