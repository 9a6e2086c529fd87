"""Map error codes to messages that tell the analyst what to fix."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.model import INVOICE_SCHEMA
from paytally.suppliers import BLOCK_ROLES, Registry

ERROR_SCHEMA = (
    f"{INVOICE_SCHEMA}, file_id bigint, code string, row_idx int, message string"
)


def invoice_error_message(registry: Registry) -> Column:
    """Build the error message for the ``problem`` code of a parsed invoice."""
    cost_headers = F.array_join(
        registry.setting("cost_headers", "array<string>"), "' or '"
    )
    missing_column = F.when(
        F.col("deduction_col").isNull(), registry.setting("deduction_header", "string")
    ).otherwise(cost_headers)
    return _format_error_message(
        INVOICE_UNREADABLE=("is no readable workbook: %s", "fault"),
        INVOICE_SHEET_MISSING=_missing_sheet_template(),
        INVOICE_HEADER_MISSING=(
            "has no row with the heading '%s' on sheet '%s'",
            registry.setting("key_header", "string"),
            "sheet",
        ),
        INVOICE_COLUMNS_MISSING=(
            "has no column '%s' in row %d",
            missing_column,
            F.col("header_row") + 1,
        ),
        INVOICE_READER_FAILED=(
            "was not understood by the supplier's reader: %s",
            "reader_fault",
        ),
        INVOICE_BAD_AMOUNT=(
            "has an amount that is no number in row %d",
            F.col("row_idx") + 1,
        ),
        INVOICE_EMPTY=(
            "has no line with an employee id and a deduction on sheet '%s'",
            "sheet",
        ),
    )


def ledger_error_message(registry: Registry) -> Column:
    """Build the error message for the ``problem`` code of a supplier's block in a parsed ledger."""
    ledger = registry.ledger
    label = registry.setting("ledger_label", "string")
    role_headers = zip(BLOCK_ROLES, ledger.block_headings)
    missing_column = F.coalesce(
        *(
            F.when(F.col(f"{role}_col").isNull(), header)
            for role, header in role_headers
        )
    )
    missing_block_reason = F.when(
        F.col("header_row").isNull(),
        f"no row has both the headings '{ledger.id_headings[0]}' and '{ledger.name_headings[0]}'",
    ).otherwise(
        F.format_string("no heading in row %d holds that text", F.col("header_row") + 1)
    )
    return _format_error_message(
        LEDGER_UNREADABLE=("is no readable workbook: %s", "fault"),
        LEDGER_SHEET_MISSING=_missing_sheet_template(),
        LEDGER_BLOCK_MISSING=("has no block '%s': %s", label, missing_block_reason),
        LEDGER_COLUMNS_MISSING=(
            "has no '%s' column in the block '%s'",
            missing_column,
            label,
        ),
        LEDGER_EMPTY=("has no row with an employee id on sheet '%s'", "sheet"),
    )


def _missing_sheet_template() -> tuple:
    return (
        "has no sheet named '%s', only '%s'",
        "sheet",
        F.array_join("sheet_names", "', '"),
    )


def _format_error_message(**templates: tuple) -> Column:
    """Format the template for the ``problem`` code. Messages use 1-based spreadsheet row numbers."""
    messages = []
    for code, (template, *arguments) in templates.items():
        message = F.format_string(f"'%s' {template}", "file_name", *arguments)
        messages.append(F.when(F.col("problem") == code, message))
    return F.coalesce(*messages)
