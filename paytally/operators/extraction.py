"""Extract invoice lines and expected amounts from sheet rows using their layouts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.cells import (
    cell_at,
    parse_employee_id,
    is_truthy,
    parse_amount_lenient,
    parse_number,
    parse_amount_strict,
    text_of,
)
from paytally.functions.money import coalesce_zero
from paytally.model import INVOICE_KEY
from paytally.operators.layout import INVOICE_ROLES, filter_valid_layouts
from paytally.operators.skew import lookup_join
from paytally.suppliers import BLOCK_ROLES, TRUTHY, Registry


def extract_invoice_cells(
    rows: DataFrame, layouts: DataFrame, registry: Registry
) -> DataFrame:
    """Extract the ``key``, ``deduction`` and ``cost`` cells of each row below a valid invoice header."""
    invoice_rows = rows.where(
        F.col("sheet").isin([supplier.sheet for supplier in registry])
    )
    return (
        _extract_cells_by_role(
            invoice_rows, layouts, INVOICE_ROLES, "data_start", "row_policy"
        )
        .where(F.col("row_idx") > F.col("header_row"))
        .select(
            "file_id",
            "row_idx",
            *INVOICE_KEY,
            (F.col("row_idx") >= F.col("data_start")).alias("in_data"),
            (F.col("row_policy") == TRUTHY).alias("lenient"),
            *INVOICE_ROLES,
        )
    )


def is_invoice_line() -> Column:
    """Return whether a row from ``extract_invoice_cells`` passes the supplier's row policy.

    Both policies require a numeric id, which excludes blanks, totals and repeated headers. The
    truthy policy also drops zero deductions; the numeric policy keeps them and drops text.
    """
    deduction = F.col("deduction")
    is_number = parse_number(deduction).isNotNull()
    is_billed = F.when(F.col("lenient"), is_truthy(deduction)).otherwise(is_number)
    return F.col("in_data") & parse_employee_id(F.col("key")).isNotNull() & is_billed


def parse_line_amounts() -> tuple[Column, Column]:
    """Parse an invoice line's deduction and cost, yielding null for unparseable truthy cells."""
    cost = F.col("cost")
    lenient_cost = F.when(
        F.col("lenient") & is_truthy(cost), parse_amount_lenient(cost)
    )
    return parse_amount_lenient(F.col("deduction")), lenient_cost.otherwise(
        coalesce_zero(parse_amount_strict(cost))
    )


def invoice_lines(cells: DataFrame) -> DataFrame:
    """Return one line per covered person, flagging unparseable amounts with ``bad_amount``."""
    deduction, cost = parse_line_amounts()
    lines = cells.where(is_invoice_line()).select(
        "file_id",
        "row_idx",
        *INVOICE_KEY,
        parse_employee_id(F.col("key")).alias("matricula"),
        deduction.alias("desconto"),
        cost.alias("custo"),
    )
    return lines.withColumn(
        "bad_amount", F.col("desconto").isNull() | F.col("custo").isNull()
    )


def extract_ledger_cells(
    rows: DataFrame, layouts: DataFrame, registry: Registry
) -> DataFrame:
    """Unpivot wide ledger sheets into one row per valid block and sheet row below the sub-header.

    Each output row has the cells ``mat``, ``nome``, ``fatura``, ``desconto`` and ``custo``.
    """
    ledger_rows = rows.where(F.col("sheet").isin(*registry.ledger.sheets))
    roles = ("mat", "nome", *BLOCK_ROLES)
    return (
        _extract_cells_by_role(ledger_rows, layouts, roles)
        .where(F.col("row_idx") >= F.col("header_row") + 2)
        .select("file_id", "row_idx", *INVOICE_KEY, *roles)
    )


def parse_expected_amounts(cells: DataFrame) -> DataFrame:
    """Parse the expected amounts of every row with a numeric id, without deduplicating ids.

    Non-numeric amount cells default to 0, so employees who are not enrolled are also kept.
    """
    employee_id = parse_employee_id(F.col("mat"))
    return cells.where(employee_id.isNotNull()).select(
        "file_id",
        "row_idx",
        *INVOICE_KEY,
        employee_id.alias("matricula"),
        text_of(F.col("nome")).alias("nome"),
        coalesce_zero(parse_amount_strict(F.col("desconto"))).alias(
            "desconto_esperado"
        ),
        coalesce_zero(parse_amount_strict(F.col("fatura"))).alias("fatura_esperada"),
        coalesce_zero(parse_amount_strict(F.col("custo"))).alias("custo_esperado"),
    )


def _extract_cells_by_role(
    rows: DataFrame, layouts: DataFrame, roles: tuple[str, ...], *extra_columns: str
) -> DataFrame:
    """Join sheet rows to their valid layouts, projecting only the cells needed for ``roles``."""
    columns = [
        "file_id",
        "row_idx",
        *INVOICE_KEY,
        "header_row",
        *extra_columns,
        _select_role_cells(*roles),
    ]
    return lookup_join(
        rows, filter_valid_layouts(layouts), ["file_id", "sheet"], columns=columns
    )


def _select_role_cells(*roles: str) -> Column:
    """Generate one column per role, holding the cell at index ``<role>_col``.

    A generator evaluates each lookup once. With a projection, the optimizer would inline the lookups
    at every use, and the generated method would grow too large for the JVM to compile.
    """
    return F.inline(
        F.array(F.struct(*(cell_at(f"{role}_col").alias(role) for role in roles)))
    )
