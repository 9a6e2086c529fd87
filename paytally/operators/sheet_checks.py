"""Data quality checks for values that the sheet readers silently drop, misattribute or ignore."""

from decimal import Decimal
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.cells import (
    find_column_indices,
    parse_employee_id,
    has_value,
    heading_of,
    distinct_headers,
    is_truthy,
    parse_amount_lenient,
    parse_number,
    parse_amount_strict,
    text_of,
)
from paytally.functions.money import total, is_within_tolerance
from paytally.model import (
    ACCOUNT_KEY,
    AGREEMENT_KEY,
    INVOICE_KEY,
    INVOICED_METRIC_COLUMNS,
    TOLERANCE,
    TOTAL,
)
from paytally.operators.extraction import is_invoice_line, parse_line_amounts
from paytally.operators.history import monthly_window
from paytally.operators.layout import filter_valid_layouts
from paytally.operators.reading import ReadResult
from paytally.operators.routing import SLOT_KEYS
from paytally.operators.skew import lookup_join
from paytally.suppliers import BLOCK_ROLES


def find_dropped_invoice_rows(cells: DataFrame) -> DataFrame:
    """Return non-empty ``extract_invoice_cells`` rows that parsing drops, with reason and amount."""
    key, deduction = F.col("key"), F.col("deduction")
    reason = (
        F.when(~F.col("in_data"), "above_data")
        .when(text_of(key).isNotNull(), "text_key")
        .when(parse_employee_id(key).isNull(), "no_key")
        .when(parse_number(deduction) == 0, "zero_deduction")
        .otherwise("no_deduction")
    )
    return cells.where(
        (has_value(key) | has_value(deduction)) & ~is_invoice_line()
    ).select(
        "file_id",
        "row_idx",
        "fornecedor",
        reason.alias("reason"),
        text_of(key).alias("key_text"),
        parse_amount_lenient(deduction).alias("amount"),
    )


def check_invoice_footer_totals(
    cells: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Check whether the lines of each readable invoice sum to its footer total."""
    deduction, cost = parse_line_amounts()
    rows = cells.withColumns(
        {
            "kept": is_invoice_line(),
            "readable": deduction.isNotNull() & cost.isNotNull(),
            "desconto": deduction,
            "printed": F.when(
                _is_total_label("key"), parse_amount_strict(F.col("deduction"))
            ),
        }
    )
    return _compare_with_footer(rows, tolerance)


def find_ignored_ledger_amounts(cells: DataFrame) -> DataFrame:
    """Return the amounts from ``extract_ledger_cells`` that the audit ignores.

    Each is likely to cause a false divergence. Either the employee ID is stored as text
    (``text_id``), or the amount is treated as 0 because it is stored as text (``numeric_text``) or
    is an unparseable value containing digits or a cell error (``no_number``).
    """
    cell, key = F.col("cell"), F.col("mat")
    is_zeroed = parse_number(cell).isNull() & F.coalesce(
        text_of(cell).rlike("[0-9#]"), F.lit(True)
    )
    has_text_id = heading_of(key).rlike(r"\A[0-9]+\z")
    reason = (
        F.when(text_of(key).isNotNull(), "text_id")
        .when(F.col("amount").isNotNull(), "numeric_text")
        .otherwise("no_number")
    )
    return (
        cells.select("*", _explode_roles("{}").alias("role", "cell"))
        .where(
            is_truthy(cell)
            & (has_text_id | (parse_employee_id(key).isNotNull() & is_zeroed))
        )
        .withColumns({"text": text_of(cell), "amount": parse_amount_lenient(cell)})
        .select(
            "file_id",
            "row_idx",
            *INVOICE_KEY,
            "role",
            reason.alias("reason"),
            "text",
            "amount",
        )
    )


def check_ledger_footer_totals(
    cells: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Check whether the deductions of each ledger block with employees sum to its footer total."""
    amount = parse_amount_strict(F.col("desconto"))
    rows = cells.withColumns(
        {
            "kept": parse_employee_id(F.col("mat")).isNotNull(),
            "readable": F.lit(True),
            "desconto": amount,
            "printed": F.when(_is_total_label("mat") | _is_total_label("nome"), amount),
        }
    )
    return _compare_with_footer(rows, tolerance)


def find_misattributed_ledger_columns(layouts: DataFrame) -> DataFrame:
    """Return amount columns detected under a block header other than the supplier's own."""
    header_indices = find_column_indices(
        "headings", lambda text, idx: (text != "") & (idx <= F.col("col_idx"))
    )
    owner_heading = F.get("headings", "owner_col").alias("owner_heading")
    return (
        filter_valid_layouts(layouts)
        .select("*", _explode_roles("{}_col").alias("role", "col_idx"))
        .withColumn("owner_col", F.array_max(header_indices))
        .where(F.col("owner_col") != F.col("block_col"))
        .select(
            "file_id",
            "fornecedor",
            "role",
            "block_col",
            "col_idx",
            "owner_col",
            owner_heading,
        )
    )


def detect_layout_drift(layouts: DataFrame) -> DataFrame:
    """Return active invoices whose header layout changed since the supplier's previous invoice."""
    current, previous = F.col("now"), F.col("then")
    layout = F.struct(
        "ciclo",
        "header_row",
        F.struct("key_col", "deduction_col", "cost_col").alias("columns"),
        distinct_headers("headings").alias("headings"),
    )

    def count_extra_headers(left: Column, right: Column) -> Column:
        return F.size(F.array_except(left["headings"], right["headings"])).cast(
            "bigint"
        )

    return (
        layouts.where(F.col("header_row").isNotNull())
        .withColumn("now", layout)
        .withColumn("then", F.lag("now").over(monthly_window(AGREEMENT_KEY)))
        .where(previous.isNotNull())
        .select(
            *INVOICE_KEY,
            "file_id",
            previous["ciclo"].alias("previous_ciclo"),
            (current["header_row"] != previous["header_row"]).alias("header_moved"),
            (current["columns"] != previous["columns"]).alias("columns_moved"),
            count_extra_headers(current, previous).alias("headings_added"),
            count_extra_headers(previous, current).alias("headings_removed"),
        )
        .where(
            "header_moved OR columns_moved OR headings_added > 0 OR headings_removed > 0"
        )
    )


def get_latest_two_files(routed_files: DataFrame) -> DataFrame:
    """Return the latest (``is_new``) and previous file for each slot with at least two files."""
    slot_window = Window.partitionBy(SLOT_KEYS)
    recency_rank = F.row_number().over(
        slot_window.orderBy(F.desc("arrived_at"), F.desc("file_id"))
    )
    return (
        routed_files.withColumn("age", recency_rank)
        .where(F.col("age") <= 2)
        .withColumns(
            {"is_new": F.col("age") == 1, "versions": F.count("*").over(slot_window)}
        )
        .where(F.col("versions") == 2)
        .drop("age", "versions")
    )


def diff_invoice_versions(read_result: ReadResult, versions: DataFrame) -> DataFrame:
    """Return per-employee changes between the two ``versions`` of an invoice, if both are valid."""
    files = read_result.verdicts.join(versions.select("file_id", "is_new"), "file_id")
    comparable_files = (
        files.withColumn(
            "faults", F.count("code").over(Window.partitionBy(INVOICE_KEY))
        )
        .where(F.col("faults") == 0)
        .select("file_id", "is_new")
    )
    metrics = dict(zip(("desconto", "custo", "vidas"), INVOICED_METRIC_COLUMNS))
    version_filters = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    pivoted_metrics = {
        f"{version}_{name}": F.max(F.when(condition, F.col(column)))
        for name, column in metrics.items()
        for version, condition in version_filters.items()
    }
    old, new = (
        F.struct(*(F.col(f"{version}_{name}").alias(name) for name in metrics))
        for version in version_filters
    )
    change_type = (
        F.when(F.col("old_vidas").isNull(), "added")
        .when(F.col("new_vidas").isNull(), "removed")
        .when(old != new, "changed")
    )
    return (
        lookup_join(read_result.rows, comparable_files, ["file_id"])
        .groupBy(ACCOUNT_KEY)
        .agg(*(metric.alias(name) for name, metric in pivoted_metrics.items()))
        .select(*ACCOUNT_KEY, change_type.alias("change"), *pivoted_metrics)
        .where(F.col("change").isNotNull())
    )


def _is_total_label(cell_col: str) -> Column:
    return heading_of(F.col(cell_col)).startswith("total")


def _compare_with_footer(rows: DataFrame, tolerance: Decimal) -> DataFrame:
    """Compare the sum of the ``kept`` rows with the last ``printed`` total among the other rows.

    An invoice or ledger block is checked only if all of its ``kept`` rows are ``readable``.
    """
    is_data_row = F.col("kept")
    footer_row = F.when(F.col("printed").isNotNull() & ~is_data_row, F.col("row_idx"))
    status = F.when(F.col("gap").isNull(), "no_footer").when(
        is_within_tolerance("gap", tolerance), "match"
    )
    return (
        rows.groupBy(*INVOICE_KEY, "file_id")
        .agg(
            total("desconto", where=is_data_row).alias("lines_total"),
            F.max_by("printed", footer_row).cast(TOTAL).alias("footer_total"),
            F.bool_and(F.when(is_data_row, F.col("readable"))).alias("readable"),
        )
        .where("readable")
        .drop("readable")
        .withColumn("gap", (F.col("footer_total") - F.col("lines_total")).cast(TOTAL))
        .withColumn("verdict", status.otherwise("mismatch"))
    )


def _explode_roles(column_template: str) -> Column:
    """Unpivot a ledger block into (role, value) rows, using ``column_template`` to name each source column."""
    pairs = ((F.lit(role), F.col(column_template.format(role))) for role in BLOCK_ROLES)
    return F.explode(F.create_map(*chain.from_iterable(pairs)))
