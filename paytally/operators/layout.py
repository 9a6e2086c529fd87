"""Detect each file's header row and columns by their text, regardless of position.

A single scan of the sheet rows finds every header. Layouts are then projections of the resulting
one-row-per-file table, so each file can have its own layout and adding a supplier requires no
extra scan or join.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.cells import find_column_indices, heading_of
from paytally.operators.routing import is_ledger
from paytally.sources.sheets import Sheets, SheetSource
from paytally.suppliers import BLOCK_ROLES, LEDGER_SLOT, Registry

INVOICE_ROLES = ("key", "deduction", "cost")
INVOICE_INDEX_COLUMNS = [
    "header_row",
    *(f"{role}_col" for role in INVOICE_ROLES),
    "data_start",
]
LEDGER_INDEX_COLUMNS = [
    "header_row",
    "mat_col",
    "nome_col",
    "block_col",
    *(f"{role}_col" for role in BLOCK_ROLES),
]

_HEADER_KEYS = ["file_id", "sheet", "slot"]


def locate_headers(
    source: SheetSource,
    routed_files: DataFrame,
    registry: Registry,
    slots: Collection[str] | None = None,
) -> Sheets:
    """Open the routed files of the given slots (default: all) and find their header rows.

    Adds ``sheet``, ``header_row``, that row's ``headings`` and, for a ledger, the ``subheadings``
    below it to each file. Values that are not found are null.
    """
    slots = [LEDGER_SLOT, *registry.names] if slots is None else list(slots)
    supplier_sheets = F.array(registry.setting("sheet", "string", "slot"))
    target_sheets = F.when(is_ledger(), F.lit(list(registry.ledger.sheets))).otherwise(
        supplier_sheets
    )
    sheets = source.open(
        routed_files.where(F.col("slot").isin(slots)).withColumn(
            "sheets", target_sheets
        )
    )
    headers = _find_first_header_rows(sheets.rows, registry, slots)
    return Sheets(sheets.files.join(headers, _HEADER_KEYS, "left"), sheets.rows)


def _find_first_header_rows(
    rows: DataFrame, registry: Registry, slots: list[str]
) -> DataFrame:
    """For each sheet and slot, return the first row that matches the slot's header rule."""
    # Prefilter on the concatenated row text so that most data rows skip per-cell processing.
    row_text = F.lower(F.array_join("cells.text", " "))
    prefilters, header_rules = {}, []

    def add_header_rule(
        slot: str,
        sheets: tuple,
        keywords: tuple,
        condition: Column,
        row_offset: int = 0,
    ) -> None:
        on_sheet = F.col("sheet").isin(*sheets)
        header_row = (F.col("row_idx") - row_offset).alias("header_row")
        header_rules.append(
            F.when(
                on_sheet & condition, F.struct(F.lit(slot).alias("slot"), header_row)
            )
        )
        if slot in slots:
            prefilters.update(
                {
                    (sheets, keyword): on_sheet & row_text.contains(keyword)
                    for keyword in keywords
                }
            )

    def has_any_heading(headings: tuple) -> Column:
        return reduce(
            or_, (F.array_contains("headings", heading) for heading in headings)
        )

    ledger = registry.ledger
    is_ledger_header = has_any_heading(ledger.id_headings) & has_any_heading(
        ledger.name_headings
    )
    has_block_start = F.exists(
        "headings", lambda heading: heading.contains(ledger.block_headings[0])
    )
    add_header_rule(LEDGER_SLOT, ledger.sheets, ledger.name_headings, is_ledger_header)
    add_header_rule(
        LEDGER_SLOT,
        ledger.sheets,
        ledger.block_headings[:1],
        has_block_start,
        row_offset=1,
    )
    for supplier in registry:
        if not supplier.reader:
            key_headings = (supplier.key_header,)
            add_header_rule(
                supplier.name,
                (supplier.sheet,),
                key_headings,
                has_any_heading(key_headings),
            )

    is_header = F.col("row_idx") == F.col("header_row")
    rule_matches = F.inline(F.array_compact(F.array(*header_rules)))
    return (
        rows.where(reduce(or_, prefilters.values(), F.lit(False)))
        .withColumn("headings", F.transform("cells", heading_of))
        .select("file_id", "sheet", "row_idx", "headings", rule_matches)
        .groupBy(*_HEADER_KEYS, "header_row")
        .agg(
            F.max(F.when(is_header, F.col("headings"))).alias("headings"),
            F.max(F.when(~is_header, F.col("headings"))).alias("subheadings"),
        )
        .where(F.col("headings").isNotNull())
        .groupBy(_HEADER_KEYS)
        .agg(F.min(F.struct("header_row", "headings", "subheadings")).alias("first"))
        .select(*_HEADER_KEYS, "first.*")
    )


def detect_invoice_layout(headers: DataFrame, registry: Registry) -> DataFrame:
    """Return one row per invoice file, with ``INVOICE_INDEX_COLUMNS`` and the first ``problem``, if any."""

    def find_column(setting_name: str) -> Column:
        expected_heading = registry.setting(setting_name, "string")
        return F.array_max(
            find_column_indices(
                "headings", lambda heading, _: heading == expected_heading
            )
        )

    cost_headers = registry.setting("cost_headers", "array<string>")
    cost_indices = find_column_indices(
        "headings", lambda heading, _: F.array_contains(cost_headers, heading)
    )
    use_leftmost = registry.setting("cost_leftmost", "boolean")
    layout_columns = {
        "key_col": find_column("key_header"),
        "deduction_col": find_column("deduction_header"),
        "cost_col": F.when(use_leftmost, F.array_min(cost_indices)).otherwise(
            F.array_max(cost_indices)
        ),
        "data_start": F.col("header_row") + registry.setting("data_offset", "int"),
        "row_policy": registry.setting("row_policy", "string"),
    }
    has_custom_reader = F.col("fornecedor").isin(
        [supplier.name for supplier in registry if supplier.reader]
    )
    is_cost_missing = (
        registry.setting("cost_required", "boolean") & F.col("cost_col").isNull()
    )
    problem = (
        _sheet_problem("INVOICE")
        .when(has_custom_reader, None)
        .when(F.col("header_row").isNull(), "INVOICE_HEADER_MISSING")
        .when(
            F.col("deduction_col").isNull() | is_cost_missing, "INVOICE_COLUMNS_MISSING"
        )
    )
    return (
        _discard_missing_sheet_headers(headers.where(~is_ledger()))
        .withColumnRenamed("slot", "fornecedor")
        .withColumns(layout_columns)
        .withColumn("problem", problem)
        .drop("subheadings")
    )


def detect_ledger_layout(headers: DataFrame, registry: Registry) -> DataFrame:
    """Return one row per ledger file and supplier, with ``LEDGER_INDEX_COLUMNS`` and the first ``problem``.

    The column search does not stop at the next block, so an incomplete block picks up columns from
    the adjacent one; ``sheet_checks.find_misattributed_ledger_columns`` reports these cases.
    """

    def find_first_index(headings_col: str, predicate) -> Column:
        return F.array_min(find_column_indices(headings_col, predicate))

    def find_column(accepted_headings: tuple[str, ...]) -> Column:
        return find_first_index(
            "headings", lambda text, _: text.isin(*accepted_headings)
        )

    def find_next_subheading(keyword: str, start: Column) -> Column:
        end = F.col("block_col") + ledger.block_width - 1
        return find_first_index(
            "subheadings",
            lambda text, index: index.between(start, end) & text.contains(keyword),
        )

    ledger = registry.ledger
    label = registry.setting("ledger_label", "string")
    blocks = (
        _discard_missing_sheet_headers(headers.where(is_ledger()))
        .withColumn("mat_col", find_column(ledger.id_headings))
        .withColumn("nome_col", find_column(ledger.name_headings))
        .withColumn(
            "fornecedor", F.explode(F.lit(registry.names).cast("array<string>"))
        )
        .withColumn(
            "block_col",
            find_first_index("headings", lambda text, _: text.contains(label)),
        )
    )
    start = F.col("block_col")
    for role, keyword in zip(BLOCK_ROLES, ledger.block_headings):
        blocks = blocks.withColumn(f"{role}_col", find_next_subheading(keyword, start))
        start = F.col(f"{role}_col") + 1
    problem = (
        _sheet_problem("LEDGER")
        .when(F.col("block_col").isNull(), "LEDGER_BLOCK_MISSING")
        .when(F.col("custo_col").isNull(), "LEDGER_COLUMNS_MISSING")
    )
    return blocks.withColumn("problem", problem).drop("slot", "subheadings")


def filter_valid_layouts(layouts: DataFrame) -> DataFrame:
    """Return the layouts whose ``problem`` is null."""
    return layouts.where(F.col("problem").isNull())


def _has_sheet() -> Column:
    return F.array_contains("sheet_names", F.col("sheet")).eqNullSafe(True)


def _discard_missing_sheet_headers(headers: DataFrame) -> DataFrame:
    """Null out headers found in orphan rows, whose sheet does not exist in the file."""
    header_columns = ("header_row", "headings", "subheadings")
    return headers.withColumns(
        {name: F.when(_has_sheet(), F.col(name)) for name in header_columns}
    )


def _sheet_problem(side: str) -> Column:
    unreadable = F.when(F.col("sheet_names").isNull(), f"{side}_UNREADABLE")
    return unreadable.when(~_has_sheet(), f"{side}_SHEET_MISSING")
