"""Monthly spreadsheet audit for any number of employers, months and suppliers."""

from collections.abc import Collection
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.model import ACCOUNT_KEY, INVOICE_KEY, RESULT_COLUMNS, RUN_KEY, TOLERANCE
from paytally.operators import layout, routing
from paytally.operators.matching import classify
from paytally.operators.ordering import add_row_number
from paytally.operators.reading import ReadResult, read_invoices, read_ledgers
from paytally.operators.skew import lookup_join, skew_safe_outer_join
from paytally.plans.concurrency import run_concurrently
from paytally.sources.sheets import Sheets, SheetSource
from paytally.sources.workspace import stage
from paytally.suppliers import BUILT_IN, LEDGER_SLOT, Registry

# Sort order within a run: the supplier's first upload, then employee ID, then ledger row.
REPORT_ORDER = ["upload_rank", "matricula", "ledger_row"]


@dataclass(frozen=True)
class SheetAudit:
    """The outcome of an audit. Each supplier with an invoice has either result rows or one error."""

    routed: DataFrame
    registry: Registry
    tolerance: Decimal
    matched: DataFrame
    upload_ranks: DataFrame
    errors: DataFrame

    @property
    def results(self) -> DataFrame:
        """One classified row per ledger row, plus one per employee found only on the invoice."""
        return self.matched.select(RESULT_COLUMNS)

    @property
    def rows(self) -> DataFrame:
        """The results with the ``REPORT_ORDER`` columns. Requires an extra join."""
        return lookup_join(self.matched, self.upload_ranks, INVOICE_KEY)

    def ordered_results(self) -> DataFrame:
        """Return the results with their ``position`` in the run according to ``REPORT_ORDER``."""
        numbered = add_row_number(self.rows, RUN_KEY, REPORT_ORDER)
        return numbered.select(*RUN_KEY, "position", *RESULT_COLUMNS[len(RUN_KEY) :])

    @property
    def unrecognized(self) -> DataFrame:
        """The files that were skipped because their names match no routing rule."""
        return routing.find_unrecognized_files(self.routed, self.registry)

    @property
    def not_ready(self) -> DataFrame:
        """The runs that were skipped because they have no ledger or no invoices."""
        return routing.check_cycle_readiness(self.routed, self.registry).where(
            ~F.col("ready")
        )


def audit_sheets(
    source: SheetSource, registry: Registry = BUILT_IN, tolerance: Decimal = TOLERANCE
) -> SheetAudit:
    """Audit the active files of every ready run. An invalid file fails only the affected suppliers."""
    routed = routing.route_files(source.files, registry)
    active = routing.filter_ready_runs(routing.get_latest_file_per_slot(routed))
    recognized = source.where(
        routing.resolve_slot(F.col("file_name"), registry).isNotNull()
    )
    sheets = layout.locate_headers(recognized, active, registry).staged()

    upload_order = Window.partitionBy(RUN_KEY).orderBy(
        "first_arrived_at", "first_file_id"
    )
    invoiced_suppliers = sheets.files.where(~routing.is_ledger()).select(
        *RUN_KEY,
        F.col("slot").alias("fornecedor"),
        F.rank().over(upload_order).alias("upload_rank")
    )
    invoices, ledgers = _read_invoices_and_ledgers(sheets, registry, invoiced_suppliers)

    expected = ledgers.rows.withColumnRenamed("row_idx", "ledger_row").drop("file_id")
    outcomes, joined = run_concurrently(
        routed.sparkSession,
        lambda: stage(_add_first_failure(invoiced_suppliers, invoices, ledgers)),
        lambda: skew_safe_outer_join(
            expected, invoices.rows.drop("file_id"), ACCOUNT_KEY
        ),
    )
    matched = classify(joined, tolerance)
    has_failure = F.col("failure").isNotNull()
    return SheetAudit(
        routed,
        registry,
        tolerance,
        matched=lookup_join(matched, outcomes.where(has_failure), INVOICE_KEY, "anti"),
        upload_ranks=outcomes.drop("failure"),
        errors=outcomes.where(has_failure).select(*INVOICE_KEY, "failure.*"),
    )


def open_all_files(
    source: SheetSource, registry: Registry, slots: Collection[str]
) -> Sheets:
    """Read the headers and rows of all files in the given slots, including superseded files."""
    routed = routing.route_files(source.files, registry)
    return layout.locate_headers(source, routed, registry, slots)


def open_active_files(
    source: SheetSource, registry: Registry, slots: Collection[str]
) -> Sheets:
    """Read the headers and rows of the active files in the given slots, regardless of run readiness."""
    source = source.where(
        routing.resolve_slot(F.col("file_name"), registry).isin(list(slots))
    )
    active = routing.get_latest_file_per_slot(
        routing.route_files(source.files, registry)
    )
    return layout.locate_headers(source, active, registry, slots)


def read_active_invoices(
    source: SheetSource,
    registry: Registry = BUILT_IN,
    suppliers: Collection[str] | None = None,
) -> ReadResult:
    """Read per-employee totals from the active invoices of the given suppliers (default: all)."""
    sheets = open_active_files(
        source, registry, registry.names if suppliers is None else suppliers
    )
    return read_invoices(sheets, registry)


def read_active_ledgers(
    source: SheetSource, registry: Registry = BUILT_IN
) -> ReadResult:
    """Read the expected amounts for every registered supplier from each run's active ledger."""
    return read_ledgers(open_active_files(source, registry, [LEDGER_SLOT]), registry)


def validate_files(source: SheetSource, registry: Registry = BUILT_IN) -> DataFrame:
    """Return all validation errors in active files, so files can be resent before a run is ready.

    Unlike the audit's errors, these include ledger errors for suppliers whose invoice is still
    missing or is invalid.
    """
    sheets = open_active_files(
        source, registry, [LEDGER_SLOT, *registry.names]
    ).staged()
    invoices, ledgers = _read_invoices_and_ledgers(sheets, registry)
    return invoices.rejected.unionByName(ledgers.rejected)


def _read_invoices_and_ledgers(
    sheets: Sheets, registry: Registry, invoiced_suppliers: DataFrame | None = None
) -> list[ReadResult]:
    return run_concurrently(
        sheets.files.sparkSession,
        lambda: read_invoices(sheets, registry),
        lambda: read_ledgers(sheets, registry, invoiced_suppliers),
    )


def _add_first_failure(
    invoiced_suppliers: DataFrame, invoices: ReadResult, ledgers: ReadResult
) -> DataFrame:
    """Add each supplier's ``failure``, preferring the invoice error over the ledger error."""
    failure = F.struct("file_id", "code", "row_idx", "message")
    invoice_errors = invoices.rejected.select(*INVOICE_KEY, failure.alias("of_invoice"))
    ledger_errors = ledgers.rejected.select(*INVOICE_KEY, failure.alias("of_ledger"))
    joined = invoiced_suppliers.join(invoice_errors, INVOICE_KEY, "left").join(
        ledger_errors, INVOICE_KEY, "left"
    )
    return joined.select(
        *invoiced_suppliers.columns,
        F.coalesce("of_invoice", "of_ledger").alias("failure")
    )
