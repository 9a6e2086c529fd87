"""Parse and validate files after header detection, accepting or rejecting each as a whole."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.model import ACCOUNT_KEY, INVOICE_KEY, INVOICED_METRIC_COLUMNS
from paytally.operators.extraction import (
    extract_invoice_cells,
    invoice_lines,
    extract_ledger_cells,
    parse_expected_amounts,
)
from paytally.operators.layout import detect_invoice_layout, detect_ledger_layout
from paytally.operators.matching import invoice_aggregates
from paytally.operators.plugins import run_reader
from paytally.operators.problems import invoice_error_message, ledger_error_message
from paytally.operators.skew import lookup_join
from paytally.sources.sheets import Sheets
from paytally.sources.workspace import stage
from paytally.suppliers import Registry

_FILE_AND_SUPPLIER = ["file_id", "fornecedor"]


@dataclass(frozen=True)
class ReadResult:
    """Parsed rows and validation results for a set of invoice or ledger files.

    ``verdicts`` has one row per file and supplier; its ``code``, ``row_idx`` and ``message`` are
    null if validation passed. ``rows`` still includes rows from rejected invoices; a rejected
    ledger block never produces any.
    """

    rows: DataFrame
    verdicts: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """The validation results of the rejected files."""
        return self.verdicts.where(F.col("code").isNotNull())

    @property
    def accepted_rows(self) -> DataFrame:
        """The rows of the files that passed validation."""
        rejected = self.rejected.select(_FILE_AND_SUPPLIER)
        return lookup_join(self.rows, rejected, _FILE_AND_SUPPLIER, "anti").select(
            self.rows.columns
        )


def read_invoices(sheets: Sheets, registry: Registry) -> ReadResult:
    """Read totals per file and employee, rejecting files with any invalid amount or no lines."""
    rows = sheets.rows
    layouts = stage(detect_invoice_layout(sheets.files, registry))
    totals = (
        invoice_lines(extract_invoice_cells(rows, layouts, registry))
        .groupBy(*ACCOUNT_KEY, "file_id")
        .agg(
            *invoice_aggregates(),
            F.min(F.when(F.col("bad_amount"), F.col("row_idx"))).alias("bad_row"),
            F.lit(None).cast("string").alias("fault"),
        )
    )
    for supplier in registry:
        if supplier.reader:
            reader_totals = run_reader(supplier, rows, layouts)
            totals = totals.unionByName(reader_totals, allowMissingColumns=True)
    totals = stage(totals)

    file_stats = totals.groupBy("file_id").agg(
        F.min("bad_row").alias("row_idx"),
        F.min("fault").alias("reader_fault"),
        F.count("*").alias("employees"),
    )
    error_code = F.coalesce(
        "problem",
        F.when(F.col("reader_fault").isNotNull(), "INVOICE_READER_FAILED")
        .when(F.col("row_idx").isNotNull(), "INVOICE_BAD_AMOUNT")
        .when(F.col("employees").isNull(), "INVOICE_EMPTY"),
    )
    files = layouts.join(file_stats, "file_id", "left").withColumn(
        "problem", error_code
    )
    return ReadResult(
        totals.select(*ACCOUNT_KEY, "file_id", *INVOICED_METRIC_COLUMNS),
        _select_validation_results(
            files.withColumn("message", invoice_error_message(registry))
        ),
    )


def read_ledgers(
    sheets: Sheets, registry: Registry, invoices: DataFrame | None = None
) -> ReadResult:
    """Read expected amounts per supplier and sheet row, rejecting blocks with no employees.

    If ``invoices`` is given, only blocks with a matching invoice are read.
    """
    layouts = detect_ledger_layout(sheets.files, registry)
    layouts = stage(
        layouts if invoices is None else layouts.join(invoices, INVOICE_KEY, "semi")
    )
    expected = stage(
        parse_expected_amounts(extract_ledger_cells(sheets.rows, layouts, registry))
    )
    file_stats = expected.groupBy("file_id").agg(F.count("*").alias("entries"))
    error_code = F.coalesce(
        "problem", F.when(F.col("entries").isNull(), "LEDGER_EMPTY")
    )
    blocks = layouts.join(file_stats, "file_id", "left").withColumns(
        {"problem": error_code, "row_idx": F.lit(None).cast("int")}
    )
    return ReadResult(
        expected,
        _select_validation_results(
            blocks.withColumn("message", ledger_error_message(registry))
        ),
    )


def _select_validation_results(files: DataFrame) -> DataFrame:
    return files.select(
        *INVOICE_KEY, "file_id", F.col("problem").alias("code"), "row_idx", "message"
    )
