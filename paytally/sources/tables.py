"""Input table schemas and read/write helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.model import ACCOUNT_SCHEMA, MONEY_TYPE
from paytally.sources.workspace import escape_glob
from paytally.suppliers import Registry

FILE_COLUMNS = ["file_id", "empresa_id", "ciclo", "file_name", "arrived_at"]
FILE_SCHEMA = "file_id bigint, empresa_id bigint, ciclo string, file_name string, arrived_at timestamp"

_INVOICE_LINE_FIELDS = (
    f"{ACCOUNT_SCHEMA}, certif string, beneficiario string, idade int, plano string, "
    f"desconto {MONEY_TYPE}, custo {MONEY_TYPE}, sent_at timestamp"
)
_LEDGER_ENTRY_FIELDS = f"nome string, desconto_esperado {MONEY_TYPE}, fatura_esperada {MONEY_TYPE}, custo_esperado {MONEY_TYPE}"

SCHEMAS = {
    "supplier_specs": (
        "fornecedor string, priority int, keywords array<string>, ledger_label string, "
        "sheet string, key_header string, deduction_header string, cost_headers array<string>, "
        "cost_leftmost boolean, cost_required boolean, data_offset int, row_policy string"
    ),
    "workbooks": f"{FILE_SCHEMA}, content binary",
    "uploads": f"{FILE_SCHEMA}, sheet_names array<string>",
    "sheet_rows": (
        "file_id bigint, sheet string, row_idx int, "
        "cells array<struct<kind: string, text: string, num: double>>"
    ),
    "invoice_lines": f"line_id bigint, {_INVOICE_LINE_FIELDS}",
    "invoice_resends": f"line_id bigint, resend_id bigint, {_INVOICE_LINE_FIELDS}",
    "ledger_entries": f"{ACCOUNT_SCHEMA}, {_LEDGER_ENTRY_FIELDS}, posted_at timestamp",
    "ledger_changes": (
        f"change_id bigint, {ACCOUNT_SCHEMA}, is_delete boolean, {_LEDGER_ENTRY_FIELDS}, changed_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the supplier registry from the ``supplier_specs`` table in ``data_dir``."""
    return Registry.from_table(read_table(spark, data_dir, "supplier_specs"))


def create_month_table(spark: SparkSession, months: Sequence[str]) -> DataFrame:
    """Return the given months as a DataFrame with a single ``ciclo`` column."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(months))).alias("ciclo")
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
