"""Run custom invoice readers for layouts that cannot be configured through header names.

A reader is a function that takes the supplier's sheet rows, ``file_id, row_idx, cells``, and
returns ``file_id, matricula, desconto_fatura, custo_fatura, qtd_vidas`` with one row per employee
and file. To reject a single file, it may add a string column ``fault`` and set it on any row of
that file. If a reader raises or returns invalid output, only its own supplier fails.
"""

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from paytally.model import INVOICE_KEY, INVOICED_METRIC_COLUMNS, TOTAL
from paytally.operators.layout import filter_valid_layouts
from paytally.operators.skew import lookup_join
from paytally.sources.workspace import checkpoint
from paytally.suppliers import Supplier

# Required reader output: column name -> (accepted base type, type to cast to).
_READER_OUTPUT_TYPES = {
    "file_id": (IntegralType, "bigint"),
    "matricula": (IntegralType, "bigint"),
    "desconto_fatura": (NumericType, TOTAL),
    "custo_fatura": (NumericType, TOTAL),
    "qtd_vidas": (IntegralType, "bigint"),
}


def run_reader(supplier: Supplier, rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Run the supplier's custom reader and return its totals, with ``fault`` set on failed files."""
    files = (
        filter_valid_layouts(layouts)
        .where(F.col("fornecedor") == supplier.name)
        .select("file_id", *INVOICE_KEY)
    )
    supplier_rows = lookup_join(
        rows.where(F.col("sheet") == supplier.sheet), files, ["file_id"], "semi"
    )
    try:
        reader_output = _conform_to_schema(
            supplier.reader(supplier_rows.select("file_id", "row_idx", "cells"))
        )
    except Exception as error:
        return _mark_files_failed(files, error)
    try:
        # Materialize eagerly so that reader errors are raised here. Cluster failures raise a
        # different exception type and still fail the job.
        totals = checkpoint(_enforce_unique_employees(reader_output))
    except PySparkException as error:
        return _mark_files_failed(files, error)
    return lookup_join(totals, files, ["file_id"])


def _conform_to_schema(reader_output: DataFrame) -> DataFrame:
    types = {field.name: field.dataType for field in reader_output.schema}
    invalid_cols = [
        name
        for name, (base_type, _) in _READER_OUTPUT_TYPES.items()
        if not isinstance(types.get(name), base_type)
    ]
    if invalid_cols:
        raise TypeError(f"missing or wrongly typed columns: {', '.join(invalid_cols)}")
    fault = F.col("fault") if "fault" in types else F.lit(None)
    return reader_output.select(
        *(
            F.col(name).try_cast(target_type).alias(name)
            for name, (_, target_type) in _READER_OUTPUT_TYPES.items()
        ),
        fault.cast("string").alias("fault"),
    )


def _enforce_unique_employees(reader_output: DataFrame) -> DataFrame:
    employees = reader_output.groupBy("file_id", "matricula").agg(
        *(F.max(name).alias(name) for name in (*INVOICED_METRIC_COLUMNS, "fault")),
        F.count("*").alias("rows"),
    )
    violation = F.when(F.col("rows") > 1, "it returned several rows for one employee")
    for name in ("matricula", *INVOICED_METRIC_COLUMNS):
        violation = violation.when(
            F.col(name).isNull(), f"it returned a row without {name}"
        )
    return employees.withColumn("fault", F.coalesce("fault", violation)).drop("rows")


def _mark_files_failed(files: DataFrame, error: Exception) -> DataFrame:
    return files.withColumn("fault", F.lit(f"{type(error).__name__}: {error}"))
