"""Handing an audit over: stored tables, a readable report per run, and Excel files."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paytally.functions.cells import cell_at
from paytally.functions.dates import export_stamp
from paytally.functions.money import coalesce_zero
from paytally.model import RESULT_COLUMNS, RESULT_SCHEMA, RUN_KEY, TOLERANCE
from paytally.operators import reports
from paytally.operators.ordering import add_part_number
from paytally.plans.concurrency import run_concurrently
from paytally.plans.sheet_audit import REPORT_ORDER, SheetAudit, audit_sheets
from paytally.sources.folders import (
    open_folder,
    partition_folder,
    run_folder,
    write_files,
    write_lines,
)
from paytally.sources.sheets import Workbooks
from paytally.sources.tables import write_table
from paytally.sources.workspace import (
    create_folder,
    stage,
    temporary_stages,
    write_text,
)
from paytally.sources.xlsx_encode import MAX_DATA_ROWS, encode_workbooks
from paytally.suppliers import BUILT_IN, Registry

EXPORT_NAME = "conciliacao"
EXPORT_COLUMNS = [name for name in RESULT_COLUMNS if name not in RUN_KEY]

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class AuditOutputs:
    """The tables of a delivered audit. Each lies in the output folder under its name here."""

    results: DataFrame
    summary: DataFrame
    divergences: DataFrame
    errors: DataFrame
    unrecognized: DataFrame
    not_ready: DataFrame


def audit_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_date: date | None = None,
    export: bool = False,
    *,
    report: bool = False,
    registry: Registry = BUILT_IN,
    tolerance: Decimal = TOLERANCE,
    empresa_id: int = 0,
    ciclo: str | None = None,
) -> AuditOutputs:
    """Audit a folder of xlsx files into a new output folder.

    ``export`` adds Excel files and ``report`` a CSV report per run. Files whose folders name no
    employer or month belong to ``empresa_id`` and ``ciclo``, by default the month of the run date.
    """
    run_date = run_date or date.today()
    with temporary_stages(spark):
        source = open_folder(
            spark, input_folder, empresa_id, ciclo or f"{run_date:%Y-%m}"
        )
        create_folder(spark, output_folder)
        audit = audit_sheets(
            Workbooks(source.table, stage(source.files)), registry, tolerance
        )
        delivery = write_audit_outputs(audit, output_folder, run_date)
        if report:
            write_divergence_report(audit, f"{output_folder}/report")
        if export:
            export_workbooks(audit, f"{output_folder}/export", run_date)
    return delivery


def write_audit_outputs(audit: SheetAudit, folder: str, run_date: date) -> AuditOutputs:
    """Store all tables of an audit and read them back."""

    def store(**tables: DataFrame) -> dict[str, DataFrame]:
        writes = (
            partial(write_table, rows, f"{folder}/{name}")
            for name, rows in tables.items()
        )
        return dict(zip(tables, run_concurrently(audit.errors.sparkSession, *writes)))

    found = store(
        results=audit.results,
        errors=audit.errors,
        unrecognized=audit.unrecognized,
        not_ready=audit.not_ready,
    )
    summary = reports.summarize_by_supplier(found["results"], audit.tolerance)
    derived = store(
        summary=reports.format_summary(summary, run_date),
        divergences=reports.select_divergent_rows(found["results"]),
    )
    return AuditOutputs(**found, **derived)


def write_divergence_report(
    audit: SheetAudit, folder: str, rows_per_file: int = MAX_DATA_ROWS
) -> DataFrame:
    """Write each run's divergences as CSV, in order, and return them.

    Suppliers without divergences are named first. A large run continues in further files, which
    sort by name into the report's order.
    """
    report = reports.build_divergence_report(audit.rows, REPORT_ORDER)
    clean = reports.filter_clean_suppliers(
        reports.summarize_by_supplier(audit.results, audit.tolerance)
    )
    notices = clean.select(
        *RUN_KEY, "fornecedor", F.lit(reports.NO_DIVERGENCES).alias("status")
    )
    part = F.lpad(
        F.floor(coalesce_zero("position") / rows_per_file).cast("string"), 10, "0"
    )
    lines = report.unionByName(notices, allowMissingColumns=True).select(
        "position",
        "fornecedor",
        F.concat(
            partition_folder(*RUN_KEY), F.lit("/part-"), part, F.lit(".csv")
        ).alias("path"),
        F.to_csv(F.struct(*reports.REPORT_HEADINGS), _CSV_OPTIONS).alias("line"),
    )
    header = ",".join(reports.REPORT_HEADINGS.values())
    write_lines(lines, folder, ["position", "fornecedor"], header)
    write_text(report.sparkSession, f"{folder}/_SUCCESS", "")
    return report


def export_workbooks(
    audit: SheetAudit, folder: str, run_date: date, rows_per_file: int = MAX_DATA_ROWS
) -> None:
    """Write all result rows of each run to ``conciliacao_MMYYYY.xlsx`` in the run's folder.

    A run that one sheet cannot hold continues in files ending in ``_2``, ``_3`` and so on.
    """
    rows = add_part_number(stage(audit.rows), RUN_KEY, REPORT_ORDER, rows_per_file)
    stem = F.lit(f"{EXPORT_NAME}_{export_stamp(run_date)}")
    name = F.concat_ws("_", stem, F.when(F.col("part") > 1, F.col("part")))
    rows = rows.withColumn("path", F.format_string("%s/%s.xlsx", run_folder(), name))
    write_files(encode_workbooks(rows, EXPORT_COLUMNS, REPORT_ORDER), folder)


def read_exported_workbooks(
    spark: SparkSession, folder: str, rows_per_file: int = MAX_DATA_ROWS
) -> DataFrame:
    """The rows that ``export_workbooks`` wrote, with ``file_name`` and ``position`` in the run."""
    sheets = open_folder(spark, folder).open_all(keep_digits=True)
    part = F.regexp_extract("file_name", r"_\d+_(\d+)\.xlsx\z", 1).try_cast("bigint")
    position = (F.coalesce(part, F.lit(1)) - 1) * rows_per_file + F.col("row_idx")
    types = StructType.fromDDL(RESULT_SCHEMA)
    values = (
        cell_at(index)["text"].cast(types[name].dataType).alias(name)
        for index, name in enumerate(EXPORT_COLUMNS)
    )
    data_rows = sheets.rows.where(F.col("row_idx") > 0).join(sheets.files, "file_id")
    return data_rows.select(*RUN_KEY, "file_name", position.alias("position"), *values)
