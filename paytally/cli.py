"""The command line: audit or watch a folder, backfill past months, or run a ready-made query."""

import argparse
import posixpath
import re
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paytally.model import ACCOUNT_KEY, INVOICE_KEY, RUN_KEY, TOLERANCE
from paytally.plans.backfill import Backfill
from paytally.plans.delivery import audit_folder
from paytally.queries.catalog import all_queries
from paytally.session import build_session
from paytally.settings import Settings, SettingsError, read_settings
from paytally.sources.sheets import Workbooks
from paytally.sources.tables import write_table
from paytally.sources.workspace import get_shared_folder
from paytally.streaming.job import await_all
from paytally.streaming.watch import FolderWatch
from paytally.suppliers import BUILT_IN, Registry

_DISPLAY_SORT_KEYS = {
    "summary": INVOICE_KEY,
    "divergences": ACCOUNT_KEY,
    "errors": INVOICE_KEY,
    "unrecognized": [*RUN_KEY, "file_name"],
    "not_ready": RUN_KEY,
}
_PUBLISH_PARTITION_COLUMNS = ["ciclo", "fornecedor"]
_PUBLISH_HELP = "a new folder for the current results, as plain Parquet for other tools"


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Suppliers that cannot be audited are reported and are no failure."""
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    if options.get("every") and options.get("publish"):
        parser.error("--publish needs a look that ends, so it cannot go with --every")
    try:
        options.pop("command")(**options)
    except (AnalysisException, OSError, SettingsError) as error:
        parser.error(str(error))


def audit(
    suppliers: str | None, settings: str | None, tolerance: Decimal | None, **options
) -> None:
    """Audit a folder of xlsx files once, into a new or empty output folder."""
    spark = build_session()
    delivery = audit_folder(
        spark, **_load_rules(spark, suppliers, settings, tolerance), **options
    )
    for name, order in _DISPLAY_SORT_KEYS.items():
        path = posixpath.join(options["output_folder"], name)
        _show_table(f"Rows in {path}", getattr(delivery, name).orderBy(order))


def watch(
    input_folder: str,
    output_folder: str,
    empresa_id: int,
    ciclo: str,
    every: str | None,
    publish: str | None,
    **rules,
) -> None:
    """Audit the months whose files have appeared, changed or gone since the last look."""
    spark = build_session()
    options = {
        "empresa_id": empresa_id,
        "ciclo": ciclo,
        "every": every,
        **_load_rules(spark, **rules),
    }
    job = FolderWatch(spark, input_folder, output_folder, **options)
    if every:
        await_all(job.start())
    print("Runs audited:", job.refresh())
    _show_table("Results", job.results.read().orderBy(ACCOUNT_KEY))
    _show_table("Errors", job.errors.read().orderBy(INVOICE_KEY))
    _show_table("Unrecognized files", job.unrecognized().orderBy(RUN_KEY))
    if publish:
        job.results.publish(publish, _PUBLISH_PARTITION_COLUMNS)


def backfill(
    workbooks: str, output_folder: str, months: int, publish: str | None, **rules
) -> None:
    """Audit every month of a table of workbooks, skipping those finished by an earlier start."""
    spark = build_session()
    source = Workbooks(spark.read.parquet(workbooks))
    job = Backfill(spark, source, output_folder, **_load_rules(spark, **rules))
    print("Months audited:", ", ".join(job.run(months)) or "none")
    _show_table("Runs", job.outcomes().orderBy(RUN_KEY))
    if publish:
        job.results.publish(publish, _PUBLISH_PARTITION_COLUMNS)


def query(name: str, data_dir: str, output: str) -> None:
    """Run a ready-made query over a folder of Parquet tables and store its result."""
    spark = build_session()
    _show_table(
        f"Rows in {output}", write_table(all_queries()[name](spark, data_dir), output)
    )
    print("Any further tables and files are under", get_shared_folder(spark))


def queries() -> None:
    """List the ready-made queries and what each is for."""
    purposes = {
        name: each.__doc__.splitlines()[0] for name, each in all_queries().items()
    }
    print("\n".join(f"{name:29}{purpose}" for name, purpose in purposes.items()))


def _load_rules(
    spark: SparkSession,
    suppliers: str | None,
    settings: str | None,
    tolerance: Decimal | None,
) -> dict:
    """The settings file adapts the table of suppliers, and ``--tolerance`` overrules the file."""
    registry = (
        Registry.from_table(spark.read.parquet(suppliers)) if suppliers else BUILT_IN
    )
    chosen = read_settings(settings, registry) if settings else Settings(registry)
    tolerance = chosen.tolerance if tolerance is None else tolerance
    return {"registry": chosen.registry, "tolerance": tolerance}


def _show_table(title: str, table: DataFrame) -> None:
    rows = table.count()
    print(f"{title}: {rows}")
    if rows:
        table.show(truncate=False)


def _amount(text: str) -> Decimal:
    if not re.fullmatch(r"[0-9]*\.?[0-9]+", text):
        raise argparse.ArgumentTypeError(f"{text!r} is no amount such as 0.05")
    return Decimal(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "paytally",
        description="Audit suppliers' invoices against the ledger of deductions.",
    )
    commands = parser.add_subparsers(required=True)

    def command(run: Callable) -> Callable:
        own = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(command=run)
        return own.add_argument

    def audit_command(run: Callable, source: str, holds: str) -> Callable:
        add = command(run)
        add(source, help=holds)
        add("output_folder", help="where the results are kept")
        add("--tolerance", type=_amount, help=f"in R$; default: {TOLERANCE}")
        add(
            "--suppliers",
            help="a Parquet table of supplier specs; default: the built-in ones",
        )
        add(
            "--settings",
            help="a JSON file that adapts suppliers, the ledger and the tolerance",
        )
        return add

    def folder_command(run: Callable, ciclo: str | None) -> Callable:
        add = audit_command(
            run, "input_folder", "xlsx files, under empresa_id=N/ciclo=YYYY-MM"
        )
        add(
            "--empresa-id",
            type=int,
            default=0,
            help="the employer of files outside such folders",
        )
        add("--ciclo", default=ciclo, help="the month of files outside such folders")
        return add

    add = folder_command(audit, ciclo=None)
    add("--run-date", type=date.fromisoformat, help="YYYY-MM-DD; default: today")
    add(
        "--export",
        action="store_true",
        help="also write each run's results as an Excel file",
    )
    add(
        "--report", action="store_true", help="also write each run's divergences as CSV"
    )

    add = folder_command(watch, ciclo="unknown")
    add("--every", help="keep running and look this often, such as '1 minute'")
    add("--publish", help=_PUBLISH_HELP)

    add = audit_command(backfill, "workbooks", "a Parquet table of xlsx files")
    add(
        "--months",
        type=int,
        default=1,
        help="how many to audit in one pass; default: 1",
    )
    add("--publish", help=_PUBLISH_HELP)

    add = command(query)
    add(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that 'queries' lists",
    )
    add("data_dir", help="the folder of input tables")
    add("output", help="a new Parquet table")

    command(queries)
    return parser
