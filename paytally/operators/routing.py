"""Route each file by name to a slot: the ledger or a supplier's invoice.

These steps use only the file listing (one row per file) and never read file contents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.text import contains_all_keywords
from paytally.model import RUN_KEY
from paytally.suppliers import LEDGER_SLOT, Registry

SLOT_KEYS = [*RUN_KEY, "slot"]


def resolve_slot(file_name: Column, registry: Registry) -> Column:
    """Return the first slot whose keywords all match, or null. The ledger takes precedence."""
    slot = F.when(
        contains_all_keywords(file_name, registry.ledger.keywords), LEDGER_SLOT
    )
    for supplier in registry:
        slot = slot.when(
            contains_all_keywords(file_name, supplier.keywords), supplier.name
        )
    return slot


def route_files(files: DataFrame, registry: Registry) -> DataFrame:
    """Add each file's ``slot``."""
    return files.withColumn("slot", resolve_slot(F.col("file_name"), registry))


def is_ledger() -> Column:
    """Return whether a routed file is a ledger, or null if it has no slot."""
    return F.col("slot") == LEDGER_SLOT


def arrival_sort_key(*payload_cols: str) -> Column:
    """Build a struct that sorts by arrival time, then file ID, with ``payload_cols`` appended."""
    return F.struct("arrived_at", "file_id", *payload_cols)


def get_latest_file_per_slot(routed_files: DataFrame) -> DataFrame:
    """Return the latest file per slot. A later upload supersedes earlier ones, even if it is invalid.

    Adds ``replaced``, the number of superseded files, plus the ``first_arrived_at`` and
    ``first_file_id`` of the slot's earliest upload.
    """
    payload_cols = [
        name
        for name in routed_files.columns
        if name not in (*SLOT_KEYS, "arrived_at", "file_id")
    ]
    return (
        routed_files.where(F.col("slot").isNotNull())
        .groupBy(SLOT_KEYS)
        .agg(
            F.max(arrival_sort_key(*payload_cols)).alias("active"),
            F.min(arrival_sort_key()).alias("first"),
            (F.count("*") - 1).alias("replaced"),
        )
        .select(
            *SLOT_KEYS,
            "active.*",
            "replaced",
            F.col("first.arrived_at").alias("first_arrived_at"),
            F.col("first.file_id").alias("first_file_id"),
        )
    )


def filter_ready_runs(active_files: DataFrame) -> DataFrame:
    """Return the active files of runs that have both a ledger and an invoice."""
    run_window = Window.partitionBy(RUN_KEY)
    is_ready = F.bool_or(is_ledger()).over(run_window) & F.bool_or(~is_ledger()).over(
        run_window
    )
    return active_files.withColumn("ready", is_ready).where("ready").drop("ready")


def find_unrecognized_files(routed_files: DataFrame, registry: Registry) -> DataFrame:
    """Return the files that match no naming rule, along with the available supplier names."""
    available_suppliers = F.lit(", ".join(registry.names)).alias("available")
    return routed_files.where(F.col("slot").isNull()).select(
        "file_id", *RUN_KEY, "file_name", available_suppliers
    )


def check_cycle_readiness(routed_files: DataFrame, registry: Registry) -> DataFrame:
    """Report, per run, the files received, audit readiness and the suppliers missing an invoice."""
    has_ledger = F.array_contains("slots", LEDGER_SLOT)
    invoice_count = F.size(F.array_remove("slots", LEDGER_SLOT)).cast("bigint")
    missing_suppliers = F.array_except(
        F.lit(registry.names).cast("array<string>"), "slots"
    )
    runs = routed_files.groupBy(RUN_KEY).agg(
        F.collect_set("slot").alias("slots"),
        F.count_if(F.col("slot").isNull()).alias("unrecognized"),
    )
    return runs.select(
        *RUN_KEY,
        has_ledger.alias("has_ledger"),
        invoice_count.alias("invoices"),
        "unrecognized",
        (has_ledger & (invoice_count > 0)).alias("ready"),
        F.array_join(missing_suppliers, ", ").alias("missing"),
    )


def build_supplier_catalog(routed_files: DataFrame, specs: DataFrame) -> DataFrame:
    """Return each supplier in ``specs`` with its usage statistics."""
    usage_stats = routed_files.groupBy(F.col("slot").alias("fornecedor")).agg(
        F.count("*").alias("files"),
        F.count_distinct("empresa_id").alias("employers"),
        F.max("ciclo").alias("last_ciclo"),
    )
    suppliers = specs.select("fornecedor", "priority", "ledger_label")
    return suppliers.join(usage_stats, "fornecedor", "left").fillna(
        0, ["files", "employers"]
    )
