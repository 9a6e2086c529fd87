"""Audit the deductions on benefit suppliers' invoices against employers' ledgers with Spark."""

from paytally.operators.matching import match_and_classify
from paytally.plans.delivery import audit_folder
from paytally.plans.feed_audit import FeedAudit, reconcile
from paytally.plans.sheet_audit import (
    audit_sheets,
    read_active_invoices,
    read_active_ledgers,
)
from paytally.session import build_session
from paytally.settings import read_settings
from paytally.sources.sheets import CellTables, Workbooks
from paytally.streaming.watch import FolderWatch
from paytally.suppliers import BUILT_IN, Ledger, Registry, Supplier

__all__ = [
    "BUILT_IN",
    "CellTables",
    "FeedAudit",
    "FolderWatch",
    "Ledger",
    "Registry",
    "Supplier",
    "Workbooks",
    "audit_folder",
    "audit_sheets",
    "build_session",
    "match_and_classify",
    "read_active_invoices",
    "read_active_ledgers",
    "read_settings",
    "reconcile",
]
