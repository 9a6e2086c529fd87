"""Test the divergence lifecycle on synthetic edge cases and hot keys, and check its shuffles."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from paytally.model import ACCOUNT_KEY
from paytally.operators import lifecycle
from paytally.operators.skew import condense_crowded
from paytally.queries import records
from paytally.sources.workspace import stage
from tests.builders import BASE_TIMESTAMP, timestamp_at, write_tables
from tests.support import get_executed_plan


def make_invoice_line(matricula, desconto, offset_seconds, **overrides) -> dict:
    return {
        "matricula": matricula,
        "desconto": desconto,
        "sent_at": timestamp_at(offset_seconds),
        **overrides,
    }


def make_ledger_entry(matricula, expected, offset_seconds, **overrides) -> dict:
    timestamps = dict.fromkeys(
        ("posted_at", "changed_at"), timestamp_at(offset_seconds)
    )
    return {
        "matricula": matricula,
        "desconto_esperado": expected,
        **timestamps,
        **overrides,
    }


EDGE_CASE_TABLES = {
    "invoice_lines": [
        *[make_invoice_line(1, 5, 1)] * 2,
        make_invoice_line(1, 99, 1, sent_at=None),
        make_invoice_line(2, 10, 1),
        make_invoice_line(3, 10, 1),
        make_invoice_line(4, 10, 1, ciclo=None),
        make_invoice_line(None, 10, 1),
    ],
    "invoice_resends": [make_invoice_line(1, 10, 90, resend_id=None)],
    "ledger_entries": [
        make_ledger_entry(1, 10, 10),
        *[make_ledger_entry(1, 7, 20)] * 2,
        make_ledger_entry(1, 11, 20),
        make_ledger_entry(1, 50, 25),
        make_ledger_entry(1, 60, 30),
        make_ledger_entry(1, 70, 35),
        make_ledger_entry(2, None, 10),
        make_ledger_entry(3, 10, 10),
        make_ledger_entry(3, 99, 10, posted_at=None),
        make_ledger_entry(4, 1, 10, ciclo=None),
    ],
    "ledger_changes": [
        *[make_ledger_entry(1, 10, 30, change_id=1)] * 2,
        make_ledger_entry(2, 10, 5, change_id=2, changed_at=None),
        make_ledger_entry(3, 10, 40, change_id=3, is_delete=None),
        make_ledger_entry(3, 10, 50, change_id=4),
        make_ledger_entry(3, 8, 60, change_id=5),
        make_ledger_entry(0, 5, 70, change_id=6),
    ],
}


@pytest.mark.parametrize("crowded_rows", [2, 1000])
def test_null_and_duplicate_handling_is_independent_of_skew_threshold(
    spark, tmp_path, monkeypatch, crowded_rows
):
    condense = partial(condense_crowded, crowded_rows=crowded_rows)
    monkeypatch.setattr(lifecycle, "condense_crowded", condense)
    opened_offset, closed_offset = (
        F.unix_seconds(column) - BASE_TIMESTAMP.timestamp()
        for column in ("opened_at", "closed_at")
    )
    periods_df = records.divergence_lifecycle(
        spark, write_tables(tmp_path, **EDGE_CASE_TABLES)
    )
    actual = periods_df.select(
        "matricula", opened_offset, "disputed", closed_offset, "closed_by"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 20, 7, 30, "ledger_change"),
        (2, 10, 10, 90, "ledger_change"),
        (3, 40, 10, 50, "ledger_change"),
        (3, 60, 2, 90, "ledger_change"),
    ]


def test_feeds_are_shuffled_by_account_once(spark, data_root, monkeypatch):
    plans = []

    def spy_stage(df):
        plans.append(get_executed_plan(df))
        return stage(df)

    monkeypatch.setattr(lifecycle, "stage", spy_stage)
    final_plan = get_executed_plan(
        records.divergence_lifecycle(spark, str(data_root / "sf0.001"))
    )
    shuffle_pattern = r"Exchange hashpartitioning\(" + "".join(
        rf"{name}#\w+, " for name in ACCOUNT_KEY
    )
    [feeds_plan] = [plan for plan in plans if "posted_at" in plan]
    assert (
        len(re.findall(shuffle_pattern, feeds_plan)) == feeds_plan.count("Sort [") == 1
    )
    # After staging, only divergences and duplicate ledger rows are shuffled by account.
    assert len(re.findall(shuffle_pattern, final_plan)) <= 2
