"""Test the dashboard rollup on synthetic data with null keys and duplicate rows."""

from collections import Counter
from functools import partial

import pytest

from paytally.operators import reports
from paytally.operators.skew import condense_crowded
from paytally.queries import feeds
from tests.builders import write_tables
from tests.support import to_multiset


@pytest.mark.parametrize("crowded_rows", [2, 1000])
def test_null_keys_stay_in_their_grouping_set_and_duplicate_employees_count_once(
    spark, tmp_path, monkeypatch, crowded_rows
):
    condense = partial(condense_crowded, crowded_rows=crowded_rows)
    monkeypatch.setattr(reports, "condense_crowded", condense)
    ledger = [
        *[{"matricula": 1, "desconto_esperado": 10}] * 2,
        {"matricula": 1, "desconto_esperado": None},
        {"matricula": 1, "desconto_esperado": 1, "fornecedor": None},
        *[{"matricula": 1, "desconto_esperado": 2, "empresa_id": None}] * 2,
        *[{"matricula": 2, "desconto_esperado": 50, "ciclo": None}] * 2,
        {"matricula": None, "desconto_esperado": 999},
    ]
    lines = [{"matricula": 1, "desconto": 10}]
    data_dir = write_tables(tmp_path, invoice_lines=lines, ledger_entries=ledger)
    assert to_multiset(
        feeds.summary_rollup(spark, data_dir).drop("div_rate")
    ) == Counter(
        [
            # Per month and supplier.
            (None, "2026-03", "Unimed", 2, 2, 3, 30, 24, 14),
            (None, "2026-03", None, 1, 0, 1, 0, 1, 1),
            (None, None, "Unimed", 1, 0, 2, 0, 100, 100),
            # Subtotals per month and per supplier.
            (None, "2026-03", None, 2, 2, 4, 30, 25, 15),
            (None, None, "Unimed", 3, 2, 5, 30, 124, 114),
            # Subtotals per employer, and the grand total.
            (1, None, None, 2, 2, 4, 30, 121, 111),
            (None, None, None, 1, 0, 2, 0, 4, 4),
            (None, None, None, 3, 2, 6, 30, 125, 115),
        ]
    )
