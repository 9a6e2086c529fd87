"""Test the checks on synthetic boundary cases against hand-calculated results."""

from datetime import datetime
from decimal import Decimal

import pytest

from paytally.model import STATUS_AMOUNT_MISMATCH, STATUS_OK
from paytally.queries import feeds, history, quality, records, sheets
from tests.builders import (
    BASE_TIMESTAMP,
    Upload,
    timestamp_at,
    build_sheet_tables,
    write_tables,
)

JAN = "2026-01"
FEB = "2026-02"
MAR = "2026-03"
APR = "2026-04"


def make_invoice_line(matricula, desconto, ciclo=MAR, **extra_fields) -> dict:
    return {
        "matricula": matricula,
        "desconto": desconto,
        "ciclo": ciclo,
        **extra_fields,
    }


def make_ledger_entry(matricula, desconto_esperado, ciclo=MAR, **extra_fields) -> dict:
    return {
        "matricula": matricula,
        "desconto_esperado": desconto_esperado,
        "ciclo": ciclo,
        **extra_fields,
    }


def make_feeds_with_differences(
    differences: dict[int, dict[str, float]],
) -> dict[str, list[dict]]:
    """Build both feeds, with 10 expected and 10 plus the difference billed per employee and month."""
    cases = [
        (employee_id, *case)
        for employee_id, monthly_diffs in differences.items()
        for case in monthly_diffs.items()
    ]
    return {
        "invoice_lines": [
            make_invoice_line(employee_id, round(10 + diff, 6), month)
            for employee_id, month, diff in cases
        ],
        "ledger_entries": [
            make_ledger_entry(employee_id, 10, month) for employee_id, month, _ in cases
        ],
    }


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query and returns the selected columns as sorted tuples.

    Decimals are converted to floats and timestamps to seconds since BASE_TIMESTAMP.
    """

    def normalize_value(value):
        if isinstance(value, datetime):
            return value.timestamp() - BASE_TIMESTAMP.timestamp()
        return float(value) if isinstance(value, Decimal) else value

    def run_query(query, columns: str, **tables) -> list[tuple]:
        result_df = query(spark, write_tables(tmp_path, **tables)).select(
            columns.split()
        )
        return sorted(tuple(map(normalize_value, row)) for row in result_df.collect())

    return run_query


def test_classifies_each_divergence_cause(run):
    tables = make_feeds_with_differences(
        {5: {FEB: 4, MAR: -4}, 6: {FEB: 0, MAR: 2}, 7: {MAR: 0}, 8: {MAR: -3}}
    )
    tables["invoice_lines"] += [
        make_invoice_line(1, 10),
        *[make_invoice_line(2, 10, certif="2/00")] * 2,
        make_invoice_line(3, 10, FEB, certif="3/00"),
        make_invoice_line(30, 10, certif="3/00"),
        make_invoice_line(40, 10, JAN, certif="4/00"),
        make_invoice_line(4, 10, FEB, certif="4/00"),
        make_invoice_line(4, 10, certif="4/00"),
        make_invoice_line(7, 6),
    ]
    tables["ledger_entries"] += [
        make_ledger_entry(1, 10),
        make_ledger_entry(1, 4),
        make_ledger_entry(2, 10),
        make_ledger_entry(3, 10, FEB),
    ]
    tables["ledger_entries"] += [
        make_ledger_entry(3, 10),
        make_ledger_entry(40, 10, JAN),
        make_ledger_entry(4, 10, FEB),
    ]
    assert run(quality.divergence_causes, "matricula diferenca cause", **tables) == [
        (1, 6, "listed_twice"),
        (2, 10, "billed_twice"),
        (3, -10, "other_id"),
        # This employee's ID changed earlier, but the old ID is unrelated to this month's charge.
        (4, 10, "left_the_employer"),
        (5, -4, "timing"),
        (5, 4, "timing"),
        (6, 2, "outdated_price"),
        (7, 6, "unlisted_person"),
        (8, -3, "unexplained"),
        (30, 10, "other_id"),
    ]


def test_price_adjustments_detect_doubling_and_ignore_decimal_point_errors(run):
    prices = {
        JAN: (10, 20, 30),
        FEB: (20, 40, 600),
        MAR: (20, 40, 60),
        APR: (5, 10, 60),
    }
    lines = [
        make_invoice_line(
            i + 1, price, month, certif="1/00", plano="A", idade=30, custo=0
        )
        for month, month_prices in prices.items()
        for i, price in enumerate(month_prices)
    ]
    columns = "ciclo compared adjusted rate monthly_effect"
    actual = run(history.price_adjustments, columns, invoice_lines=lines)
    assert actual == [(FEB, 3, 3, 1, 600), (APR, 3, 2, -0.75, -45)]


def test_quantiles_of_large_differences_are_exact_input_values(spark, tmp_path):
    amounts = [
        Decimal("900000000000") + Decimal(step) / 10_000 for step in range(1, 17)
    ]
    lines = [
        make_invoice_line(employee_id, amount)
        for employee_id, amount in enumerate(amounts, start=1)
    ]
    data_dir = write_tables(
        tmp_path, invoice_lines=lines, ledger_entries=[make_ledger_entry(1, 0)]
    )
    [row] = feeds.approx_difference_quantiles(spark, data_dir).collect()
    assert (row.p50, row.p90, row.p99) == (amounts[7], amounts[14], amounts[15])


def test_divergence_lifecycle_tracks_open_close_and_reopen(run):
    tables = {
        "invoice_lines": [
            make_invoice_line(1, 6),
            make_invoice_line(1, 4, sent_at=timestamp_at(20)),
            make_invoice_line(2, 5, sent_at=timestamp_at(45)),
        ],
        "invoice_resends": [
            make_invoice_line(1, 7, resend_id=9, sent_at=timestamp_at(25)),
            make_invoice_line(3, None, resend_id=9, sent_at=timestamp_at(30)),
            make_invoice_line(1, 10, resend_id=8, sent_at=timestamp_at(30)),
            make_invoice_line(3, 8, resend_id=1, sent_at=timestamp_at(50)),
            make_invoice_line(1, 7, resend_id=2, sent_at=timestamp_at(60)),
            make_invoice_line(3, 8, resend_id=2, sent_at=timestamp_at(60)),
        ],
        "ledger_entries": [make_ledger_entry(1, 10, posted_at=timestamp_at(10))] * 2,
        "ledger_changes": [
            make_ledger_entry(1, 7, change_id=1, changed_at=timestamp_at(40))
        ]
        * 2,
    }
    columns = "matricula opened_at disputed closed_at closed_by"
    assert run(records.divergence_lifecycle, columns, **tables) == [
        (1, 10, 8, 20, "late_rows"),
        (1, 30, 6, 40, "ledger_change"),
        (1, 50, 7, 60, "resend"),
        (3, 50, 8, None, None),
    ]


@pytest.fixture
def untidy_ledger() -> dict:
    rows = [
        ["Mat", "Nome", "Unimed"],
        [None, None, "Fatura", "Desconto", "Custo"],
        [1, "Pessoa A", "-", "12.50", "#N/A"],
        ["2", "Pessoa B", 0, 7],
        [3, "Pessoa C", "1,5", 20],
        ["Total", None, None, 39.5],
    ]
    return build_sheet_tables([Upload("descontos proventos.xlsx", {"total": rows})])


def test_reports_amounts_ignored_by_ledger_reader(run, untidy_ledger):
    assert run(
        sheets.ignored_ledger_amounts, "row_idx role reason amount", **untidy_ledger
    ) == [
        (2, "custo", "no_number", None),
        (2, "desconto", "numeric_text", 12.5),
        (3, "desconto", "text_id", 7),
        (4, "fatura", "no_number", None),
    ]


def test_ignored_amounts_cause_footer_total_mismatch(spark, tmp_path, untidy_ledger):
    [row] = sheets.ledger_footer_check(
        spark, write_tables(tmp_path, **untidy_ledger)
    ).collect()
    assert row[-4:] == (20, 39.5, 19.5, "mismatch")


def test_divergence_streaks_skip_unaudited_months(run):
    tables = make_feeds_with_differences(
        {1: {JAN: 1, MAR: -3, APR: 0.05}, 2: {JAN: 1, APR: 1}, 3: {MAR: 1, APR: 0.06}}
    )
    tables["invoice_lines"].append(make_invoice_line(1, 10, FEB))
    columns = "matricula first_ciclo last_ciclo months diferenca still_open"
    actual = run(history.divergence_streaks, columns, **tables)
    assert actual == [(1, JAN, MAR, 2, -2, False), (3, MAR, APR, 2, 1.06, True)]


def test_counts_status_transitions(run):
    tables = make_feeds_with_differences(
        {1: {JAN: 0, MAR: 1}, 2: {JAN: 0}, 3: {MAR: 0}}
    )
    tables["ledger_entries"].append(make_ledger_entry(3, 10))
    assert run(
        history.status_transitions, "from_state to_state moves share", **tables
    ) == [
        ("absent", "repeated", 1, 1),
        (STATUS_OK, "absent", 1, 0.5),
        (STATUS_OK, STATUS_AMOUNT_MISMATCH, 1, 0.5),
    ]


def test_offsetting_difference_pairs_can_overlap(run):
    alternating_diffs = {JAN: 2, FEB: -1.95, MAR: 1.95}
    tables = make_feeds_with_differences(
        {1: alternating_diffs, 2: {JAN: 2, FEB: -1.94}, 3: {JAN: 2, MAR: -2}}
    )
    actual = run(history.offsetting_differences, "matricula ciclo residue", **tables)
    assert actual == [(1, JAN, 0.05), (1, FEB, 0)]


def test_cumulative_drift_reports_first_month_over_tolerance(run):
    tolerated_diffs = {JAN: 0.05, FEB: 0.01, MAR: -0.04, APR: 0.04}
    tables = make_feeds_with_differences(
        {1: tolerated_diffs, 2: {JAN: 0.03, FEB: 0.02, MAR: 5}}
    )
    actual = run(history.tolerated_drift, "matricula drift months crossed_in", **tables)
    assert actual == [(1, 0.06, 4, FEB)]


def test_breaks_down_invoice_variance_by_component(run):
    lines = [
        make_invoice_line(1, 10, JAN),
        make_invoice_line(2, 20, JAN),
        make_invoice_line(3, 40, JAN),
    ]
    lines += [
        make_invoice_line(2, 21),
        make_invoice_line(3, 40),
        make_invoice_line(3, 8),
        make_invoice_line(4, 100),
    ]
    columns = "previous_ciclo previous_total total joiners leavers family_changes price_changes"
    actual = run(history.invoice_variance, columns, invoice_lines=lines)
    assert actual == [(JAN, 70, 169, 100, -10, 8, 1)]


def test_billed_after_leaving_requires_prior_entry_and_absence_from_later_ledger(run):
    lines = [
        make_invoice_line(employee_id, 10, month, custo=5)
        for employee_id in (1, 9)
        for month in (JAN, FEB, MAR, APR)
    ]
    entries = [
        make_ledger_entry(1, None, JAN, fornecedor="Other"),
        make_ledger_entry(2, 1, FEB),
        make_ledger_entry(2, 1, APR),
    ]
    columns = "matricula ciclo last_listed billed billed_so_far"
    actual = run(
        history.billed_after_leaving,
        columns,
        invoice_lines=lines,
        ledger_entries=entries,
    )
    assert actual == [(1, FEB, JAN, 15, 15), (1, APR, JAN, 15, 30)]


def test_supplier_is_unaudited_when_one_feed_has_no_valid_rows(run):
    lines = [
        make_invoice_line(1, None, JAN),
        make_invoice_line(1, 3, FEB),
        make_invoice_line(1, 0, FEB),
        make_invoice_line(1, 1),
    ]
    entries = [
        make_ledger_entry(1, None, JAN),
        make_ledger_entry(0, 5, FEB),
        make_ledger_entry(2, 1),
    ]
    columns = "ciclo missing employees amount"
    actual = run(
        quality.unaudited_suppliers,
        columns,
        invoice_lines=lines,
        ledger_entries=entries,
    )
    assert actual == [(JAN, "invoice", 1, 0), (FEB, "ledger", 1, 3)]


def test_ledger_key_with_three_entries_is_overcounted_twice(run):
    entries = [
        make_ledger_entry(1, None),
        make_ledger_entry(1, 4),
        make_ledger_entry(1, 4),
        make_ledger_entry(0, 1),
        make_ledger_entry(0, 1),
        make_ledger_entry(2, 1),
    ]
    tables = {
        "invoice_lines": [make_invoice_line(1, 3), make_invoice_line(1, None)],
        "ledger_entries": entries,
    }
    columns = "matricula entries min_esperado max_esperado desconto_fatura overcounted"
    assert run(quality.duplicate_ledger_keys, columns, **tables) == [(1, 3, 0, 4, 3, 6)]


def test_credit_is_not_flagged_as_duplicate_billing(run):
    amounts = [(1, 5), (1, 0), (1, 7), (2, 5), (2, -5)]
    lines = [
        make_invoice_line(employee_id, amount, certif=f"{employee_id}/00")
        for employee_id, amount in amounts
    ] + [make_invoice_line(3, 1)] * 2
    columns = "matricula times_billed first_line_id extra_desconto extra_custo"
    assert run(quality.duplicate_lives, columns, invoice_lines=lines) == [
        (1, 3, 0, 7, 0)
    ]


def test_ledger_gap_uses_half_even_rounding(run):
    prices = {1: 10.05005, 2: 10.050051, 3: None}
    entries = [
        make_ledger_entry(employee_id, 10, fatura_esperada=price)
        for employee_id, price in prices.items()
    ]
    actual = run(
        quality.ledger_arithmetic_check, "matricula gap", ledger_entries=entries
    )
    assert actual == [(2, 0.0501), (3, -10)]


def test_flags_families_with_no_policyholder_or_multiple_employees(run):
    members = [
        (1, "1/0"),
        (1, "1/01"),
        (2, "01/10"),
        (3, "3/00"),
        (4, "3/01"),
        (5, "5/01 "),
    ]
    lines = [
        make_invoice_line(employee_id, 1, certif=certif)
        for employee_id, certif in members
    ]
    actual = run(
        quality.family_group_check,
        "family lives holders employees",
        invoice_lines=lines,
    )
    assert actual == [("01", 1, 0, 1), ("3", 2, 1, 2)]


def test_finds_name_spelling_variants(run):
    names = [
        (1, "Zé Lima"),
        (1, " ZE  LIMA"),
        (2, "Ana"),
        (2, "Anna"),
        (2, "Anna"),
        (3, "Bia"),
    ]
    entries = [
        make_ledger_entry(employee_id, 1, nome=name) for employee_id, name in names
    ]
    columns = "matricula usual_name spellings folded_spellings"
    actual = run(quality.name_variants, columns, ledger_entries=entries)
    assert actual == [(1, " ZE  LIMA", 2, 1), (2, "Anna", 2, 2)]


def test_flags_prices_beyond_factor_of_three_from_lower_median(run):
    prices = (
        [(30, price) for price in (2.99, 3, 9, 12, 27, 27.01)]
        + [(31, 1)] * 3
        + [(31, 50)]
    )
    lines = [
        make_invoice_line(None, price, custo=0, plano="A", idade=age)
        for age, price in prices
    ]
    actual = run(
        quality.price_outliers, "price median_price peers", invoice_lines=lines
    )
    assert actual == [(2.99, 9, 6), (27.01, 9, 6)]


def test_finds_individual_lines_matching_overcharge(run):
    lines = [
        make_invoice_line(1, 5),
        make_invoice_line(1, 5.05),
        make_invoice_line(1, 5.06),
        make_invoice_line(2, 5),
    ]
    tables = {
        "invoice_lines": lines,
        "ledger_entries": [make_ledger_entry(1, 10.11), make_ledger_entry(2, 10)],
    }
    actual = run(quality.explain_by_life, "line_id diferenca candidates", **tables)
    assert actual == [(0, 5, 2), (1, 5, 2)]
