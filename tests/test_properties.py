"""Property-based tests that compare Spark results with plain Python arithmetic."""

import re
from collections import Counter
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paytally import reconcile
from paytally.functions.cells import parse_amount_lenient
from paytally.functions.money import format_money
from paytally.functions.text import strip
from paytally.model import STATUS_OK
from tests.builders import table

fast_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)
amounts = st.decimals("-0.2", "0.2", places=5) | st.decimals(
    -(10**11), 10**11, places=6
)
keyed_amount_lists = st.lists(
    st.tuples(st.integers(1, 6), amounts), min_size=1, max_size=25
)


def round_half_even(amount: Decimal, places: int) -> Decimal:
    return amount.quantize(Decimal(10) ** -places, ROUND_HALF_EVEN) + 0


@fast_settings
@given(
    keyed_amount_lists,
    keyed_amount_lists,
    st.decimals(0, 1, places=2),
    st.integers(1, 5),
)
def test_each_ledger_row_is_compared_to_invoice_total_regardless_of_partitioning(
    spark, invoice_amounts, ledger_amounts, tolerance, num_partitions
):
    lines = [{"matricula": key, "desconto": amount} for key, amount in invoice_amounts]
    entries = [
        {"matricula": key, "desconto_esperado": amount}
        for key, amount in ledger_amounts
    ]
    results_df = reconcile(
        table(spark, "invoice_lines", lines).repartition(num_partitions),
        table(spark, "ledger_entries", entries),
        tolerance,
    )
    missing_from_ledger = [
        (key, Decimal(0))
        for key in dict(invoice_amounts).keys() - dict(ledger_amounts).keys()
    ]
    differences = [
        (
            key,
            round_half_even(
                sum(
                    amount
                    for invoice_key, amount in invoice_amounts
                    if invoice_key == key
                )
                - expected,
                4,
            ),
        )
        for key, expected in ledger_amounts + missing_from_ledger
    ]
    actual = Counter(
        (row.matricula, row.diferenca, row.status == STATUS_OK)
        for row in results_df.collect()
    )
    assert actual == Counter(
        (key, diff, abs(diff) <= tolerance) for key, diff in differences
    )


@fast_settings
@given(st.lists(amounts, max_size=50))
def test_format_money_matches_python_formatting(spark, values):
    values = [*values, *map(Decimal, ("0.125", "0.135", "-0.004", "1234567.5"))]
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "amount decimal(28, 6)"
    )
    actual = df.select(
        format_money("amount"), format_money("amount", True, "R$ ")
    ).collect()
    expected = [
        (f"{round_half_even(value, 2):.2f}", f"R$ {round_half_even(value, 2):+.2f}")
        for value in values
    ]
    assert actual == [*expected, (None, None)]


NUMERIC_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,9})?"
EXTREME_NUMERIC_STRINGS = [
    "0e999",
    "1e-999999999",
    "1e999999999",
    "1e+00002",
    "999999999999.999999",
    "123456789012.1234565",
    "-0.0000005",
    "0." + "3" * 500,
    "0" * 500 + "7",
    "1" + "0" * 50 + "e-50",
    *("", ".", "+", "1e", "1_0", "0x1", "1f", "1 0", "Infinity"),
]


@fast_settings
@given(
    st.lists(
        st.from_regex(NUMERIC_PATTERN, fullmatch=True) | st.text("01.,e- "), max_size=60
    )
)
def test_numeric_text_is_parsed_exactly(spark, generated_texts):
    def parse_expected(text: str) -> Decimal | None:
        if (
            not re.fullmatch(NUMERIC_PATTERN, text.strip())
            or Decimal(text).copy_abs() >= 10**12
        ):
            return None
        return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)

    texts = generated_texts + EXTREME_NUMERIC_STRINGS
    schema = "cell struct<kind: string, text: string, num: double>"
    cells_df = spark.createDataFrame(
        [(("text", text, None),) for text in texts], schema
    )
    actual = cells_df.select("cell.text", parse_amount_lenient(F.col("cell"))).collect()
    assert dict(actual) == {text: parse_expected(text) for text in texts}


def test_strip_removes_exactly_unicode_whitespace(spark):
    characters_df = spark.createDataFrame(
        [(chr(code),) for code in range(0x3100)], "text string"
    )
    is_stripped = strip(F.concat("text", F.lit("a b"), "text")) == "a b"
    assert characters_df.where(
        is_stripped != F.col("text").rlike(r"\p{IsWhite_Space}")
    ).isEmpty()
