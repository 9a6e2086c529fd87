"""Column expressions for parsing spreadsheet cells.

A cell is a ``struct<kind, text, num>``. Its type is preserved because the number 101 is a valid
employee id while the text "101" is not. A cell is empty if it is null, has no value or has an
unknown kind. The parsers return null when the cell has no value of the requested type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.functions.text import strip
from paytally.model import MONEY_TYPE

# Absolute values at or above this limit overflow the money type.
_MAX_ABS_VALUE = 1e12
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def cell_at(index: Column | str | int, cells: Column | str = "cells") -> Column:
    """Return the cell at a zero-based column index, or null if the index is out of bounds."""
    return F.get(cells, index)


def text_of(cell: Column) -> Column:
    """Return the raw text of a text cell."""
    return F.when(cell["kind"] == "text", cell["text"])


def heading_of(cell: Column) -> Column:
    """Lowercase and trim a text cell, preserving accents and inner whitespace."""
    return F.lower(strip(text_of(cell)))


def parse_number(cell: Column) -> Column:
    """Return a numeric or boolean cell's value if it is finite and below 10^12 in magnitude."""
    return F.when(
        cell["kind"].isin("num", "bool") & (F.abs(cell["num"]) < _MAX_ABS_VALUE),
        cell["num"],
    )


def parse_employee_id(cell: Column) -> Column:
    """Truncate a non-zero numeric cell toward zero. Blanks, footers and text ids return null."""
    number = parse_number(cell)
    return F.when(number != 0, number.cast("bigint"))


def parse_amount_strict(cell: Column) -> Column:
    """Cast a numeric cell to the money type."""
    return parse_number(cell).try_cast(MONEY_TYPE)


def parse_amount_lenient(cell: Column) -> Column:
    """Cast a numeric cell, or text such as ``" 12.50"`` or ``"1e2"``, to the money type."""

    def extract_number(exponent_pattern: str) -> Column:
        pattern = rf"\A{_WHITESPACE_PATTERN}({_MANTISSA_PATTERN}(?:[eE][+-]?{exponent_pattern})?){_WHITESPACE_PATTERN}\z"
        return F.regexp_extract(text_of(cell), pattern, 1)

    # Cast text exactly where possible. Long exponents go through double, because an exact cast
    # with an exponent in the millions would take minutes.
    exact = extract_number("[0-9]{1,3}")
    via_double = extract_number("[0-9]+").try_cast("double")
    return F.coalesce(
        parse_amount_strict(cell),
        exact.try_cast(MONEY_TYPE),
        via_double.try_cast(MONEY_TYPE),
    )


def has_value(cell: Column) -> Column:
    """Check whether a cell is non-empty."""
    return (
        F.when(cell["kind"] == "text", cell["text"].isNotNull())
        .when(cell["kind"].isin("num", "bool", "date"), cell["num"].isNotNull())
        .otherwise(False)
    )


def is_truthy(cell: Column) -> Column:
    """Check whether a cell has a value other than 0, FALSE or the empty string."""
    return (
        has_value(cell)
        & ~parse_number(cell).eqNullSafe(0)
        & ~text_of(cell).eqNullSafe("")
    )


def find_column_indices(
    headers: Column | str, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Map each header to its index if ``predicate(header, index)`` is true, otherwise to null.

    Apply ``array_min`` to the result for the leftmost match, or ``array_max`` for the rightmost.
    """
    return F.transform(
        headers, lambda header, index: F.when(predicate(header, index), index)
    )


def distinct_headers(headers: Column | str) -> Column:
    """Return the distinct non-empty headers of a row, sorted."""
    return F.sort_array(
        F.array_distinct(F.filter(headers, lambda header: header != ""))
    )
