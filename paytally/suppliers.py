"""The supplier registry: how each supplier names its files and lays out its invoices."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_SLOT = "ledger"
# The columns of a supplier's block in the ledger: whole price, deduction and employer's cost.
BLOCK_ROLES = ("fatura", "desconto", "custo")

# Row policies: drop zero deductions and convert numeric text, or take number cells only.
TRUTHY = "truthy"
NUMERIC = "numeric"

# The registry is compiled into expressions, so a table of specs has to be this small.
MAX_SUPPLIERS = 1000

InvoiceReader = Callable[[DataFrame], DataFrame]


def default_supplier_label(keywords: tuple[str, ...]) -> str:
    """The name that a supplier goes by unless it is given one."""
    return " ".join(keywords).title()


@dataclass(frozen=True)
class Ledger:
    """How the ledger is recognised and read. Case matters only in the names of sheets."""

    keywords: tuple[str, ...] = ("descontos", "proventos")
    """A ledger's file name holds all of these."""
    sheets: tuple[str, ...] = ("total",)
    """The first of these that the file has is read."""
    id_headings: tuple[str, ...] = ("mat",)
    name_headings: tuple[str, ...] = ("nome",)
    block_headings: tuple[str, ...] = BLOCK_ROLES
    """What the sub-heading of each of ``BLOCK_ROLES`` holds, from left to right."""
    block_width: int = 10
    """Within how many columns of a block's title they stand."""

    def __post_init__(self) -> None:
        for field in (
            "keywords",
            "sheets",
            "id_headings",
            "name_headings",
            "block_headings",
        ):
            texts = getattr(self, field)
            if isinstance(texts, str) or not texts:
                raise ValueError(
                    f"ledger: {field} must be a tuple of one or more texts"
                )
            folded = texts if field == "sheets" else map(str.lower, texts)
            object.__setattr__(self, field, tuple(folded))
        if len(self.block_headings) != len(BLOCK_ROLES):
            raise ValueError(
                f"ledger: block_headings must stand for {', '.join(BLOCK_ROLES)}"
            )


@dataclass(frozen=True)
class Supplier:
    """One supplier. The case of its keywords, label and headings does not matter.

    Either name the invoice's headings, or pass a ``reader`` for a layout that headings cannot
    describe (see ``paytally.operators.plugins``).
    """

    keywords: tuple[str, ...]
    ledger_label: str
    sheet: str
    key_header: str | None = None
    deduction_header: str | None = None
    cost_headers: tuple[str, ...] = ()
    cost_leftmost: bool = True
    cost_required: bool = False
    data_offset: int = 1
    row_policy: str = NUMERIC
    reader: InvoiceReader | None = None
    name: str | None = None

    def __post_init__(self) -> None:
        settled = {
            "name": (
                default_supplier_label(self.keywords)
                if self.name is None
                else self.name
            )
        }
        for field in ("keywords", "cost_headers"):
            if isinstance(getattr(self, field), str):
                raise ValueError(f"{field} must be a tuple of texts, not one text")
            settled[field] = tuple(text.lower() for text in getattr(self, field))
        for field in ("ledger_label", "key_header", "deduction_header"):
            settled[field] = getattr(self, field) and getattr(self, field).lower()
        for field, value in settled.items():
            object.__setattr__(self, field, value)
        if self.row_policy not in (TRUTHY, NUMERIC):
            raise ValueError(
                f"{self.name}: row_policy must be {TRUTHY!r} or {NUMERIC!r}"
            )
        if self.reader is None and None in (self.key_header, self.deduction_header):
            raise ValueError(
                f"{self.name}: give key_header and deduction_header, or a reader"
            )


class Registry:
    """Suppliers in the order in which file names are tried against them, after the ``ledger``."""

    def __init__(self, *suppliers: Supplier, ledger: Ledger = Ledger()) -> None:
        self._suppliers, self.ledger = suppliers, ledger
        self.names = [supplier.name for supplier in suppliers]
        if len({LEDGER_SLOT, *self.names}) != len(self.names) + 1:
            raise ValueError(f"Supplier names must be distinct and not {LEDGER_SLOT!r}")

    @classmethod
    def from_table(cls, specs: DataFrame) -> Registry:
        """Load a table laid out like ``supplier_specs``."""
        in_order = specs.orderBy("priority").drop("priority")
        rows = in_order.withColumnRenamed("fornecedor", "name").take(MAX_SUPPLIERS + 1)
        if len(rows) > MAX_SUPPLIERS:
            raise ValueError(f"A registry holds at most {MAX_SUPPLIERS} suppliers")
        return cls(*(Supplier(**row.asDict()) for row in rows))

    def __iter__(self) -> Iterator[Supplier]:
        return iter(self._suppliers)

    def register(self, supplier: Supplier) -> Registry:
        """A new registry that tries ``supplier`` after the present ones."""
        return Registry(*self, supplier, ledger=self.ledger)

    def replace(self, name: str, **changes) -> Registry:
        """A new registry in which a supplier has other fields, but its old name and place."""
        if name not in self.names:
            raise ValueError(f"{name} is none of {', '.join(self.names)}")
        adapted = (
            replace(each, **changes) if each.name == name else each for each in self
        )
        return Registry(*adapted, ledger=self.ledger)

    def setting(self, field: str, data_type: str, name: str = "fornecedor") -> Column:
        """The ``field`` of the supplier named in column ``name``, from a constant map."""
        by_name = json.dumps(
            {supplier.name: getattr(supplier, field) for supplier in self}
        )
        return F.try_element_at(
            F.from_json(F.lit(by_name), f"map<string, {data_type}>"), name
        )


# File-name keywords, ledger labels, sheets and headings of the suppliers known out of the box.
_BRADESCO_LAYOUT = {
    "sheet": "bradesco",
    "key_header": "matricula titular",
    "deduction_header": "desconto colaborador",
    "cost_headers": ("x", "custo"),
    "data_offset": 2,
    "row_policy": TRUTHY,
}
BUILT_IN = Registry(
    Supplier(("bradesco", "dental"), "bradesco dental", **_BRADESCO_LAYOUT),
    Supplier(("bradesco", "saude"), "bradesco sa", **_BRADESCO_LAYOUT),
    Supplier(
        ("unimed",),
        "unimed",
        sheet="unimed",
        key_header="matricula titular",
        deduction_header="desconto colaborador",
        cost_headers=("custo empresa",),
        cost_leftmost=False,
        cost_required=True,
    ),
)
