"""Adapting the audit from a JSON file, without touching code.

Whatever the file omits keeps its default::

    {
      "tolerance": 0.10,
      "ledger": {"keywords": ["descontos"], "sheets": ["total", "Planilha1"]},
      "suppliers": {"Unimed": {"cost_headers": ["custo empresa", "custo"]}}
    }

``ledger`` takes the fields of ``Ledger``, and each supplier those of ``Supplier``. A known
supplier keeps its place and its other fields. Any other name adds a supplier.
"""

import json
from dataclasses import dataclass, fields, replace
from decimal import Decimal
from pathlib import Path

from paytally.model import TOLERANCE
from paytally.suppliers import BUILT_IN, Ledger, Registry, Supplier


class SettingsError(ValueError):
    """A settings file cannot be used. The message says where and why."""


@dataclass(frozen=True)
class Settings:
    """What an audit can be told."""

    registry: Registry = BUILT_IN
    tolerance: Decimal = TOLERANCE


def read_settings(path: str, registry: Registry = BUILT_IN) -> Settings:
    """Apply a settings file to a registry. Unknown or malformed settings are an error."""
    try:
        given = json.loads(Path(path).read_text("utf-8-sig"), parse_float=Decimal)
        return _applied(given, registry)
    except ValueError as error:
        raise SettingsError(f"{path}: {error}") from error


def _applied(given: object, registry: Registry) -> Settings:
    given = _section(given, "the file", ["tolerance", "ledger", "suppliers"])
    tolerance = given.get("tolerance", TOLERANCE)
    if type(tolerance) not in (int, Decimal) or tolerance < 0:
        raise ValueError("tolerance must be an amount such as 0.05")
    ledger = _validate_fields(Ledger, given.get("ledger", {}), "ledger")
    registry = Registry(*registry, ledger=replace(registry.ledger, **ledger))
    for name, section in _section(given.get("suppliers", {}), "suppliers").items():
        changes = _validate_fields(Supplier, section, name)
        if name in registry.names:
            registry = registry.replace(name, **changes)
        elif lacking := {"keywords", "ledger_label", "sheet"} - changes.keys():
            raise ValueError(
                f"{name} is none of {', '.join(registry.names)}, "
                f"and a new supplier needs {', '.join(sorted(lacking))}"
            )
        else:
            registry = registry.register(Supplier(name=name, **changes))
    return Settings(registry, Decimal(tolerance))


def _section(given: object, where: str, known: list[str] | None = None) -> dict:
    if not isinstance(given, dict):
        raise ValueError(f"{where} must be a JSON object")
    for name in given:
        if known and name not in known:
            raise ValueError(
                f"{where} has no setting {name!r}, only {', '.join(known)}"
            )
    return given


def _is_nonempty_string(value: object) -> bool:
    return isinstance(value, str) and value != ""


def _is_string_list(value: object) -> bool:
    return isinstance(value, list) and all(map(_is_nonempty_string, value))


# By a field's declared type: what the file has to give for it, and the test of that.
_TYPE_VALIDATORS = {
    "str": ("a text", _is_nonempty_string),
    "str | None": ("a text", _is_nonempty_string),
    "tuple[str, ...]": ("a list of texts", _is_string_list),
    "bool": ("true or false", lambda value: isinstance(value, bool)),
    "int": ("a whole number from 1", lambda value: type(value) is int and value > 0),
}


def _validate_fields(kind: type, given: object, where: str) -> dict:
    types = {
        each.name: each.type
        for each in fields(kind)
        if each.name not in ("name", "reader")
    }
    for name, value in _section(given, where, list(types)).items():
        description, fits = _TYPE_VALIDATORS[types[name]]
        if not fits(value):
            raise ValueError(f"{where}: {name} must be {description}")
        if value == [] and name != "cost_headers":
            raise ValueError(f"{where}: {name} must not be empty")
    return given
