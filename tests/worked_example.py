"""Synthetic test data for one employer and month, with hand-calculated expected results."""

import os
from decimal import Decimal
from pathlib import Path

from paytally.model import (
    STATUS_AMOUNT_MISMATCH,
    STATUS_INVOICE_ONLY,
    STATUS_LEDGER_ONLY,
    STATUS_OK,
)
from tests.builders import Upload, build_workbook_rows

DENTAL = "Bradesco Dental"
HEALTH = "Bradesco Saude"
UNIMED = "Unimed"


class ExampleMonth:
    """Three invoices and a ledger. Tests can modify the rows before the workbooks are built."""

    def __init__(self, **listing) -> None:
        self.dental = [
            ["Fatura mensal"],
            ["Certif.", " Matricula Titular ", "X", "DESCONTO COLABORADOR"],
            ["0000001/00", 999, 1, 1],
            ["0000019/00", 101, 5, 10],
            ["0000019/01", 101, 5, 10],
            ["0000019/02", 101, 5, 0],
            ["0000020/00", 102, None, 10.05],
            ["0000021/00", 103.9, 4, "10.06"],
            ["0000022/00", 104, 4, 30],
            ["0000023/00", 107, 2, 15],
            ["0000024/00", 108, 2, 0.03],
            ["0000025/00", "105", 4, 25],
            [None, "TOTAL", 32, 111.14],
        ]
        self.health = [
            ["Matricula Titular", "Custo", "DESCONTO COLABORADOR"],
            [],
            [101, 200, 100.04],
            [102, 200, 100.04],
        ]
        self.unimed = [
            ["Matricula Titular", "DESCONTO COLABORADOR", "CUSTO EMPRESA"],
            [101, 50, 100],
            [101, 0, 100],
            [102, "40", 80],
            [103, 60, "n/d"],
        ]
        self.ledger = [
            ["Benefícios"],
            [
                "Mat",
                "Nome",
                "Bradesco Dental",
                None,
                None,
                "Bradesco Saúde",
                None,
                None,
                "Unimed",
            ],
            [None, None, *["Fatura", "Desconto", "Custo"] * 3],
            [101, "Pessoa A", 30, 20, 10, 300, 100, 200, 250, 50, 200],
            [102, "Pessoa B", 10, 10, 0, 300, 100, 200, 120, 40, 80],
            [103, "Pessoa C", 14, 10, 4, None, None, None, 20, 20, 0],
            [104, "Pessoa D", "-", "-", "-"],
            [105, "Pessoa E", 29, 25, 4],
            [106, "Pessoa F"],
            ["Total", None, 83, 65, 18, 600, 200, 400, 390, 110, 280],
        ]
        self.listing = listing
        self.files: dict[str, Upload] = {}
        self.upload("unimed", "fatura_unimed.xlsx", unimed=self.unimed)
        self.upload("dental", "fatura_bradesco_dental.xlsx", bradesco=self.dental)
        self.upload("health", "fatura_bradesco_saude.xlsx", bradesco=self.health)
        self.upload(
            "ledger", "descontos_proventos_beneficios_032026.xlsx", total=self.ledger
        )

    def upload(self, key: str, file_name: str, **sheets: list[list]) -> None:
        self.files[key] = Upload(file_name, sheets or None, self.listing)


def write_month_files(month: ExampleMonth, output_dir: Path) -> str:
    output_dir.mkdir(parents=True)
    for file in build_workbook_rows([*month.files.values()]):
        path = output_dir / file["file_name"]
        path.write_bytes(file["content"])
        os.utime(path, (0, file["arrived_at"].timestamp()))
    return str(output_dir)


def to_decimals(*amounts) -> tuple:
    return tuple(None if amount is None else Decimal(str(amount)) for amount in amounts)


EXPECTED_RESULTS = [
    (DENTAL, 101, "Pessoa A", *to_decimals(20, 30, 10, 20, 10, 2, 0), STATUS_OK),
    (DENTAL, 102, "Pessoa B", *to_decimals(10, 10, 0, 10.05, 0, 1, 0.05), STATUS_OK),
    (
        DENTAL,
        103,
        "Pessoa C",
        *to_decimals(10, 14, 4, 10.06, 4, 1, 0.06),
        STATUS_AMOUNT_MISMATCH,
    ),
    (DENTAL, 104, "Pessoa D", *to_decimals(0, 0, 0, 30, 4, 1, 30), STATUS_INVOICE_ONLY),
    (
        DENTAL,
        105,
        "Pessoa E",
        *to_decimals(25, 29, 4, 0, None, None, -25),
        STATUS_LEDGER_ONLY,
    ),
    (DENTAL, 106, "Pessoa F", *to_decimals(0, 0, 0, 0, None, None, 0), STATUS_OK),
    (DENTAL, 107, None, *to_decimals(0, None, None, 15, 2, 1, 15), STATUS_INVOICE_ONLY),
    (DENTAL, 108, None, *to_decimals(0, None, None, 0.03, 2, 1, 0.03), STATUS_OK),
    (
        HEALTH,
        101,
        "Pessoa A",
        *to_decimals(100, 300, 200, 100.04, 200, 1, 0.04),
        STATUS_OK,
    ),
    (
        HEALTH,
        102,
        "Pessoa B",
        *to_decimals(100, 300, 200, 100.04, 200, 1, 0.04),
        STATUS_OK,
    ),
    (HEALTH, 103, "Pessoa C", *to_decimals(0, 0, 0, 0, None, None, 0), STATUS_OK),
    (HEALTH, 104, "Pessoa D", *to_decimals(0, 0, 0, 0, None, None, 0), STATUS_OK),
    (HEALTH, 105, "Pessoa E", *to_decimals(0, 0, 0, 0, None, None, 0), STATUS_OK),
    (HEALTH, 106, "Pessoa F", *to_decimals(0, 0, 0, 0, None, None, 0), STATUS_OK),
    (UNIMED, 101, "Pessoa A", *to_decimals(50, 250, 200, 50, 200, 2, 0), STATUS_OK),
    (
        UNIMED,
        102,
        "Pessoa B",
        *to_decimals(40, 120, 80, 0, None, None, -40),
        STATUS_LEDGER_ONLY,
    ),
    (
        UNIMED,
        103,
        "Pessoa C",
        *to_decimals(20, 20, 0, 60, 0, 1, 40),
        STATUS_AMOUNT_MISMATCH,
    ),
    (UNIMED, 104, "Pessoa D", *to_decimals(0, 0, 0, 0, None, None, 0), STATUS_OK),
    (UNIMED, 105, "Pessoa E", *to_decimals(0, 0, 0, 0, None, None, 0), STATUS_OK),
    (UNIMED, 106, "Pessoa F", *to_decimals(0, 0, 0, 0, None, None, 0), STATUS_OK),
]

EXPECTED_SUMMARY = [
    (DENTAL, 4, 4, 4, "R$ 85.14", "R$ 65.00", "R$ +20.14", True),
    (HEALTH, 2, 6, 0, "R$ 200.08", "R$ 200.00", "R$ +0.08", True),
    (UNIMED, 3, 4, 2, "R$ 110.00", "R$ 110.00", "R$ +0.00", False),
]
