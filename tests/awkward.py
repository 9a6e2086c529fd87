"""Generate small random tables with frequent edge cases and dirty data. All data is synthetic."""

from datetime import date
from itertools import product
from random import Random
from unicodedata import normalize

from tests.builders import Upload, timestamp_at, build_sheet_tables, build_workbook_rows

MONTHS = ["2025-10", "2025-11", "2025-12", "2026-01", "2026-02", "2026-03"]
NBSP = "\N{NO-BREAK SPACE}"
NAMES = [
    "Zé Nenhum",
    "ZE  NENHUM ",
    normalize("NFD", f"Zé{NBSP}Nenhum"),
    "Fulana 🌱",
    "",
    None,
]
IDS = [None, 0, -7, 1, 2, 3, 12, 13, 21, 101, 110, 1001, 2**63 - 1, -(2**63)]
AMOUNTS = [None, 0, 0, 10, 10, 10, 20, -10, "0.03", "9.95", "10.04", "10.05"]
AMOUNTS += ["10.05005", "10.05015"]
CERTIFICATES = [
    None,
    "",
    "7/00",
    "7/01",
    "07/0",
    "8/1",
    "9/00",
    "9/00\n",
    " 9/00",
    "9/0/0",
    "٩/00",
]

KEY_CELLS = [
    101,
    101,
    102,
    103,
    103.9,
    104,
    0,
    0.5,
    -7,
    True,
    False,
    "101",
    None,
    1e12,
    " Total ",
]
GOOD_CELLS = [
    10,
    10,
    10.05,
    20,
    0,
    -5,
    1 / 3,
    0.0000005,
    True,
    False,
    None,
    "12.5",
    "0",
    " 1e1\t",
]
GOOD_CELLS += [".5", "5.", "-1E-30", 999999999999.9]
BAD_CELLS = ["12,50", "-", " ", "nan", "1d", "1e12", "１２", 1e15, date(2026, 3, 1)]
MALFORMED_CELLS = [
    "",
    float("nan"),
    float("inf"),
    {"kind": "text"},
    {"kind": "num", "text": "5"},
    {"kind": "empty", "num": 5.0},
    {"kind": "chart", "text": "mat", "num": 1.0},
    {"text": "nome"},
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    sheets = build_sheet_tables(generate_edge_case_files(rng, MALFORMED_CELLS))
    sheets["uploads"] += rng.sample(sheets["uploads"], 10)
    return {
        **generate_edge_case_feeds(rng),
        **sheets,
        "workbooks": build_workbook_rows(generate_edge_case_files(rng)),
    }


def generate_edge_case_feeds(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    invoices = list(product([1, 2, -3], MONTHS, ["Unimed", "Ótica/Sul = 100%", ""]))

    def sample_accounts(invoice_fraction: float, count: int) -> list[dict]:
        sampled_invoices = rng.sample(invoices, int(invoice_fraction * len(invoices)))
        keys = ("empresa_id", "ciclo", "fornecedor", "matricula")
        return [
            dict(zip(keys, (*choice(sampled_invoices), choice(IDS))))
            for _ in range(count)
        ]

    def build_invoice_line(account: dict) -> dict:
        valid_certificate = f"{abs(account['matricula'] or 0) + 100}/0{choice('012')}"
        return account | {
            "certif": (
                choice(CERTIFICATES) if rng.random() < 0.04 else valid_certificate
            ),
            "beneficiario": choice(NAMES),
            "idade": choice([None, 0, 30, 31]),
            "plano": choice([None, "A", "a", "B"]),
            "desconto": choice(AMOUNTS),
            "custo": choice([None, 0, 5, 5, 5, "999999999999.999999"]),
            "sent_at": timestamp_at(choice([-1e-6, 0, 0, 86_399.5, 200_000])),
            "resend_id": choice([1, 2, 3]),
        }

    def build_ledger_entry(account: dict) -> dict:
        amount_columns = ("desconto_esperado", "fatura_esperada", "custo_esperado")
        return (
            account
            | {"nome": choice(NAMES)}
            | {name: choice(AMOUNTS) for name in amount_columns}
        )

    entries = [*map(build_ledger_entry, sample_accounts(0.85, 500))]
    changes = [
        build_ledger_entry(account)
        | {
            "change_id": change_id,
            "is_delete": rng.random() < 0.3,
            "changed_at": timestamp_at(choice([-9, 9])),
        }
        for change_id, account in enumerate(sample_accounts(0.3, 150))
        if account["matricula"] is not None
    ]
    valid_row = {
        "empresa_id": 4,
        "matricula": 1,
        "desconto": "10.04",
        "desconto_esperado": 10,
    }
    recurring_lines = [
        build_invoice_line({"empresa_id": 5, "ciclo": ciclo, "matricula": 1})
        | {"idade": 30, "plano": "A"}
        for ciclo in MONTHS * 8
    ]
    return {
        "invoice_lines": [
            *map(build_invoice_line, sample_accounts(0.85, 600)),
            valid_row,
            *recurring_lines,
        ],
        "invoice_resends": [*map(build_invoice_line, sample_accounts(0.4, 70))],
        "ledger_entries": [*entries, *rng.sample(entries, 20), valid_row, valid_row],
        "ledger_changes": changes + rng.sample(changes, 20),
    }


def generate_edge_case_files(rng: Random, extra_cells: list = ()) -> list[Upload]:
    choice = rng.choice

    def maybe_replace(default, *alternatives):
        return choice(alternatives) if rng.random() < 0.08 else default

    def sample_amount():
        return choice([*BAD_CELLS, *extra_cells] if rng.random() < 0.03 else GOOD_CELLS)

    def sample_key():
        return maybe_replace(choice(KEY_CELLS), date(2026, 1, 1), *extra_cells)

    def build_title_rows() -> list[list]:
        return [["Fatura mensal"], [], ["ver matricula titular", "Nome", 3]][
            : choice(range(4))
        ]

    def build_invoice_sheet(
        key_header: str, deduction_header: str, *cost_headers: str
    ) -> list[list]:
        header = [
            maybe_replace(f"{NBSP}{key_header}\n", "Matrícula"),
            maybe_replace(deduction_header, "Desc."),
        ]
        header += [maybe_replace(cost_header, None) for cost_header in cost_headers] + [
            maybe_replace("", key_header, deduction_header)
        ]
        header += [f"campo {index}" for index in range(9) if rng.random() < 0.85]
        rng.shuffle(header)
        key_mask = [key_header in (heading or "") for heading in header]
        rows = [
            [sample_key() if is_key else sample_amount() for is_key in key_mask]
            for _ in range(maybe_replace(8, 0, 1))
        ]
        return [
            *build_title_rows(),
            header,
            *(maybe_replace(row, [], header, row[:2]) for row in rows),
        ]

    def build_policy_sheet() -> list[list]:
        holder_rows = [
            [choice(["Titular", " TITULAR"]), sample_key()] for _ in range(4)
        ]
        beneficiary_rows = [
            [maybe_replace("Vida", "Nota"), "Fulana", sample_amount(), sample_amount()]
            for _ in range(9)
        ]
        return rng.sample(holder_rows + beneficiary_rows, 13)

    def build_ledger_sheet() -> list[list]:
        header, subheader = [
            maybe_replace(" MAT", "Id"),
            "Nome",
            maybe_replace("Setor", "Mat"),
        ], [None] * 3
        labels = [
            "Bradesco Dental",
            "BRADESCO SAÚDE",
            "Plano Unimed",
            "Zefira",
            "Seguro Quilvara",
        ]
        for label in rng.sample(labels, maybe_replace(5, 3)):
            default_block = ["Fatura", "Desconto (R$)", " CUSTO"]
            block = maybe_replace(
                default_block,
                default_block[:2],
                default_block[::-1],
                ["desconto da fatura", *default_block[1:]],
            )
            block = [None] * maybe_replace(0, 7, 8) + block
            header += [label, *(maybe_replace(None, " ", "Obs") for _ in block[1:])]
            subheader += block
        row_indices = range(maybe_replace(7, 0))
        rows = [
            [
                sample_key(),
                choice([*NAMES[:4], 5]),
                *(sample_amount() for _ in header[2:]),
            ]
            for _ in row_indices
        ]
        return [
            *build_title_rows(),
            *maybe_replace([], [["mat", "nome"]]),
            header,
            maybe_replace(subheader, []),
            *rows,
        ]

    def build_bradesco_sheet() -> list[list]:
        return build_invoice_sheet(
            "Matricula Titular", "DESCONTO COLABORADOR", "X", "Custo"
        )

    def build_unimed_sheet() -> list[list]:
        cost_headers = ["Custo Empresa"] * choice([1, 2])
        return build_invoice_sheet(
            "Matricula Titular", "Desconto Colaborador", *cost_headers
        )

    def build_zefira_sheet() -> list[list]:
        return build_invoice_sheet(
            "Registro Titular", "Valor em Folha", "Parte Empresa"
        )

    file_specs = [
        (
            build_ledger_sheet,
            "total",
            "descontos_proventos_032026",
            "PROVENTOSdescontos unimed 1012026 132025",
        ),
        (build_bradesco_sheet, "bradesco", "Bradesco Dental", "bradesco_saude_dental"),
        (build_bradesco_sheet, "bradesco", "SAUDE-BRADESCO", "Bradesco_Saúde"),
        (build_unimed_sheet, "unimed", "unimed 100% [1]", "._unimed"),
        (build_zefira_sheet, "cobranca", "odonto zefira", "zefira"),
        (build_policy_sheet, "apolice", "Quilvara", "_quilvara"),
    ]
    files = []
    for empresa_id, ciclo, (build_sheet, sheet_name, *file_names) in product(
        [1, 2, 3], MONTHS, file_specs
    ):
        for _ in range(choice([0, 1, 1, 1, 1, 1, 2, 2, 3])):
            sheets = {
                "antes": build_bradesco_sheet(),
                maybe_replace(
                    sheet_name, sheet_name.title(), sheet_name + " "
                ): build_sheet(),
            }
            arrived_at = timestamp_at(choice([0, 0.5, 7]))
            metadata = {
                "empresa_id": empresa_id,
                "ciclo": ciclo,
                "arrived_at": arrived_at,
            }
            files.append(
                Upload(
                    f"{maybe_replace(*file_names)}.xlsx",
                    maybe_replace(sheets, None),
                    metadata,
                )
            )
    return rng.sample(files, len(files))
