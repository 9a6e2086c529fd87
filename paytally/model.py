"""Keys, data types, schemas and statuses shared by all jobs."""

from decimal import Decimal

# Composite keys for an employer's billing month, a supplier's invoice and an employee on that invoice.
RUN_KEY = ["empresa_id", "ciclo"]
INVOICE_KEY = [*RUN_KEY, "fornecedor"]
ACCOUNT_KEY = [*INVOICE_KEY, "matricula"]

# Keys for tracking entities across months. Ids are unique only within an employer.
EMPLOYEE_KEY = ["empresa_id", "matricula"]
AGREEMENT_KEY = ["empresa_id", "fornecedor"]
ENROLMENT_KEY = [*AGREEMENT_KEY, "matricula"]

# Amounts are decimals because a distributed sum of floats depends on the order of its terms.
MONEY_TYPE = "decimal(18,6)"
TOTAL = "decimal(28,6)"

# The largest difference, in R$, that is treated as a rounding error.
TOLERANCE = Decimal("0.05")

# Result status labels shown to analysts.
STATUS_OK = "✅ OK"
STATUS_INVOICE_ONLY = "👻 Só na fatura"
STATUS_LEDGER_ONLY = "🔍 Só na referência"
STATUS_AMOUNT_MISMATCH = "💰 Divergência de valor"

EXPECTED_AMOUNT_COLUMNS = ["desconto_esperado", "fatura_esperada", "custo_esperado"]
INVOICED_METRIC_COLUMNS = ["desconto_fatura", "custo_fatura", "qtd_vidas"]
RESULT_COLUMNS = [
    *ACCOUNT_KEY,
    "nome",
    *EXPECTED_AMOUNT_COLUMNS,
    *INVOICED_METRIC_COLUMNS,
    "diferenca",
    "status",
]

INVOICE_SCHEMA = "empresa_id bigint, ciclo string, fornecedor string"
ACCOUNT_SCHEMA = f"{INVOICE_SCHEMA}, matricula bigint"
RESULT_SCHEMA = (
    f"{ACCOUNT_SCHEMA}, nome string, desconto_esperado {TOTAL}, fatura_esperada {TOTAL}, "
    f"custo_esperado {TOTAL}, desconto_fatura {TOTAL}, custo_fatura {TOTAL}, qtd_vidas bigint, "
    f"diferenca {TOTAL}, status string"
)
