"""DuckDB SQL equivalents of the streaming jobs' output tables after all input is processed."""

from paytally.queries.feeds_sql import ACCOUNT_KEYS, TOTAL, WITH_RESULTS
from paytally.queries.files_sql import WITH_FILES
from paytally.queries.records_sql import MERGE_LEDGER_CHANGES

STREAM_ACTIVE_FILES = f"""{WITH_FILES}
SELECT empresa_id, ciclo, slot, file_id, file_name, arrived_at FROM active
"""

STREAM_READY_CYCLES = f"""{WITH_FILES}
SELECT empresa_id, ciclo, min(l.first_arrived_at) AS ledger_at,
    min(i.first_arrived_at) AS invoice_at, greatest(ledger_at, invoice_at) AS ready_at
FROM active l JOIN active i USING (empresa_id, ciclo)
WHERE l.slot = 'ledger' AND i.slot <> 'ledger' GROUP BY empresa_id, ciclo
"""

STREAM_INVOICE_TOTALS = f"""{WITH_RESULTS}
SELECT * FROM totals
JOIN (SELECT {ACCOUNT_KEYS}, max(sent_at) AS last_sent_at FROM lines GROUP BY ALL) USING ({ACCOUNT_KEYS})
"""

STREAM_DAILY_INTAKE = f"""
SELECT fornecedor, make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS received,
    count(*) - count(desconto) FILTER (matricula <> 0) AS unusable,
    coalesce(sum(desconto) FILTER (matricula <> 0), 0)::{TOTAL} AS desconto
FROM invoice_lines GROUP BY ALL
"""

STREAM_DIVERGENCE_ALERTS = f"""{WITH_RESULTS}
SELECT {ACCOUNT_KEYS}, desconto_esperado, desconto_fatura, diferenca, status,
    count(*) OVER accounts AS rows_open
FROM divergent WINDOW accounts AS (PARTITION BY {ACCOUNT_KEYS})
QUALIFY row_number() OVER (accounts ORDER BY abs(diferenca) DESC, desconto_esperado) = 1
"""

STREAM_LEDGER_CHANGES = MERGE_LEDGER_CHANGES
