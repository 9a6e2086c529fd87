"""DuckDB SQL reference queries for the typed feed audit and its reports."""

INVOICE_KEYS = "empresa_id, ciclo, fornecedor"
ACCOUNT_KEYS = f"{INVOICE_KEYS}, matricula"
TOTAL = "DECIMAL(28, 6)"
IS_OK = "status = '✅ OK'"


def matched(lines: str, entries: str) -> str:
    """Build SQL that reconciles two tables of usable rows, for the invoices present in both."""
    return f"""
    SELECT *,
        round_even(desconto_fatura - desconto_esperado, 4)::{TOTAL} AS diferenca,
        CASE WHEN abs(diferenca) <= 0.05 THEN '✅ OK'
             WHEN desconto_esperado = 0 THEN '👻 Só na fatura'
             WHEN desconto_fatura = 0 THEN '🔍 Só na referência'
             ELSE '💰 Divergência de valor' END AS status
    FROM (
        SELECT {ACCOUNT_KEYS}, nome,
            coalesce(e.desconto_esperado, 0)::{TOTAL} AS desconto_esperado,
            e.fatura_esperada::{TOTAL} AS fatura_esperada,
            e.custo_esperado::{TOTAL} AS custo_esperado,
            coalesce(t.desconto, 0)::{TOTAL} AS desconto_fatura,
            t.custo::{TOTAL} AS custo_fatura,
            qtd_vidas
        FROM {entries} e FULL JOIN (
            SELECT {ACCOUNT_KEYS}, sum(desconto) AS desconto, sum(coalesce(custo, 0)) AS custo,
                count(*) AS qtd_vidas
            FROM {lines} GROUP BY ALL) t USING ({ACCOUNT_KEYS}))
    SEMI JOIN (SELECT {INVOICE_KEYS} FROM {lines} INTERSECT SELECT {INVOICE_KEYS} FROM {entries})
        USING ({INVOICE_KEYS})
    """


def usable_lines_sql(table: str) -> str:
    """Build a subquery that selects the usable rows of an invoice line table."""
    return f"(SELECT * FROM {table} WHERE matricula <> 0 AND desconto IS NOT NULL)"


def usable_entries_sql(table: str) -> str:
    """Build a subquery that selects the usable ledger rows, replacing null amounts with 0."""
    return f"""(
    SELECT {ACCOUNT_KEYS}, nome, coalesce(desconto_esperado, 0) AS desconto_esperado,
        coalesce(fatura_esperada, 0) AS fatura_esperada,
        coalesce(custo_esperado, 0) AS custo_esperado
    FROM {table} WHERE matricula <> 0)"""


WITH_RESULTS = f"""
WITH RECURSIVE lines AS {usable_lines_sql("invoice_lines")},
entries AS {usable_entries_sql("ledger_entries")},
totals AS (
    SELECT {ACCOUNT_KEYS}, sum(desconto)::{TOTAL} AS desconto_fatura,
        sum(coalesce(custo, 0))::{TOTAL} AS custo_fatura, count(*) AS qtd_vidas
    FROM lines GROUP BY ALL),
results AS ({matched("lines", "entries")}),
divergent AS (SELECT * FROM results WHERE NOT {IS_OK})
"""

RECONCILE = f"{WITH_RESULTS} SELECT * FROM results"

TOTALS_PER_EMPLOYEE = f"{WITH_RESULTS} SELECT * FROM totals"

SUPPLIER_SUMMARY = f"""{WITH_RESULTS}
SELECT *, (fat_total - ref_total)::{TOTAL} AS diferenca, qtd_div > 0 AS has_divergence,
    abs(fat_total - ref_total) > 0.05 AS total_mismatch
FROM (
    SELECT {INVOICE_KEYS}, count(*) FILTER (desconto_esperado > 0) AS colaboradores,
        count(*) FILTER ({IS_OK}) AS qtd_ok, count(*) FILTER (NOT {IS_OK}) AS qtd_div,
        sum(desconto_fatura)::{TOTAL} AS fat_total, sum(desconto_esperado)::{TOTAL} AS ref_total
    FROM results GROUP BY ALL)
"""

CLEAN_SUPPLIERS = f"""{WITH_RESULTS}
SELECT {INVOICE_KEYS}, count(*) AS qtd_ok, sum(desconto_fatura)::{TOTAL} AS fat_total
FROM results GROUP BY ALL HAVING bool_and({IS_OK})
"""

DIVERGENCE_DETAIL = f"""{WITH_RESULTS}
SELECT {INVOICE_KEYS},
    row_number() OVER (
        PARTITION BY {INVOICE_KEYS} ORDER BY matricula, desconto_esperado, nome NULLS FIRST) AS position,
    matricula, nome, qtd_vidas, desconto_esperado, desconto_fatura, diferenca, status
FROM divergent
"""

TOP_DIVERGENCES = f"""{WITH_RESULTS}
SELECT empresa_id, ciclo,
    row_number() OVER (
        PARTITION BY empresa_id, ciclo
        ORDER BY abs(diferenca) DESC, fornecedor, matricula, desconto_esperado) AS position,
    fornecedor, matricula, desconto_esperado, desconto_fatura, diferenca, status
FROM divergent QUALIFY position <= 10
"""

RECONCILE_COSTS = f"""{WITH_RESULTS},
costs AS (
    SELECT {ACCOUNT_KEYS}, coalesce(custo_esperado, 0) AS expected, coalesce(custo_fatura, 0) AS billed,
        round_even(billed - expected, 4)::{TOTAL} AS gap, {IS_OK} AS deduction_ok
    FROM results)
SELECT {ACCOUNT_KEYS}, expected AS custo_esperado, billed AS custo_fatura, gap AS diferenca,
    CASE WHEN expected = 0 THEN '👻 Só na fatura' WHEN billed = 0 THEN '🔍 Só na referência'
         ELSE '💰 Divergência de valor' END AS status,
    deduction_ok
FROM costs WHERE abs(gap) > 0.05
"""

MATCH_PRESENCE = f"""{WITH_RESULTS}
SELECT ciclo, fornecedor,
    CASE WHEN listed AND billed THEN 'both' WHEN listed THEN 'ledger' ELSE 'invoice'
    END AS presence,
    status, count(*) AS result_rows, sum(diferenca)::{TOTAL} AS diferenca
FROM results
LEFT JOIN (SELECT DISTINCT {ACCOUNT_KEYS}, true AS listed FROM entries) USING ({ACCOUNT_KEYS})
LEFT JOIN (SELECT DISTINCT {ACCOUNT_KEYS}, true AS billed FROM lines) USING ({ACCOUNT_KEYS})
GROUP BY ALL
"""

EMPLOYEE_NET_DIFFERENCE = f"""{WITH_RESULTS}
SELECT *, (overbilled - underbilled)::{TOTAL} AS net, abs(net) <= 0.05 AS cancels_out
FROM (
    SELECT empresa_id, ciclo, matricula, min(nome) AS nome,
        string_agg(DISTINCT fornecedor, ', ' ORDER BY fornecedor) AS suppliers,
        sum(greatest(diferenca, 0))::{TOTAL} AS overbilled,
        sum(greatest(-diferenca, 0))::{TOTAL} AS underbilled
    FROM divergent GROUP BY ALL)
"""

SUMMARY_ROLLUP = f"""{WITH_RESULTS}
SELECT {INVOICE_KEYS}, count(DISTINCT (empresa_id, matricula)) AS employees,
    count(*) FILTER ({IS_OK}) AS qtd_ok, count(*) FILTER (NOT {IS_OK}) AS qtd_div,
    sum(desconto_fatura)::{TOTAL} AS fat_total, sum(desconto_esperado)::{TOTAL} AS ref_total,
    coalesce(sum(abs(diferenca)) FILTER (NOT {IS_OK}), 0)::{TOTAL} AS disputed,
    count(*) FILTER (NOT {IS_OK}) / count(*) AS div_rate
FROM results
GROUP BY GROUPING SETS ((ciclo, fornecedor), (ciclo), (fornecedor), (empresa_id), ())
HAVING count(*) > 0
"""

TOLERANCE_SWEEP = f"""{WITH_RESULTS}
SELECT fornecedor, tolerancia, count(*) FILTER (size <= tolerancia) AS qtd_ok,
    count(*) FILTER (size > tolerancia) AS qtd_div,
    coalesce(sum(size) FILTER (size <= tolerancia), 0)::{TOTAL} AS absorbed
FROM (
    SELECT fornecedor, abs(diferenca) AS size,
        unnest([0, 0.01, 0.05, 0.10, 1.00, 10.00]::DECIMAL(18, 6)[]) AS tolerancia
    FROM results)
GROUP BY ALL
"""
