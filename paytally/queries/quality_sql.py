"""DuckDB reference SQL for the data quality checks on the typed feeds."""

from paytally.queries.feeds_sql import ACCOUNT_KEYS, INVOICE_KEYS, TOTAL, WITH_RESULTS
from paytally.queries.history_sql import BILLED_AFTER_LEAVING, OFFSETTING_DIFFERENCES
from paytally.queries.sheets_sql import WHITESPACE_PATTERN

_IS_VALID_CERTIFICATE = "regexp_full_match(certif, '[0-9]+/[0-9]+')"

UNAUDITED_SUPPLIERS = f"""{WITH_RESULTS}
SELECT {INVOICE_KEYS}, 'ledger' AS missing, count(DISTINCT matricula) AS employees,
    sum(desconto)::{TOTAL} AS amount
FROM lines ANTI JOIN entries USING ({INVOICE_KEYS}) GROUP BY ALL
UNION ALL
SELECT {INVOICE_KEYS}, 'invoice', count(DISTINCT matricula), sum(desconto_esperado)::{TOTAL}
FROM entries ANTI JOIN lines USING ({INVOICE_KEYS}) GROUP BY ALL
"""

DUPLICATE_LEDGER_KEYS = f"""{WITH_RESULTS}
SELECT {ACCOUNT_KEYS}, count(*) AS entries, min(desconto_esperado)::{TOTAL} AS min_esperado,
    max(desconto_esperado)::{TOTAL} AS max_esperado,
    coalesce(max(t.desconto_fatura), 0) AS desconto_fatura,
    coalesce(sum(t.desconto_fatura) - max(t.desconto_fatura), 0)::{TOTAL} AS overcounted
FROM entries LEFT JOIN totals t USING ({ACCOUNT_KEYS}) GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_LIVES = f"""{WITH_RESULTS}
SELECT {ACCOUNT_KEYS}, certif, count(*) + 1 AS times_billed, first_line_id,
    sum(desconto)::{TOTAL} AS extra_desconto, sum(coalesce(custo, 0))::{TOTAL} AS extra_custo
FROM (
    SELECT *, min(line_id) OVER (PARTITION BY {ACCOUNT_KEYS}, certif) AS first_line_id
    FROM lines WHERE certif IS NOT NULL AND desconto >= 0)
WHERE line_id > first_line_id GROUP BY ALL
"""

LEDGER_ARITHMETIC_CHECK = f"""{WITH_RESULTS}
SELECT {ACCOUNT_KEYS}, fatura_esperada, desconto_esperado, custo_esperado,
    round_even(fatura_esperada::{TOTAL} - desconto_esperado - custo_esperado, 4)::{TOTAL} AS gap
FROM entries WHERE abs(gap) > 0.05
"""

FAMILY_GROUP_CHECK = f"""{WITH_RESULTS}
SELECT {INVOICE_KEYS}, split_part(certif, '/', 1) AS family, count(*) AS lives,
    count(*) FILTER (trim(split_part(certif, '/', 2), '0') = '') AS holders,
    count(DISTINCT matricula) AS employees, sum(desconto)::{TOTAL} AS desconto
FROM lines WHERE {_IS_VALID_CERTIFICATE} GROUP BY ALL HAVING holders = 0 OR employees > 1
"""

NAME_VARIANTS = f"""{WITH_RESULTS}
SELECT empresa_id, matricula, first(nome ORDER BY uses DESC, nome) AS usual_name,
    count(*) AS spellings,
    count(DISTINCT trim(regexp_replace(lower(strip_accents(nome)), '{WHITESPACE_PATTERN}', ' ', 'g')))
        AS folded_spellings
FROM (
    SELECT empresa_id, matricula, nome, count(*) AS uses FROM entries WHERE nome IS NOT NULL
    GROUP BY ALL)
GROUP BY ALL HAVING spellings > 1
"""

PRICE_OUTLIERS = f"""
WITH priced AS (
    SELECT line_id, fornecedor, plano, idade, (desconto::{TOTAL} + custo)::{TOTAL} AS price
    FROM invoice_lines WHERE price IS NOT NULL),
medians AS (
    SELECT fornecedor, plano, idade, count(*) AS peers,
        list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY ALL)
SELECT priced.*, median_price, peers FROM priced JOIN medians USING (fornecedor, plano, idade)
WHERE peers >= 5 AND median_price > 0 AND (price > 3 * median_price OR 3 * price < median_price)
"""

EXPLAIN_BY_LIFE = f"""{WITH_RESULTS},
single AS (SELECT * FROM results QUALIFY count(*) OVER (PARTITION BY {ACCOUNT_KEYS}) = 1)
SELECT line_id, {ACCOUNT_KEYS}, certif, beneficiario, desconto, diferenca,
    count(*) OVER (PARTITION BY {ACCOUNT_KEYS}) AS candidates
FROM lines JOIN single USING ({ACCOUNT_KEYS})
WHERE status = '💰 Divergência de valor' AND diferenca > 0 AND abs(desconto - diferenca) <= 0.05
"""

SUGGEST_ID_MATCHES = f"""{WITH_RESULTS},
pairs AS (
    SELECT DISTINCT {INVOICE_KEYS}, charge.matricula, charge.desconto_fatura,
        other.matricula AS suggested_matricula,
        levenshtein(charge.matricula::VARCHAR, other.matricula::VARCHAR)::INTEGER AS id_distance
    FROM results charge JOIN results other USING ({INVOICE_KEYS})
    WHERE charge.status = '👻 Só na fatura' AND other.status = '🔍 Só na referência'
        AND abs(other.desconto_esperado - charge.desconto_fatura) <= 0.05)
SELECT *, count(*) OVER charges AS candidates FROM pairs
WINDOW charges AS (PARTITION BY {ACCOUNT_KEYS})
QUALIFY 1 = row_number() OVER (
    charges
    ORDER BY id_distance, abs(matricula::HUGEINT - suggested_matricula), suggested_matricula)
"""

LINKED_EMPLOYEE_IDS = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT empresa_id, fornecedor, split_part(certif, '/', 1) AS family, matricula
    FROM invoice_lines WHERE matricula <> 0 AND {_IS_VALID_CERTIFICATE}),
links AS MATERIALIZED (
    SELECT DISTINCT empresa_id, a.matricula, b.matricula AS other
    FROM members a JOIN members b USING (empresa_id, fornecedor, family)),
reached AS (
    SELECT * FROM links UNION
    SELECT r.empresa_id, r.matricula, l.other
    FROM reached r JOIN links l ON r.empresa_id = l.empresa_id AND r.other = l.matricula)
SELECT empresa_id, matricula, min(other) AS group_id, count(*) AS group_size
FROM reached GROUP BY ALL HAVING group_size > 1
"""

_USABLE_LINKED_IDS = LINKED_EMPLOYEE_IDS.replace("invoice_lines", "lines")

DIVERGENCE_CAUSES = f"""{WITH_RESULTS},
repeats AS (SELECT {ACCOUNT_KEYS}, sum(extra_desconto) AS extra FROM ({DUPLICATE_LIVES}) GROUP BY ALL),
reversals AS ({OFFSETTING_DIFFERENCES}),
aliases AS MATERIALIZED (
    SELECT {ACCOUNT_KEYS}, group_id, sign(sum(diferenca)) AS way
    FROM divergent JOIN ({_USABLE_LINKED_IDS}) USING (empresa_id, matricula) GROUP BY ALL)
SELECT {ACCOUNT_KEYS}, diferenca,
    CASE WHEN result_rows > 1 THEN 'listed_twice'
         WHEN abs(diferenca - extra) <= 0.05 THEN 'billed_twice'
         WHEN state <> '💰 Divergência de valor' AND ({ACCOUNT_KEYS}) IN (
             SELECT {INVOICE_KEYS}, a.matricula FROM aliases a JOIN aliases b USING ({INVOICE_KEYS}, group_id)
             WHERE a.way * b.way < 0) THEN 'other_id'
         WHEN ({ACCOUNT_KEYS}) IN (SELECT {ACCOUNT_KEYS} FROM ({BILLED_AFTER_LEAVING}))
         THEN 'left_the_employer'
         WHEN ({ACCOUNT_KEYS}) IN (
             SELECT {ACCOUNT_KEYS} FROM reversals UNION
             SELECT empresa_id, next_ciclo, fornecedor, matricula FROM reversals) THEN 'timing'
         WHEN ({ACCOUNT_KEYS}) IN (
             SELECT empresa_id, r.ciclo, fornecedor, matricula FROM results r JOIN results e
                 USING (empresa_id, fornecedor, matricula, desconto_esperado, qtd_vidas)
             WHERE r.status = '💰 Divergência de valor' AND e.status = '✅ OK' AND e.ciclo < r.ciclo)
         THEN 'outdated_price'
         WHEN ({ACCOUNT_KEYS}) IN (SELECT {ACCOUNT_KEYS} FROM ({EXPLAIN_BY_LIFE})) THEN 'unlisted_person'
         ELSE 'unexplained' END AS cause
FROM (SELECT {ACCOUNT_KEYS}, sum(diferenca)::{TOTAL} AS diferenca FROM divergent GROUP BY ALL)
JOIN (SELECT {ACCOUNT_KEYS}, count(*) AS result_rows, min(status) AS state FROM results GROUP BY ALL)
    USING ({ACCOUNT_KEYS})
LEFT JOIN repeats USING ({ACCOUNT_KEYS})
"""
