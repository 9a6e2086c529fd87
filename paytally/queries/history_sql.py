"""DuckDB reference SQL for the month-over-month queries."""

from paytally.queries.feeds_sql import (
    ACCOUNT_KEYS,
    INVOICE_KEYS,
    IS_OK,
    TOTAL,
    WITH_RESULTS,
)

ENROLMENT_KEYS = "empresa_id, fornecedor, matricula"

WITH_AUDITS = f"""{WITH_RESULTS},
audits AS (
    SELECT *, lag(ciclo) OVER months AS previous_ciclo, lead(ciclo) OVER months AS next_ciclo
    FROM (SELECT DISTINCT {INVOICE_KEYS} FROM results)
    WINDOW months AS (PARTITION BY empresa_id, fornecedor ORDER BY ciclo))
"""

DIVERGENCE_STREAKS = f"""{WITH_AUDITS},
cases AS (
    SELECT *, coalesce(lag(ciclo) OVER months <> previous_ciclo, true) AS opens
    FROM (SELECT {ACCOUNT_KEYS}, sum(diferenca) AS diferenca FROM divergent GROUP BY ALL)
    JOIN audits USING ({INVOICE_KEYS})
    WINDOW months AS (PARTITION BY {ENROLMENT_KEYS} ORDER BY ciclo))
SELECT {ENROLMENT_KEYS}, first_ciclo, max(ciclo) AS last_ciclo, count(*) AS months,
    sum(diferenca)::{TOTAL} AS diferenca, count(next_ciclo) < count(*) AS still_open
FROM (
    SELECT *,
        max(ciclo) FILTER (opens) OVER (PARTITION BY {ENROLMENT_KEYS} ORDER BY ciclo) AS first_ciclo
    FROM cases)
GROUP BY ALL HAVING count(*) > 1
"""

STATUS_TRANSITIONS = f"""{WITH_AUDITS},
states AS (
    SELECT * FROM (
        SELECT {ACCOUNT_KEYS}, CASE count(*) WHEN 1 THEN min(status) ELSE 'repeated' END AS state
        FROM results GROUP BY ALL)
    JOIN audits USING ({INVOICE_KEYS})),
counted AS (
    SELECT fornecedor, coalesce(a.state, 'absent') AS from_state,
        coalesce(b.state, 'absent') AS to_state, count(*) AS moves
    FROM (SELECT {ENROLMENT_KEYS}, next_ciclo AS ciclo, state FROM states WHERE next_ciclo IS NOT NULL) a
    FULL JOIN (SELECT * FROM states WHERE previous_ciclo IS NOT NULL) b USING ({ACCOUNT_KEYS})
    GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY fornecedor, from_state) AS share FROM counted
"""

OFFSETTING_DIFFERENCES = f"""{WITH_AUDITS},
single AS (SELECT * FROM results QUALIFY count(*) OVER (PARTITION BY {ACCOUNT_KEYS}) = 1 AND NOT {IS_OK})
SELECT {ACCOUNT_KEYS}, next_ciclo, diferenca, next_diferenca,
    (diferenca + next_diferenca)::{TOTAL} AS residue
FROM single JOIN audits USING ({INVOICE_KEYS})
JOIN (SELECT {ENROLMENT_KEYS}, ciclo AS next_ciclo, diferenca AS next_diferenca FROM single)
    USING ({ENROLMENT_KEYS}, next_ciclo)
WHERE abs(residue) <= 0.05
"""

TOLERATED_DRIFT = f"""{WITH_RESULTS}
SELECT {ENROLMENT_KEYS}, arg_max(so_far, ciclo)::{TOTAL} AS drift, count(*) FILTER (step <> 0) AS months,
    min(ciclo) FILTER (abs(so_far) > 0.05) AS crossed_in
FROM (
    SELECT *, sum(step) OVER (PARTITION BY {ENROLMENT_KEYS} ORDER BY ciclo) AS so_far
    FROM (SELECT {ACCOUNT_KEYS}, sum(diferenca) AS step FROM results WHERE {IS_OK} GROUP BY ALL))
GROUP BY ALL HAVING abs(drift) > 0.05
"""

INVOICE_VARIANCE = f"""{WITH_RESULTS},
pairs AS (
    SELECT *, lag(ciclo) OVER (PARTITION BY empresa_id, fornecedor ORDER BY ciclo) AS previous_ciclo
    FROM (SELECT DISTINCT {INVOICE_KEYS} FROM totals) QUALIFY previous_ciclo IS NOT NULL),
later AS (SELECT * FROM totals JOIN pairs USING ({INVOICE_KEYS})),
earlier AS (
    SELECT * FROM (SELECT * RENAME (ciclo AS previous_ciclo) FROM totals)
    JOIN pairs USING (empresa_id, previous_ciclo, fornecedor)),
changes AS (
    SELECT {INVOICE_KEYS}, previous_ciclo, coalesce(o.desconto_fatura, 0) AS was,
        coalesce(n.desconto_fatura, 0) - was AS change, o.qtd_vidas AS had, n.qtd_vidas AS has
    FROM later n FULL JOIN earlier o USING ({ACCOUNT_KEYS}, previous_ciclo))
SELECT {INVOICE_KEYS}, previous_ciclo, sum(was)::{TOTAL} AS previous_total,
    sum(was + change)::{TOTAL} AS total,
    coalesce(sum(change) FILTER (had IS NULL), 0)::{TOTAL} AS joiners,
    coalesce(sum(change) FILTER (has IS NULL), 0)::{TOTAL} AS leavers,
    coalesce(sum(change) FILTER (had <> has), 0)::{TOTAL} AS family_changes,
    coalesce(sum(change) FILTER (had = has), 0)::{TOTAL} AS price_changes
FROM changes GROUP BY ALL
"""

BILLED_AFTER_LEAVING = f"""{WITH_RESULTS},
listed AS (SELECT DISTINCT empresa_id, ciclo, matricula FROM entries),
unlisted AS (
    SELECT * FROM totals SEMI JOIN listed USING (empresa_id, ciclo)
    ANTI JOIN listed AS now USING (empresa_id, ciclo, matricula))
SELECT *,
    sum(billed) OVER (PARTITION BY {ENROLMENT_KEYS}, last_listed ORDER BY ciclo)::{TOTAL}
        AS billed_so_far
FROM (
    SELECT u.empresa_id, u.ciclo, fornecedor, u.matricula, l.ciclo AS last_listed,
        (desconto_fatura + custo_fatura)::{TOTAL} AS billed
    FROM unlisted u ASOF JOIN listed l
        ON u.empresa_id = l.empresa_id AND u.matricula = l.matricula AND u.ciclo > l.ciclo)
"""

PRICE_ADJUSTMENTS = f"""{WITH_RESULTS},
prices AS (
    SELECT {ACCOUNT_KEYS}, certif, plano, idade, max(desconto::{TOTAL} + custo) AS price
    FROM lines WHERE custo IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT {INVOICE_KEYS}, now.price, earlier.price AS was, count(*) OVER invoices AS compared
    FROM prices now ASOF JOIN (SELECT * REPLACE (ciclo || ' end' AS ciclo) FROM prices) earlier
        USING ({ENROLMENT_KEYS}, certif, plano, idade, ciclo)
    WHERE now.price > 0 AND was > 0
    WINDOW invoices AS (PARTITION BY {INVOICE_KEYS}))
SELECT {INVOICE_KEYS}, compared, count(*) AS adjusted, median(price::DOUBLE / was::DOUBLE) - 1 AS rate,
    sum(price - was)::{TOTAL} AS monthly_effect
FROM moves WHERE price <> was
GROUP BY {INVOICE_KEYS}, compared, price > was HAVING 2 * adjusted > compared
"""
