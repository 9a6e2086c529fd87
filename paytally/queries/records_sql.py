"""DuckDB reference SQL for the queries that update stored tables."""

from paytally.queries.feeds_sql import (
    ACCOUNT_KEYS,
    INVOICE_KEYS,
    IS_OK,
    TOTAL,
    WITH_RESULTS,
    matched,
    usable_entries_sql,
    usable_lines_sql,
)

_WITH_CORRECTIONS = f"""{WITH_RESULTS},
winners AS (
    SELECT {INVOICE_KEYS}, first(resend_id ORDER BY sent_at DESC, resend_id DESC) AS resend_id
    FROM invoice_resends GROUP BY ALL),
replaced AS (
    SELECT * FROM invoice_lines ANTI JOIN winners USING ({INVOICE_KEYS}) UNION ALL
    SELECT * EXCLUDE (resend_id) FROM invoice_resends
    SEMI JOIN winners USING ({INVOICE_KEYS}, resend_id)),
merged AS (
    SELECT *, NULL::BIGINT AS change_id
    FROM ledger_entries ANTI JOIN ledger_changes USING ({ACCOUNT_KEYS})
    UNION ALL
    SELECT {ACCOUNT_KEYS}, nome, desconto_esperado, fatura_esperada, custo_esperado, changed_at,
        change_id
    FROM ledger_changes
    QUALIFY row_number() OVER (PARTITION BY {ACCOUNT_KEYS} ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT is_delete)
"""

EXPORT_RESULTS = f"""{WITH_RESULTS}
SELECT *, CASE ciclo WHEN max(ciclo) OVER () THEN '052026' ELSE '042026' END AS export_stamp
FROM results
"""

APPLY_RESENT_INVOICES = f"""{_WITH_CORRECTIONS}
SELECT * FROM ({matched(usable_lines_sql("replaced"), "entries")}) LEFT JOIN winners USING ({INVOICE_KEYS})
"""

MERGE_LEDGER_CHANGES = f"{_WITH_CORRECTIONS} SELECT * FROM merged"


def _open_amount_per_account_sql(results_table: str) -> str:
    return f"""(
    SELECT {ACCOUNT_KEYS}, sum(abs(diferenca)) FILTER (NOT {IS_OK}) AS size FROM {results_table} GROUP BY ALL)"""


RECHECK_AFTER_CORRECTIONS = f"""{_WITH_CORRECTIONS},
corrected AS ({matched(usable_lines_sql("replaced"), usable_entries_sql("merged"))})
SELECT * FROM (
    SELECT {INVOICE_KEYS}, count(*) FILTER (b.size IS NOT NULL AND a.size IS NULL) AS resolved,
        count(a.size + b.size) AS still_open,
        count(*) FILTER (b.size IS NULL AND a.size IS NOT NULL) AS introduced,
        coalesce(sum(b.size), 0)::{TOTAL} AS open_before,
        coalesce(sum(a.size), 0)::{TOTAL} AS open_after
    FROM {_open_amount_per_account_sql("results")} b
    FULL JOIN {_open_amount_per_account_sql("corrected")} a USING ({ACCOUNT_KEYS}) GROUP BY ALL)
SEMI JOIN (SELECT {INVOICE_KEYS} FROM invoice_resends UNION SELECT {INVOICE_KEYS} FROM ledger_changes)
    USING ({INVOICE_KEYS})
"""

DIVERGENCE_LIFECYCLE = f"""
WITH arrivals AS (
    SELECT {INVOICE_KEYS}, resend_id, max(sent_at) AS arrived FROM invoice_resends GROUP BY ALL),
instants AS (
    SELECT *, row_number() OVER in_time AS tick, lead(instant) OVER in_time AS next_instant
    FROM (
        SELECT {INVOICE_KEYS}, sent_at AS instant FROM invoice_lines UNION
        SELECT {INVOICE_KEYS}, arrived FROM arrivals UNION
        SELECT {INVOICE_KEYS}, posted_at FROM ledger_entries UNION
        SELECT {INVOICE_KEYS}, changed_at FROM ledger_changes)
    WINDOW in_time AS (PARTITION BY {INVOICE_KEYS} ORDER BY instant)),
versions AS (
    SELECT {INVOICE_KEYS}, instant,
        first(resend_id ORDER BY arrived DESC, resend_id DESC) FILTER (arrived <= instant)
            AS resend_id
    FROM instants LEFT JOIN arrivals USING ({INVOICE_KEYS}) GROUP BY ALL),
billed AS MATERIALIZED (
    SELECT {ACCOUNT_KEYS}, instant, sum(desconto) AS invoiced FROM (
        SELECT * FROM {usable_lines_sql("invoice_lines")} JOIN versions USING ({INVOICE_KEYS})
        WHERE resend_id IS NULL AND sent_at <= instant
        UNION ALL BY NAME
        SELECT * FROM {usable_lines_sql("invoice_resends")} JOIN versions USING ({INVOICE_KEYS}, resend_id))
    GROUP BY ALL),
corrected AS (
    SELECT * FROM ledger_changes JOIN instants USING ({INVOICE_KEYS}) WHERE changed_at <= instant
    QUALIFY row_number() OVER (
        PARTITION BY {ACCOUNT_KEYS}, instant ORDER BY changed_at DESC, change_id DESC) = 1),
listed AS MATERIALIZED (
    SELECT {ACCOUNT_KEYS}, instant, desconto_esperado
    FROM ledger_entries JOIN instants USING ({INVOICE_KEYS})
    ANTI JOIN corrected USING ({ACCOUNT_KEYS}, instant) WHERE posted_at <= instant AND matricula <> 0
    UNION ALL
    SELECT {ACCOUNT_KEYS}, instant, desconto_esperado
    FROM corrected WHERE NOT is_delete AND matricula <> 0),
open_accounts AS (
    SELECT {ACCOUNT_KEYS}, instant, sum(size) AS disputed FROM (
        SELECT *,
            abs(round_even(coalesce(invoiced, 0) - coalesce(desconto_esperado, 0), 4)) AS size
        FROM billed FULL JOIN listed USING ({ACCOUNT_KEYS}, instant))
    SEMI JOIN (
        SELECT {INVOICE_KEYS}, instant FROM billed INTERSECT SELECT {INVOICE_KEYS}, instant FROM listed)
        USING ({INVOICE_KEYS}, instant)
    WHERE size > 0.05 GROUP BY ALL),
periods AS (
    SELECT {ACCOUNT_KEYS}, min(instant) AS opened_at, arg_min(disputed, instant)::{TOTAL} AS disputed,
        last(next_instant ORDER BY instant) AS closed_at
    FROM (
        SELECT *, tick - row_number() OVER (PARTITION BY {ACCOUNT_KEYS} ORDER BY instant) AS period
        FROM open_accounts JOIN instants USING ({INVOICE_KEYS}, instant))
    GROUP BY {ACCOUNT_KEYS}, period)
SELECT *,
    CASE WHEN closed_at IS NULL THEN NULL
         WHEN ({INVOICE_KEYS}, closed_at) IN (SELECT {INVOICE_KEYS}, arrived FROM arrivals) THEN 'resend'
         WHEN ({INVOICE_KEYS}, closed_at) IN (SELECT {INVOICE_KEYS}, changed_at FROM ledger_changes)
         THEN 'ledger_change'
         ELSE 'late_rows' END AS closed_by
FROM periods
"""
