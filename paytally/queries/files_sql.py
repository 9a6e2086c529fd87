"""DuckDB reference SQL for the upload notification queries."""

WITH_FILES = """
WITH RECURSIVE routed AS MATERIALIZED (
    SELECT u.*,
        CASE WHEN contains(lower(file_name), 'descontos')
              AND contains(lower(file_name), 'proventos') THEN 'ledger'
        ELSE (
            SELECT arg_min(fornecedor, priority) FROM (
                SELECT fornecedor, priority
                FROM (SELECT fornecedor, priority, unnest(keywords) AS word FROM supplier_specs)
                GROUP BY ALL HAVING bool_and(contains(lower(u.file_name), word))))
        END AS slot
    FROM (SELECT DISTINCT * FROM uploads) u),
ranked_files AS (
    SELECT *,
        row_number() OVER (slots ORDER BY arrived_at DESC, file_id DESC) AS age,
        count(*) OVER slots - 1 AS replaced,
        min(arrived_at) OVER slots AS first_arrived_at
    FROM routed WHERE slot IS NOT NULL
    WINDOW slots AS (PARTITION BY empresa_id, ciclo, slot)),
active AS (SELECT * FROM ranked_files WHERE age = 1)
"""

ROUTE_FILES = (
    f"{WITH_FILES} SELECT file_id, empresa_id, ciclo, file_name, slot FROM routed"
)

LATEST_FILE_PER_SLOT = f"""{WITH_FILES}
SELECT empresa_id, ciclo, slot, file_id, file_name, arrived_at, replaced, first_arrived_at
FROM active
"""

UNRECOGNIZED_FILES = f"""{WITH_FILES}
SELECT file_id, empresa_id, ciclo, file_name,
    (SELECT string_agg(fornecedor, ', ' ORDER BY priority) FROM supplier_specs) AS available
FROM routed WHERE slot IS NULL
"""

CYCLE_READINESS = f"""{WITH_FILES},
runs AS (
    SELECT empresa_id, ciclo,
        count(*) FILTER (slot = 'ledger') > 0 AS has_ledger,
        count(DISTINCT slot) FILTER (slot <> 'ledger') AS invoices,
        count(*) FILTER (slot IS NULL) AS unrecognized
    FROM routed GROUP BY ALL)
SELECT *, has_ledger AND invoices > 0 AS ready,
    coalesce((
        SELECT string_agg(fornecedor, ', ' ORDER BY priority) FROM supplier_specs s
        WHERE NOT EXISTS (
            FROM routed f
            WHERE f.empresa_id = runs.empresa_id AND f.ciclo = runs.ciclo AND slot = s.fornecedor)
    ), '') AS missing
FROM runs
"""

SUPPLIER_CATALOG = f"""{WITH_FILES}
SELECT fornecedor, priority, ledger_label, count(file_id) AS files,
    count(DISTINCT empresa_id) AS employers, max(ciclo) AS last_ciclo
FROM supplier_specs LEFT JOIN routed ON slot = fornecedor GROUP BY ALL
"""

LEDGER_MONTH_CHECK = f"""{WITH_FILES},
stamped AS (
    SELECT *, list_filter(
        regexp_extract_all(file_name, '[0-9]+'),
        lambda digits: length(digits) = 6 AND digits[:2] BETWEEN '01' AND '12')[-1] AS stamp
    FROM active WHERE slot = 'ledger')
SELECT empresa_id, ciclo, file_id, stamp[3:] || '-' || stamp[:2] AS name_ciclo,
    CASE WHEN stamp IS NULL THEN 'no_month' WHEN name_ciclo = ciclo THEN 'match' ELSE 'mismatch'
    END AS verdict
FROM stamped
"""
