"""DuckDB SQL equivalents of the queries over sheets already parsed into cells."""

from paytally.queries.feeds_sql import ACCOUNT_KEYS, INVOICE_KEYS, TOTAL, matched
from paytally.queries.files_sql import WITH_FILES

MONEY_TYPE = "DECIMAL(18, 6)"
WHITESPACE_PATTERN = r"[\s\pZ\x0b\x85]+"
_ENTRY_STRUCT = "(nome, desconto_esperado, fatura_esperada, custo_esperado) AS entry"

# One row per non-empty cell, with all the typed values that the parsing rules need.
_CELL_CTES = rf"""
cells AS MATERIALIZED (
    SELECT file_id, sheet, row_idx, col::INTEGER AS col, cell.kind AS kind,
        CASE WHEN cell.kind = 'text' THEN cell.text END AS content,
        lower(regexp_replace(content, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$', '', 'g')) AS heading,
        CASE WHEN cell.kind IN ('num', 'bool') AND abs(cell.num) < 1e12 THEN cell.num END AS number,
        CASE WHEN number <> 0 THEN trunc(number)::BIGINT END AS id,
        number::VARCHAR::{MONEY_TYPE} AS money,
        coalesce(money, CASE
            WHEN regexp_full_match(heading, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?')
            THEN try_cast(heading AS {MONEY_TYPE}) END) AS amount,
        coalesce(content <> '', number <> 0, true) AS truthy
    FROM (
        SELECT file_id, sheet, row_idx, unnest(cells) AS cell, unnest(range(len(cells))) AS col
        FROM sheet_rows)
    WHERE cell.kind = 'text' AND cell.text IS NOT NULL
        OR cell.kind IN ('num', 'bool', 'date') AND cell.num IS NOT NULL)
"""

_INVOICE_CTES = f"""
invoice_files AS (
    SELECT f.*, s.*, (
        SELECT min(row_idx) FROM cells c
        WHERE c.file_id = f.file_id AND c.sheet = s.sheet AND heading = key_header
            AND list_contains(sheet_names, s.sheet)) AS header_row
    FROM ranked_files f JOIN supplier_specs s ON slot = fornecedor),
invoice_headings AS (
    SELECT f.file_id,
        max(col) FILTER (heading = key_header) AS key_col,
        max(col) FILTER (heading = deduction_header) AS deduction_col,
        arg_min(col, CASE WHEN cost_leftmost THEN col ELSE -col END)
            FILTER (list_contains(cost_headers, heading)) AS cost_col,
        list(DISTINCT heading ORDER BY heading) FILTER (heading <> '') AS signature
    FROM invoice_files f
    JOIN cells c ON c.file_id = f.file_id AND c.sheet = f.sheet AND row_idx = header_row
    GROUP BY ALL),
invoice_layouts AS MATERIALIZED (
    SELECT *, header_row + data_offset AS data_start,
        CASE WHEN sheet_names IS NULL THEN 'INVOICE_UNREADABLE'
             WHEN NOT list_contains(sheet_names, sheet) THEN 'INVOICE_SHEET_MISSING'
             WHEN header_row IS NULL THEN 'INVOICE_HEADER_MISSING'
             WHEN deduction_col IS NULL OR cost_required AND cost_col IS NULL
             THEN 'INVOICE_COLUMNS_MISSING' END AS problem
    FROM invoice_files LEFT JOIN invoice_headings USING (file_id)),
invoice_rows AS MATERIALIZED (
    SELECT *, coalesce(row_idx >= data_start AND k.id IS NOT NULL AND
        CASE row_policy WHEN 'truthy' THEN d.truthy ELSE d.number IS NOT NULL END, false) AS kept
    FROM (
        SELECT f.file_id, row_idx, {INVOICE_KEYS}, age, row_policy, data_start,
            any_value(c) FILTER (col = key_col) AS k,
            any_value(c) FILTER (col = deduction_col) AS d,
            any_value(c) FILTER (col = cost_col) AS x
        FROM invoice_layouts f JOIN cells c ON c.file_id = f.file_id AND c.sheet = f.sheet
        WHERE problem IS NULL AND row_idx > header_row GROUP BY ALL)),
lines AS MATERIALIZED (
    SELECT file_id, row_idx, {INVOICE_KEYS}, age, row_policy, k.id AS matricula, d.amount AS desconto,
        CASE WHEN row_policy = 'numeric' THEN coalesce(x.money, 0)
             WHEN x.truthy THEN x.amount ELSE 0 END AS custo,
        desconto IS NULL OR custo IS NULL AS bad_amount
    FROM invoice_rows WHERE kept),
invoice_verdicts AS (
    SELECT file_id, {INVOICE_KEYS}, age, bad_row, coalesce(problem, CASE
        WHEN bad_row IS NOT NULL THEN 'INVOICE_BAD_AMOUNT'
        WHEN kept IS NULL THEN 'INVOICE_EMPTY' END) AS code
    FROM invoice_layouts LEFT JOIN (
        SELECT file_id, count(*) AS kept, min(row_idx) FILTER (bad_amount) AS bad_row
        FROM lines GROUP BY ALL) USING (file_id))
"""


def _leftmost_column_sql(row_expr: str, condition: str) -> str:
    return f"""(
        SELECT min(col) FROM ledger_cells c
        WHERE c.file_id = f.file_id AND row_idx = {row_expr} AND {condition})"""


def _subheading_column_sql(keyword: str, start_col: str) -> str:
    in_range = f"col BETWEEN {start_col} AND block_col + 9"
    return _leftmost_column_sql(
        "header_row + 1", f"{in_range} AND contains(heading, '{keyword}')"
    )


_LEDGER_CTES = f"""
ledger_cells AS MATERIALIZED (SELECT * FROM cells WHERE sheet = 'total'),
ledger_files AS (
    SELECT f.*, CASE WHEN list_contains(sheet_names, 'total') THEN first_row END AS header_row
    FROM ranked_files f LEFT JOIN (
        SELECT file_id, min(row_idx) AS first_row FROM (
            SELECT file_id, row_idx FROM ledger_cells WHERE heading = 'mat' INTERSECT
            SELECT file_id, row_idx FROM ledger_cells WHERE heading = 'nome')
        GROUP BY ALL) USING (file_id)
    WHERE slot = 'ledger'),
blocks AS MATERIALIZED (
    SELECT *, {_leftmost_column_sql("header_row", "heading = 'mat'")} AS mat_col,
        {_leftmost_column_sql("header_row", "heading = 'nome'")} AS nome_col,
        {_leftmost_column_sql("header_row", "contains(heading, ledger_label)")} AS block_col
    FROM (
        FROM ledger_files
        JOIN (SELECT 'ledger' AS slot, fornecedor, ledger_label FROM supplier_specs) USING (slot)
    ) f),
priced AS MATERIALIZED (SELECT *, {_subheading_column_sql("fatura", "block_col")} AS fatura_col FROM blocks f),
deducted AS MATERIALIZED (
    SELECT *, {_subheading_column_sql("desconto", "fatura_col + 1")} AS desconto_col FROM priced f),
ledger_layouts AS MATERIALIZED (
    SELECT *, CASE WHEN sheet_names IS NULL THEN 'LEDGER_UNREADABLE'
        WHEN NOT list_contains(sheet_names, 'total') THEN 'LEDGER_SHEET_MISSING'
        WHEN block_col IS NULL THEN 'LEDGER_BLOCK_MISSING'
        WHEN custo_col IS NULL THEN 'LEDGER_COLUMNS_MISSING' END AS problem
    FROM (SELECT *, {_subheading_column_sql("custo", "desconto_col + 1")} AS custo_col FROM deducted f)),
expected AS MATERIALIZED (
    SELECT file_id, row_idx, {INVOICE_KEYS}, max(id) FILTER (col = mat_col) AS matricula,
        max(content) FILTER (col = nome_col) AS nome,
        coalesce(max(money) FILTER (col = desconto_col), 0) AS desconto_esperado,
        coalesce(max(money) FILTER (col = fatura_col), 0) AS fatura_esperada,
        coalesce(max(money) FILTER (col = custo_col), 0) AS custo_esperado
    FROM ledger_layouts JOIN ledger_cells USING (file_id)
    WHERE age = 1 AND problem IS NULL AND row_idx >= header_row + 2
    GROUP BY ALL HAVING matricula IS NOT NULL)
"""

WITH_SHEETS = f"""{WITH_FILES}, {_CELL_CTES}, {_INVOICE_CTES}, {_LEDGER_CTES},
sound_lines AS (
    SELECT * FROM lines
    WHERE file_id IN (SELECT file_id FROM invoice_verdicts WHERE age = 1 AND code IS NULL)),
results AS ({matched("sound_lines", "expected")})
"""


def _with_extra_supplier(supplier_values: str, query: str) -> str:
    return f"""
    WITH registered AS (SELECT * FROM supplier_specs),
    supplier_specs AS (SELECT * FROM registered UNION ALL BY NAME SELECT {supplier_values})
    SELECT * FROM ({query})
    """


RECONCILE_ALL_SUPPLIERS = f"{WITH_SHEETS} SELECT * FROM results"

ORDERED_RESULTS = f"""{WITH_SHEETS},
first_uploads AS (
    SELECT empresa_id, ciclo, slot AS fornecedor, min((arrived_at, file_id)) AS upload
    FROM routed GROUP BY ALL)
SELECT empresa_id, ciclo,
    row_number() OVER (PARTITION BY empresa_id, ciclo ORDER BY upload, matricula, row_idx)
        AS position,
    r.* EXCLUDE (empresa_id, ciclo, entry)
FROM (SELECT DISTINCT *, {_ENTRY_STRUCT} FROM results) r JOIN first_uploads USING ({INVOICE_KEYS})
LEFT JOIN (SELECT {ACCOUNT_KEYS}, row_idx, {_ENTRY_STRUCT} FROM expected) USING ({ACCOUNT_KEYS}, entry)
"""

FILE_FAULT_CODES = f"""{WITH_SHEETS}
SELECT {INVOICE_KEYS}, file_id, code, bad_row AS row_idx FROM invoice_verdicts
WHERE age = 1 AND code IS NOT NULL
UNION ALL
SELECT {INVOICE_KEYS}, file_id, coalesce(problem, 'LEDGER_EMPTY'), NULL
FROM ledger_layouts ANTI JOIN expected USING (file_id, fornecedor) WHERE age = 1
"""

SUPPLIER_ERROR_CODES = f"""{WITH_SHEETS}
SELECT * FROM (
    SELECT {INVOICE_KEYS}, CASE WHEN i.code IS NULL THEN l.file_id ELSE i.file_id END AS file_id,
        coalesce(i.code, l.problem, CASE WHEN listed IS NULL THEN 'LEDGER_EMPTY' END) AS code,
        bad_row AS row_idx
    FROM invoice_verdicts i JOIN ledger_layouts l USING ({INVOICE_KEYS})
    LEFT JOIN (SELECT DISTINCT {INVOICE_KEYS}, true AS listed FROM expected) USING ({INVOICE_KEYS})
    WHERE i.age = 1 AND l.age = 1)
WHERE code IS NOT NULL
"""

CUSTOM_SUPPLIER = _with_extra_supplier(
    """'Zefira Odonto' AS fornecedor, 2147483647 AS priority, ['zefira', 'odonto'] AS keywords,
    'zefira' AS ledger_label, 'cobranca' AS sheet, 'registro titular' AS key_header,
    'valor em folha' AS deduction_header, ['parte empresa'] AS cost_headers,
    true AS cost_leftmost, false AS cost_required, 1 AS data_offset, 'numeric' AS row_policy""",
    RECONCILE_ALL_SUPPLIERS,
)

CUSTOM_READER = _with_extra_supplier(
    """'Quilvara' AS fornecedor, 2147483647 AS priority, ['quilvara'] AS keywords,
    'quilvara' AS ledger_label, 'apolice' AS sheet""",
    f"""{WITH_SHEETS},
    policy_rows AS (
        SELECT file_id, row_idx, empresa_id, ciclo, slot AS fornecedor,
            max(heading) FILTER (col = 0) AS label, max(id) FILTER (col = 1) AS id,
            (max(money) FILTER (col = 2)::{TOTAL} * 0.01)::{MONEY_TYPE} AS desconto,
            (max(money) FILTER (col = 3)::{TOTAL} * 0.01)::{MONEY_TYPE} AS custo
        FROM active JOIN cells USING (file_id)
        WHERE slot = 'Quilvara' AND sheet = 'apolice' GROUP BY ALL),
    lives AS (
        SELECT life.*, holder.id AS matricula
        FROM (SELECT * FROM policy_rows WHERE label = 'vida' AND desconto IS NOT NULL) life
        ASOF JOIN (SELECT * FROM policy_rows WHERE label = 'titular') holder
            ON life.file_id = holder.file_id AND life.row_idx > holder.row_idx
        WHERE holder.id IS NOT NULL)
    {matched("lives", "expected")}
    """,
)

INVOICE_LAYOUT = f"""{WITH_SHEETS}
SELECT file_id, fornecedor, header_row, key_col, deduction_col, cost_col, data_start, problem
FROM invoice_layouts
"""

LEDGER_LAYOUT = f"""{WITH_SHEETS}
SELECT file_id, fornecedor, header_row, mat_col, nome_col, block_col, fatura_col, desconto_col,
    custo_col, problem
FROM ledger_layouts
"""

LINES_TRUTHY_POLICY = f"""{WITH_SHEETS}
SELECT file_id, row_idx, fornecedor, matricula, desconto, custo, bad_amount
FROM lines WHERE row_policy = 'truthy'
"""

LINES_NUMERIC_POLICY = f"""{WITH_SHEETS}
SELECT file_id, row_idx, fornecedor, matricula, desconto, custo
FROM lines WHERE row_policy = 'numeric'
"""

LEDGER_EXPECTED = f"{WITH_SHEETS} SELECT * FROM expected"

DROPPED_INVOICE_ROWS = f"""{WITH_SHEETS}
SELECT file_id, row_idx, fornecedor,
    CASE WHEN row_idx < data_start THEN 'above_data' WHEN k.kind = 'text' THEN 'text_key'
         WHEN k.id IS NULL THEN 'no_key' WHEN d.number = 0 THEN 'zero_deduction'
         ELSE 'no_deduction' END AS reason,
    k.content AS key_text, d.amount AS amount
FROM invoice_rows WHERE age = 1 AND NOT kept AND coalesce(k.kind, d.kind) IS NOT NULL
"""

FOOTER_TOTAL_CHECK = f"""{WITH_SHEETS}
SELECT {INVOICE_KEYS}, file_id, lines_total, footer_total, (footer_total - lines_total)::{TOTAL} AS gap,
    CASE WHEN gap IS NULL THEN 'no_footer' WHEN abs(gap) <= 0.05 THEN 'match' ELSE 'mismatch'
    END AS verdict
FROM (
    SELECT {INVOICE_KEYS}, file_id, sum(desconto)::{TOTAL} AS lines_total
    FROM sound_lines GROUP BY ALL)
LEFT JOIN (
    SELECT file_id, arg_max(d.money, row_idx)::{TOTAL} AS footer_total FROM invoice_rows
    WHERE starts_with(k.heading, 'total') AND d.money IS NOT NULL GROUP BY ALL) USING (file_id)
"""

_WITH_BLOCK_CELLS = f"""{WITH_SHEETS},
block_columns AS (
    SELECT *, unnest(['fatura', 'desconto', 'custo']) AS role,
        unnest([fatura_col, desconto_col, custo_col]) AS col_idx
    FROM ledger_layouts WHERE age = 1 AND problem IS NULL),
block_cells AS (
    SELECT file_id, row_idx, {INVOICE_KEYS}, role, any_value(c) FILTER (col = mat_col) AS k,
        any_value(c) FILTER (col = nome_col) AS n, any_value(c) FILTER (col = col_idx) AS v
    FROM block_columns JOIN ledger_cells c USING (file_id)
    WHERE row_idx >= header_row + 2 GROUP BY ALL)
"""

IGNORED_LEDGER_AMOUNTS = f"""{_WITH_BLOCK_CELLS}
SELECT file_id, row_idx, {INVOICE_KEYS}, role,
    CASE WHEN k.id IS NULL THEN 'text_id' WHEN v.amount IS NULL THEN 'no_number'
         ELSE 'numeric_text' END AS reason,
    v.content AS text, v.amount AS amount
FROM block_cells
WHERE v.truthy AND (regexp_full_match(k.heading, '[0-9]+') OR k.id IS NOT NULL AND v.number IS NULL
    AND (v.kind <> 'text' OR regexp_matches(v.content, '[0-9#]')))
"""

LEDGER_FOOTER_CHECK = f"""{_WITH_BLOCK_CELLS}
SELECT *, (footer_total - lines_total)::{TOTAL} AS gap,
    CASE WHEN gap IS NULL THEN 'no_footer' WHEN abs(gap) <= 0.05 THEN 'match' ELSE 'mismatch'
    END AS verdict
FROM (
    SELECT {INVOICE_KEYS}, file_id, sum(desconto_esperado)::{TOTAL} AS lines_total
    FROM expected GROUP BY ALL)
LEFT JOIN (
    SELECT {INVOICE_KEYS}, arg_max(v.money, row_idx)::{TOTAL} AS footer_total FROM block_cells
    WHERE role = 'desconto' AND v.money IS NOT NULL AND k.id IS NULL
        AND (k.heading LIKE 'total%' OR n.heading LIKE 'total%')
    GROUP BY ALL) USING ({INVOICE_KEYS})
"""

BORROWED_LEDGER_COLUMNS = f"""{_WITH_BLOCK_CELLS}
SELECT file_id, fornecedor, role, block_col, col_idx, max(col) AS owner_col,
    arg_max(heading, col) AS owner_heading
FROM block_columns JOIN ledger_cells USING (file_id)
WHERE row_idx = header_row AND col <= col_idx AND heading <> ''
GROUP BY ALL HAVING owner_col <> block_col
"""

LAYOUT_DRIFT = f"""{WITH_SHEETS},
headed AS (SELECT * FROM invoice_layouts WHERE age = 1 AND header_row IS NOT NULL)
SELECT a.empresa_id, a.ciclo, a.fornecedor, a.file_id, b.ciclo AS previous_ciclo,
    a.header_row <> b.header_row AS header_moved,
    a.key_col IS DISTINCT FROM b.key_col OR a.deduction_col IS DISTINCT FROM b.deduction_col
        OR a.cost_col IS DISTINCT FROM b.cost_col AS columns_moved,
    len(a.signature) - len(list_intersect(a.signature, b.signature)) AS headings_added,
    len(b.signature) - len(list_intersect(a.signature, b.signature)) AS headings_removed
FROM headed a ASOF JOIN headed b
    ON a.empresa_id = b.empresa_id AND a.fornecedor = b.fornecedor AND a.ciclo > b.ciclo
WHERE header_moved OR columns_moved OR headings_added + headings_removed > 0
"""

LAYOUT_FAMILIES = f"""{WITH_SHEETS},
headed AS (SELECT * FROM invoice_layouts WHERE header_row IS NOT NULL),
signatures AS (SELECT fornecedor, signature, min(file_id) AS id FROM headed GROUP BY ALL),
alike AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM signatures a JOIN signatures b USING (fornecedor)
    WHERE 100 * len(list_intersect(a.signature, b.signature))
        >= 85 * len(list_distinct(a.signature || b.signature))),
reached AS (
    SELECT id, other FROM alike UNION
    SELECT reached.id, alike.other FROM reached JOIN alike ON reached.other = alike.id)
SELECT file_id, fornecedor, family_id, count(*) OVER families AS family_files,
    count(DISTINCT id) OVER families AS family_layouts
FROM headed JOIN signatures USING (fornecedor, signature)
JOIN (SELECT id, min(other) AS family_id FROM reached GROUP BY ALL) USING (id)
WINDOW families AS (PARTITION BY family_id)
"""

REPLACED_INVOICE_DIFF = f"""{WITH_SHEETS},
versions AS (
    SELECT {ACCOUNT_KEYS}, age, sum(desconto)::{TOTAL} AS desconto, sum(custo)::{TOTAL} AS custo,
        count(*) AS vidas
    FROM lines SEMI JOIN (
        SELECT {INVOICE_KEYS} FROM invoice_verdicts WHERE age <= 2 AND code IS NULL
        GROUP BY {INVOICE_KEYS} HAVING count(*) = 2) USING ({INVOICE_KEYS})
    GROUP BY ALL)
SELECT {ACCOUNT_KEYS},
    CASE WHEN o.vidas IS NULL THEN 'added' WHEN n.vidas IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
    o.desconto AS old_desconto, n.desconto AS new_desconto, o.custo AS old_custo,
    n.custo AS new_custo, o.vidas AS old_vidas, n.vidas AS new_vidas
FROM (FROM versions WHERE age = 2) o FULL JOIN (FROM versions WHERE age = 1) n USING ({ACCOUNT_KEYS})
WHERE (o.desconto, o.custo, o.vidas) IS DISTINCT FROM (n.desconto, n.custo, n.vidas)
"""
