"""DuckDB SQL equivalents of the workbook queries that do not decode file contents."""

SCAN_WORKBOOK_FILES = """
SELECT file_id, empresa_id, ciclo, file_name, date_trunc('second', arrived_at) AS arrived_at,
    octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM workbooks WHERE octet_length(content) > 0 AND file_name[1] NOT IN ('.', '_')
"""

DUPLICATE_WORKBOOKS = """
SELECT file_id, empresa_id, ciclo, file_name, first(file_id) OVER copies AS original_file_id,
    first(ciclo) OVER copies AS original_ciclo, ciclo <> original_ciclo AS other_cycle
FROM workbooks WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY empresa_id, content ORDER BY arrived_at, file_id)
QUALIFY file_id <> original_file_id
"""
