"""What the catalog jobs must report, in plain DuckDB SQL. The tests compare the two."""

from armazem.sources.sql import ALL_FILE_CTES, SALES_FILE_CTES


def _build_describe_sql(table: str, query: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type) END AS data_type,
       column_name = 'processed_at' AS is_partition,
       (SELECT count(*) FROM ({query})) AS row_count, null_count
FROM (DESCRIBE {query})
JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({query}))
      ON COLUMNS(*) INTO NAME column_name VALUE null_count) USING (column_name)"""


_PLACEHOLDER_AUDIT_COLUMNS = "'any' AS source, 'any' AS processed_at"

PROCESSED_COLUMNS_SQL = "\nUNION ALL".join(
    [
        _build_describe_sql(
            "consolidated_vendas",
            f"SELECT * EXCLUDE (uploaded_at), {_PLACEHOLDER_AUDIT_COLUMNS} FROM vendas",
        ),
        _build_describe_sql(
            "consolidated_clientes",
            f"SELECT * EXCLUDE (uploaded_at), {_PLACEHOLDER_AUDIT_COLUMNS} FROM clientes",
        ),
        _build_describe_sql(
            "consolidated_cep",
            f"SELECT *, {_PLACEHOLDER_AUDIT_COLUMNS} FROM cep_snapshots",
        ),
        _build_describe_sql("metadata", "SELECT * FROM run_metadata"),
    ]
)

RAW_COLUMNS_SQL = f"""
WITH {ALL_FILE_CTES},
held AS (
    SELECT 'vendas' AS table_name, file_id, uploaded_at, unnest([n FOR n IN header IF n <> '']) AS column_name
    FROM csv_lines WHERE line_no = 1
    UNION SELECT 'clientes', file_id, uploaded_at, unnest(json_keys(doc)) FROM good_customers
    UNION SELECT 'api_data', file_id, uploaded_at, unnest(json_keys(doc)) FROM good_documents)
SELECT table_name, column_name, count(*) AS file_count,
       min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at,
       list_contains(CASE table_name
           WHEN 'vendas' THEN ['id', 'cliente_id', 'produto', 'valor', 'data_venda', 'cep']
           WHEN 'clientes' THEN ['id', 'nome', 'email', 'telefone', 'cep', 'cidade', 'estado', 'data_cadastro']
           ELSE ['cep', 'address', 'city', 'state', 'fetched_at'] END, column_name) AS declared,
       'string' AS data_type
FROM held GROUP BY table_name, column_name"""

DISCOVERED_PARTITIONS_SQL = """
SELECT strftime(uploaded_at, '%Y-%m-01T00:00:00') AS processed_at,
       CASE WHEN min(uploaded_at) < '2025-07-01' THEN 1 ELSE 2 END AS found_by,
       count(*) AS row_count, sum(valor)::DECIMAL(28,2) AS valor_total
FROM vendas GROUP BY processed_at"""

EVOLVED_SALES_SQL = f"""
WITH {SALES_FILE_CTES}
SELECT CASE WHEN uploaded_at < '2026-01-16' THEN 1 ELSE 2 END AS load_no,
       id, cliente_id, produto, valor, data_venda, cep, canal, parcelas
FROM good_sales"""

SAVED_PURCHASES_SQL = "SELECT produto, valor, nome, cidade FROM vendas LEFT JOIN clientes ON clientes.id = cliente_id"
