"""Reference DuckDB queries for the batch jobs. Tests compare each job's output with these results."""

from armazem.plans.sql import LOCATION_CTES
from armazem.sources.sql import (
    ALL_FILE_CTES,
    CALL_CTES,
    CUSTOMER_FILE_CTES,
    REPAIRED_SALES_CTES,
    SALES_FILE_CTES,
)

LANDED_FIELDS_SQL = f"""
WITH {CALL_CTES}
SELECT request_id, 'api_data/cep_data_' || strftime(called_at, '%Y%m%d_%H%M%S') || '.json' AS file_key,
       doc ->> 'cep' AS cep, doc ->> 'address' AS address, doc ->> 'city' AS city, doc ->> 'state' AS state,
       called_at AS fetched_at
FROM calls WHERE NOT failed"""

DEAD_LETTERS_SQL = f"""
WITH {CALL_CTES}
SELECT request_id, fetcher, url, called_at, status, body,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'bad_status'
            ELSE 'bad_body' END AS reason
FROM calls WHERE failed"""

CONSOLIDATED_RECORDS_SQL = f"""
WITH {ALL_FILE_CTES}
SELECT source, '2026-02-01T00:00:00' AS processed_at, * EXCLUDE (source, uploaded_at) FROM good_records"""

LAKE_OVERVIEW_SQL = f"""
WITH {ALL_FILE_CTES}, {CALL_CTES},
records AS (
    FROM good_records
    UNION ALL BY NAME SELECT 'api_cep' AS source, doc ->> 'cep' AS cep FROM calls WHERE NOT failed)
SELECT CASE source WHEN 'vendas' THEN 'produto' WHEN 'clientes' THEN 'estado' ELSE 'cep' END AS report,
       CASE source WHEN 'vendas' THEN produto WHEN 'clientes' THEN estado ELSE cep END AS group_key,
       count(*) AS row_count, sum(valor)::DECIMAL(28,2) AS valor_total
FROM records GROUP BY ALL
UNION ALL
SELECT 'metadata', name, count(source), NULL
FROM (VALUES ('vendas'), ('clientes'), ('api_cep')) sources(name) LEFT JOIN records ON source = name
WHERE EXISTS (FROM records) GROUP BY name"""


def _build_upsert_sql(
    ctes: str, history_table: str, uploads_table: str, fields: str, tie_breakers: str
) -> str:
    dedup_clause = f"QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, {tie_breakers}) = 1"
    return f"""
WITH {ctes},
started AS (SELECT id, ({fields}) AS content FROM {history_table} {dedup_clause}),
ended AS (
    SELECT * FROM (SELECT {fields}, uploaded_at FROM {history_table}
                   UNION ALL SELECT {fields}, uploaded_at FROM {uploads_table})
    WHERE id IS NOT NULL {dedup_clause})
SELECT ended.*, CASE WHEN started.id IS NULL THEN 'inserted'
                     WHEN ({fields}) IS DISTINCT FROM content THEN 'updated' ELSE 'unchanged' END AS outcome
FROM ended LEFT JOIN started USING (id)"""


CURRENT_SALES_SQL = _build_upsert_sql(
    SALES_FILE_CTES,
    "vendas",
    "good_sales",
    "id, cliente_id, produto, valor, data_venda, cep",
    "valor DESC, cliente_id DESC, produto DESC, data_venda DESC, cep DESC",
)

CURRENT_CUSTOMERS_SQL = _build_upsert_sql(
    CUSTOMER_FILE_CTES,
    "clientes",
    "good_customers",
    "id, nome, email, telefone, cep, cidade, estado, data_cadastro",
    "nome DESC, email DESC, telefone DESC, cep DESC, cidade DESC, estado DESC, data_cadastro DESC",
)

SALES_MART_SQL = rf"""
WITH {LOCATION_CTES},
sale AS (
    SELECT *, replace(cep, '-', '') AS digits,
           CASE WHEN regexp_full_match(digits, '\d{{8}}') THEN digits
                WHEN regexp_full_match(digits, '\d{{7}}') THEN '0' || digits END AS repaired
    FROM vendas WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        uploaded_at DESC, valor DESC, cliente_id DESC, produto DESC, data_venda DESC, cep DESC) = 1),
customer AS (
    SELECT * FROM clientes QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY uploaded_at DESC, nome DESC, cidade DESC, estado DESC) = 1)
SELECT sale.id AS venda_id, cliente_id, produto, valor, data_venda,
       date_trunc('month', data_venda)::DATE AS mes, repaired AS cep, nome AS cliente_nome, cidade, estado,
       city AS cidade_api, state AS estado_api, address AS endereco_completo
FROM sale LEFT JOIN customer ON customer.id = cliente_id LEFT JOIN places ON places.cep = repaired"""

ADDRESS_HISTORY_SQL = """
WITH kept AS (
    SELECT * FROM clientes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, uploaded_at ORDER BY cep DESC, cidade DESC, estado DESC) = 1),
moves AS (
    SELECT * FROM kept
    QUALIFY lag([cep, cidade, estado]) OVER (PARTITION BY id ORDER BY uploaded_at)
            IS DISTINCT FROM [cep, cidade, estado])
SELECT id, (row_number() OVER versions)::INT AS version_no, cep, cidade, estado,
       uploaded_at AS valid_from, lead(uploaded_at) OVER versions AS valid_to
FROM moves WINDOW versions AS (PARTITION BY id ORDER BY uploaded_at)"""

REFRESHED_MONTHS_SQL = """
SELECT date_trunc('month', data_venda)::DATE AS mes, count(*) AS total_vendas,
       sum(valor)::DECIMAL(28,2) AS receita_total, count(*) FILTER (uploaded_at >= '2025-11-01') AS added_rows,
       CASE WHEN min(uploaded_at) >= '2025-11-01' THEN 'new' WHEN added_rows = 0 THEN 'unchanged'
            ELSE 'restated' END AS outcome
FROM vendas GROUP BY mes"""

RETAINED_SALES_SQL = """
SELECT * EXCLUDE (uploaded_at), strftime(uploaded_at, '%Y-%m-%dT00:00:00') AS processed_at
FROM vendas WHERE uploaded_at::DATE >= (SELECT max(uploaded_at)::DATE - 30 FROM vendas)"""

COMPACTION_REPORT_SQL = """
SELECT uploaded_at::DATE AS upload_day, count(*) AS documents, count(DISTINCT file_name) AS distinct_names,
       sum(strlen(file_text))::BIGINT AS text_bytes
FROM cep_files GROUP BY upload_day"""

BACKED_UP_MONTHS_SQL = """
SELECT table_name, date_trunc('month', arrived_at)::DATE AS mes, count(*) AS row_count, 1 AS held_by
FROM (SELECT 'vendas' AS table_name, uploaded_at AS arrived_at FROM vendas
      UNION ALL SELECT 'clientes', uploaded_at FROM clientes
      UNION ALL SELECT 'cep_snapshots', fetched_at FROM cep_snapshots)
GROUP BY table_name, mes"""

REPLAYED_LINES_SQL = f"""
WITH {REPAIRED_SALES_CTES}
SELECT file_id, line_no::INTEGER AS line_no, 'recovered' AS outcome, id, cliente_id, produto, valor, data_venda, cep
FROM repaired_sales WHERE readable
UNION ALL BY NAME
SELECT file_id, line_no::INTEGER AS line_no, 'still_bad' AS outcome FROM repaired_sales WHERE NOT readable"""
