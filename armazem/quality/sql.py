"""The exact quality checks restated in plain DuckDB SQL. The tests compare the two."""

from armazem.plans.sql import LOCATION_CTES
from armazem.schemas import SOURCES
from armazem.sources.sql import ALL_FILE_CTES, CALL_CTES

RULE_RESULTS = r"""
WITH sale AS (
    SELECT id IS NOT NULL AS sale_id_filled,
           CASE WHEN id IS NOT NULL THEN count(*) OVER (PARTITION BY id) = 1 END AS sale_id_unique,
           valor > 0 AS valor_positive,
           data_venda <= uploaded_at::DATE AS date_not_future,
           regexp_full_match(cep, '\d{8}') AS cep_format,
           CASE WHEN cep IS NOT NULL THEN EXISTS (FROM cep_snapshots s WHERE s.cep = v.cep) END AS cep_known,
           CASE WHEN cliente_id IS NOT NULL THEN EXISTS (FROM clientes c WHERE c.id = v.cliente_id)
                END AS customer_known
    FROM vendas v),
customer AS (
    SELECT CASE WHEN id IS NOT NULL THEN count(*) OVER (PARTITION BY id) = 1 END AS customer_id_unique,
           coalesce(length(email), 0) > 0 AS email_filled
    FROM clientes),
tallies AS (
    SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM (FROM sale UNION ALL BY NAME FROM customer))
SELECT rule_name, tally[1] AS checked, tally[2] AS failed, tally[2] = 0 AS passed
FROM (UNPIVOT tallies ON COLUMNS(*) INTO NAME rule_name VALUE tally)"""

GATED_SALES = r"""
SELECT *, CASE failed_rules WHEN '' THEN 'published' ELSE 'quarantine' END AS destination
FROM (SELECT * EXCLUDE (uploaded_at), concat_ws(',',
           CASE WHEN id IS NULL THEN 'id' END,
           CASE WHEN NOT EXISTS (FROM clientes c WHERE c.id = v.cliente_id) THEN 'customer' END,
           CASE WHEN valor IS NULL OR valor <= 0 THEN 'valor' END,
           CASE WHEN data_venda IS NULL OR data_venda > uploaded_at::DATE THEN 'date' END,
           CASE WHEN cep IS NULL OR NOT regexp_full_match(cep, '\d{8}') THEN 'cep' END) AS failed_rules
      FROM vendas v)"""

BAD_RECORDS = f"""
WITH {ALL_FILE_CTES}
SELECT 'vendas' AS source, file_id, line_no::INT AS line_no, reason, line AS raw_text
FROM csv_records WHERE reason IS NOT NULL
UNION ALL SELECT 'clientes', file_id, line_no::INT, 'bad_json', line FROM customer_lines WHERE NOT valid
UNION ALL SELECT 'clientes', file_id, 0, 'bad_json', file_text FROM customer_arrays WHERE NOT valid
UNION ALL SELECT 'api_cep', file_id, 0, 'bad_json', file_text
FROM cep_files ANTI JOIN good_documents USING (file_id) WHERE file_text <> ''"""

DUPLICATE_UPLOADS = """
SELECT source, file_id, file_name,
       first_value(file_id) OVER (
           PARTITION BY source, file_text ORDER BY uploaded_at, file_id) AS original_file_id,
       strlen(file_text) AS text_bytes
FROM (SELECT 'vendas' AS source, * FROM vendas_files
      UNION ALL SELECT 'clientes', * FROM clientes_files
      UNION ALL SELECT 'api_cep', * FROM cep_files)
WHERE file_text <> '' QUALIFY file_id <> original_file_id"""

SCHEMA_DRIFT = f"""
WITH {CALL_CTES},
fields AS (
    SELECT called_at, key AS field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_kind
    FROM calls, json_each(doc) WHERE NOT failed
    UNION ALL
    SELECT called_at,
           unnest([n FOR n IN ['cep', 'address', 'city', 'state'] IF NOT list_contains(json_keys(doc), n)]),
           'absent'
    FROM calls WHERE NOT failed)
SELECT field_name, json_kind,
       CASE WHEN field_name NOT IN ('cep', 'address', 'city', 'state') THEN 'undeclared'
            WHEN json_kind = 'string' THEN 'ok' WHEN json_kind IN ('null', 'absent') THEN 'missing'
            ELSE 'wrong_type' END AS verdict,
       count(*) AS calls, min(called_at) AS first_seen, max(called_at) AS last_seen
FROM fields GROUP BY field_name, json_kind"""

AMOUNT_OUTLIERS = """
SELECT id AS venda_id, produto, valor, data_venda, avg(valor) OVER product AS product_mean,
       (valor::DOUBLE - product_mean) / nullif(stddev_samp(valor) OVER product, 0) AS z_score
FROM vendas WHERE produto IS NOT NULL AND valor IS NOT NULL
WINDOW product AS (PARTITION BY produto) QUALIFY abs(z_score) > 3"""

DAILY_REVENUE_OUTLIERS = """
SELECT *, avg(receita) OVER baseline AS baseline_mean,
       (receita::DOUBLE - baseline_mean) / stddev_samp(receita) OVER baseline AS z_score
FROM (SELECT produto, data_venda, sum(valor)::DECIMAL(28,2) AS receita FROM vendas
      WHERE produto IS NOT NULL AND valor IS NOT NULL AND data_venda IS NOT NULL GROUP BY ALL)
WINDOW baseline AS (PARTITION BY produto ORDER BY data_venda ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 28 AND min(receita) OVER baseline < max(receita) OVER baseline
    AND abs(z_score) > 3"""

ADDRESS_MISMATCHES = f"""
WITH {LOCATION_CTES}
SELECT id, cep, cidade, estado, city AS cidade_api, state AS estado_api,
       coalesce(lower(trim(strip_accents(cidade))) <> lower(trim(strip_accents(city))), false) AS city_differs,
       coalesce(lower(trim(strip_accents(estado))) <> lower(trim(strip_accents(state))), false) AS state_differs
FROM clientes JOIN places USING (cep) WHERE city_differs OR state_differs"""

COLUMN_PROFILES = "\nUNION ALL".join(
    f"""
SELECT '{source.history_table}' AS table_name, '{column}' AS column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
       count(v) AS distinct_count, min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value,
       (first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL))::VARCHAR AS top_value,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT {column} AS v, count(*) AS n FROM {source.history_table} GROUP BY v)"""
    for source in SOURCES
    for column in source.fields
    if column != "fetched_at"
)

IDENTITY_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT * FROM (SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM clientes
                   UNION SELECT id, 'phone', regexp_replace(telefone, '[^0-9]', '', 'g') FROM clientes)
    WHERE id IS NOT NULL AND contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20),
links AS (SELECT one.id AS one, other.id AS other FROM contacts one JOIN contacts other USING (kind, contact)),
reaches(id, reached) AS (
    SELECT id, id FROM clientes WHERE id IS NOT NULL
    UNION SELECT id, other FROM reaches JOIN links ON one = reached)
SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reaches GROUP BY id"""
