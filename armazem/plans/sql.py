"""The reports restated in plain DuckDB SQL, with no regard for scale. The tests compare the two."""

LOCATION_CTES = """
places AS (
    SELECT *, count(*) OVER (PARTITION BY cep) AS snapshots FROM cep_snapshots WHERE cep IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cep ORDER BY fetched_at DESC, address DESC, city DESC, state DESC) = 1)"""

SALES_BY_PRODUCT = """
SELECT produto, count(*) AS quantidade_vendas, sum(valor)::DECIMAL(28,2) AS valor_total,
       avg(valor) AS valor_medio
FROM vendas GROUP BY produto ORDER BY valor_total DESC NULLS LAST"""

SALES_BY_CEP = """
SELECT cep, count(*) AS total_vendas, sum(valor)::DECIMAL(28,2) AS valor_total
FROM vendas GROUP BY cep ORDER BY total_vendas DESC"""

SALES_BY_MONTH = """
SELECT date_trunc('month', data_venda)::DATE AS mes, count(*) AS total_vendas,
       sum(valor)::DECIMAL(28,2) AS receita_total
FROM vendas GROUP BY mes ORDER BY mes NULLS LAST"""

SALES_WITH_CUSTOMER = """
SELECT vendas.id AS venda_id, produto, valor, data_venda, nome AS cliente_nome, email AS cliente_email,
       cidade, estado
FROM vendas LEFT JOIN clientes ON clientes.id = cliente_id ORDER BY data_venda DESC NULLS LAST"""

CUSTOMERS_BY_STATE = """
SELECT estado, count(*) AS total_clientes FROM clientes GROUP BY estado ORDER BY total_clientes DESC"""

TOP_CUSTOMERS = """
SELECT nome, email, cidade, count(vendas.id) AS total_compras, sum(valor)::DECIMAL(28,2) AS valor_total_gasto
FROM clientes LEFT JOIN vendas ON clientes.id = cliente_id
GROUP BY ALL ORDER BY valor_total_gasto DESC NULLS LAST, nome, email, cidade LIMIT 5"""

CUSTOMER_SPEND = """
SELECT customer.id AS cliente_id, count(vendas.id) AS total_compras,
       sum(valor)::DECIMAL(28,2) AS valor_total_gasto,
       min(data_venda) AS first_purchase, max(data_venda) AS last_purchase
FROM (SELECT DISTINCT id FROM clientes WHERE id IS NOT NULL) customer
LEFT JOIN vendas ON customer.id = vendas.cliente_id GROUP BY customer.id"""

REVENUE_BY_REGION = """
WITH customer AS (
    SELECT * FROM clientes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, estado DESC, cidade DESC) = 1)
SELECT CASE grouping(estado, cidade) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS grain,
       estado, cidade, count(*) AS total_vendas, count(DISTINCT cliente_id) AS buyers,
       sum(valor)::DECIMAL(28,2) AS valor_total
FROM vendas LEFT JOIN customer ON customer.id = cliente_id
GROUP BY ROLLUP (estado, cidade) HAVING count(*) > 0"""

SNAPSHOT_LISTING = """
SELECT cep, city AS cidade, state AS estado, address AS endereco, fetched_at
FROM cep_snapshots ORDER BY fetched_at DESC"""

LATEST_SNAPSHOTS = f"WITH {LOCATION_CTES} SELECT cep, address, city, state, fetched_at, snapshots FROM places"

SALES_WITH_LOCATION = """
SELECT produto, valor, data_venda, city AS cidade_api, state AS estado_api, address AS endereco_completo
FROM vendas JOIN cep_snapshots USING (cep)"""

SALES_WITH_LATEST_LOCATION = f"""
WITH {LOCATION_CTES}
SELECT id AS venda_id, produto, valor, data_venda, cep,
       city AS cidade_api, state AS estado_api, address AS endereco_completo
FROM vendas JOIN places USING (cep)"""

SALES_WITH_LOCATION_AS_OF = """
SELECT id AS venda_id, valor, data_venda, sale.cep,
       city AS cidade_api, state AS estado_api, address AS endereco_completo, fetched_at
FROM (SELECT *, row_number() OVER () AS row_no FROM vendas) sale
LEFT JOIN cep_snapshots known ON known.cep = sale.cep AND fetched_at::DATE <= data_venda
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY fetched_at DESC, address DESC, city DESC, state DESC) = 1"""

TOP_PRODUCTS_BY_STATE = f"""
WITH {LOCATION_CTES}
SELECT state AS estado_api,
       (row_number() OVER (PARTITION BY state ORDER BY sum(valor) DESC, produto))::INT AS rank_no,
       produto, count(*) AS quantidade_vendas, sum(valor)::DECIMAL(28,2) AS valor_total
FROM vendas JOIN places USING (cep)
WHERE state IS NOT NULL AND produto IS NOT NULL AND valor IS NOT NULL
GROUP BY state, produto QUALIFY rank_no <= 5"""

LOCATION_CHANGES = """
WITH kept AS (
    SELECT * FROM cep_snapshots WHERE cep IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cep, fetched_at ORDER BY address DESC, city DESC, state DESC) = 1),
fields AS (
    SELECT cep, fetched_at, unnest(['address', 'city', 'state']) AS field_name,
           unnest([address, city, state]) AS new_value
    FROM kept)
SELECT cep, fetched_at AS changed_at, field_name, lag(new_value) OVER fetches AS old_value, new_value
FROM fields WINDOW fetches AS (PARTITION BY cep, field_name ORDER BY fetched_at)
QUALIFY row_number() OVER fetches > 1 AND old_value IS DISTINCT FROM new_value"""

UNFETCHED_POSTAL_CODES = r"""
SELECT cep, coalesce(sale_rows, 0) AS sale_rows, coalesce(customer_rows, 0) AS customer_rows, valor_total
FROM (SELECT cep, count(*) AS sale_rows, sum(valor)::DECIMAL(28,2) AS valor_total FROM vendas GROUP BY cep)
FULL JOIN (SELECT cep, count(*) AS customer_rows FROM clientes GROUP BY cep) USING (cep)
WHERE regexp_full_match(cep, '\d{8}') AND cep NOT IN (SELECT cep FROM cep_snapshots WHERE cep IS NOT NULL)"""

UNIFIED_SOURCES = """
SELECT source, '2026-02-01T00:00:00' AS processed_at, * EXCLUDE (source, uploaded_at)
FROM (SELECT 'vendas' AS source, * FROM vendas
      UNION ALL BY NAME SELECT 'clientes' AS source, * FROM clientes
      UNION ALL BY NAME
      SELECT 'api_cep' AS source, cep, city AS cidade, state AS estado, address AS endereco, fetched_at
      FROM cep_snapshots)"""
