"""DuckDB batch queries that define the expected output of each streaming job after it has processed all input."""

from armazem.plans.sql import LOCATION_CTES
from armazem.sources.sql import CALL_CTES

ROUTED_CALLS = f"""
WITH {CALL_CTES}
SELECT request_id, CASE WHEN failed THEN 'dead_letter' ELSE 'landed' END AS destination, status,
       doc ->> 'cep' AS cep, doc ->> 'address' AS address, doc ->> 'city' AS city, doc ->> 'state' AS state,
       CASE WHEN NOT failed THEN called_at END AS fetched_at
FROM calls"""

ON_TIME_DAILY_TOTALS = """
SELECT data_venda, produto, count(*) AS total_vendas, sum(valor)::DECIMAL(28,2) AS valor_total
FROM vendas WHERE uploaded_at::DATE - data_venda BETWEEN 0 AND 7 GROUP BY ALL"""

HOURLY_UPLOADS = """
SELECT date_trunc('hour', uploaded_at) AS hour_start, count(*) AS total_vendas,
       sum(valor)::DECIMAL(28,2) AS valor_total, max(uploaded_at::DATE - data_venda)::INT AS longest_delay_days
FROM vendas GROUP BY hour_start"""

DISTINCT_SALES = "SELECT * EXCLUDE (uploaded_at), min(uploaded_at) AS first_uploaded_at FROM vendas GROUP BY ALL"

ENRICHED_SALES = f"""
WITH {LOCATION_CTES},
customer AS (
    SELECT * FROM clientes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, nome DESC, estado DESC) = 1)
SELECT vendas.id AS venda_id, produto, valor, data_venda, nome AS cliente_nome, estado,
       city AS cidade_api, state AS estado_api
FROM vendas LEFT JOIN customer ON customer.id = cliente_id LEFT JOIN places ON places.cep = vendas.cep"""

CORRECTED_CUSTOMER_TOTALS = """
SELECT cliente_id, count(*) AS total_compras, sum(valor)::DECIMAL(28,2) AS valor_total_gasto
FROM (FROM vendas WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, valor DESC, cliente_id DESC) = 1)
WHERE cliente_id IS NOT NULL GROUP BY cliente_id"""

POSTAL_LOOKUP = f"""
WITH {LOCATION_CTES}
SELECT cep, address, city, state, fetched_at, first_fetched_at
FROM places JOIN (SELECT cep, min(fetched_at) AS first_fetched_at FROM cep_snapshots GROUP BY cep) USING (cep)"""

SLIDING_FAILURE_ALERTS = f"""
WITH {CALL_CTES}
SELECT fetcher, date_trunc('minute', called_at) - to_minutes(back) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS failures
FROM (SELECT *, unnest(range(5)) AS back FROM calls WHERE failed)
GROUP BY fetcher, window_start HAVING failures > 3"""

OUTAGE_SESSIONS = f"""
WITH {CALL_CTES},
openings AS (
    SELECT *, coalesce(called_at - lag(called_at) OVER (PARTITION BY fetcher ORDER BY called_at)
                       >= INTERVAL 5 MINUTE, true) AS opens
    FROM calls WHERE failed)
SELECT fetcher, min(called_at) AS first_failed_at, max(called_at) AS last_failed_at, count(*) AS failures,
       count(DISTINCT url) AS distinct_urls
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY fetcher ORDER BY called_at) AS incident FROM openings)
GROUP BY fetcher, incident HAVING failures > 3"""

FRESH_LOOKUPS = """
SELECT id AS venda_id, valor, cep, uploaded_at, fetched_at,
       city AS cidade_api, state AS estado_api, address AS endereco_completo
FROM vendas JOIN cep_snapshots USING (cep)
WHERE fetched_at BETWEEN uploaded_at AND uploaded_at + INTERVAL 1 HOUR"""
