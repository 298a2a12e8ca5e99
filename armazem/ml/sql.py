"""The exact parts of the models' input and output in plain DuckDB SQL. The tests compare the two."""

CUSTOMER_FEATURES = """
WITH dates AS (
    SELECT unnest(generate_series(DATE '2024-04-01', DATE '2026-01-01', INTERVAL 3 MONTH))::DATE AS as_of),
states AS (
    SELECT as_of, id AS cliente_id, estado FROM dates JOIN clientes ON uploaded_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY uploaded_at DESC, estado DESC) = 1)
SELECT as_of, cliente_id, count(*) AS purchases, count(*) FILTER (as_of - data_venda <= 90) AS purchases_90d,
       (as_of - max(data_venda))::INT AS recency_days, coalesce(sum(valor), 0)::DECIMAL(28,2) AS spend,
       count(DISTINCT produto) AS distinct_products, estado
FROM dates JOIN vendas ON data_venda < as_of AND uploaded_at < as_of LEFT JOIN states USING (as_of, cliente_id)
WHERE cliente_id IS NOT NULL GROUP BY as_of, cliente_id, estado"""

REPURCHASE_OUTCOMES = """
SELECT cliente_id, max(data_venda) FILTER (data_venda < '2025-10-01') AS last_purchase,
       bool_or(data_venda BETWEEN '2025-10-01' AND '2025-12-29') AS bought
FROM vendas WHERE cliente_id IS NOT NULL GROUP BY cliente_id HAVING last_purchase IS NOT NULL"""

CUSTOMER_RFM_METRICS = """
SELECT cliente_id, (DATE '2026-01-01' - max(data_venda))::INT AS recency_days, count(*) AS purchases,
       coalesce(sum(valor), 0)::DECIMAL(28,2) AS spend
FROM vendas WHERE cliente_id IS NOT NULL AND data_venda < '2026-01-01' GROUP BY cliente_id"""

ACTUAL_DEMAND = """
SELECT ahead.produto, forecast_day, count(data_venda) AS actual
FROM (SELECT produto, DATE '2025-10-01' + unnest(range(28))::INT AS forecast_day
      FROM (SELECT DISTINCT produto FROM vendas WHERE produto IS NOT NULL AND data_venda < '2025-10-01')) ahead
LEFT JOIN vendas ON vendas.produto = ahead.produto AND data_venda = forecast_day GROUP BY ALL"""
