"""Lineage and masking restated in plain DuckDB SQL. The tests compare the two."""

from armazem.sources.sql import SALES_FILE_CTES

REVENUE_BY_FILE_SQL = f"""
WITH {SALES_FILE_CTES}
SELECT file_id, date_trunc('month', data_venda)::DATE AS mes, file_name, uploaded_at,
       count(*) AS total_vendas, sum(valor)::DECIMAL(28,2) AS receita_total
FROM good_sales GROUP BY ALL"""

MASKED_FIELDS_SQL = """
SELECT id, cidade, estado, data_cadastro, cep[1:5] AS cep_prefix,
       CASE WHEN length(telefone) > 4 THEN lpad(telefone[-4:], length(telefone)::INT, '*')
            ELSE repeat('*', length(telefone)) END AS telefone_masked
FROM clientes"""
