"""The readers restated in DuckDB SQL over the tables of a data folder. The tests compare the two.

The lower-case names that the ``*_CTES`` define are also used by the SQL of the other packages.
"""


def _is_object(text: str) -> str:
    return (
        f"CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' ELSE false END"
    )


def _strict_cast(text: str, pattern: str, kind: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {kind}) END"


_INTEGER_PATTERN = r"-?\d+"
_AMOUNT_PATTERN = r"-?\d{1,16}(\.\d\d?)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _cells(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
        [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1)] END"""


def _lines(table: str) -> str:
    return rf"""(
        SELECT file_id, file_name, uploaded_at, regexp_replace(lines[1], '^\x{{FEFF}}', '') AS first_line,
               unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM {table}))"""


SALES_FILE_CTES = f"""
csv_lines AS (
    SELECT *, {_cells("first_line")} AS header, {_cells("line")} AS cells FROM {_lines("vendas_files")}),
csv_texts AS (
    SELECT *, coalesce(len(cells) = len(header), false) AS well_shaped,
           nullif(cells[list_position(header, 'id')], '') AS id_text,
           nullif(cells[list_position(header, 'cliente_id')], '') AS cliente_text,
           nullif(cells[list_position(header, 'produto')], '') AS produto,
           nullif(cells[list_position(header, 'valor')], '') AS valor_text,
           nullif(cells[list_position(header, 'data_venda')], '') AS date_text,
           nullif(cells[list_position(header, 'cep')], '') AS cep,
           nullif(cells[list_position(header, 'canal')], '') AS canal,
           nullif(cells[list_position(header, 'parcelas')], '') AS parcelas
    FROM csv_lines WHERE line_no > 1 AND line <> ''),
csv_records AS (
    SELECT *, {_strict_cast("id_text", _INTEGER_PATTERN, "BIGINT")} AS id,
           {_strict_cast("cliente_text", _INTEGER_PATTERN, "BIGINT")} AS cliente_id,
           {_strict_cast("valor_text", _AMOUNT_PATTERN, "DECIMAL(18,2)")} AS valor,
           {_strict_cast("date_text", _DATE_PATTERN, "DATE")} AS data_venda,
           CASE WHEN NOT well_shaped THEN 'bad_shape'
                WHEN (id IS NULL) <> (id_text IS NULL) OR (cliente_id IS NULL) <> (cliente_text IS NULL)
                  OR (valor IS NULL) <> (valor_text IS NULL) OR (data_venda IS NULL) <> (date_text IS NULL)
                THEN 'bad_value' END AS reason
    FROM csv_texts),
good_sales AS (SELECT * FROM csv_records WHERE reason IS NULL)"""

REPAIRED_SALES_CTES = rf"""{SALES_FILE_CTES},
repaired_texts AS (
    SELECT * EXCLUDE (valor, data_venda) REPLACE (
        regexp_replace(valor_text, '^R\$ ', '') AS valor_text,
        regexp_replace(date_text, '^(\d\d)/(\d\d)/(\d{{4}})$', '\3-\2-\1') AS date_text)
    FROM csv_records WHERE reason IS NOT NULL),
repaired_sales AS (
    SELECT *, {_strict_cast("valor_text", _AMOUNT_PATTERN, "DECIMAL(18,2)")} AS valor,
           {_strict_cast("date_text", _DATE_PATTERN, "DATE")} AS data_venda,
           well_shaped AND (id IS NULL) = (id_text IS NULL) AND (cliente_id IS NULL) = (cliente_text IS NULL)
               AND (valor IS NULL) = (nullif(valor_text, '') IS NULL)
               AND (data_venda IS NULL) = (date_text IS NULL) AS readable
    FROM repaired_texts)"""

CUSTOMER_FILE_CTES = rf"""
customer_arrays AS (
    SELECT *, coalesce(len(list_filter(elements, lambda e: coalesce(json_type(e), '') <> 'OBJECT')) = 0,
                       false) AS valid
    FROM (SELECT *, CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS elements
          FROM clientes_files WHERE regexp_matches(file_text, '^\s*\['))),
customer_lines AS (
    SELECT *, {_is_object("line")} AS valid
    FROM {_lines("clientes_files ANTI JOIN customer_arrays USING (file_id)")} WHERE line <> ''),
good_customers AS (
    SELECT *, {_strict_cast("(doc ->> 'id')", _INTEGER_PATTERN, "BIGINT")} AS id,
           doc ->> 'nome' AS nome, doc ->> 'email' AS email, doc ->> 'telefone' AS telefone,
           doc ->> 'cep' AS cep, doc ->> 'cidade' AS cidade, doc ->> 'estado' AS estado,
           {_strict_cast("(doc ->> 'data_cadastro')", _DATE_PATTERN, "DATE")} AS data_cadastro
    FROM (SELECT file_id, uploaded_at, unnest(elements) AS doc FROM customer_arrays WHERE valid
          UNION ALL
          SELECT file_id, uploaded_at, TRY_CAST(line AS JSON) FROM customer_lines WHERE valid))"""

POSTAL_FILE_CTES = f"""
good_documents AS (
    SELECT *, doc ->> 'cep' AS cep, doc ->> 'address' AS address, doc ->> 'city' AS city,
           doc ->> 'state' AS state, {_strict_cast("(doc ->> 'fetched_at')", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS fetched_at
    FROM (SELECT *, TRY_CAST(file_text AS JSON) AS doc FROM cep_files WHERE {_is_object("file_text")}))"""

ALL_FILE_CTES = f"""{SALES_FILE_CTES}, {CUSTOMER_FILE_CTES}, {POSTAL_FILE_CTES},
good_records AS (
    SELECT 'vendas' AS source, uploaded_at, id, cliente_id, produto, valor, data_venda, cep FROM good_sales
    UNION ALL BY NAME
    SELECT 'clientes' AS source, uploaded_at, id, nome, email, telefone, cep, cidade, estado, data_cadastro
    FROM good_customers
    UNION ALL BY NAME
    SELECT 'api_cep' AS source, uploaded_at, cep, address, city, state, fetched_at FROM good_documents)"""

CALL_CTES = f"""
calls AS (
    SELECT *, CASE WHEN NOT failed THEN TRY_CAST(body AS JSON) END AS doc
    FROM (SELECT DISTINCT *, NOT coalesce(status = 200 AND {_is_object("body")}, false) AS failed
          FROM api_responses))"""

METADATA_CTES = f"""
entries AS (SELECT DISTINCT *, {_strict_cast("execution_time", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS written FROM run_metadata)"""

SALES_IN_FILES = f"""
WITH {SALES_FILE_CTES} SELECT id, cliente_id, produto, valor, data_venda, cep FROM good_sales"""

CUSTOMERS_IN_FILES = f"""
WITH {CUSTOMER_FILE_CTES}
SELECT id, nome, email, telefone, cep, cidade, estado, data_cadastro FROM good_customers"""

POSTAL_DOCUMENTS_IN_FILES = f"""
WITH {POSTAL_FILE_CTES}
SELECT cep, address, city, state, fetched_at,
       coalesce(array_to_string(list_sort([
           name FOR name IN json_keys(doc) IF name NOT IN ('cep', 'address', 'city', 'state', 'fetched_at')
       ]), ','), '') AS extra_fields,
       file_text AS document
FROM good_documents"""
