"""Synthetic raw files for a test shop, small enough to compute expected results by hand."""

SALES_CSV = """id,cliente_id,produto,valor,data_venda,cep
1,11,Regador,40.00,2024-01-15,01234000
2,12,Vaso,12.50,2024-01-31,22222111
3,11,Regador,60.00,2024-02-01,01234000
4,99,Pá,7.25,2024-02-10,1234000
5,12,Vaso,R$ 3,2024-02-11,22222111
"""

CUSTOMERS_JSON = """[
  {"id": 11, "nome": "Iara Luz", "email": "iara@x.test", "cep": "01234000", "cidade": "São Brás", "estado": "QA"},
  {"id": 12, "nome": "Téo Reis", "email": "teo@x.test", "cep": "22222111", "cidade": "Vila Nova", "estado": "ZK"},
  {"id": 13, "nome": "Noé Paz", "email": "noe@x.test", "cep": "01234000", "cidade": "São Brás", "estado": "QA"}
]"""

POSTAL_JSON = '{"cep": "01234000", "address": "Rua A", "city": "São Brás", "state": "QA", "fetched_at": "2024-01-01T08:00:00"}'

RAW_FILES = {
    "vendas/january.csv": SALES_CSV,
    "clientes/all.json": CUSTOMERS_JSON,
    "api_data/cep_data_20240101_080000.json": POSTAL_JSON,
}

RESPONSES = [
    (
        1,
        "main",
        "https://postal.test/22222111",
        "2025-03-09T02:30:00",
        200,
        '{"cep": "22222111", "city": "S\\u00e9"}',
    ),
    (
        2,
        "main",
        "https://postal.test/22222111",
        "2025-03-09T02:30:00.5",
        200,
        '{\n"fetched_at": 1, "geo": {"x": 2.0}}',
    ),
    (3, "main", "https://postal.test/22222111", "2025-03-09T03:00:00", 503, "{}"),
    (4, "main", "https://postal.test/22222111", "2025-03-09T04:00:00", 200, "not json"),
    (5, "main", "https://postal.test/22222111", "2025-03-09T05:00:00", None, None),
]
