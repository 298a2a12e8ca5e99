"""Explicit schemas for the three sources and the tables that track their processing.

Schemas are never inferred: inference costs an extra pass over the input and turns the postal code
``01001000`` into the number ``1001000``.
"""

from dataclasses import dataclass

Fields = dict[str, str]

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

SALE_SCHEMA: Fields = {
    "id": "bigint",
    "cliente_id": "bigint",
    "produto": "string",
    "valor": MONEY,
    "data_venda": "date",
    "cep": "string",
}
CUSTOMER_SCHEMA: Fields = {
    "id": "bigint",
    "nome": "string",
    "email": "string",
    "telefone": "string",
    "cep": "string",
    "cidade": "string",
    "estado": "string",
    "data_cadastro": "date",
}
POSTAL_RESPONSE_SCHEMA: Fields = {
    "cep": "string",
    "address": "string",
    "city": "string",
    "state": "string",
}
SNAPSHOT_SCHEMA: Fields = POSTAL_RESPONSE_SCHEMA | {"fetched_at": "timestamp_ntz"}
UPLOAD_FIELDS: Fields = {"uploaded_at": "timestamp_ntz"}
AUDIT_FIELDS: Fields = {"source": "string", "processed_at": "string"}
UNDECLARED_FIELDS: Fields = {
    "extra": "map<string,string>",
    "extra_nested": "array<string>",
}
FILE_ORIGIN_FIELDS: Fields = {
    "file_id": "bigint",
    "file_name": "string",
} | UPLOAD_FIELDS
FILE_KEY = ["file_id", "file_name"]
RAW_FILE_SCHEMA: Fields = FILE_ORIGIN_FIELDS | {"file_text": "string"}
API_RESPONSE_SCHEMA: Fields = {
    "request_id": "bigint",
    "fetcher": "string",
    "url": "string",
    "called_at": "timestamp_ntz",
    "status": "int",
    "body": "string",
}
JOB_RUN_SCHEMA: Fields = {
    "run_id": "bigint",
    "job_name": "string",
    "previous_run_id": "bigint",
    "started_on": "timestamp_ntz",
    "completed_on": "timestamp_ntz",
    "run_state": "string",
    "workers": "int",
    "error_message": "string",
}
RUN_METADATA_SCHEMA: Fields = {
    "job_name": "string",
    "execution_time": "string",
    "vendas_count": "bigint",
    "clientes_count": "bigint",
    "cep_count": "bigint",
    "status": "string",
}

TABLE_SCHEMAS: dict[str, Fields] = {
    "vendas": SALE_SCHEMA | UPLOAD_FIELDS,
    "clientes": CUSTOMER_SCHEMA | UPLOAD_FIELDS,
    "cep_snapshots": SNAPSHOT_SCHEMA,
    "vendas_files": RAW_FILE_SCHEMA,
    "clientes_files": RAW_FILE_SCHEMA,
    "cep_files": RAW_FILE_SCHEMA,
    "api_responses": API_RESPONSE_SCHEMA,
    "job_runs": JOB_RUN_SCHEMA,
    "run_metadata": RUN_METADATA_SCHEMA,
}

# Deduplication order: the version of a record that sorts highest on these columns is the current one.
SALE_PRECEDENCE = ["uploaded_at", "valor", "cliente_id", "produto", "data_venda", "cep"]
CUSTOMER_PRECEDENCE = [
    "uploaded_at",
    "nome",
    "email",
    "telefone",
    "cep",
    "cidade",
    "estado",
    "data_cadastro",
]
SNAPSHOT_PRECEDENCE = ["fetched_at", "address", "city", "state"]


@dataclass(frozen=True, eq=False)
class Source:
    """A data lake source, with its schema and its names at each pipeline stage."""

    name: str
    raw_folder: str
    dataset: str
    history_table: str
    fields: Fields

    @property
    def packed_table(self) -> str:
        return f"{self.dataset}_files"

    @property
    def catalog_table(self) -> str:
        return f"consolidated_{self.dataset}"

    @property
    def count_column(self) -> str:
        return f"{self.dataset}_count"


SALES = Source("vendas", "vendas", "vendas", "vendas", SALE_SCHEMA)
CUSTOMERS = Source("clientes", "clientes", "clientes", "clientes", CUSTOMER_SCHEMA)
POSTAL = Source("api_cep", "api_data", "cep", "cep_snapshots", SNAPSHOT_SCHEMA)
SOURCES = (SALES, CUSTOMERS, POSTAL)


def quote_name(name: str) -> str:
    """Quote a string as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote a string as a SQL literal; ``$`` is escaped because Spark expands ``${...}`` in SQL."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def to_ddl(fields: Fields) -> str:
    """Convert the fields to a DDL schema string."""
    return ", ".join(f"{quote_name(name)} {dtype}" for name, dtype in fields.items())
