"""PII masking for customer data exported to regional analysts."""

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.text import normalize_email
from armazem.sources.tables import read_table
from armazem.storage import datasets, folders

# Spark redacts config values from logs when the key contains "secret".
SECRET_SETTING = "spark.armazem.export.secret"

VISIBLE_CEP_CHARACTERS = 5
VISIBLE_PHONE_CHARACTERS = 4

_SHA256_BLOCK_BYTES = 64


def hmac_sha256(message: Column, secret: str) -> Column:
    """Compute a hex-encoded HMAC-SHA-256 (RFC 2104). An unkeyed hash would be open to dictionary attacks.

    The key is passed to tasks through a scalar subquery, since a literal would leak into query plans and event logs.
    """
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    padded_keys = [bytes(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
    keys = (
        SparkSession.active()
        .createDataFrame([(padded_keys,)], "keys array<binary>")
        .scalar()
    )
    inner_key, outer_key = keys[0], keys[1]
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def mask_phone(phone: Column) -> Column:
    """Mask all but the last few characters with asterisks, or all of them if the whole number would be visible."""
    length = F.length(phone)
    visible_length = F.when(
        length > VISIBLE_PHONE_CHARACTERS, VISIBLE_PHONE_CHARACTERS
    ).otherwise(0)
    return F.concat(
        F.repeat(F.lit("*"), length - visible_length), F.right(phone, visible_length)
    )


def encode_region_partition(state: Column) -> Column:
    """Map each distinct state value, including malformed ones, to a unique partition value.

    Spark writes null and empty strings to the same partition, and case-insensitive file systems merge ``SP`` and ``sp``.
    """
    hashed_state = F.concat(F.lit("other-"), F.sha2(state, 256))
    return (
        F.when(state.isNull(), "unknown")
        .when(state.rlike(r"^[A-Z]{2}\z"), state)
        .otherwise(hashed_state)
    )


def mask_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Drop the name, truncate the postal code, mask the phone number and tokenize the email."""
    return customers.select(
        "id",
        "cidade",
        "estado",
        "data_cadastro",
        F.substring("cep", 1, VISIBLE_CEP_CHARACTERS).alias("cep_prefix"),
        mask_phone(F.col("telefone")).alias("telefone_masked"),
        hmac_sha256(normalize_email(F.col("email")), secret).alias("email_token"),
    )


def masked_customer_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export masked customers with one ``region=`` partition per state, so each can be shared independently.

    Tokens are keyed with ``spark.armazem.export.secret``. If it is unset, a random ephemeral key is
    used, so tokens cannot be linked across exports.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    masked_df = mask_customers(read_table(spark, data_dir, "clientes"), secret)
    path = f"{out_dir or folders.work_folder(spark, 'export')}/masked_customers"
    export_df = masked_df.withColumn("region", encode_region_partition(F.col("estado")))
    return datasets.store(export_df, path, partition_by="region").drop("region")
