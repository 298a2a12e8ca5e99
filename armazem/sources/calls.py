"""Read and validate the postal API call log, recording a reason for each failed call."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions import json_text
from armazem.sources.tables import read_table, table_path
from armazem.sources.views import evaluate_once_sql
from armazem.storage.datasets import repartition_for_parsing

HTTP_OK = 200

_PARSED_BODY_SQL = f"IF(status = {HTTP_OK}, {json_text.parse_object('body')}, NULL)"
_REJECTION_REASON_SQL = f"""CASE
    WHEN status IS NULL THEN 'no_response'
    WHEN status <> {HTTP_OK} THEN 'bad_status'
    WHEN object IS NULL THEN 'bad_body' END"""


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged API responses from ``data_dir``, repartitioned for parsing their bodies."""
    return repartition_for_parsing(
        read_table(spark, data_dir, "api_responses"),
        table_path(data_dir, "api_responses"),
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed body as ``object`` and a rejection ``reason``, which is null for accepted responses.

    A response is accepted if its status is exactly 200 and its body is a single JSON object.
    """
    return responses.selectExpr(
        "*", f"{evaluate_once_sql(_PARSED_BODY_SQL)} AS object"
    ).selectExpr("*", f"{_REJECTION_REASON_SQL} AS reason")


def flag_failed_calls(responses: DataFrame) -> DataFrame:
    """Add a ``failed`` flag to each logged row and drop the response body so that it is never shuffled."""
    return (
        validate_responses(responses)
        .withColumn("failed", F.col("reason").isNotNull())
        .drop("body", "object")
    )


def deduplicate_calls(responses: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate logged calls, returning ``request_id``, ``called_at``, ``failed`` and the given columns."""
    return (
        flag_failed_calls(responses)
        .select("request_id", "called_at", "failed", *columns)
        .distinct()
    )
