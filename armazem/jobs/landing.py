"""Ingest postal API responses into the raw area.

Each API call is written to exactly one of two locations under the raw root:

``api_data/landed/batch=<n>/``  accepted responses as JSON Lines, with a ``fetched_at`` timestamp added
``api_dead_letters/``           rejected responses in full, with the rejection reason

``api_receipts/batch=<n>/`` stores the validation result for each call. Responses are parsed once into
receipts, and both outputs are derived from them, so an interrupted ingestion can be resumed and
resubmitted calls are detected as duplicates.
"""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions import json_text
from armazem.functions.times import compact_text, iso_text
from armazem.functions.values import parse_as
from armazem.schemas import API_RESPONSE_SCHEMA, POSTAL, Fields
from armazem.session import run_concurrently
from armazem.sources.calls import validate_responses, read_responses
from armazem.sources.raw_area import LANDED_FOLDER
from armazem.sources.views import evaluate_once_sql
from armazem.storage import datasets, folders

log = logging.getLogger(__name__)

DEAD_LETTER_FIELDS: Fields = API_RESPONSE_SCHEMA | {
    "reason": "string",
    "error": "string",
}
RECEIPT_FIELDS: Fields = API_RESPONSE_SCHEMA | {
    "reason": "string",
    "document": "string",
}

# The catalog's raw views load whole files, so each landed file should stay well below a task's memory limit.
DOCUMENTS_PER_FILE = 100_000

# Duplicate calls share a timestamp, so deduplication only needs to scan the batch's own time range.
_CALL_KEY = ["called_at", "request_id"]


def to_receipts(responses: DataFrame) -> DataFrame:
    """Return one receipt per call, with the document if accepted, or the body and reason if rejected."""
    is_accepted = F.col("reason").isNull()
    document = F.expr(
        json_text.with_string_field("body", "object", "fetched_at", "fetch_time")
    )
    return (
        validate_responses(responses)
        .withColumn("fetch_time", iso_text(F.col("called_at")))
        .withColumns(
            {
                "document": F.when(is_accepted, document),
                "body": F.when(~is_accepted, F.col("body")),
            }
        )
        .select(*RECEIPT_FIELDS)
        .distinct()
    )


def to_dead_letters(responses: DataFrame) -> DataFrame:
    """Return deduplicated rejected calls with a ``reason`` code and a human-readable ``error`` message."""
    error_expr = """CASE reason
        WHEN 'no_response' THEN 'the postal service did not answer'
        WHEN 'bad_status' THEN concat('the postal service answered with status ', status)
        ELSE 'the response is not one JSON object' END AS error"""
    rejected = validate_responses(responses).filter("reason IS NOT NULL")
    return rejected.selectExpr(
        *API_RESPONSE_SCHEMA, "reason", error_expr
    ).dropDuplicates(["request_id"])


class Landing:
    """Manages the landing folders under a raw root. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, raw_root: str):
        if not raw_root:
            raise ValueError("no raw folder is configured to land responses in")
        self.spark = spark
        self.documents_path = f"{raw_root}/{LANDED_FOLDER}"
        self.receipts_path = f"{raw_root}/api_receipts"
        self.dead_letters_path = f"{raw_root}/api_dead_letters"

    def land(self, responses: DataFrame) -> None:
        """Route each new call to the landing folder or the dead-letter table."""
        last_batch_id = self._last_batch()
        if last_batch_id:
            self._publish(last_batch_id)
        new_rows = datasets.filter_new_rows(
            to_receipts(responses), self.receipts_path, _CALL_KEY, range_from=responses
        )
        datasets.append(new_rows, f"{self.receipts_path}/batch={last_batch_id + 1}")
        self._publish(last_batch_id + 1)

    def reject(self, responses: DataFrame) -> None:
        """Append new rejected calls to the dead-letter table without landing any documents."""
        new_rows = datasets.filter_new_rows(
            to_dead_letters(responses),
            self.dead_letters_path,
            _CALL_KEY,
            range_from=responses,
        )
        datasets.append(new_rows, self.dead_letters_path)
        log.info("rejected calls and their errors are in %s", self.dead_letters_path)

    def documents(self) -> DataFrame:
        """Read the landed documents, parse their schema fields and join them to the originating calls."""
        digest = F.sha2("document", 256).alias("digest")
        accepted_calls = datasets.read(
            self.spark, self.receipts_path, RECEIPT_FIELDS
        ).filter("reason IS NULL")
        landed_docs = datasets.empty(self.spark, {"document": "string"})
        if folders.exists(self.spark, self.documents_path):
            landed_docs = self.spark.read.text(
                self.documents_path, lineSep="\n", recursiveFileLookup=True
            ).toDF("document")
        fields = {
            name: parse_as(F.expr(json_text.get_field_text("object", name)), dtype)
            for name, dtype in POSTAL.fields.items()
        }
        file_key = F.format_string(
            f"{POSTAL.raw_folder}/cep_data_%s.json", compact_text(F.col("fetched_at"))
        )
        return (
            landed_docs.selectExpr(
                "document",
                f"{evaluate_once_sql(json_text.parse_object('document'))} AS object",
            )
            .withColumns(fields)
            .select(*fields, "document", digest)
            .distinct()
            .join(accepted_calls.select("request_id", digest), "digest")
            .select("request_id", file_key.alias("file_key"), *fields, "document")
        )

    def dead_letters(self) -> DataFrame:
        """Return the rejected calls with their responses and rejection reasons."""
        return datasets.read(self.spark, self.dead_letters_path, DEAD_LETTER_FIELDS)

    def _last_batch(self) -> int:
        return max(
            map(
                int,
                folders.list_partition_values(self.spark, self.receipts_path, "batch"),
            ),
            default=0,
        )

    def _publish(self, batch_id: int) -> None:
        """Publish a batch. Documents are committed last, in one rename, and are immutable so bookmarks read them once."""
        batch_path = f"{self.documents_path}/batch={batch_id}"
        if folders.exists(self.spark, batch_path):
            return
        receipts = datasets.read(
            self.spark, f"{self.receipts_path}/batch={batch_id}", RECEIPT_FIELDS
        )
        documents = receipts.filter("reason IS NULL").select("document")
        staging_path = f"{self.documents_path}/_unpublished/{uuid4().hex}"
        run_concurrently(
            self.spark,
            lambda: documents.write.option(
                "maxRecordsPerFile", DOCUMENTS_PER_FILE
            ).text(staging_path),
            lambda: self.reject(
                receipts.filter("reason IS NOT NULL").select(*API_RESPONSE_SCHEMA)
            ),
        )
        folders.move(self.spark, staging_path, batch_path)
        log.info("landed %s", batch_path)


def land_api_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the logged responses into the raw root ``out_dir`` and return the landed documents."""
    landing_zone = Landing(
        spark, folders.work_folder(spark, "raw") if out_dir is None else out_dir
    )
    landing_zone.land(read_responses(spark, data_dir))
    return landing_zone.documents()


def api_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append rejected calls to the dead-letter table and return that table."""
    landing_zone = Landing(
        spark, folders.work_folder(spark, "raw") if out_dir is None else out_dir
    )
    landing_zone.reject(read_responses(spark, data_dir))
    return landing_zone.dead_letters().drop("error")
