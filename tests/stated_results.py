"""Reference queries for jobs whose entire output can be expressed in SQL."""

from armazem.catalog import sql as catalog_sql
from armazem.governance import sql as governance_sql
from armazem.jobs import sql as jobs_sql
from armazem.ml import sql as ml_sql
from armazem.monitoring import sql as monitoring_sql
from armazem.plans import sql as plans_sql
from armazem.quality import sql as quality_sql
from armazem.sources import sql as sources_sql
from armazem.streaming import sql as streaming_sql

EXPECTED_SQL_BY_JOB = {
    "evolve_sales_schema": catalog_sql.EVOLVED_SALES_SQL,
    "catalog_processed_tables": catalog_sql.PROCESSED_COLUMNS_SQL,
    "discover_partitions": catalog_sql.DISCOVERED_PARTITIONS_SQL,
    "catalog_raw_tables": catalog_sql.RAW_COLUMNS_SQL,
    "save_report_results": catalog_sql.SAVED_PURCHASES_SQL,
    "trace_revenue_lineage": governance_sql.REVENUE_BY_FILE_SQL,
    "consolidate_sources": jobs_sql.CONSOLIDATED_RECORDS_SQL,
    "replay_quarantined_sales": jobs_sql.REPLAYED_LINES_SQL,
    "run_end_to_end": jobs_sql.LAKE_OVERVIEW_SQL,
    "api_dead_letters": jobs_sql.DEAD_LETTERS_SQL,
    "customer_address_history": jobs_sql.ADDRESS_HISTORY_SQL,
    "refresh_monthly_revenue": jobs_sql.REFRESHED_MONTHS_SQL,
    "build_sales_mart": jobs_sql.SALES_MART_SQL,
    "expire_old_partitions": jobs_sql.RETAINED_SALES_SQL,
    "upsert_sales": jobs_sql.CURRENT_SALES_SQL,
    "upsert_customers": jobs_sql.CURRENT_CUSTOMERS_SQL,
    "back_up_tables": jobs_sql.BACKED_UP_MONTHS_SQL,
    "customer_feature_store": ml_sql.CUSTOMER_FEATURES,
    "api_hourly_metrics": monitoring_sql.HOURLY_CALLS,
    "api_failure_alerts": monitoring_sql.FAILURE_BURSTS,
    "api_retry_queue": monitoring_sql.UNRESOLVED_FAILURES,
    "last_run_metadata": monitoring_sql.LATEST_METADATA,
    "reconcile_run_metadata": monitoring_sql.RECONCILIATION_FINDINGS,
    "run_volume_anomalies": monitoring_sql.VOLUME_ANOMALIES,
    "recent_job_runs": monitoring_sql.LATEST_RUNS,
    "long_run_alerts": monitoring_sql.SLOW_RUNS,
    "failed_run_alerts": monitoring_sql.FAILURES_WITH_RECOVERY,
    "job_usage_by_day": monitoring_sql.DAILY_USAGE,
    "resolve_retry_chains": monitoring_sql.RETRY_CHAINS,
    "missed_run_alerts": monitoring_sql.SCHEDULE_GAPS,
    "run_error_summary": monitoring_sql.ERROR_CAUSES,
    "raw_storage_by_day": monitoring_sql.RAW_GROWTH,
    "sales_with_customer": plans_sql.SALES_WITH_CUSTOMER,
    "customers_by_state": plans_sql.CUSTOMERS_BY_STATE,
    "top_customers": plans_sql.TOP_CUSTOMERS,
    "customer_spend": plans_sql.CUSTOMER_SPEND,
    "revenue_by_region": plans_sql.REVENUE_BY_REGION,
    "list_cep_snapshots": plans_sql.SNAPSHOT_LISTING,
    "sales_with_location": plans_sql.SALES_WITH_LOCATION,
    "latest_cep_snapshot": plans_sql.LATEST_SNAPSHOTS,
    "cep_change_log": plans_sql.LOCATION_CHANGES,
    "sales_with_latest_location": plans_sql.SALES_WITH_LATEST_LOCATION,
    "sales_with_location_as_of": plans_sql.SALES_WITH_LOCATION_AS_OF,
    "top_products_by_state": plans_sql.TOP_PRODUCTS_BY_STATE,
    "cep_fetch_backlog": plans_sql.UNFETCHED_POSTAL_CODES,
    "sales_by_product": plans_sql.SALES_BY_PRODUCT,
    "sales_by_cep": plans_sql.SALES_BY_CEP,
    "sales_by_month": plans_sql.SALES_BY_MONTH,
    "unified_source_view": plans_sql.UNIFIED_SOURCES,
    "sale_value_anomalies": quality_sql.AMOUNT_OUTLIERS,
    "daily_revenue_anomalies": quality_sql.DAILY_REVENUE_OUTLIERS,
    "customer_address_mismatches": quality_sql.ADDRESS_MISMATCHES,
    "customer_identity_groups": quality_sql.IDENTITY_GROUPS,
    "profile_columns": quality_sql.COLUMN_PROFILES,
    "quarantine_bad_records": quality_sql.BAD_RECORDS,
    "api_schema_drift": quality_sql.SCHEMA_DRIFT,
    "find_duplicate_uploads": quality_sql.DUPLICATE_UPLOADS,
    "quality_rule_report": quality_sql.RULE_RESULTS,
    "quality_gate_sales": quality_sql.GATED_SALES,
    "read_vendas_csv": sources_sql.SALES_IN_FILES,
    "read_clientes_json": sources_sql.CUSTOMERS_IN_FILES,
    "read_cep_json": sources_sql.POSTAL_DOCUMENTS_IN_FILES,
    "stream_land_api_responses": streaming_sql.ROUTED_CALLS,
    "stream_api_failure_alerts": streaming_sql.SLIDING_FAILURE_ALERTS,
    "stream_api_outages": streaming_sql.OUTAGE_SESSIONS,
    "stream_upsert_cep": streaming_sql.POSTAL_LOOKUP,
    "stream_match_fresh_lookups": streaming_sql.FRESH_LOOKUPS,
    "stream_daily_product_revenue": streaming_sql.ON_TIME_DAILY_TOTALS,
    "stream_dedup_sales": streaming_sql.DISTINCT_SALES,
    "stream_enrich_sales": streaming_sql.ENRICHED_SALES,
    "stream_customer_totals": streaming_sql.CORRECTED_CUSTOMER_TOTALS,
    "stream_hourly_uploads": streaming_sql.HOURLY_UPLOADS,
}
