"""Registry of reports and jobs runnable by name. Each takes a SparkSession and a directory and returns a DataFrame."""

from armazem.catalog.evolution import evolve_sales_schema
from armazem.catalog.partitions import discover_partitions
from armazem.catalog.processed import catalog_processed_tables
from armazem.catalog.raw import catalog_raw_tables
from armazem.catalog.results import save_report_results
from armazem.governance.lineage import trace_revenue_lineage
from armazem.governance.masking import masked_customer_export
from armazem.jobs.backup import back_up_tables
from armazem.jobs.consolidation import consolidate_sources, query_undeclared_fields
from armazem.jobs.end_to_end import run_end_to_end
from armazem.jobs.landing import api_dead_letters, land_api_responses
from armazem.jobs.marts import (
    build_sales_mart,
    customer_address_history,
    refresh_monthly_revenue,
)
from armazem.jobs.recovery import replay_quarantined_sales
from armazem.jobs.upkeep import compact_landing_files, expire_old_partitions
from armazem.jobs.upserts import upsert_customers, upsert_sales
from armazem.ml.demand import forecast_product_demand
from armazem.ml.features import customer_feature_store
from armazem.ml.recommendations import recommend_products
from armazem.ml.repurchase import predict_repurchase
from armazem.ml.segments import segment_customers
from armazem.ml.unusual_sales import score_unusual_sales
from armazem.monitoring.api import (
    api_failure_alerts,
    api_hourly_metrics,
    api_retry_queue,
)
from armazem.monitoring.metadata import (
    last_run_metadata,
    reconcile_run_metadata,
    run_volume_anomalies,
)
from armazem.monitoring.runs import (
    failed_run_alerts,
    job_usage_by_day,
    long_run_alerts,
    missed_run_alerts,
    recent_job_runs,
    resolve_retry_chains,
    run_error_summary,
)
from armazem.monitoring.storage import raw_storage_by_day
from armazem.plans.customers import (
    customer_spend,
    customers_by_state,
    revenue_by_region,
    sales_with_customer,
    top_customers,
)
from armazem.plans.locations import (
    cep_change_log,
    cep_fetch_backlog,
    latest_cep_snapshot,
    list_cep_snapshots,
    sales_with_latest_location,
    sales_with_location,
    sales_with_location_as_of,
    top_products_by_state,
)
from armazem.plans.sales import (
    preview_sales,
    sales_by_cep,
    sales_by_month,
    sales_by_product,
)
from armazem.plans.unified import unified_source_view
from armazem.quality.anomalies import (
    customer_address_mismatches,
    daily_revenue_anomalies,
    sale_value_anomalies,
)
from armazem.quality.identity import customer_identity_groups
from armazem.quality.profiles import (
    approx_frequent_values,
    approx_monthly_buyers,
    approx_profile_columns,
    approx_value_quantiles,
    profile_columns,
)
from armazem.quality.raw_input import (
    api_schema_drift,
    find_duplicate_uploads,
    quarantine_bad_records,
)
from armazem.quality.rules import quality_gate_sales, quality_rule_report
from armazem.quality.suggestions import suggest_quality_rules, validate_new_uploads
from armazem.sources.readers import read_cep_json, read_clientes_json, read_vendas_csv
from armazem.streaming.api import (
    stream_api_failure_alerts,
    stream_api_outages,
    stream_land_api_responses,
)
from armazem.streaming.postal import stream_match_fresh_lookups, stream_upsert_cep
from armazem.streaming.sales import (
    stream_customer_totals,
    stream_daily_product_revenue,
    stream_dedup_sales,
    stream_enrich_sales,
    stream_hourly_uploads,
)

JOBS_BY_AREA = {
    "jobs": [
        consolidate_sources,
        query_undeclared_fields,
        replay_quarantined_sales,
        run_end_to_end,
        land_api_responses,
        api_dead_letters,
        customer_address_history,
        refresh_monthly_revenue,
        build_sales_mart,
        expire_old_partitions,
        compact_landing_files,
        upsert_sales,
        upsert_customers,
        back_up_tables,
    ],
    "sources": [
        read_vendas_csv,
        read_clientes_json,
        read_cep_json,
    ],
    "catalog": [
        evolve_sales_schema,
        catalog_processed_tables,
        discover_partitions,
        catalog_raw_tables,
        save_report_results,
    ],
    "plans": [
        sales_with_customer,
        customers_by_state,
        top_customers,
        customer_spend,
        revenue_by_region,
        list_cep_snapshots,
        sales_with_location,
        latest_cep_snapshot,
        cep_change_log,
        sales_with_latest_location,
        sales_with_location_as_of,
        top_products_by_state,
        cep_fetch_backlog,
        preview_sales,
        sales_by_product,
        sales_by_cep,
        sales_by_month,
        unified_source_view,
    ],
    "quality": [
        sale_value_anomalies,
        daily_revenue_anomalies,
        customer_address_mismatches,
        customer_identity_groups,
        profile_columns,
        approx_profile_columns,
        approx_monthly_buyers,
        approx_value_quantiles,
        approx_frequent_values,
        quarantine_bad_records,
        api_schema_drift,
        find_duplicate_uploads,
        quality_rule_report,
        quality_gate_sales,
        suggest_quality_rules,
        validate_new_uploads,
    ],
    "monitoring": [
        api_hourly_metrics,
        api_failure_alerts,
        api_retry_queue,
        last_run_metadata,
        reconcile_run_metadata,
        run_volume_anomalies,
        recent_job_runs,
        long_run_alerts,
        failed_run_alerts,
        job_usage_by_day,
        resolve_retry_chains,
        missed_run_alerts,
        run_error_summary,
        raw_storage_by_day,
    ],
    "governance": [
        trace_revenue_lineage,
        masked_customer_export,
    ],
    "streaming": [
        stream_land_api_responses,
        stream_api_failure_alerts,
        stream_api_outages,
        stream_upsert_cep,
        stream_match_fresh_lookups,
        stream_daily_product_revenue,
        stream_dedup_sales,
        stream_enrich_sales,
        stream_customer_totals,
        stream_hourly_uploads,
    ],
    "ml": [
        forecast_product_demand,
        customer_feature_store,
        recommend_products,
        predict_repurchase,
        segment_customers,
        score_unusual_sales,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
