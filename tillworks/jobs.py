"""Registry of the jobs available from the command line.

A job is a function that takes a SparkSession and an input directory and returns a DataFrame. Jobs that write output
also take a ``warehouse``, which defaults to a scratch warehouse. All other parameters are keyword-only.
"""

from tillworks.incremental import change_feed, daily_merge, late_rows, segment_feed
from tillworks.ingest import in_place, landing, lineage, loading, profiling, setup
from tillworks.learning import (
    clusters,
    forecast,
    late_delivery,
    lifetime_value,
    repeat_purchase,
    review_text,
)
from tillworks.marts import (
    approximate,
    campaigns,
    customer_mart,
    customers,
    delivery,
    items,
    rfm,
    sales,
    snapshots,
    star,
)
from tillworks.plans import daily, gate, models, repair
from tillworks.quality import audits, distribution, reconciliation, suites
from tillworks.staging import facts, orders
from tillworks.streaming import live_rfm, order_feed, payments

_ALL_JOBS = (
    in_place.query_files_in_place,
    in_place.lake_external_tables,
    in_place.archive_order_history,
    landing.land_datasets,
    landing.landing_null_rates,
    loading.load_rejects,
    loading.load_orders_full_refresh,
    loading.load_orders_typed,
    loading.load_reviews_multiline,
    loading.load_all_datasets,
    lineage.file_lineage,
    profiling.landing_file_sizes,
    profiling.schema_drift,
    profiling.catalog_column_types,
    setup.warehouse_setup,
    facts.order_facts,
    facts.order_address_at_purchase,
    orders.clean_orders,
    orders.clean_customers,
    orders.order_payments,
    orders.stg_orders,
    orders.delivered_orders,
    orders.order_value_tiers,
    approximate.approx_state_month_sales,
    approximate.approx_active_customers,
    approximate.approx_rfm_scores,
    customer_mart.mart_sales_analytics,
    campaigns.campaign_priority_list,
    campaigns.segment_summary,
    campaigns.top_customers_per_state,
    customers.cohort_retention,
    customers.repeat_purchase_gaps,
    customers.revenue_concentration,
    customers.customer_identity_groups,
    delivery.delivery_performance,
    delivery.order_funnel,
    delivery.open_order_backlog,
    delivery.review_scores_by_delivery,
    items.sales_by_category_month,
    items.sales_by_seller_month,
    items.frequent_category_sets,
    rfm.rfm_values,
    rfm.rfm_scores,
    rfm.rfm_segments,
    rfm.rfm_per_person,
    sales.sales_by_state_month,
    sales.sales_rollup,
    sales.daily_revenue_trend,
    sales.state_month_growth,
    sales.payment_mix,
    sales.unusual_order_values,
    snapshots.segment_migration,
    snapshots.segment_monthly_history,
    star.sales_star_schema,
    audits.raw_table_audit,
    audits.daily_load_volumes,
    audits.orphan_keys,
    audits.repeated_keys,
    audits.order_time_checks,
    reconciliation.revenue_reconciliation,
    reconciliation.order_payment_gaps,
    distribution.distribution_skew,
    distribution.approx_hot_keys,
    suites.source_tests,
    suites.staging_tests,
    suites.mart_tests,
    suites.grain_tests,
    suites.quarantine_staged_orders,
    daily.daily_sales_run,
    daily.exports_to_mart,
    gate.data_test_gate,
    repair.repair_and_publish,
    models.apply_tier_thresholds,
    models.model_documentation,
    change_feed.orders_upsert,
    change_feed.order_status_history,
    late_rows.incremental_stg_orders,
    late_rows.incremental_state_month,
    segment_feed.segment_change_feed,
    daily_merge.incremental_daily_run,
    live_rfm.stream_rfm_values,
    order_feed.stream_order_state,
    order_feed.stream_status_counts,
    order_feed.stream_overdue_orders,
    payments.stream_payment_load,
    payments.stream_state_revenue,
    payments.stream_order_payment_match,
    clusters.rfm_clusters,
    forecast.state_revenue_forecast,
    lifetime_value.customer_lifetime_value,
    repeat_purchase.repeat_purchase_model,
    late_delivery.late_delivery_model,
    review_text.review_text_model,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
