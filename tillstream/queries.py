"""Registry of named queries. Each takes `(spark, data_dir)` and returns a DataFrame."""

from importlib.resources import files

from tillstream.plans.customers.spend import (
    customer_orders_decode,
    customer_sliding_totals,
    customer_tumbling_totals,
    live_broker_subscription,
)
from tillstream.plans.delivery.incidents import replay_incidents
from tillstream.plans.delivery.lag import consumer_lag
from tillstream.plans.delivery.latency import (
    hop_latency,
    hop_latency_percentiles,
    ingest_run_workload,
)
from tillstream.plans.delivery.offsets import (
    bridge_backlog,
    flush_log,
    offset_gaps,
    partition_disorder,
)
from tillstream.plans.delivery.partitions import partition_key_spread
from tillstream.plans.demand.forecast import item_demand_forecast
from tillstream.plans.demand.items import item_spikes, top_items_by_store
from tillstream.plans.dimensions.audit import (
    order_total_check,
    stale_dimension_impact,
    unknown_dimension_keys,
)
from tillstream.plans.dimensions.backfill import enriched_lines_backfill
from tillstream.plans.dimensions.enrichment import (
    enriched_lines_refreshed_stores,
    gold_enriched_order_lines,
)
from tillstream.plans.dimensions.tables import dim_stores_upsert
from tillstream.plans.duplicates.audit import (
    duplicate_attribution,
    duplicate_counts_by_window,
    duplicate_fates,
)
from tillstream.plans.duplicates.removal import (
    dedup_bridge_replays,
    orders_missing_from_silver,
    silver_orders_dedup,
)
from tillstream.plans.duplicates.trace import order_trace
from tillstream.plans.ingest.avro_orders import avro_orders_ingest
from tillstream.plans.ingest.bridge import bridge_topics_to_landing
from tillstream.plans.ingest.bronze import (
    bronze_orders_ingest,
    bronze_payments_ingest,
    direct_topic_bronze,
    landing_quarantine,
)
from tillstream.plans.ingest.catch_up import (
    backlog_catch_up,
    takeover_starting_offsets,
    topic_resume_from_commits,
)
from tillstream.plans.ingest.daily_load import daily_batch_load
from tillstream.plans.ingest.drift import schema_drift_report
from tillstream.plans.ingest.routes import direct_vs_bridge_comparison
from tillstream.plans.lab.counts import lab_dedup_count, lab_running_count
from tillstream.plans.lab.dedup import dedup_key_and_time, dedup_with_expiry
from tillstream.plans.lab.feed import lab_land_batches
from tillstream.plans.lab.windows import (
    lab_pass_report,
    lab_sliding_totals,
    lab_tumbling_totals,
    lab_tumbling_vs_sliding,
)
from tillstream.plans.lateness.delay_choice import (
    bridge_delay_effect,
    late_cutoff_delay_tradeoff,
    lateness_percentiles,
    recommended_cutoff_delay,
)
from tillstream.plans.lateness.evidence import (
    late_classification,
    late_cutoff_history,
    window_closing_passes,
)
from tillstream.plans.lateness.recovery import (
    corrected_daily_revenue,
    late_order_capture,
)
from tillstream.plans.lateness.state_size import (
    join_state_retention,
    state_growth_monitor,
    window_state_size,
)
from tillstream.plans.medallion.chain import landing_to_gold
from tillstream.plans.medallion.named_tables import named_tables_verification
from tillstream.plans.medallion.outage import outage_catch_up_to_gold
from tillstream.plans.medallion.scheduled import (
    scheduled_ingest_runs,
    silver_order_lines,
)
from tillstream.plans.medallion.upkeep import table_compaction_retention
from tillstream.plans.payments.correction import unpaid_list_correction
from tillstream.plans.payments.early_alerts import early_unpaid_alerts
from tillstream.plans.payments.failures import (
    failed_payment_alerts,
    payment_failures_by_method,
)
from tillstream.plans.payments.history import (
    alert_horizon_tradeoff,
    payment_delay_percentiles,
    payment_reconciliation,
    unpaid_order_reasons,
    unpaid_rate_by_store,
)
from tillstream.plans.payments.matching import (
    gold_unpaid_orders,
    paid_order_matches,
    paid_orders_once,
)
from tillstream.plans.payments.risk import unpaid_risk_model
from tillstream.plans.payments.status import order_status_upsert
from tillstream.plans.revenue.breakdowns import (
    approx_orders_per_category,
    channel_method_mix,
    region_category_revenue,
)
from tillstream.plans.revenue.drilldown import (
    burst_split_peaks,
    order_window_membership,
    store_period_orders,
)
from tillstream.plans.revenue.reconciliation import (
    reconcile_sliding_tumbling,
    reconcile_tumbling_direct,
    reprocess_from_scratch,
)
from tillstream.plans.revenue.store_windows import (
    gold_store_revenue_sliding,
    gold_store_revenue_tumbling,
    live_store_revenue,
    store_revenue_hourly_rollup,
)

QUERIES = {
    query.__name__: query
    for query in (
        customer_orders_decode,
        customer_tumbling_totals,
        customer_sliding_totals,
        live_broker_subscription,
        replay_incidents,
        consumer_lag,
        hop_latency,
        hop_latency_percentiles,
        ingest_run_workload,
        flush_log,
        offset_gaps,
        partition_disorder,
        partition_key_spread,
        bridge_backlog,
        item_demand_forecast,
        item_spikes,
        top_items_by_store,
        unknown_dimension_keys,
        stale_dimension_impact,
        order_total_check,
        gold_enriched_order_lines,
        enriched_lines_refreshed_stores,
        dim_stores_upsert,
        duplicate_counts_by_window,
        duplicate_attribution,
        duplicate_fates,
        silver_orders_dedup,
        orders_missing_from_silver,
        dedup_bridge_replays,
        avro_orders_ingest,
        bridge_topics_to_landing,
        bronze_orders_ingest,
        bronze_payments_ingest,
        landing_quarantine,
        direct_topic_bronze,
        topic_resume_from_commits,
        backlog_catch_up,
        daily_batch_load,
        schema_drift_report,
        direct_vs_bridge_comparison,
        lab_running_count,
        lab_dedup_count,
        dedup_key_and_time,
        dedup_with_expiry,
        lab_land_batches,
        lab_tumbling_totals,
        lab_sliding_totals,
        lab_tumbling_vs_sliding,
        lab_pass_report,
        late_classification,
        late_cutoff_history,
        window_closing_passes,
        late_cutoff_delay_tradeoff,
        recommended_cutoff_delay,
        bridge_delay_effect,
        lateness_percentiles,
        late_order_capture,
        corrected_daily_revenue,
        window_state_size,
        join_state_retention,
        state_growth_monitor,
        landing_to_gold,
        silver_order_lines,
        scheduled_ingest_runs,
        early_unpaid_alerts,
        failed_payment_alerts,
        payment_failures_by_method,
        unpaid_order_reasons,
        unpaid_rate_by_store,
        alert_horizon_tradeoff,
        payment_delay_percentiles,
        payment_reconciliation,
        gold_unpaid_orders,
        paid_orders_once,
        paid_order_matches,
        unpaid_risk_model,
        order_status_upsert,
        region_category_revenue,
        approx_orders_per_category,
        channel_method_mix,
        store_period_orders,
        order_window_membership,
        burst_split_peaks,
        reconcile_tumbling_direct,
        reconcile_sliding_tumbling,
        reprocess_from_scratch,
        gold_store_revenue_tumbling,
        gold_store_revenue_sliding,
        store_revenue_hourly_rollup,
        live_store_revenue,
        enriched_lines_backfill,
        order_trace,
        named_tables_verification,
        outage_catch_up_to_gold,
        table_compaction_retention,
        unpaid_list_correction,
        takeover_starting_offsets,
    )
}


def load_sql_statements() -> dict[str, str]:
    """Load the DuckDB statements from each plan package's `sql` directory, keyed by file stem."""
    sql_dirs = (package / "sql" for package in files("tillstream.plans").iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
