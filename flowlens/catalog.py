"""Registry of built-in queries: functions that take a SparkSession and a data directory and return a DataFrame."""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERIES_BY_MODULE = {
    "graph.attribution": ["withdrawn_value_attribution"],
    "graph.clusters": ["counterparty_clusters"],
    "graph.funding": ["funding_origin"],
    "graph.rank": ["address_flow_rank"],
    "graph.reach": ["exchange_hop_distance", "withdrawal_trails"],
    "models.anomalies": ["flow_anomaly_detection"],
    "models.fee_spikes": ["fee_spike_forecast"],
    "models.inflow": ["exchange_inflow_forecast"],
    "models.regime_clusters": ["market_regime_clusters"],
    "models.regime_switching": ["regime_switching_model"],
    "models.returns": ["next_day_return_regression"],
    "models.wallets": ["exchange_wallet_classifier"],
    "operators.exchanges": ["exchange_addresses", "exchange_labels"],
    "operators.flows": ["exchange_flow_transfers"],
    "operators.prices": ["candles_decode", "candle_page_coverage"],
    "plans.analysis": ["series_features_export"],
    "plans.archive": ["raw_payload_archive"],
    "plans.corrections": ["network_sample_backfill", "label_change_restatement"],
    "plans.feeds": [
        "exchange_flows_daily",
        "price_history_daily",
        "network_sample_daily",
    ],
    "plans.incremental": [
        "flows_incremental_refresh",
        "flow_results_upsert",
        "price_history_upsert",
    ],
    "plans.ingestion": [
        "flow_results_ingest",
        "flow_result_extra_columns",
        "flow_files_load",
        "flow_files_validation",
        "blocks_decode",
        "block_response_quarantine",
    ],
    "plans.label_patterns": ["label_pattern_flows"],
    "plans.refresh": [
        "warehouse_build",
        "liquidity_analysis",
        "exploration_report",
        "full_refresh_resume",
    ],
    "plans.rollup": ["exchange_flow_rollup"],
    "plans.steps": [
        "normalize_addresses",
        "recent_successful_transfers",
        "exchange_side_transfers",
        "external_side_transfers",
        "daily_outflow",
        "daily_inflow",
        "merge_daily_flows",
        "dedup_daily_prices",
        "asof_noon_block",
        "lookup_block_details",
        "fact_flows",
        "fact_price",
        "fact_network",
        "day_calendar",
        "validate_table",
        "netflow",
        "coerce_numeric",
        "block_metrics",
        "rolling_volatility",
        "join_context",
        "view_row_count",
        "next_day_return",
        "rolling_fee_mean",
        "netflow_quantile",
        "netflow_regimes",
        "chronological",
        "preview",
    ],
    "plans.trace_store": ["trace_store_load"],
    "plans.warehouse": ["series_warehouse_build"],
    "reports.congestion": [
        "hourly_flow_congestion",
        "noon_sample_bias",
        "flows_by_fee_band",
    ],
    "reports.counterparties": [
        "whale_transfers",
        "top_counterparties",
        "flow_concentration",
        "depositor_retention",
        "withdrawal_redeposit_lag",
        "deposit_address_candidates",
    ],
    "reports.distributions": [
        "summary_statistics",
        "metric_histograms",
        "netflow_regime_means",
        "netflow_metric_pairs",
        "netflow_price_series",
    ],
    "reports.estimates": [
        "approx_daily_counterparties",
        "approx_rolling_counterparties",
        "approx_transfer_size_quantiles",
        "approx_heavy_addresses",
        "weighted_flow_sample",
    ],
    "reports.exchanges": [
        "trace_exclusion_audit",
        "flows_by_exchange_daily",
        "inter_exchange_matrix",
        "exchange_reserve_curve",
        "flows_point_in_time",
        "flows_usd_daily",
        "peak_outflow_24h",
    ],
    "reports.holders": ["holder_supply_daily", "deposit_cost_basis"],
    "reports.liquidity": [
        "health_check",
        "top_netflow_days",
        "netflow_correlations",
        "fee_spike_days",
    ],
    "reports.quality": ["accidental_label_flows", "close_revisions", "chain_stalls"],
    "reports.risk": ["price_risk_profile"],
    "reports.signals": [
        "feed_calendar_gaps",
        "netflow_lead_lag",
        "rolling_netflow_correlation",
        "price_move_event_study",
        "market_regime_positioning",
        "liquidity_stress_scores",
        "outflow_streaks",
    ],
    "streaming.blocks": [
        "stream_flow_block_fees",
        "stream_noon_blocks",
        "stream_block_congestion",
    ],
    "streaming.flows": [
        "stream_daily_flows",
        "stream_dedup_hourly_flows",
        "stream_outflow_alerts",
        "stream_deposit_sessions",
        "stream_wallet_balances",
    ],
    "streaming.prices": ["stream_latest_prices"],
}


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in query functions, keyed by name."""
    return {
        name: getattr(import_module(f"flowlens.{module}"), name)
        for module, names in _QUERIES_BY_MODULE.items()
        for name in names
    }
