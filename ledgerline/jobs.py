"""Every job by name, for the command line and schedulers.

Each entry takes (spark, data_dir), where data_dir holds sales_feed.parquet,
order_cells.parquet and rule_catalog.parquet, and returns a DataFrame.
"""

from __future__ import annotations

from ledgerline.plans import feed, incremental, orders, rules, sales, wide_column
from ledgerline.streaming import jobs as streaming

JOBS = {
    # rules
    "sales_rule_totals": rules.sales_rule_totals,
    "rules_from_catalog": rules.rules_from_catalog,
    "rules_apply_all": rules.rules_apply_all,
    "rules_before_after": rules.rules_before_after,
    "render_records": rules.render_records,
    "rule_hit_counts": rules.rule_hit_counts,
    "rule_set_version_diff": rules.rule_set_version_diff,
    "rule_what_if_totals": rules.rule_what_if_totals,
    "rule_catalog_check": rules.rule_catalog_check,
    "rules_to_fixpoint": rules.rules_to_fixpoint,
    "rule_firing_trace": rules.rule_firing_trace,
    "rule_overlaps": rules.rule_overlaps,
    "rules_by_order_date": rules.rules_by_order_date,
    "rules_over_groups": rules.rules_over_groups,
    # feed
    "feed_parse_raw": feed.feed_parse_raw,
    "feed_parse_typed": feed.feed_parse_typed,
    "feed_line_quarantine": feed.feed_line_quarantine,
    "feed_dedup_messages": feed.feed_dedup_messages,
    "feed_file_audit": feed.feed_file_audit,
    "late_messages": feed.late_messages,
    "revenue_consistency_check": feed.revenue_consistency_check,
    "country_name_variants": feed.country_name_variants,
    "quarantine_reasons_by_file": feed.quarantine_reasons_by_file,
    "sales_clean_records": feed.sales_clean_records,
    # sales analytics
    "channel_amount_records": sales.channel_amount_records,
    "grouped_amount_all_countries": sales.grouped_amount_all_countries,
    "sales_item_pivot": sales.sales_item_pivot,
    "item_pivot_all_countries": sales.item_pivot_all_countries,
    "pivot_explicit_items": sales.pivot_explicit_items,
    "sales_amount_history": sales.sales_amount_history,
    "amount_history_all_countries": sales.amount_history_all_countries,
    "sales_measure_history": sales.sales_measure_history,
    "measure_history_all_countries": sales.measure_history_all_countries,
    "measure_deltas": sales.measure_deltas,
    "amount_year_over_year": sales.amount_year_over_year,
    "amount_rollup": sales.amount_rollup,
    "amount_forecast_next_year": sales.amount_forecast_next_year,
    "approx_amount_quantiles": sales.approx_amount_quantiles,
    # orders
    "order_current_state": orders.order_current_state,
    "order_correction_log": orders.order_correction_log,
    "item_margin_by_year": orders.item_margin_by_year,
    "top_items_by_country": orders.top_items_by_country,
    "monthly_revenue_by_region": orders.monthly_revenue_by_region,
    "ship_delay_by_priority": orders.ship_delay_by_priority,
    "sample_orders": orders.sample_orders,
    "approx_distinct_orders_by_country": orders.approx_distinct_orders_by_country,
    "approx_heavy_countries": orders.approx_heavy_countries,
    "orders_to_wide_column": orders.orders_to_wide_column,
    "order_state_as_of": orders.order_state_as_of,
    "open_orders_by_day": orders.open_orders_by_day,
    "revenue_development": orders.revenue_development,
    # wide-column store
    "wide_column_latest_cells": wide_column.wide_column_latest_cells,
    "wide_column_rows": wide_column.wide_column_rows,
    "wide_column_cell_history": wide_column.wide_column_cell_history,
    "wide_column_as_of": wide_column.wide_column_as_of,
    "wide_column_to_records": wide_column.wide_column_to_records,
    "wide_column_rule_totals": wide_column.wide_column_rule_totals,
    "wide_column_export": wide_column.wide_column_export,
    "wide_column_export_incremental": wide_column.wide_column_export_incremental,
    "wide_column_deleted_rows": wide_column.wide_column_deleted_rows,
    "wide_column_decode_check": wide_column.wide_column_decode_check,
    "wide_column_export_changes": wide_column.wide_column_export_changes,
    # incremental and streaming (run to the end of the available input)
    "feed_load_incremental": incremental.feed_load_incremental,
    "order_merge_incremental": incremental.order_merge_incremental,
    "quarantine_replay": incremental.quarantine_replay,
    "stream_parse_quarantine": streaming.stream_parse_quarantine,
    "stream_order_upsert": streaming.stream_order_upsert,
    "stream_rule_totals": streaming.stream_rule_totals,
    "stream_amount_by_year": streaming.stream_amount_by_year,
    "stream_item_pivot": streaming.stream_item_pivot,
    "stream_hourly_amount_watermark": streaming.stream_hourly_amount_watermark,
    "stream_late_message_alerts": streaming.stream_late_message_alerts,
    "stream_cells_latest": streaming.stream_cells_latest,
    "stream_file_audit": streaming.stream_file_audit,
}
