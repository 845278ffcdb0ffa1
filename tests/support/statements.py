"""Mapping from each job to the SQL query that defines its expected result."""

from ringlake.analytics import (
    alerts,
    billing,
    capacity,
    identity,
    mobility,
    network,
    quality,
    subscribers,
)
from ringlake.analytics import expected_sql as analytics_sql
from ringlake.changelog import capture, history, mirror, reconcile
from ringlake.changelog import expected_sql as changelog_sql
from ringlake.messages import audits
from ringlake.messages import expected_sql as messages_sql
from ringlake.plans import balance, bronze, daily, end_to_end, erasure, gold, silver
from ringlake.plans import expected_sql as plans_sql
from ringlake.streaming import accounts, bills, consumers, sessions, towers, traffic
from ringlake.streaming import expected_sql as streaming_sql

EXPECTED_SQL = {
    audits.call_message_quarantine: messages_sql.CALL_MESSAGE_QUARANTINE,
    audits.change_message_quarantine: messages_sql.CHANGE_MESSAGE_QUARANTINE,
    audits.change_envelope_fields: messages_sql.CHANGE_ENVELOPE_FIELDS,
    audits.recover_dropped_deletes: messages_sql.RECOVER_DROPPED_DELETES,
    audits.bill_amount_decode: messages_sql.BILL_AMOUNT_DECODE,
    audits.payload_field_profile: messages_sql.PAYLOAD_FIELD_PROFILE,
    audits.feed_outcomes_daily: messages_sql.FEED_OUTCOMES_DAILY,
    capture.capture_source_changes: changelog_sql.CAPTURE_SOURCE_CHANGES,
    history.subscribers_latest_state: changelog_sql.SUBSCRIBERS_LATEST_STATE,
    history.subscriber_history: changelog_sql.SUBSCRIBER_HISTORY,
    history.compact_billing_log: changelog_sql.COMPACT_BILLING_LOG,
    history.subscriber_field_changes: changelog_sql.SUBSCRIBER_FIELD_CHANGES,
    mirror.merge_subscriber_changes: changelog_sql.MERGE_SUBSCRIBER_CHANGES,
    mirror.repair_replicas_from_dumps: changelog_sql.REPAIR_REPLICAS_FROM_DUMPS,
    reconcile.reconcile_subscribers_with_source: changelog_sql.RECONCILE_SUBSCRIBERS_WITH_SOURCE,
    reconcile.reconcile_bills_with_source: changelog_sql.RECONCILE_BILLS_WITH_SOURCE,
    reconcile.reconcile_towers_with_source: changelog_sql.RECONCILE_TOWERS_WITH_SOURCE,
    reconcile.reconcile_billing_totals: changelog_sql.RECONCILE_BILLING_TOTALS,
    bronze.move_hot_to_warm_bronze: plans_sql.MOVE_HOT_TO_WARM_BRONZE,
    bronze.dedupe_calls: plans_sql.DEDUPE_CALLS,
    daily.daily_warm_run: plans_sql.DAILY_WARM_RUN,
    balance.warm_layer_balance: plans_sql.WARM_LAYER_BALANCE,
    end_to_end.call_topic_to_gold: plans_sql.CALL_TOPIC_TO_GOLD,
    end_to_end.run_all_feeds_to_gold: plans_sql.RUN_ALL_FEEDS_TO_GOLD,
    erasure.erase_deleted_subscribers: plans_sql.ERASE_DELETED_SUBSCRIBERS,
    gold.gold_hourly: plans_sql.GOLD_HOURLY,
    gold.gold_hourly_backfill: plans_sql.GOLD_HOURLY_BACKFILL,
    gold.gold_late_arrival_refresh: plans_sql.GOLD_LATE_ARRIVAL_REFRESH,
    silver.daily_silver_load: plans_sql.DAILY_SILVER_LOAD,
    silver.silver_enrich_latest: plans_sql.SILVER_ENRICH_LATEST,
    silver.silver_enrich_as_of: plans_sql.SILVER_ENRICH_AS_OF,
    silver.silver_rejected_calls: plans_sql.SILVER_REJECTED_CALLS,
    accounts.stream_alert_usage_burst: streaming_sql.STREAM_ALERT_USAGE_BURST,
    accounts.stream_alert_barred_calls: streaming_sql.STREAM_ALERT_BARRED_CALLS,
    bills.stream_current_bills: streaming_sql.STREAM_CURRENT_BILLS,
    bills.stream_outstanding_balance: streaming_sql.STREAM_OUTSTANDING_BALANCE,
    bills.stream_bill_status_history: streaming_sql.STREAM_BILL_STATUS_HISTORY,
    bills.stream_alert_new_bill: streaming_sql.STREAM_ALERT_NEW_BILL,
    consumers.stream_calls_to_hot_bronze: streaming_sql.STREAM_CALLS_TO_HOT_BRONZE,
    consumers.stream_subscriber_changes_to_log: streaming_sql.STREAM_SUBSCRIBER_CHANGES_TO_LOG,
    consumers.stream_bill_changes_to_log: streaming_sql.STREAM_BILL_CHANGES_TO_LOG,
    consumers.stream_tower_changes_to_log: streaming_sql.STREAM_TOWER_CHANGES_TO_LOG,
    consumers.replay_quarantined_bills: streaming_sql.REPLAY_QUARANTINED_BILLS,
    sessions.stream_subscriber_sessions: streaming_sql.STREAM_SUBSCRIBER_SESSIONS,
    towers.stream_closed_hour_counts: streaming_sql.STREAM_CLOSED_HOUR_COUNTS,
    towers.stream_alert_tower_spike: streaming_sql.STREAM_ALERT_TOWER_SPIKE,
    towers.stream_alert_tower_silence: streaming_sql.STREAM_ALERT_TOWER_SILENCE,
    traffic.stream_gold_exact: streaming_sql.STREAM_GOLD_EXACT,
    traffic.stream_dedupe_calls: streaming_sql.STREAM_DEDUPE_CALLS,
    traffic.stream_region_sliding_load: streaming_sql.STREAM_REGION_SLIDING_LOAD,
    alerts.alert_network: analytics_sql.ALERT_NETWORK,
    alerts.alert_billing: analytics_sql.ALERT_BILLING,
    alerts.alert_double_billing: analytics_sql.ALERT_DOUBLE_BILLING,
    alerts.alert_cloned_line: analytics_sql.ALERT_CLONED_LINE,
    billing.billing_summary: analytics_sql.BILLING_SUMMARY,
    billing.monthly_revenue: analytics_sql.MONTHLY_REVENUE,
    billing.receivables_aging: analytics_sql.RECEIVABLES_AGING,
    billing.bill_payment_delay: analytics_sql.BILL_PAYMENT_DELAY,
    billing.bill_period_usage: analytics_sql.BILL_PERIOD_USAGE,
    capacity.tower_utilization: analytics_sql.TOWER_UTILIZATION,
    capacity.region_utilization: analytics_sql.REGION_UTILIZATION,
    capacity.tower_busy_hour: analytics_sql.TOWER_BUSY_HOUR,
    capacity.tower_peak_concurrency: analytics_sql.TOWER_PEAK_CONCURRENCY,
    capacity.tower_hourly_carried_load: analytics_sql.TOWER_HOURLY_CARRIED_LOAD,
    capacity.tower_overload_episodes: analytics_sql.TOWER_OVERLOAD_EPISODES,
    identity.linked_accounts: analytics_sql.LINKED_ACCOUNTS,
    mobility.tower_transitions: analytics_sql.TOWER_TRANSITIONS,
    mobility.tower_flow_rank: analytics_sql.TOWER_FLOW_RANK,
    mobility.tower_mobility_zones: analytics_sql.TOWER_MOBILITY_ZONES,
    mobility.roaming_matrix: analytics_sql.ROAMING_MATRIX,
    network.net_perf_daily: analytics_sql.NET_PERF_DAILY,
    network.net_perf_rollup: analytics_sql.NET_PERF_ROLLUP,
    network.region_weekly_pattern: analytics_sql.REGION_WEEKLY_PATTERN,
    network.region_week_over_week: analytics_sql.REGION_WEEK_OVER_WEEK,
    network.call_duration_histogram: analytics_sql.CALL_DURATION_HISTOGRAM,
    network.top_towers_per_region: analytics_sql.TOP_TOWERS_PER_REGION,
    quality.call_quality_daily: analytics_sql.CALL_QUALITY_DAILY,
    quality.call_arrival_lag: analytics_sql.CALL_ARRIVAL_LAG,
    quality.join_fanout_audit: analytics_sql.JOIN_FANOUT_AUDIT,
    subscribers.plan_usage: analytics_sql.PLAN_USAGE,
    subscribers.subscriber_profile: analytics_sql.SUBSCRIBER_PROFILE,
    subscribers.subscriber_base_daily: analytics_sql.SUBSCRIBER_BASE_DAILY,
    subscribers.plan_change_usage_shift: analytics_sql.PLAN_CHANGE_USAGE_SHIFT,
    subscribers.cohort_activity: analytics_sql.COHORT_ACTIVITY,
    subscribers.rolling_active_subscribers: analytics_sql.ROLLING_ACTIVE_SUBSCRIBERS,
    subscribers.dormant_subscribers: analytics_sql.DORMANT_SUBSCRIBERS,
}
