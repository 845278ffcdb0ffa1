"""DuckDB reference queries for the expected output of each streaming job once all input is processed.

Tests compare the jobs against these queries, both in a single batch and across batches with failures in between.
"""

from ringlake.analytics.expected_sql import DATED_CALLS, build_traffic_spikes_sql
from ringlake.changelog.expected_sql import CURRENT_BILLS, latest_versions
from ringlake.messages.expected_sql import (
    BILL_AMOUNT_DECODE,
    DECODED_BILLS,
    DECODED_SUBSCRIBERS,
    DECODED_TOWERS,
)
from ringlake.plans.expected_sql import CONSUMED_CALLS, GOLD_HOURLY, CALL_DEDUP_KEY

_ACCEPTED = "reason IS NULL AND after_type = 'OBJECT'"

STREAM_CALLS_TO_HOT_BRONZE = CONSUMED_CALLS

STREAM_SUBSCRIBER_CHANGES_TO_LOG = f"""
SELECT subscriber_id, name, phone_number, plan_type, region, join_date, status, op, ts_ms, msg_offset
FROM {DECODED_SUBSCRIBERS} WHERE {_ACCEPTED}
"""

STREAM_BILL_CHANGES_TO_LOG = f"""
SELECT bill_id, subscriber_id, amount, bill_date, status, op, ts_ms, msg_offset FROM {DECODED_BILLS} WHERE {_ACCEPTED}
"""

STREAM_TOWER_CHANGES_TO_LOG = f"""
SELECT tower_id, location, capacity, region, op, ts_ms, msg_offset FROM {DECODED_TOWERS} WHERE {_ACCEPTED}
"""

REPLAY_QUARANTINED_BILLS = f"""
{STREAM_BILL_CHANGES_TO_LOG}
UNION ALL
SELECT bill_id, subscriber_id, rescued.amount, bill_date, status, op, ts_ms, msg_offset
FROM {DECODED_BILLS} JOIN ({BILL_AMOUNT_DECODE}) rescued USING (msg_offset)
WHERE reason = 'amount' AND rescued.amount IS NOT NULL AND bill_date IS NOT NULL
"""

STREAM_GOLD_EXACT = GOLD_HOURLY

STREAM_DEDUPE_CALLS = f"""
SELECT * FROM hot_calls QUALIFY row_number() OVER (PARTITION BY {CALL_DEDUP_KEY}, call_start ORDER BY msg_offset) = 1
"""

STREAM_REGION_SLIDING_LOAD = f"""
WITH spread AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, call_start) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM {DATED_CALLS})
SELECT tower_region, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS calls, sum(duration_sec)::BIGINT AS total_duration
FROM spread GROUP BY tower_region, window_start
"""

STREAM_SUBSCRIBER_SESSIONS = """
WITH flagged AS (
    SELECT *, coalesce(call_start >= lag(call_start) OVER (PARTITION BY subscribers_id ORDER BY call_start)
                                     + INTERVAL 1800 SECOND, true) AS opens
    FROM hot_calls WHERE call_start IS NOT NULL AND subscribers_id <> 0),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY subscribers_id ORDER BY call_start) AS number FROM flagged)
SELECT subscribers_id, min(call_start) AS session_start, max(call_start) AS last_start, count(*) AS calls,
       sum(duration_sec)::BIGINT AS total_duration, count(DISTINCT tower_id) AS distinct_towers
FROM numbered GROUP BY subscribers_id, number
"""

STREAM_CLOSED_HOUR_COUNTS = """
SELECT tower_id, date_trunc('hour', call_start) AS call_hour, count(*) AS total_calls,
       count(*) FILTER (call_type = 'voice') AS voice_calls, count(*) FILTER (call_type = 'video') AS video_calls,
       count(*) FILTER (call_type = 'sms') AS sms_calls
FROM hot_calls
WHERE received_at < call_hour + INTERVAL 2 HOUR
  AND call_hour + INTERVAL 2 HOUR <= (SELECT max(received_at) FROM hot_calls)
GROUP BY ALL
"""

STREAM_ALERT_TOWER_SPIKE = f"""
SELECT * EXCLUDE (baseline_hours)
FROM ({build_traffic_spikes_sql(f"(SELECT *, total_calls AS calls FROM ({STREAM_CLOSED_HOUR_COUNTS}))")})
"""

STREAM_ALERT_TOWER_SILENCE = """
SELECT tower_id, received_at AS silent_since,
       lead(received_at) OVER (PARTITION BY tower_id ORDER BY received_at) AS recovered_at
FROM hot_calls WHERE tower_id <> 0 AND received_at BETWEEN call_start AND call_start + INTERVAL 300 SECOND
QUALIFY coalesce(recovered_at, (SELECT max(received_at) FROM hot_calls)) > silent_since + INTERVAL 3 HOUR
"""

STREAM_ALERT_USAGE_BURST = """
SELECT subscribers_id, time_bucket(INTERVAL 5 MINUTE, call_start) AS slot_start, msg_offset AS trigger_offset,
       received_at AS alerted_at, tower_id
FROM (SELECT DISTINCT * FROM hot_calls WHERE call_start IS NOT NULL AND subscribers_id <> 0)
QUALIFY row_number() OVER (PARTITION BY subscribers_id, slot_start ORDER BY msg_offset) = 10
"""

STREAM_ALERT_BARRED_CALLS = f"""
SELECT DISTINCT c.msg_offset, call_id, subscribers_id, call_start, status, ts_ms AS version_ts
FROM (SELECT * FROM hot_calls WHERE call_start IS NOT NULL) c
ASOF JOIN {latest_versions("subscriber_log", "subscriber_id, ts_ms")} s
    ON subscriber_id = subscribers_id AND call_start >= ts_ms
WHERE status IN ('suspended', 'inactive')
"""

STREAM_CURRENT_BILLS = f"""
WITH usable AS (
    SELECT * REPLACE (if(op = 'd', deleted_key, bill_id) AS bill_id) FROM {DECODED_BILLS}
    WHERE ts_ms IS NOT NULL AND if(op = 'd', deleted_key IS NOT NULL, {_ACCEPTED}))
SELECT bill_id, subscriber_id, amount, bill_date, status, ts_ms
FROM {latest_versions("usable", "bill_id")} WHERE op <> 'd'
"""

STREAM_OUTSTANDING_BALANCE = f"""
SELECT subscriber_id, count(bill_id) AS unpaid_bills, coalesce(sum(amount), 0)::DECIMAL(22,2) AS balance,
       min(bill_date) AS oldest_unpaid
FROM (SELECT DISTINCT subscriber_id FROM billing_log)
LEFT JOIN (SELECT * FROM {CURRENT_BILLS} WHERE status = 'unpaid') USING (subscriber_id) GROUP BY ALL
"""

STREAM_BILL_STATUS_HISTORY = """
WITH openings AS (
    SELECT * FROM (SELECT DISTINCT * FROM billing_log)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY bill_id ORDER BY ts_ms, msg_offset))
SELECT bill_id, (row_number() OVER in_time)::INT AS period_no, status, ts_ms AS valid_from,
       lead(ts_ms) OVER in_time AS valid_to
FROM openings WINDOW in_time AS (PARTITION BY bill_id ORDER BY ts_ms, msg_offset)
"""

STREAM_ALERT_NEW_BILL = """
SELECT bill_id, subscriber_id, amount, ts_ms,
       count(*) OVER earlier AS earlier_bills, avg(amount) OVER earlier AS earlier_mean
FROM (SELECT * FROM billing_log QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY msg_offset) = 1)
WINDOW earlier AS (PARTITION BY subscriber_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY amount * earlier_bills > 3 * sum(amount) OVER earlier
"""
