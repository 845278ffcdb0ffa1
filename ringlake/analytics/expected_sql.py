"""What the reports must return, in plain DuckDB SQL. The tests compare the jobs with it.

These statements are written to be obviously right on small tables, not to scale.
"""

from ringlake.changelog.expected_sql import (
    CURRENT_BILLS,
    CURRENT_SUBSCRIBERS,
    CURRENT_TOWERS,
    latest_versions,
)
from ringlake.plans.expected_sql import IS_UUID

CALLS_WITH_TOWERS = f"""(
    SELECT c.*, t.region AS tower_region, t.location AS tower_location, t.capacity,
           call_start::DATE AS call_date, date_trunc('hour', call_start) AS call_hour
    FROM hot_calls c JOIN {CURRENT_TOWERS} t USING (tower_id))"""
DATED_CALLS = f"(SELECT * FROM {CALLS_WITH_TOWERS} WHERE call_start IS NOT NULL)"

_TOWER_HOURS = """(
    SELECT tower_id, date_trunc('hour', call_start) AS call_hour, count(*) AS calls
    FROM hot_calls WHERE call_start IS NOT NULL GROUP BY ALL)"""
_MOVES = """(
    SELECT subscribers_id, lag(tower_id) OVER in_time AS from_tower, tower_id AS to_tower,
           (epoch_us(call_start) - epoch_us(lag(call_start) OVER in_time)) / 1e6 AS gap_sec
    FROM (SELECT DISTINCT * FROM hot_calls WHERE call_start IS NOT NULL AND subscribers_id <> 0 AND tower_id <> 0)
    WINDOW in_time AS (PARTITION BY subscribers_id ORDER BY call_start, msg_offset)
    QUALIFY from_tower <> to_tower AND gap_sec <= 1800)"""
_PERFORMANCE = """
    count(*) AS calls, sum(duration_sec)::BIGINT AS total_duration, avg(duration_sec) AS avg_duration,
    count(DISTINCT subscribers_id) AS unique_subscribers"""


def build_traffic_spikes_sql(hours: str) -> str:
    return f"""
        SELECT tower_id, call_hour, calls, (count(*) OVER recent)::INT AS baseline_hours,
               avg(calls) OVER recent AS baseline_mean, stddev_samp(calls) OVER recent AS baseline_stddev
        FROM {hours}
        WINDOW recent AS (PARTITION BY tower_id ORDER BY call_hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
        QUALIFY baseline_hours >= 6 AND calls > baseline_mean + 3 * baseline_stddev + 1e-9"""


CALL_QUALITY_DAILY = """
SELECT received_at::DATE AS received_date, count(*) AS total_rows,
       count(*) - count(DISTINCT msg_offset) AS replayed_rows,
       count(*) FILTER (call_id = 'NULL') AS missing_call_id,
       count(*) FILTER (subscribers_id = 0) AS missing_subscriber,
       count(*) FILTER (tower_id = 0) AS missing_tower,
       count(*) FILTER (call_start IS NULL OR call_end IS NULL) AS missing_time,
       count(*) FILTER (duration_sec <= 0) AS bad_duration,
       count(*) FILTER (call_end <> call_start + to_seconds(duration_sec)) AS duration_mismatch,
       count(*) FILTER (coalesce(call_type, '') NOT IN ('voice', 'video', 'sms', 'data')) AS unknown_type
FROM hot_calls GROUP BY ALL
"""

CALL_ARRIVAL_LAG = """
WITH lags AS (
    SELECT call_start::DATE AS call_date, received_at,
           floor((epoch_us(received_at) - epoch_us(call_start)) / 1000)::BIGINT AS lag_ms
    FROM hot_calls WHERE call_start IS NOT NULL),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY call_date ORDER BY lag_ms)
              >= 99 * count(*) OVER (PARTITION BY call_date) AS in_tail
    FROM lags)
SELECT call_date, count(*) AS calls, count(*) FILTER (lag_ms < 0) AS early_calls,
       count(*) FILTER (lag_ms > 60000) AS late_minute, count(*) FILTER (lag_ms > 3600000) AS late_hour,
       count(*) FILTER (received_at::DATE > call_date) AS missed_midnight,
       min(lag_ms) FILTER (in_tail) AS p99_lag_ms, max(lag_ms) AS max_lag_ms
FROM ranked GROUP BY call_date
"""

JOIN_FANOUT_AUDIT = f"""
WITH multiplied AS (
    SELECT call_start::DATE AS call_date, tower_id,
           ({IS_UUID})::INT * (SELECT count(*) FROM subscriber_log WHERE subscriber_id = c.subscribers_id)
                            * (SELECT count(*) FROM tower_log t WHERE t.tower_id = c.tower_id) AS copies
    FROM hot_calls c WHERE call_start IS NOT NULL)
SELECT call_date, tower_id, count(*) AS bronze_rows, count(*) FILTER (copies > 0) AS matched_rows,
       sum(copies)::BIGINT AS joined_rows, joined_rows / nullif(matched_rows, 0) AS inflation
FROM multiplied GROUP BY call_date, tower_id
"""

NET_PERF_DAILY = f"SELECT call_date, tower_region, tower_id, {_PERFORMANCE} FROM {DATED_CALLS} GROUP BY ALL"

NET_PERF_ROLLUP = f"""
WITH counted AS {DATED_CALLS}
SELECT 'tower' AS grain, tower_region, tower_id, {_PERFORMANCE} FROM counted GROUP BY tower_region, tower_id
UNION ALL SELECT 'region', tower_region, NULL, {_PERFORMANCE} FROM counted GROUP BY tower_region
UNION ALL SELECT 'network', NULL, NULL, {_PERFORMANCE} FROM counted HAVING count(*) > 0
"""

REGION_WEEKLY_PATTERN = f"""
WITH counted AS (SELECT *, isodow(call_start) AS day_of_week, hour(call_start) AS hour_of_day FROM {DATED_CALLS}),
regions AS (SELECT tower_region, count(*) AS total FROM counted GROUP BY ALL),
days AS (SELECT *, unnest(range(1, 8))::INT AS day_of_week FROM regions),
hours AS (SELECT *, unnest(range(24))::INT AS hour_of_day FROM days)
SELECT h.tower_region, h.day_of_week, h.hour_of_day, count(call_id) AS calls, avg(duration_sec) AS avg_duration,
       count(call_id) / min(total) AS call_share
FROM hours h LEFT JOIN counted USING (tower_region, day_of_week, hour_of_day) GROUP BY 1, 2, 3
"""

REGION_WEEK_OVER_WEEK = f"""
WITH days AS (SELECT tower_region, call_date, count(*) AS calls FROM {DATED_CALLS} GROUP BY ALL)
SELECT d.*, coalesce(e.calls, 0) AS calls_week_before, (d.calls - e.calls) / e.calls AS growth
FROM days d LEFT JOIN days e ON e.tower_region = d.tower_region AND e.call_date = d.call_date - 7
"""

CALL_DURATION_HISTOGRAM = f"""
WITH bucketed AS (
    SELECT tower_region, call_type,
           CASE WHEN duration_sec < 0 THEN -1 WHEN duration_sec >= 300 THEN 300
                ELSE duration_sec - duration_sec % 30 END AS bucket_start
    FROM {CALLS_WITH_TOWERS})
SELECT DISTINCT *, count(*) OVER (PARTITION BY tower_region, call_type, bucket_start) AS calls,
       cume_dist() OVER (PARTITION BY tower_region, call_type ORDER BY bucket_start) AS cumulative_share
FROM bucketed
"""

TOP_TOWERS_PER_REGION = f"""
SELECT call_date, tower_region,
       (row_number() OVER (PARTITION BY call_date, tower_region ORDER BY count(*) DESC, tower_id))::INT AS tower_rank,
       tower_id, tower_location, count(*) AS calls,
       count(*) / sum(count(*)) OVER (PARTITION BY call_date, tower_region) AS call_share
FROM {DATED_CALLS} GROUP BY call_date, tower_region, tower_id, tower_location QUALIFY tower_rank <= 5
"""

TOWER_TRANSITIONS = f"""
SELECT from_tower, to_tower, count(*) AS moves, count(DISTINCT subscribers_id) AS unique_subscribers,
       avg(gap_sec) AS avg_gap_sec
FROM {_MOVES} GROUP BY ALL
"""

TOWER_FLOW_RANK = f"""
WITH RECURSIVE edges AS (SELECT from_tower, to_tower, count(*) AS moves FROM {_MOVES} GROUP BY ALL),
towers AS (
    SELECT tower_id, sum(moves_in)::BIGINT AS moves_in, sum(moves_out)::BIGINT AS moves_out, count(*) OVER () AS n
    FROM (SELECT to_tower AS tower_id, moves AS moves_in, 0 AS moves_out FROM edges
          UNION ALL SELECT from_tower, 0, moves FROM edges)
    GROUP BY tower_id),
shares AS (
    SELECT from_tower, to_tower, moves / moves_out AS share FROM edges JOIN towers ON tower_id = from_tower
    UNION ALL SELECT tower_id, unnest((SELECT list(tower_id) FROM towers)), 1 / n FROM towers WHERE moves_out = 0
    UNION ALL SELECT tower_id, tower_id, 0 FROM towers),
scores(step, tower_id, n, flow_score) AS (
    SELECT 0, tower_id, n, 1 / n FROM towers
    UNION ALL
    SELECT step + 1, to_tower, n, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(flow_score * share)
    FROM scores JOIN shares ON from_tower = tower_id WHERE step < 20 GROUP BY step, to_tower, n)
SELECT tower_id, moves_in, moves_out, flow_score FROM towers JOIN scores USING (tower_id) WHERE step = 20
"""

TOWER_MOBILITY_ZONES = f"""
WITH RECURSIVE moves AS {_MOVES},
partners AS (
    SELECT tower_id, partner_id
    FROM (SELECT from_tower AS tower_id, to_tower AS partner_id FROM moves
          UNION ALL SELECT to_tower, from_tower FROM moves)
    GROUP BY tower_id, partner_id
    QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY count(*) DESC, partner_id) = 1),
links AS (SELECT * FROM (SELECT tower_id AS a, partner_id AS b FROM partners
                         UNION SELECT partner_id, tower_id FROM partners)),
reached(tower_id, other) AS (
    SELECT tower_id, tower_id FROM partners UNION SELECT tower_id, b FROM reached JOIN links ON a = other)
SELECT tower_id, partner_id, min(other) AS zone_id, count(*) AS zone_size
FROM partners JOIN reached USING (tower_id) GROUP BY ALL
"""

ROAMING_MATRIX = f"""
SELECT s.region AS home_region, tower_region, count(*) AS calls, sum(duration_sec)::BIGINT AS total_duration,
       count(DISTINCT subscribers_id) AS unique_subscribers,
       count(*) / sum(count(*)) OVER (PARTITION BY s.region) AS call_share
FROM {CALLS_WITH_TOWERS} JOIN {CURRENT_SUBSCRIBERS} s ON subscriber_id = subscribers_id GROUP BY 1, 2
"""

TOWER_UTILIZATION = f"""
SELECT tower_id, region AS tower_region, capacity, call_hour AS peak_hour, coalesce(calls, 0) AS peak_calls,
       CASE WHEN capacity > 0 THEN peak_calls / capacity END AS peak_utilization
FROM {CURRENT_TOWERS} LEFT JOIN {_TOWER_HOURS} USING (tower_id)
QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY calls DESC, call_hour) = 1
"""

REGION_UTILIZATION = f"""
WITH towers AS (
    SELECT *, coalesce(sum(capacity) FILTER (capacity > 0) OVER (PARTITION BY region), 0)::BIGINT AS region_capacity
    FROM {CURRENT_TOWERS})
SELECT region AS tower_region, call_hour, sum(h.calls)::BIGINT AS calls, count(*) AS active_towers, region_capacity,
       sum(h.calls) / nullif(region_capacity, 0) AS utilization,
       max(h.calls / capacity) FILTER (capacity > 0) AS max_tower_utilization
FROM towers JOIN {_TOWER_HOURS} h USING (tower_id) GROUP BY region, call_hour, region_capacity
"""

TOWER_BUSY_HOUR = """
WITH periods AS (
    SELECT tower_id, call_start::DATE AS call_date, count(*) OVER one_day AS day_calls, call_start AS busy_start,
           count(*) OVER (one_day ORDER BY epoch_us(call_start) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
               AS busy_calls
    FROM hot_calls WHERE call_start IS NOT NULL
    WINDOW one_day AS (PARTITION BY tower_id, call_start::DATE))
SELECT *, busy_calls / day_calls AS busy_share FROM periods
QUALIFY row_number() OVER (PARTITION BY tower_id, call_date ORDER BY busy_calls DESC, busy_start) = 1
"""

TOWER_PEAK_CONCURRENCY = f"""
WITH counted AS (SELECT DISTINCT * FROM hot_calls WHERE call_end > call_start),
levels AS (
    SELECT tower_id, (sum(change) OVER (PARTITION BY tower_id ORDER BY moment))::BIGINT AS peak_concurrent,
           moment AS peak_at
    FROM (SELECT tower_id, call_start AS moment, 1 AS change FROM counted
          UNION ALL SELECT tower_id, call_end, -1 FROM counted))
SELECT levels.*, capacity, CASE WHEN capacity > 0 THEN peak_concurrent / capacity END AS peak_utilization
FROM levels LEFT JOIN {CURRENT_TOWERS} USING (tower_id)
QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY peak_concurrent DESC, peak_at) = 1
"""

TOWER_HOURLY_CARRIED_LOAD = """
WITH spans AS (
    SELECT tower_id, date_trunc('second', call_start) AS since, since + to_seconds(duration_sec) AS until
    FROM hot_calls WHERE call_start IS NOT NULL AND duration_sec > 0),
pieces AS (SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS load_hour FROM spans)
SELECT tower_id, load_hour, count(*) AS calls_in_progress,
       sum(date_diff('second', greatest(since, load_hour), least(until, load_hour + INTERVAL 1 HOUR)))::BIGINT
           AS busy_seconds,
       busy_seconds / 3600 AS erlangs
FROM pieces GROUP BY tower_id, load_hour
"""

TOWER_OVERLOAD_EPISODES = f"""
WITH overloaded AS (
    SELECT h.*, capacity,
           lag(call_hour) OVER (PARTITION BY h.tower_id ORDER BY call_hour)
               IS DISTINCT FROM call_hour - INTERVAL 1 HOUR AS opens
    FROM {_TOWER_HOURS} h
    ASOF JOIN {latest_versions("tower_log", "tower_id, ts_ms")} t ON t.tower_id = h.tower_id AND call_hour >= ts_ms
    WHERE capacity > 0 AND capacity < calls),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY tower_id ORDER BY call_hour) AS episode FROM overloaded)
SELECT tower_id, min(call_hour) AS episode_start, max(call_hour) + INTERVAL 1 HOUR AS episode_end,
       count(*)::INT AS overloaded_hours, sum(n.calls)::BIGINT AS calls, max(n.calls / capacity) AS peak_utilization
FROM numbered n GROUP BY tower_id, episode
"""

PLAN_USAGE = f"""
SELECT plan_type, count(DISTINCT subscriber_id) AS subscribers, count(DISTINCT subscribers_id) AS calling_subscribers,
       count(call_id) AS calls, coalesce(sum(duration_sec), 0)::BIGINT AS total_duration,
       count(DISTINCT tower_id) AS distinct_towers, calls / subscribers AS calls_per_subscriber
FROM {CURRENT_SUBSCRIBERS} LEFT JOIN hot_calls ON subscribers_id = subscriber_id GROUP BY plan_type
"""

BILLING_SUMMARY = f"""
SELECT subscriber_id, count(*) AS bills, sum(amount)::DECIMAL(22,2) AS total_amount,
       count(*) FILTER (status = 'unpaid') AS unpaid_bills,
       coalesce(sum(amount) FILTER (status = 'unpaid'), 0)::DECIMAL(22,2) AS unpaid_amount,
       unpaid_amount::DOUBLE / nullif(total_amount, 0)::DOUBLE AS unpaid_share, max(bill_date) AS last_bill_date
FROM {CURRENT_BILLS} GROUP BY subscriber_id
"""

SUBSCRIBER_PROFILE = f"""
WITH usage AS (
    SELECT subscribers_id AS subscriber_id, count(*) AS calls, sum(duration_sec) AS seconds,
           count(DISTINCT call_start::DATE) AS days, max(call_start) AS last_call,
           first(tower_id ORDER BY at_tower DESC, tower_id) AS main_tower
    FROM (SELECT *, count(*) OVER (PARTITION BY subscribers_id, tower_id) AS at_tower FROM hot_calls) GROUP BY 1)
SELECT subscriber_id, plan_type, status, coalesce(calls, 0) AS calls, coalesce(seconds, 0)::BIGINT AS total_duration,
       coalesce(days, 0) AS active_days, last_call, main_tower, coalesce(bills, 0) AS bills,
       coalesce(total_amount, 0)::DECIMAL(22,2) AS billed_amount,
       coalesce(unpaid_amount, 0)::DECIMAL(22,2) AS unpaid_amount
FROM {CURRENT_SUBSCRIBERS} LEFT JOIN usage USING (subscriber_id) LEFT JOIN ({BILLING_SUMMARY}) USING (subscriber_id)
"""

SUBSCRIBER_BASE_DAILY = """
WITH days AS (
    SELECT unnest(generate_series(min(ts_ms)::DATE, max(ts_ms)::DATE, INTERVAL 1 DAY))::DATE AS base_date
    FROM subscriber_log),
periods AS (
    SELECT *, lead(ts_ms::DATE) OVER (PARTITION BY subscriber_id ORDER BY ts_ms, msg_offset) AS replaced_on
    FROM subscriber_log)
SELECT base_date, plan_type, status, count(*) AS subscribers
FROM days JOIN periods ON ts_ms::DATE <= base_date AND base_date < coalesce(replaced_on, DATE 'infinity') GROUP BY ALL
"""

PLAN_CHANGE_USAGE_SHIFT = """
WITH changes AS (
    SELECT subscriber_id, msg_offset, ts_ms AS changed_at,
           lag(plan_type) OVER (PARTITION BY subscriber_id ORDER BY ts_ms, msg_offset) AS from_plan,
           plan_type AS to_plan
    FROM (SELECT DISTINCT * FROM subscriber_log) QUALIFY from_plan <> to_plan)
SELECT changes.*, count(*) FILTER (call_start < changed_at) AS calls_before,
       count(*) FILTER (call_start >= changed_at) AS calls_after,
       coalesce(sum(duration_sec) FILTER (call_start < changed_at), 0)::BIGINT AS duration_before,
       coalesce(sum(duration_sec) FILTER (call_start >= changed_at), 0)::BIGINT AS duration_after
FROM changes LEFT JOIN hot_calls ON subscribers_id = subscriber_id
    AND call_start >= changed_at - INTERVAL 168 HOUR AND call_start < changed_at + INTERVAL 168 HOUR
GROUP BY 1, 2, 3, 4, 5
"""

COHORT_ACTIVITY = f"""
WITH members AS (
    SELECT subscriber_id, date_trunc('month', join_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', join_date)) AS cohort_size
    FROM {CURRENT_SUBSCRIBERS})
SELECT cohort_month, date_trunc('week', call_start)::DATE AS week_start, cohort_size,
       count(DISTINCT subscriber_id) AS active_subscribers, active_subscribers / cohort_size AS active_share
FROM members JOIN hot_calls ON subscribers_id = subscriber_id WHERE call_start IS NOT NULL GROUP BY 1, 2, 3
"""

ROLLING_ACTIVE_SUBSCRIBERS = f"""
WITH visits AS (SELECT DISTINCT tower_region, call_date, subscribers_id FROM {DATED_CALLS} WHERE subscribers_id <> 0)
SELECT d.tower_region, d.call_date,
       count(DISTINCT subscribers_id) FILTER (v.call_date = d.call_date) AS active_1d,
       count(DISTINCT subscribers_id) FILTER (v.call_date > d.call_date - 7) AS active_7d,
       count(DISTINCT subscribers_id) - count(DISTINCT subscribers_id) FILTER (v.call_date < d.call_date) AS first_seen
FROM (SELECT DISTINCT tower_region, call_date FROM visits) d
JOIN visits v ON v.tower_region = d.tower_region AND v.call_date <= d.call_date GROUP BY 1, 2
"""

DORMANT_SUBSCRIBERS = f"""
SELECT subscriber_id, plan_type, region, join_date, max(call_start) AS last_call,
       (DATE '2025-03-31' - last_call::DATE)::INT AS idle_days
FROM {latest_versions("subscriber_log", "subscriber_id", "ts_ms < TIMESTAMP '2025-03-31'")}
LEFT JOIN hot_calls ON subscribers_id = subscriber_id AND call_start < TIMESTAMP '2025-03-31'
WHERE status = 'active' GROUP BY 1, 2, 3, 4 HAVING last_call IS NULL OR last_call < TIMESTAMP '2025-03-17'
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE holders AS (
    SELECT DISTINCT subscriber_id, min(subscriber_id) OVER (PARTITION BY phone_number) AS first_holder
    FROM subscriber_log WHERE phone_number NOT IN ('NULL', '')),
links AS (SELECT * FROM (SELECT subscriber_id AS a, first_holder AS b FROM holders
                         UNION SELECT first_holder, subscriber_id FROM holders)),
reached(origin, subscriber_id) AS (
    SELECT DISTINCT subscriber_id, subscriber_id FROM subscriber_log
    WHERE subscriber_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT origin, b FROM reached JOIN links ON a = subscriber_id AND b > origin),
grouped AS (SELECT subscriber_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
"""

MONTHLY_REVENUE = f"""
SELECT date_trunc('month', bill_date)::DATE AS bill_month, region, plan_type, count(*) AS bills,
       count(DISTINCT b.subscriber_id) AS billed_subscribers, sum(amount)::DECIMAL(22,2) AS billed_amount,
       coalesce(sum(amount) FILTER (b.status = 'paid'), 0)::DECIMAL(22,2) AS paid_amount,
       billed_amount::DOUBLE / billed_subscribers AS revenue_per_subscriber
FROM {CURRENT_BILLS} b
ASOF LEFT JOIN {latest_versions("subscriber_log", "subscriber_id, ts_ms")} s
    ON s.subscriber_id = b.subscriber_id AND b.bill_date >= s.ts_ms
GROUP BY 1, 2, 3
"""

RECEIVABLES_AGING = """
WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(ts_ms)), max(ts_ms), INTERVAL 1 MONTH))) AS month_end
    FROM billing_log),
books AS (
    SELECT *, month_end - bill_date::DATE AS age FROM months JOIN billing_log ON ts_ms::DATE <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, bill_id ORDER BY ts_ms DESC, msg_offset DESC) = 1)
SELECT month_end,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_band,
       count(*) AS open_bills, count(DISTINCT subscriber_id) AS subscribers, sum(amount)::DECIMAL(22,2) AS open_amount
FROM books WHERE status = 'unpaid' GROUP BY ALL
"""

BILL_PAYMENT_DELAY = f"""
WITH delays AS (
    SELECT *, (paid_at::DATE - bill_date::DATE)::INT AS delay FROM {CURRENT_BILLS}
    LEFT JOIN (SELECT bill_id, min(ts_ms) AS paid_at FROM billing_log WHERE status = 'paid' GROUP BY ALL)
    USING (bill_id))
SELECT date_trunc('month', bill_date)::DATE AS bill_month, count(*) AS bills, count(paid_at) AS ever_paid,
       count(paid_at) FILTER (status <> 'paid') AS reversed_bills, avg(delay) AS avg_delay_days,
       median(delay)::DOUBLE AS median_delay_days, max(delay) AS max_delay_days
FROM delays GROUP BY ALL
"""

BILL_PERIOD_USAGE = f"""
WITH periods AS (
    SELECT bill_id, subscriber_id,
           lag(bill_date) OVER (PARTITION BY subscriber_id ORDER BY bill_date, bill_id) AS period_start,
           bill_date, amount
    FROM {CURRENT_BILLS})
SELECT periods.*, count(call_id) AS calls, coalesce(sum(duration_sec), 0)::BIGINT AS total_duration
FROM periods LEFT JOIN hot_calls ON subscribers_id = subscriber_id
    AND call_start > coalesce(period_start, TIMESTAMP '-infinity') AND call_start <= bill_date
GROUP BY 1, 2, 3, 4, 5
"""

ALERT_NETWORK = build_traffic_spikes_sql(_TOWER_HOURS)

ALERT_BILLING = f"""
SELECT bill_id, subscriber_id, bill_date, amount,
       count(*) OVER earlier AS earlier_bills, avg(amount) OVER earlier AS earlier_mean
FROM {CURRENT_BILLS}
WINDOW earlier AS (
    PARTITION BY subscriber_id ORDER BY bill_date, bill_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY amount * earlier_bills > 3 * sum(amount) OVER earlier
"""

ALERT_DOUBLE_BILLING = f"""
SELECT bill_id, subscriber_id, amount, bill_date,
       lag(bill_id) OVER alike AS previous_bill_id, lag(bill_date) OVER alike AS previous_bill_date
FROM {CURRENT_BILLS} WHERE amount > 0 AND subscriber_id <> 0
WINDOW alike AS (PARTITION BY subscriber_id, amount ORDER BY bill_date, bill_id)
QUALIFY previous_bill_date >= bill_date - INTERVAL 24 HOUR
"""

ALERT_CLONED_LINE = f"""
WITH voice AS (
    SELECT DISTINCT * FROM {CALLS_WITH_TOWERS} WHERE call_type = 'voice' AND subscribers_id <> 0 AND call_end > call_start)
SELECT subscribers_id, a.msg_offset AS first_offset, b.msg_offset AS second_offset,
       a.tower_region AS first_region, b.tower_region AS second_region,
       greatest(a.call_start, b.call_start) AS overlap_start, least(a.call_end, b.call_end) AS overlap_end
FROM voice a JOIN voice b USING (subscribers_id)
WHERE a.tower_region <> b.tower_region AND a.call_start < b.call_end AND b.call_start < a.call_end
  AND (a.call_start, a.msg_offset) < (b.call_start, b.msg_offset)
"""
