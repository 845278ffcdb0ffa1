"""DuckDB reference queries for the load jobs. Tests compare each job's output against these results."""

from ringlake.changelog.expected_sql import (
    CURRENT_SUBSCRIBERS,
    CURRENT_TOWERS,
    latest_versions,
)
from ringlake.messages.expected_sql import (
    DECODED_CALLS,
    DECODED_SUBSCRIBERS,
    DECODED_TOWERS,
    integer,
)

IS_UUID = (
    "regexp_full_match(call_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')"
)
CALL_DEDUP_KEY = """
    translate(call_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    CASE WHEN call_id = 'NULL' THEN msg_offset END"""
CONSUMED_CALLS = (
    f"SELECT * EXCLUDE (payload, reason) FROM {DECODED_CALLS} WHERE reason IS NULL"
)

_CALL = (
    "call_id, subscribers_id, call_start, call_end, duration_sec, call_type, tower_id"
)
_SILVER = """
    lower(call_id) AS call_id, subscribers_id, s.name AS subscriber_name, s.plan_type, call_start, call_end,
    duration_sec, call_type, c.tower_id, t.location AS tower_location, t.region AS tower_region"""
_ONE_DAY = "(SELECT * FROM hot_calls WHERE call_start::DATE = DATE '2025-03-18')"


def _joined(
    calls: str = "hot_calls",
    subscribers: str = CURRENT_SUBSCRIBERS,
    towers: str = CURRENT_TOWERS,
) -> str:
    return f"""
        FROM {calls} c
        JOIN {subscribers} s ON s.subscriber_id = c.subscribers_id
        JOIN {towers} t ON t.tower_id = c.tower_id
        WHERE call_start IS NOT NULL AND {IS_UUID}"""


def _gold(from_clause: str, extra_columns: str = "") -> str:
    return f"""
        SELECT t.region AS tower_region, c.tower_id, date_trunc('hour', call_start) AS call_hour,
               count(*)::INT AS total_calls, avg(duration_sec)::FLOAT AS avg_duration,
               max(duration_sec) AS max_duration, min(duration_sec) AS min_duration,
               count(DISTINCT subscribers_id)::INT AS unique_subscribers,
               (count(*) FILTER (call_type = 'voice'))::INT AS voice_calls,
               (count(*) FILTER (call_type = 'video'))::INT AS video_calls,
               (count(*) FILTER (call_type = 'sms'))::INT AS sms_calls {extra_columns}
        {from_clause} GROUP BY 1, 2, 3"""


def _latest_with_changes(log_table: str, decoded_sql: str, key: str) -> str:
    valid_changes_sql = (
        f"SELECT * FROM {decoded_sql} WHERE reason IS NULL AND after_type = 'OBJECT'"
    )
    return latest_versions(
        f"(SELECT * FROM {log_table} UNION ALL BY NAME {valid_changes_sql})", key
    )


MOVE_HOT_TO_WARM_BRONZE = f"SELECT {_CALL} FROM hot_calls"

DEDUPE_CALLS = f"""
SELECT {_CALL}, msg_offset, count(*) OVER (PARTITION BY {CALL_DEDUP_KEY}) AS copies
FROM hot_calls QUALIFY row_number() OVER (PARTITION BY {CALL_DEDUP_KEY} ORDER BY msg_offset DESC) = 1
"""

DAILY_SILVER_LOAD = (
    f"SELECT {_SILVER} {_joined(_ONE_DAY, 'subscriber_log', 'tower_log')}"
)

SILVER_ENRICH_LATEST = f"SELECT {_SILVER} {_joined()}"

SILVER_ENRICH_AS_OF = f"""
SELECT {_SILVER}
FROM (SELECT * FROM hot_calls WHERE call_start IS NOT NULL AND {IS_UUID}) c
ASOF JOIN {latest_versions("subscriber_log", "subscriber_id, ts_ms")} s
    ON s.subscriber_id = c.subscribers_id AND c.call_start >= s.ts_ms
ASOF JOIN {latest_versions("tower_log", "tower_id, ts_ms")} t ON t.tower_id = c.tower_id AND c.call_start >= t.ts_ms
"""

SILVER_REJECTED_CALLS = f"""
SELECT DISTINCT * FROM (
    SELECT msg_offset, call_id, subscribers_id, tower_id, call_start,
           NOT {IS_UUID} AS bad_call_id, call_start IS NULL AS no_start,
           subscribers_id NOT IN (SELECT subscriber_id FROM subscriber_log) AS unknown_subscriber,
           tower_id NOT IN (SELECT tower_id FROM tower_log) AS unknown_tower
    FROM hot_calls)
WHERE bad_call_id OR no_start OR unknown_subscriber OR unknown_tower
"""

GOLD_HOURLY = _gold(_joined())

GOLD_HOURLY_BACKFILL = GOLD_HOURLY

GOLD_LATE_ARRIVAL_REFRESH = _gold(
    _joined(),
    """, CASE WHEN max(received_at) < TIMESTAMP '2025-03-24' THEN 'kept'
              WHEN min(received_at) >= TIMESTAMP '2025-03-24' THEN 'inserted' ELSE 'updated' END AS refresh_action""",
)

DAILY_WARM_RUN = _gold(_joined(_ONE_DAY, "subscriber_log", "tower_log"))

CALL_TOPIC_TO_GOLD = _gold(_joined(f"({CONSUMED_CALLS})"))

RUN_ALL_FEEDS_TO_GOLD = _gold(
    _joined(
        f"(SELECT * FROM hot_calls UNION ALL {CONSUMED_CALLS})",
        _latest_with_changes("subscriber_log", DECODED_SUBSCRIBERS, "subscriber_id"),
        _latest_with_changes("tower_log", DECODED_TOWERS, "tower_id"),
    )
)

WARM_LAYER_BALANCE = f"""
SELECT call_start::DATE AS call_date, count(*) AS bronze_rows, count(*) FILTER (is_valid) AS silver_rows,
       count(*) FILTER (NOT is_valid) AS quarantined_rows, silver_rows AS gold_calls, true AS is_balanced
FROM (SELECT *, msg_offset NOT IN (SELECT msg_offset FROM ({SILVER_REJECTED_CALLS})) AS is_valid FROM hot_calls)
GROUP BY call_date
"""

ERASE_DELETED_SUBSCRIBERS = f"""
WITH changes AS (
    SELECT subscriber_id, ts_ms, 0 AS origin, msg_offset, false AS is_delete FROM subscriber_log
    UNION ALL
    SELECT if(op = 'd', deleted_key, {integer("json_extract_string(message, '$.after.subscriber_id')")}),
           ts_ms, 1, msg_offset, op = 'd'
    FROM {DECODED_SUBSCRIBERS} WHERE ts_ms IS NOT NULL),
deleted AS (
    SELECT subscriber_id AS id, ts_ms FROM changes WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY ts_ms DESC, origin DESC, msg_offset DESC) = 1
        AND is_delete)
SELECT id AS subscriber_id, ts_ms AS deleted_at,
       (SELECT count(*) FROM subscriber_log WHERE subscriber_id = id) AS log_rows,
       (SELECT count(*) {_joined()} AND subscribers_id = id) AS silver_rows
FROM deleted
"""
