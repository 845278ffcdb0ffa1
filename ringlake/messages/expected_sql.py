"""Reference DuckDB SQL for the message audits. Tests compare job output against these queries.

DuckDB parses unquoted decimals as doubles and uses the first value of a duplicate JSON key. Messages
affected by either behaviour are tested against a Python reference decoder instead.
"""


def integer(text: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS {sql_type}) END"


def amount(text: str) -> str:
    well_formed = f"regexp_full_match({text}, ' *[+-]?[0-9]+([.][0-9]+)? *')"
    return f"CASE WHEN {well_formed} THEN try_cast(trim({text}) AS DECIMAL(12,2)) END"


def clock_time(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast(left({text}, 19) AS TIMESTAMP) END"


def epoch_days(text: str) -> str:
    days = integer(text)
    return f"CASE WHEN {days} BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + ({days})::INT END"


def epoch_millis(text: str) -> str:
    millis = integer(text)
    return f"CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms({millis}) END"


def epoch_micros(text: str) -> str:
    micros = integer(text)
    floored = f"make_timestamp({micros} - (({micros}) % 1000 + 1000) % 1000)"
    return f"CASE WHEN {micros} BETWEEN -62135596800000000 AND 253402300799999999 THEN {floored} END"


def parsed_topic(topic: str) -> str:
    """Return a subquery that adds `message` to the topic, null unless the payload is a JSON object."""
    return f"""(
        SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS message
        FROM {topic})"""


def _json_value(path: str) -> str:
    return f"json_extract_string(message, '$.{path}')"


def _after_field(name: str, if_absent: str) -> str:
    return f"if(json_exists(message, '$.after.{name}'), {_json_value(f'after.{name}')}, '{if_absent}')"


def _after_field_or_default(name: str, if_blank: str) -> str:
    return f"coalesce(nullif({_json_value(f'after.{name}')}, ''), '{if_blank}')"


def _decoded_changes(topic: str, columns: dict[str, str]) -> str:
    primary_key, *_ = columns
    return f"""(
        SELECT *,
               CASE {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in columns)} END AS bad_field,
               CASE WHEN message IS NULL THEN 'payload'
                    WHEN after_type = 'NULL' THEN NULL
                    WHEN after_type <> 'OBJECT' THEN 'after'
                    WHEN ts_ms IS NULL THEN 'ts_ms'
                    ELSE bad_field END AS reason
        FROM (SELECT *, {", ".join(f"{expression} AS {name}" for name, expression in columns.items())},
                     coalesce({_json_value("op")}, 'None') AS op,
                     {epoch_millis(_json_value("ts_ms"))} AS ts_ms,
                     {integer(_json_value(f"before.{primary_key}"))} AS deleted_key,
                     coalesce(json_type(message, '$.after'), 'NULL') AS after_type
              FROM {parsed_topic(topic)}))"""


DECODED_CALLS = f"""(
    SELECT coalesce(nullif({_json_value("call_id")}, ''), 'NULL') AS call_id,
           {integer(f"coalesce({_json_value('subscribers_id')}, '0')")} AS subscribers_id,
           {clock_time(_json_value("call_start"))} AS call_start,
           {clock_time(_json_value("call_end"))} AS call_end,
           {integer(f"coalesce({_json_value('duration_sec')}, '0')", "INT")} AS duration_sec,
           nullif({_json_value("call_type")}, '') AS call_type,
           {integer(f"coalesce({_json_value('tower_id')}, '0')")} AS tower_id,
           msg_offset, received_at, payload,
           CASE WHEN message IS NULL THEN 'payload'
                WHEN subscribers_id IS NULL THEN 'subscribers_id'
                WHEN call_start IS NULL AND {_json_value("call_start")} <> '' THEN 'call_start'
                WHEN call_end IS NULL AND {_json_value("call_end")} <> '' THEN 'call_end'
                WHEN duration_sec IS NULL THEN 'duration_sec'
                WHEN tower_id IS NULL THEN 'tower_id' END AS reason
    FROM {parsed_topic("call_topic")})"""

DECODED_SUBSCRIBERS = _decoded_changes(
    "subscriber_topic",
    {
        "subscriber_id": integer(_after_field("subscriber_id", "0")),
        **{
            name: _after_field_or_default(name, "NULL")
            for name in ("name", "phone_number", "plan_type", "region", "status")
        },
        "join_date": epoch_days(_after_field("join_date", "0")),
    },
)

DECODED_BILLS = _decoded_changes(
    "billing_topic",
    {
        "bill_id": integer(_after_field("bill_id", "0")),
        "subscriber_id": integer(_after_field("subscriber_id", "0")),
        "amount": amount(_after_field("amount", "0")),
        "bill_date": epoch_micros(_json_value("after.bill_date")),
        "status": _after_field_or_default("status", "unpaid"),
    },
)

DECODED_TOWERS = _decoded_changes(
    "tower_topic",
    {
        "tower_id": integer(_after_field("tower_id", "0")),
        "location": _after_field("location", ""),
        "capacity": integer(_after_field("capacity", "0"), "INT"),
        "region": _after_field("region", ""),
    },
)

_COMMON_COLUMNS = "msg_offset, received_at, payload, message, after_type, op, ts_ms, deleted_key, reason"
_ALL_CHANGES = f"""(
    SELECT 'subscribers' AS source_table, 'subscriber_topic' AS topic, {_COMMON_COLUMNS} FROM {DECODED_SUBSCRIBERS}
    UNION ALL SELECT 'billing_events', 'billing_topic', {_COMMON_COLUMNS} FROM {DECODED_BILLS}
    UNION ALL SELECT 'cell_towers', 'tower_topic', {_COMMON_COLUMNS} FROM {DECODED_TOWERS})"""

CALL_MESSAGE_QUARANTINE = f"""
SELECT msg_offset, received_at, reason, payload FROM {DECODED_CALLS} WHERE reason IS NOT NULL
"""

CHANGE_MESSAGE_QUARANTINE = f"""
SELECT source_table, msg_offset, reason, payload FROM {_ALL_CHANGES} WHERE reason IS NOT NULL
"""

CHANGE_ENVELOPE_FIELDS = f"""
WITH sides AS (SELECT *, unnest(['before', 'after']) AS side FROM {_ALL_CHANGES}),
images AS (SELECT *, json_extract(message, side) AS image FROM sides),
fields AS (SELECT *, unnest(json_keys(image)) AS field_name FROM images WHERE json_type(image) = 'OBJECT'),
typed AS (SELECT *, json_type(json_extract(image, field_name)) IN ('OBJECT', 'ARRAY') AS is_nested FROM fields)
SELECT source_table, msg_offset, side, field_name,
       CASE WHEN NOT is_nested THEN json_extract_string(image, field_name) END AS field_value, is_nested,
       {_json_value("op")} AS op, {integer(_json_value("ts_ms"))} AS ts_ms
FROM typed
"""

RECOVER_DROPPED_DELETES = f"""
WITH stored AS (
    SELECT 'subscribers' AS source_table, subscriber_id AS row_id, msg_offset FROM subscriber_log
    UNION SELECT 'billing_events', bill_id, msg_offset FROM billing_log
    UNION SELECT 'cell_towers', tower_id, msg_offset FROM tower_log)
SELECT source_table, msg_offset, deleted_key AS row_id, ts_ms AS deleted_at,
       (SELECT count(*) FROM stored s WHERE s.source_table = c.source_table AND s.row_id = c.deleted_key)
           AS stored_versions
FROM {_ALL_CHANGES} c WHERE op = 'd'
"""

BILL_AMOUNT_DECODE = f"""
WITH texts AS (
    SELECT msg_offset, {_json_value("after.amount")} AS text,
           CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN 'plain'
                WHEN regexp_full_match(text, '[A-Za-z0-9+/]+={{0,2}}') AND length(text) % 4 = 0 THEN 'base64'
                ELSE 'invalid' END AS encoding
    FROM {parsed_topic("billing_topic")} WHERE text IS NOT NULL),
binary_amounts AS (
    SELECT msg_offset, hex(from_base64(text)) AS digits,
           list_transform(range(1, length(digits), 2), lambda i: ('0x' || substr(digits, i, 2))::INT::DOUBLE) AS bytes,
           list_reduce(bytes, lambda total, byte: total * 256 + byte, if(bytes[1] >= 128, -1, 0)::DOUBLE) AS cents
    FROM texts WHERE encoding = 'base64')
SELECT msg_offset, encoding,
       coalesce({amount("text")}, CASE WHEN abs(cents) < 1e12 THEN (cents::BIGINT * 0.01)::DECIMAL(12,2) END) AS amount
FROM texts LEFT JOIN binary_amounts USING (msg_offset)
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH records AS (
    SELECT 'call_topic' AS topic, received_at::DATE AS received_date, message AS record
    FROM {parsed_topic("call_topic")} WHERE message IS NOT NULL
    UNION ALL
    SELECT topic, received_at::DATE, json_extract(message, 'after') FROM {_ALL_CHANGES} WHERE after_type = 'OBJECT'),
fields AS (SELECT DISTINCT topic, unnest(json_keys(record)) AS field_name FROM records),
cells AS (SELECT *, json_extract(record, field_name)::VARCHAR AS value FROM records JOIN fields USING (topic))
SELECT topic, received_date, field_name, count(*) AS records,
       count(*) FILTER (value IS NULL) AS absent_count, count(*) FILTER (value = 'null') AS null_count,
       count(*) FILTER (value = '""') AS empty_count, count(*) FILTER (value NOT IN ('null', '""')) AS filled_count
FROM cells GROUP BY ALL
"""

FEED_OUTCOMES_DAILY = f"""
WITH verdicts AS (
    SELECT 'call_topic' AS topic, received_at, reason, false AS has_no_row FROM {DECODED_CALLS}
    UNION ALL SELECT topic, received_at, reason, after_type = 'NULL' FROM {_ALL_CHANGES}),
counted AS (
    SELECT topic, received_at::DATE AS received_date,
           if(reason IS NULL, if(has_no_row, 'skipped', 'stored'), 'rejected') AS outcome, reason, count(*) AS messages
    FROM verdicts GROUP BY ALL)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic, received_date) AS message_share FROM counted
"""
