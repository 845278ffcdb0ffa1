"""Expected results of the change-log jobs as DuckDB SQL. The tests compare job output against these queries."""

from ringlake.messages.expected_sql import DECODED_SUBSCRIBERS

_SUBSCRIBER_FIELDS = (
    "name",
    "phone_number",
    "plan_type",
    "region",
    "join_date",
    "status",
)
_BILL_FIELDS = ("subscriber_id", "amount", "bill_date", "status")
_TOWER_FIELDS = ("location", "capacity", "region")
_SUBSCRIBER = f"subscriber_id, {', '.join(_SUBSCRIBER_FIELDS)}"


def latest_versions(log_table: str, key: str, condition: str = "true") -> str:
    return f"""(
        SELECT * FROM {log_table} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ts_ms DESC, msg_offset DESC) = 1)"""


def _differing_fields_sql(fields: tuple[str, ...]) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
        for name in sorted(fields)
    )
    return f"concat_ws(',', {case_exprs})"


def _captured_changes_sql(
    source_name: str, dump_table: str, key: str, fields: tuple[str, ...]
) -> str:
    return f"""(
        WITH times AS (
            SELECT dumped_at, lead(dumped_at) OVER (ORDER BY dumped_at) AS next_dump FROM {dump_table} GROUP BY dumped_at),
        earlier AS (SELECT * FROM {dump_table} JOIN times USING (dumped_at) WHERE next_dump IS NOT NULL)
        SELECT '{source_name}' AS source_table, coalesce(a.{key}, b.{key}) AS row_id,
               coalesce(b.dumped_at, a.next_dump) AS ts_ms,
               CASE WHEN b.dumped_at = (SELECT min(dumped_at) FROM times) THEN 'r'
                    WHEN a.{key} IS NULL THEN 'c' WHEN b.{key} IS NULL THEN 'd' ELSE 'u' END AS op,
               CASE WHEN a.{key} = b.{key} THEN {_differing_fields_sql(fields)} END AS changed_columns
        FROM earlier a FULL JOIN {dump_table} b ON a.{key} = b.{key} AND a.next_dump = b.dumped_at
        WHERE changed_columns IS DISTINCT FROM '')"""


def _drift_sql(
    table_prefix: str, key: str, fields: tuple[str, ...], normalized_columns: str
) -> str:
    return f"""
        WITH newest AS (SELECT max(dumped_at) FROM {table_prefix}_dump)
        SELECT coalesce(a.{key}, b.{key}) AS {key},
               CASE WHEN b.{key} IS NULL THEN 'missing_in_log'
                    WHEN a.{key} IS NULL THEN 'missing_in_source' ELSE 'differs' END AS issue,
               CASE WHEN issue = 'differs' THEN {_differing_fields_sql(fields)} END AS differing_columns
        FROM (SELECT {normalized_columns} FROM {table_prefix}_dump WHERE dumped_at = (FROM newest)) a
        FULL JOIN {latest_versions(f"{table_prefix}_log", key, "ts_ms <= (FROM newest)")} b ON a.{key} = b.{key}
        WHERE differing_columns IS DISTINCT FROM ''
    """


def _repaired_replica_sql(
    source_name: str,
    table_prefix: str,
    key: str,
    fields: tuple[str, ...],
    normalized_columns: str,
) -> str:
    return f"""(
        WITH newest AS (SELECT max(dumped_at) FROM {table_prefix}_dump), logged AS {latest_versions(f"{table_prefix}_log", key)},
        newer AS (SELECT * FROM logged WHERE coalesce(ts_ms > (FROM newest), true))
        SELECT '{source_name}' AS source_table, {key} AS row_id, {", ".join(fields)}, 'kept' AS repair_action FROM newer
        UNION ALL
        SELECT '{source_name}', a.{key}, {", ".join(f"a.{field}" for field in fields)},
               CASE WHEN b.{key} IS NULL THEN 'inserted' WHEN {_differing_fields_sql(fields)} = '' THEN 'kept' ELSE 'updated' END
        FROM (SELECT {normalized_columns} FROM {table_prefix}_dump WHERE dumped_at = (FROM newest)) a
        LEFT JOIN logged b ON a.{key} = b.{key}
        WHERE a.{key} NOT IN (SELECT {key} FROM newer))"""


CURRENT_SUBSCRIBERS = latest_versions("subscriber_log", "subscriber_id")
CURRENT_BILLS = latest_versions("billing_log", "bill_id")
CURRENT_TOWERS = latest_versions("tower_log", "tower_id")

SUBSCRIBERS_LATEST_STATE = f"""
SELECT {_SUBSCRIBER}, op, ts_ms, versions
FROM {CURRENT_SUBSCRIBERS}
JOIN (SELECT subscriber_id, count(DISTINCT msg_offset) AS versions FROM subscriber_log GROUP BY ALL)
USING (subscriber_id)
"""

SUBSCRIBER_HISTORY = f"""
SELECT {_SUBSCRIBER}, msg_offset, (row_number() OVER in_time)::INT AS version_no, ts_ms AS valid_from,
       lead(ts_ms) OVER in_time AS valid_to, lead(ts_ms) OVER in_time IS NULL AS is_current
FROM (SELECT DISTINCT * FROM subscriber_log)
WINDOW in_time AS (PARTITION BY subscriber_id ORDER BY ts_ms, msg_offset)
"""

COMPACT_BILLING_LOG = """
SELECT * FROM (SELECT DISTINCT * FROM billing_log)
QUALIFY (subscriber_id, amount, bill_date, status) IS DISTINCT FROM
        lag((subscriber_id, amount, bill_date, status)) OVER (PARTITION BY bill_id ORDER BY ts_ms, msg_offset)
"""

SUBSCRIBER_FIELD_CHANGES = " UNION ALL ".join(f"""
    SELECT subscriber_id, msg_offset, ts_ms AS changed_at, '{name}' AS field_name,
           lag({name}::VARCHAR) OVER (PARTITION BY subscriber_id ORDER BY ts_ms, msg_offset) AS old_value,
           {name}::VARCHAR AS new_value
    FROM (SELECT DISTINCT * FROM subscriber_log) QUALIFY old_value <> new_value
    """ for name in _SUBSCRIBER_FIELDS)

MERGE_SUBSCRIBER_CHANGES = f"""
WITH messages AS (SELECT * FROM {DECODED_SUBSCRIBERS} WHERE ts_ms IS NOT NULL),
candidates AS (
    SELECT {_SUBSCRIBER}, ts_ms, msg_offset, 0 AS origin, false AS is_delete FROM subscriber_log
    UNION ALL BY NAME
    SELECT {_SUBSCRIBER}, ts_ms, msg_offset, 1 AS origin, false AS is_delete
    FROM messages WHERE op <> 'd' AND after_type = 'OBJECT' AND bad_field IS NULL
    UNION ALL BY NAME
    SELECT deleted_key AS subscriber_id, ts_ms, msg_offset, 1 AS origin, true AS is_delete
    FROM messages WHERE op = 'd' AND deleted_key IS NOT NULL)
SELECT {_SUBSCRIBER}, ts_ms FROM candidates
QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY ts_ms DESC, origin DESC, msg_offset DESC) = 1
    AND NOT is_delete
"""

CAPTURE_SOURCE_CHANGES = " UNION ALL ".join(
    (
        _captured_changes_sql(
            "subscribers", "subscriber_dump", "subscriber_id", _SUBSCRIBER_FIELDS
        ),
        _captured_changes_sql(
            "billing_events", "billing_dump", "bill_id", _BILL_FIELDS
        ),
        _captured_changes_sql("cell_towers", "tower_dump", "tower_id", _TOWER_FIELDS),
    )
)

_WITH_DEFAULTS = ", ".join(
    f"coalesce(nullif({name}, ''), 'NULL') AS {name}"
    for name in _SUBSCRIBER_FIELDS
    if name != "join_date"
)
_NORMALIZED_SUBSCRIBER_COLUMNS = f"* REPLACE ({_WITH_DEFAULTS})"
_NORMALIZED_BILL_COLUMNS = "* REPLACE (coalesce(nullif(status, ''), 'unpaid') AS status, date_trunc('millisecond', bill_date) AS bill_date)"

RECONCILE_SUBSCRIBERS_WITH_SOURCE = _drift_sql(
    "subscriber", "subscriber_id", _SUBSCRIBER_FIELDS, _NORMALIZED_SUBSCRIBER_COLUMNS
)
RECONCILE_BILLS_WITH_SOURCE = _drift_sql(
    "billing", "bill_id", _BILL_FIELDS, _NORMALIZED_BILL_COLUMNS
)
RECONCILE_TOWERS_WITH_SOURCE = _drift_sql("tower", "tower_id", _TOWER_FIELDS, "*")

_ALL_FIELDS = ", ".join(
    dict.fromkeys(_SUBSCRIBER_FIELDS + _BILL_FIELDS + _TOWER_FIELDS)
)

REPAIR_REPLICAS_FROM_DUMPS = f"""
SELECT source_table, row_id, {_ALL_FIELDS}, repair_action FROM (
    {_repaired_replica_sql("subscribers", "subscriber", "subscriber_id", _SUBSCRIBER_FIELDS, _NORMALIZED_SUBSCRIBER_COLUMNS)}
    UNION ALL BY NAME {_repaired_replica_sql("billing_events", "billing", "bill_id", _BILL_FIELDS, _NORMALIZED_BILL_COLUMNS)}
    UNION ALL BY NAME {_repaired_replica_sql("cell_towers", "tower", "tower_id", _TOWER_FIELDS, "*")})
"""

# Expected logs after replicating from dumps. Offsets are excluded because their values are arbitrary.
# Message timestamps have millisecond precision.
LOGGED_DUMP_CHANGES = f"""
SELECT source_table, row_id, date_trunc('millisecond', ts_ms) AS ts_ms, op, {_ALL_FIELDS}
FROM ({CAPTURE_SOURCE_CHANGES}) JOIN (
    SELECT 'subscribers' AS source_table, subscriber_id AS row_id, dumped_at AS ts_ms, * EXCLUDE (subscriber_id)
    FROM (SELECT {_NORMALIZED_SUBSCRIBER_COLUMNS} FROM subscriber_dump) WHERE join_date IS NOT NULL
    UNION ALL BY NAME
    SELECT 'billing_events' AS source_table, bill_id AS row_id, dumped_at AS ts_ms, {_NORMALIZED_BILL_COLUMNS}
    FROM billing_dump WHERE subscriber_id IS NOT NULL AND amount IS NOT NULL AND bill_date IS NOT NULL
    UNION ALL BY NAME
    SELECT 'cell_towers' AS source_table, tower_id AS row_id, dumped_at AS ts_ms, *
    FROM tower_dump WHERE location IS NOT NULL AND capacity IS NOT NULL AND region IS NOT NULL)
USING (source_table, row_id, ts_ms)
"""

RECONCILE_BILLING_TOTALS = """
WITH logged AS (
    SELECT * FROM (SELECT DISTINCT dumped_at FROM billing_dump) JOIN billing_log ON ts_ms <= dumped_at
    QUALIFY row_number() OVER (PARTITION BY dumped_at, bill_id ORDER BY ts_ms DESC, msg_offset DESC) = 1),
sides AS (
    SELECT dumped_at, bill_date, amount, true AS is_source FROM billing_dump
    UNION ALL SELECT dumped_at, bill_date, amount, false FROM logged)
SELECT dumped_at, date_trunc('month', bill_date)::DATE AS bill_month,
       count(*) FILTER (is_source) AS source_bills, count(*) FILTER (NOT is_source) AS log_bills,
       coalesce(sum(amount) FILTER (is_source), 0)::DECIMAL(22,2) AS source_amount,
       coalesce(sum(amount) FILTER (NOT is_source), 0)::DECIMAL(22,2) AS log_amount,
       (log_amount - source_amount)::DECIMAL(22,2) AS amount_gap
FROM sides GROUP BY dumped_at, bill_month
"""
