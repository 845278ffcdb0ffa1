"""Call messages: one flat JSON object per call record."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringlake.functions.parsing import parse_bigint, parse_int, parse_time
from ringlake.messages.fields import (
    Field,
    MissingPolicy,
    decode_fields,
    with_message,
    with_rejection_reason,
)
from ringlake.schemas import CALL, MISSING_ID, MISSING_TEXT

# Call message fields and their defaults, in validation order.
CALL_FIELDS = (
    Field("call_id", None, MissingPolicy.ABSENT_NULL_OR_EMPTY, MISSING_TEXT),
    Field("subscribers_id", parse_bigint, MissingPolicy.ABSENT_OR_NULL, MISSING_ID),
    Field("call_start", parse_time, MissingPolicy.ABSENT_NULL_OR_EMPTY),
    Field("call_end", parse_time, MissingPolicy.ABSENT_NULL_OR_EMPTY),
    Field("duration_sec", parse_int, MissingPolicy.ABSENT_OR_NULL, 0),
    Field("call_type", None, MissingPolicy.ABSENT_NULL_OR_EMPTY),
    Field("tower_id", parse_bigint, MissingPolicy.ABSENT_OR_NULL, MISSING_ID),
)


def decode_calls(messages: DataFrame) -> DataFrame:
    """Decode each batch or streaming message into one hot-tier call row with its validation result.

    `reason` is null for a valid message. Otherwise it is `payload` if the payload is not a JSON object, or the
    first field that fails to parse. Unknown keys are ignored, and `skipped` is always false.
    """
    decoded = decode_fields(with_message(messages), "message", CALL_FIELDS)
    return with_rejection_reason(
        decoded,
        "if(message IS NULL, 'payload', bad_field)",
        *CALL.names,
        "false AS skipped",
    )
