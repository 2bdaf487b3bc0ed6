"""Parse and validate raw order system events, which have the string columns ``kind``, ``event_at`` and ``payload``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event kinds, grouped by the payload field that contains their key.
EVENT_KINDS_BY_KEY_FIELD = {
    "order_number": ("order_placed", "approval_requested", "approval_answered"),
    "line_id": ("line_received", "receipt_posted", "settlement_posted"),
}

_OFFSET_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d(:\d\d)?\z"

# Match a JSON object with a single integer field. JSON parsers are too lenient here: they accept duplicate keys
# and trailing text, and some coerce "7" or 7.0 to 7.
_JSON_WHITESPACE = r"[ \t\r\n]*"
_SINGLE_INT_FIELD_PATTERN = rf'^{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}"([\w\\]*)"{_JSON_WHITESPACE}:{_JSON_WHITESPACE}(-?(?:0|[1-9]\d*)){_JSON_WHITESPACE}\}}{_JSON_WHITESPACE}\z'


def key_field() -> Column:
    """Return the name of the payload field expected for the event's kind, or null for an unknown kind."""
    return F.coalesce(
        *[
            F.when(F.col("kind").isin(*kinds), field)
            for field, kinds in EVENT_KINDS_BY_KEY_FIELD.items()
        ]
    )


def event_time() -> Column:
    """Parse ``event_at``, returning null unless it is a valid timestamp with a UTC offset."""
    return F.when(
        F.col("event_at").rlike(_OFFSET_TIMESTAMP_PATTERN),
        F.col("event_at").try_cast("timestamp"),
    )


def event_key() -> Column:
    """Extract the order number or line ID; null unless it is the payload's only field and a 64-bit integer."""
    raw_field = F.regexp_extract("payload", _SINGLE_INT_FIELD_PATTERN, 1)
    unescaped_field = F.when(
        F.col("payload").contains("\\"), F.get(F.json_object_keys("payload"), 0)
    ).otherwise(raw_field)
    return F.when(
        unescaped_field == key_field(),
        F.regexp_extract("payload", _SINGLE_INT_FIELD_PATTERN, 2).try_cast("bigint"),
    )


def parse_event_fields() -> dict[str, Column]:
    """Return the ``key_field``, ``event_time`` and ``event_key`` columns, each null if its input is invalid."""
    return {
        "key_field": key_field(),
        "event_time": event_time(),
        "event_key": event_key(),
    }


def validation_errors() -> dict[str, Column]:
    """Return error conditions on the :func:`parse_event_fields` columns. Payloads are checked only for known kinds."""
    is_known_kind = F.col("key_field").isNotNull()
    return {
        "unknown_kind": ~is_known_kind,
        "bad_time": F.col("event_time").isNull(),
        "bad_payload": is_known_kind & F.col("event_key").isNull(),
    }
