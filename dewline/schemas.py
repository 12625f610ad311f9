"""Schemas for the inputs and the core tables.

A field's nullability and its ``max_length`` metadata are constraints, which
:func:`dewline.operators.constraints.enforce_columns` checks before rows are stored.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MAC = "device_mac_addr"

# Message types, as they appear in the last segment of the topic.
READING = "data"
HEARTBEAT = "heartbeat"

# Maximum lengths of registry columns, in characters.
MAC_LENGTH = 17
SITE_REF_LENGTH = 50
SITE_NAME_LENGTH = 255


def _text(name: str, max_length: int, nullable: bool = True) -> StructField:
    return StructField(name, StringType(), nullable, {"max_length": max_length})


def _unconstrained_schema(*fields: StructField) -> StructType:
    """Build a schema from the fields without their constraints, for unvalidated rows."""
    return StructType([StructField(field.name, field.dataType) for field in fields])


SEQ = StructField("seq", LongType())
REJECT_REASON = StructField("reject_reason", StringType())
_REQUEST_ID = StructField("request_id", LongType())

SITES = StructType(
    [
        StructField("id", LongType(), False),
        _text("site_ref", SITE_REF_LENGTH, False),
        _text("site_name", SITE_NAME_LENGTH),
        StructField("description", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

DEVICES = StructType(
    [
        StructField("id", LongType(), False),
        _text(MAC, MAC_LENGTH, False),
        _text("site_ref", SITE_REF_LENGTH),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

READINGS = StructType(
    [
        StructField("time", TimestampType(), False),
        StructField(MAC, StringType(), False),
        StructField("temperature", FloatType()),
        StructField("humidity", FloatType()),
        StructField("reception_time", TimestampType()),
    ]
)

HEARTBEATS = StructType(
    [
        StructField("time", TimestampType(), False),
        StructField(MAC, StringType(), False),
        StructField("rssi", IntegerType()),
        StructField("free_heap", IntegerType()),
        StructField("uptime", IntegerType()),
        StructField("min_heap", IntegerType()),
        StructField("ntp_sync", BooleanType()),
        StructField("reception_time", TimestampType()),
    ]
)

MESSAGES = StructType(
    [
        SEQ,
        StructField("received_at", TimestampType()),
        StructField("topic", StringType()),
        StructField("payload", BinaryType()),
    ]
)

READING_ARRIVALS = _unconstrained_schema(SEQ, *READINGS)
HEARTBEAT_ARRIVALS = _unconstrained_schema(SEQ, *HEARTBEATS)
SITE_REQUESTS = _unconstrained_schema(
    _REQUEST_ID, SITES["site_ref"], SITES["site_name"], SITES["description"]
)
DEVICE_REQUESTS = _unconstrained_schema(_REQUEST_ID, DEVICES[MAC], DEVICES["site_ref"])
