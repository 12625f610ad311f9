"""Parse and validate raw messages into typed readings and heartbeats.

:func:`validate_messages` chains the steps of this module. They are built-in expressions that run
in the stage that scans the log. A message is rejected with the first of these reasons that applies:

====================  =========================================================================
``bad_topic``         not ``<namespace>/sensor/<MAC>/<kind>``
``unsupported_type``  the kind is neither ``data`` nor ``heartbeat``
``bad_payload``       not exactly one JSON object in UTF-8
``device_mismatch``   ``device_id`` does not match the MAC in the topic
``missing_field``     an empty MAC, or a reading missing a measure or its timestamp
``bad_number``        a measure is not a number
``unknown_device``    the MAC is not registered
``bad_column_value``  the timestamp is unparseable, or a value violates its column constraints
====================  =========================================================================
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dewline import schemas
from dewline.functions import iso_time, payload
from dewline.functions.expressions import aliased_exprs
from dewline.functions.heartbeats import METRIC_DEFAULTS
from dewline.operators.constraints import (
    accepted,
    enforce_columns,
    flag_orphans,
    reject_rows,
    refuse_orphans,
    refused,
)
from dewline.operators.joins import estimated_bytes
from dewline.schemas import HEARTBEAT, MAC, READING

DEFAULT_NAMESPACE = "telemetry"

# The timestamp that the firmware sends until its clock has been set.
UNSET_CLOCK = "1970-01-01 01:00:02"

_MEASURES = ("temperature", "humidity")
_IS_READING = f"kind = '{READING}'"
_IS_HEARTBEAT = f"kind = '{HEARTBEAT}'"

# The device-supplied columns of the heartbeats and readings tables.
_PAYLOAD_SCHEMA = StructType(
    [
        *(field for field in schemas.HEARTBEATS if field.name != "reception_time"),
        *(schemas.READINGS[name] for name in _MEASURES),
    ]
)

# Below this many bytes per core, a log is too small for its scan to use every core.
_SMALL_LOG_BYTES_PER_CORE = 16 * 2**20


@dataclass(frozen=True)
class MessageRules:
    """Deployment-specific message parsing settings.

    ``namespace`` is the first segment of every topic. By default a negative UTC offset is
    dropped, so that ``10:00-05:00`` is stored as 10:00 UTC, which keeps keys compatible with
    historical data. ``apply_negative_offsets`` stores it as 15:00 UTC.
    """

    namespace: str = DEFAULT_NAMESPACE
    apply_negative_offsets: bool = False

    def __post_init__(self):
        if not self.namespace or "/" in self.namespace:
            raise ValueError(
                f"the namespace must be one topic segment, not {self.namespace!r}"
            )


def parse_topics(messages: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Extract ``device_mac_addr`` and ``kind`` from each well-formed topic."""
    with_segments = messages.select(
        "*",
        F.lit(namespace).alias("_namespace"),
        *aliased_exprs(_segments="split(topic, '/')"),
    )
    is_well_formed = (
        "size(_segments) = 4 AND _segments[0] = _namespace AND _segments[1] = 'sensor'"
    )
    parsed = with_segments.selectExpr(
        *messages.columns,
        f"if({is_well_formed}, _segments[2], NULL) AS {MAC}",
        f"if({is_well_formed}, _segments[3], NULL) AS kind",
    )
    return reject_rows(
        parsed,
        bad_topic="kind IS NULL",
        unsupported_type=f"NOT ({_IS_READING} OR {_IS_HEARTBEAT})",
    )


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Add the Variant column ``doc`` for each payload that is exactly one JSON object in UTF-8.

    Spark's parser rejects duplicate keys and nesting deeper than about 1,000 levels.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the payload
    # in an array with its own hash as a sentinel second element. The parser reaches the sentinel
    # only if the first value is followed by nothing but whitespace.
    sentinel = "xxhash64(payload)"
    json_text = payload.truncate_long_numbers(
        "try_validate_utf8(string(payload))", size="length(payload)"
    )
    parse_expr = f"try_parse_json(concat('[', {json_text}, ',', {sentinel}, ']'))"
    is_single_object = rf"try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel} AND payload RLIKE r'\A\s*\{{'"
    decoded = messages.selectExpr("*", f"{parse_expr} AS _sealed").selectExpr(
        *messages.columns,
        f"if({is_single_object}, try_variant_get(_sealed, '$[0]'), NULL) AS doc",
    )
    return reject_rows(decoded, bad_payload="doc IS NULL")


def match_identity(messages: DataFrame) -> DataFrame:
    """Add the payload's ``device_id``, and require it to be a string equal to the topic's MAC."""
    with_device_id = messages.selectExpr(
        "*", "try_variant_get(doc, '$.device_id', 'string') AS device_id"
    )
    matches_topic = f"device_id <=> {MAC} AND {payload.is_string('device_id')}"
    return reject_rows(with_device_id, device_mismatch=f"NOT ({matches_topic})")


def identify_messages(
    messages: DataFrame, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Run the checks shared by readings and heartbeats: topic, payload and device identity."""
    return match_identity(
        decode_payloads(parse_topics(_repartition_small_log(messages), namespace))
    )


def project_readings(messages: DataFrame) -> DataFrame:
    """Add each reading's ``temperature`` and ``humidity`` as doubles.

    Both measures and a timestamp are required. Zero is a valid value, and the physical range is
    not validated, so that sensor error codes reach the table.
    """
    measure_exprs = (
        f"if({_IS_READING}, {payload.as_measure(name)}, NULL) AS {name}"
        for name in _MEASURES
    )
    missing_conditions = [
        f"{MAC} = ''",
        *(f"{payload.text_of(name)} IS NULL" for name in _MEASURES),
        payload.is_blank("timestamp"),
    ]
    required_fields = (*_MEASURES, "timestamp")
    text_exprs = (payload.extract_text(name, _IS_READING) for name in required_fields)
    return reject_rows(
        messages.selectExpr("*", *text_exprs).selectExpr("*", *measure_exprs),
        missing_field=f"{_IS_READING} AND ({' OR '.join(missing_conditions)})",
        bad_number=f"{_IS_READING} AND (temperature IS NULL OR humidity IS NULL)",
    ).drop(*map(payload.text_of, required_fields))


def project_heartbeats(messages: DataFrame) -> DataFrame:
    """Add each heartbeat's five metrics, using defaults for missing values.

    They remain strings until :func:`enforce_columns` casts them, because type errors are
    reported only for registered devices.
    """
    value_exprs = {
        name: payload.as_integer_text(name, default)
        for name, default in METRIC_DEFAULTS.items()
    }
    value_exprs["ntp_sync"] = payload.as_boolean_text("ntp_sync", default=False)
    text_exprs = (payload.extract_text(name, _IS_HEARTBEAT) for name in value_exprs)
    metric_exprs = (
        f"if({_IS_HEARTBEAT}, {expr}, NULL) AS {name}"
        for name, expr in value_exprs.items()
    )
    return reject_rows(
        messages.selectExpr("*", *text_exprs).selectExpr(
            *messages.columns, *metric_exprs
        ),
        missing_field=f"{_IS_HEARTBEAT} AND {MAC} = ''",
    )


def repair_unsynced_clock(messages: DataFrame) -> DataFrame:
    """Add ``device_clock``: the timestamp string to parse, or null to fall back to reception time.

    It is null if the payload has no timestamp string, and for readings from an unset clock, which
    are flagged by ``clock_repaired``. Heartbeats keep their 1970 time so the fault stays visible.
    """
    raw_timestamp = payload.text_of("timestamp")
    needs_repair = f"({_IS_READING} AND {raw_timestamp} <=> '{UNSET_CLOCK}')"
    return messages.selectExpr("*", payload.extract_text("timestamp")).selectExpr(
        *messages.columns,
        f"if({payload.is_string('timestamp')} AND NOT {needs_repair}, {raw_timestamp}, NULL) AS device_clock",
        f"{needs_repair} AS clock_repaired",
    )


def normalize_timestamps(
    messages: DataFrame, apply_negative_offsets: bool = False
) -> DataFrame:
    """Parse ``device_clock`` into the UTC timestamp ``time`` and record its ``origin``.

    Parseable values get origin ``device``. Others fall back to ``received_at`` with origin
    ``reception``, unless they look like a UTC timestamp: then the time is null and the origin is
    ``unreadable``. ``time_with_offset`` always has negative offsets applied.
    """
    origin_expr = f"""CASE
        WHEN _wall_clock IS NOT NULL THEN 'device'
        WHEN {iso_time.looks_like_utc('device_clock')} THEN 'unreadable'
        ELSE 'reception'
    END"""
    reported_offset = (
        f"if(_wall_clock IS NULL, NULL, {iso_time.offset_micros('device_clock')})"
    )
    applied_offset = "_offset" if apply_negative_offsets else "greatest(_offset, 0)"

    def build_time_expr(offset: str) -> str:
        return f"if(origin = 'reception', received_at, timestamp_micros(_wall_clock - {offset}))"

    return (
        messages.selectExpr(
            "*", f"{iso_time.wall_clock_micros('device_clock')} AS _wall_clock"
        )
        .selectExpr("*", f"{origin_expr} AS origin", f"{reported_offset} AS _offset")
        .selectExpr(
            *messages.columns,
            f"{build_time_expr(applied_offset)} AS time",
            "origin",
            f"{build_time_expr('_offset')} AS time_with_offset",
        )
    )


def validate_messages(
    messages: DataFrame, devices: DataFrame, rules: MessageRules = MessageRules()
) -> DataFrame:
    """Run all checks and return one row per message, with its typed values and ``reject_reason``.

    Accepted messages keep only the ``size`` of their payload, which makes them cheap to cache.
    """
    validated = (
        parse_topics(
            _repartition_small_log(messages.selectExpr(*schemas.MESSAGES.names)),
            rules.namespace,
        )
        # Look up devices before decoding, so the extra pass for a large registry skips JSON parsing.
        .transform(flag_orphans, devices, MAC, spread_by="seq")
        .transform(decode_payloads)
        .transform(match_identity)
        .transform(project_readings)
        .transform(project_heartbeats)
        .transform(repair_unsynced_clock)
        .transform(normalize_timestamps, rules.apply_negative_offsets)
        .transform(refuse_orphans, "unknown_device")
        .transform(enforce_columns, _PAYLOAD_SCHEMA)
    )
    return validated.selectExpr(
        "seq",
        "received_at",
        "topic",
        "if(reject_reason IS NULL, NULL, payload) AS payload",
        "coalesce(length(payload), 0) AS size",
        "kind",
        *_PAYLOAD_SCHEMA.names,
        "reject_reason",
    )


def split_by_kind(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the messages that have passed all checks so far into readings and heartbeats."""
    valid_messages = accepted(messages)
    return valid_messages.filter(_IS_READING), valid_messages.filter(_IS_HEARTBEAT)


def route_messages(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert fully validated messages into reading and heartbeat rows, keeping their ``seq``."""
    readings, heartbeats = split_by_kind(
        validated.withColumnRenamed("received_at", "reception_time")
    )
    return (
        readings.selectExpr(*schemas.READING_ARRIVALS.names),
        heartbeats.selectExpr(*schemas.HEARTBEAT_ARRIVALS.names),
    )


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the rejected messages exactly as received, each with its ``reject_reason``."""
    return refused(validated).selectExpr(*schemas.MESSAGES.names, "reject_reason")


def _repartition_small_log(messages: DataFrame) -> DataFrame:
    """Repartition a small batch log across all cores, since decoding costs far more than reading."""
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    if (
        messages.isStreaming
        or estimated_bytes(messages) > num_cores * _SMALL_LOG_BYTES_PER_CORE
    ):
        return messages
    return messages.repartition(num_cores, "seq")
