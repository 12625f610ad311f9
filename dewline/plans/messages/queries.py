"""Queries that expose each message validation step over the full log."""

from pyspark.sql import DataFrame, SparkSession

from dewline import schemas
from dewline.functions.heartbeats import METRIC_DEFAULTS
from dewline.jobs.ingest import split_log
from dewline.operators import constraints, messages
from dewline.plans.extract import read, read_all
from dewline.schemas import MAC
from dewline.sources import message_log
from dewline.sources.scratch import new_folder

_METRICS = (*METRIC_DEFAULTS, "ntp_sync")


def read_messages(
    spark: SparkSession, folder: str, file_format: str = "json"
) -> DataFrame:
    """Write the message log to files, read it back, and hex-encode the payloads."""
    log_path = new_folder(spark, "log")
    message_log.write_messages(
        read(spark, folder, "sensor_messages"), log_path, file_format
    )
    return message_log.read_messages(spark, log_path, file_format).selectExpr(
        "seq", "received_at", "topic", "hex(payload) AS payload_hex"
    )


def parse_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the sender and message kind from each topic, or report the reject reason."""
    parsed = messages.parse_topics(read(spark, folder, "sensor_messages"))
    return parsed.selectExpr("seq", MAC, "kind", "reject_reason")


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that each payload is a single JSON object and count its top-level fields."""
    decoded = messages.decode_payloads(read(spark, folder, "sensor_messages"))
    keys_expr = "map_keys(try_cast(doc AS map<string, variant>))"
    return decoded.selectExpr(
        "seq", f"array_size({keys_expr}) AS field_count", "reject_reason"
    )


def match_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages whose payload device ID is missing or does not match the topic."""
    mismatched = _read_identified_messages(spark, folder).filter(
        "reject_reason = 'device_mismatch'"
    )
    return mismatched.selectExpr("seq", MAC, "device_id")


def route_messages(
    spark: SparkSession, folder: str, namespace: str = messages.DEFAULT_NAMESPACE
) -> DataFrame:
    """Validate topic, payload and identity, returning the kind and sender or a reject reason."""
    raw_messages = read(spark, folder, "sensor_messages")
    routed = split_log(raw_messages, new_folder(spark, "routes"), namespace)
    return routed.selectExpr("seq", "kind", MAC, "reject_reason")


def project_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract measurements from routed readings, flagging missing or non-numeric fields."""
    readings, _ = messages.split_by_kind(_read_identified_messages(spark, folder))
    return messages.project_readings(readings).selectExpr(
        "seq", MAC, "temperature", "humidity", "reject_reason"
    )


def project_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Extract metrics from routed heartbeats, applying defaults and flagging invalid values."""
    _, heartbeats = messages.split_by_kind(_read_identified_messages(spark, folder))
    validated = constraints.enforce_columns(
        messages.project_heartbeats(heartbeats), schemas.HEARTBEATS
    )
    return validated.selectExpr("seq", MAC, *_METRICS, "reject_reason")


def repair_unsynced_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Return each routed message's effective timestamp string, flagging unsynced clocks."""
    repaired = messages.repair_unsynced_clock(
        constraints.accepted(_read_identified_messages(spark, folder))
    )
    return repaired.selectExpr("seq", "kind", "device_clock", "clock_repaired")


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each routed message's UTC timestamp and the source of that timestamp."""
    return (
        constraints.accepted(_read_identified_messages(spark, folder))
        .transform(messages.repair_unsynced_clock)
        .transform(messages.normalize_timestamps)
        .selectExpr("seq", "kind", "time", "origin", "time_with_offset")
    )


def enforce_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages from registered devices whose time or values violate column constraints."""
    validated = messages.validate_messages(
        *read_all(spark, folder, "sensor_messages", "devices")
    )
    invalid = validated.filter("reject_reason = 'bad_column_value'")
    return invalid.selectExpr("seq", "kind", MAC, "time")


def _read_identified_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.identify_messages(read(spark, folder, "sensor_messages"))
