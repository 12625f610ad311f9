"""Builders for small test inputs. MACs are synthetic, from the locally administered range."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline import schemas

A = "02:00:00:00:00:0A"
B = "02:00:00:00:00:0B"
STRANGER = "02:00:00:00:00:FF"
SITE = "CELLAR"

MINUTE = timedelta(minutes=1)
ABSENT = object()


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


TEN_AM = utc("2024-01-15 10:00")
RECEIVED_AT = utc("2024-01-15 10:00:02.5")


def arrow_table(schema: StructType, rows) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(spark, schema: StructType | str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows))


def rows_of(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps as UTC-aware datetimes."""
    selected_df = table.selectExpr(*columns) if columns else table
    return [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]


def sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        rows_of(table, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def devices(spark, device_sites=((A, SITE), (B, None))) -> DataFrame:
    rows = [
        (row_id, mac, site, None, None)
        for row_id, (mac, site) in enumerate(device_sites, 1)
    ]
    return make_df(spark, schemas.DEVICES, rows)


def readings(spark, *points) -> DataFrame:
    """Build a DataFrame of stored readings from ``(mac, time, temperature)`` tuples."""
    rows = [(time, mac, temperature, 50.0, time) for mac, time, temperature in points]
    return make_df(spark, schemas.READINGS, rows)


def arrivals(spark, *points) -> DataFrame:
    """Build a DataFrame of decoded readings from ``(seq, mac, time, temperature)`` tuples."""
    rows = [
        (seq, time, mac, value, 50.0, time or RECEIVED_AT)
        for seq, mac, time, value in points
    ]
    return make_df(spark, schemas.READING_ARRIVALS, rows)


def make_reading_message(mac: str = A, **changes) -> tuple[str, bytes]:
    fields = {"temperature": 21.5, "humidity": 40, "timestamp": "2024-01-15T10:00:00Z"}
    return _make_message(mac, "data", {**fields, **changes})


def make_heartbeat_message(mac: str = A, **fields) -> tuple[str, bytes]:
    return _make_message(mac, "heartbeat", fields)


def make_messages_df(
    spark, *messages: tuple[str, bytes | None], first_seq: int = 0
) -> DataFrame:
    rows = [
        (seq, RECEIVED_AT, *message) for seq, message in enumerate(messages, first_seq)
    ]
    return make_df(spark, schemas.MESSAGES, rows)


def _make_message(mac: str, message_type: str, fields: dict) -> tuple[str, bytes]:
    payload = {
        key: value
        for key, value in {"device_id": mac, **fields}.items()
        if value is not ABSENT
    }
    return f"telemetry/sensor/{mac}/{message_type}", json.dumps(payload).encode()
