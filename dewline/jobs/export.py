"""Incremental export of readings for a downstream warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from dewline import schemas
from dewline.functions.clock import as_utc, in_time_range
from dewline.operators.joins import lookup_join
from dewline.schemas import MAC
from dewline.sources.table import Table, TableSpec

EXPORTED_READINGS = TableSpec(
    "exported_readings",
    StructType(
        [
            *schemas.READINGS,
            schemas.DEVICES["site_ref"],
            StructField("export_run", IntegerType()),
        ]
    ),
    key=(MAC, "time", "export_run"),
    append_only=True,
)


def export_changed_readings(
    readings_df: DataFrame, devices_df: DataFrame, export_dir: str, watermark: datetime
) -> str | None:
    """Export readings received at or after the previous run's watermark and before ``watermark``.

    Filtering on reception time captures late data, corrections and readings with clock skew.
    Readings with a null reception time are included in the first run. ``watermark`` must not be
    ahead of ingestion.

    Returns the run's output directory, or ``None`` if an earlier run already reached
    ``watermark``. The watermark is committed atomically with the output, so it never advances
    past an incomplete write.
    """
    table = Table(readings_df.sparkSession, export_dir, EXPORTED_READINGS)
    metadata = table.version().notes
    watermark = as_utc(watermark)
    previous_watermark = datetime.fromisoformat(metadata["limit"]) if metadata else None
    if previous_watermark and watermark <= previous_watermark:
        return None

    run_id = metadata.get("run", 0) + 1
    time_filter = in_time_range("reception_time", previous_watermark, watermark)
    changed_df = readings_df.filter(
        time_filter
        if previous_watermark
        else f"{time_filter} OR reception_time IS NULL"
    )
    enriched_df = lookup_join(
        changed_df,
        devices_df.selectExpr(MAC, "site_ref"),
        [MAC],
        "left",
        spread_by="time",
    )
    (run_dir,) = table.put(
        enriched_df.selectExpr("*", f"{run_id} AS export_run"),
        notes={"run": run_id, "limit": watermark.isoformat()},
    )
    return f"{table.path}/{run_dir}"


def exported_readings(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the rows from all completed export runs."""
    return Table(spark, export_dir, EXPORTED_READINGS).read()
