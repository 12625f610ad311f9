"""Read and write the message log: a landing folder with one record per broker message.

Parquet files have the columns of :data:`dewline.schemas.MESSAGES`. JSON Lines files have the same
fields, with ``received_at`` in ISO 8601 and ``payload`` base64-encoded, since a payload may not be
valid text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dewline import schemas

# Fail the job on a corrupt log file instead of producing rows of nulls.
_READ_OPTIONS = {"json": {"mode": "FAILFAST", "timeZone": "UTC"}, "parquet": {}}
_WRITE_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    "parquet": {},
}
FILE_FORMATS = tuple(_READ_OPTIONS)

BYTES_PER_BATCH = 1 << 30


def read_records(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    streaming: bool = False,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Read files with an explicit schema as a batch or streaming DataFrame.

    Each micro-batch is limited to ``files_per_batch`` if set, otherwise to roughly
    ``bytes_per_batch``. Any remaining backlog is deferred to later batches. Jobs that need
    ordered input should disable both limits, unless the files arrive in that order.
    """
    _validate_log_args(folder, file_format)
    reader = spark.readStream if streaming else spark.read
    if streaming and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif streaming and bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return (
        reader.schema(schema)
        .options(**_READ_OPTIONS[file_format])
        .load(folder, file_format)
    )


def read_messages(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a message log as a batch or streaming DataFrame."""
    return read_records(
        spark, folder, schemas.MESSAGES, file_format, streaming, files_per_batch
    )


def write_messages(
    messages: DataFrame, folder: str, file_format: str = "parquet"
) -> None:
    """Append messages to a log, preserving payload bytes, null payloads and microseconds."""
    _validate_log_args(folder, file_format)
    writer = messages.selectExpr(*schemas.MESSAGES.names).write
    writer.options(**_WRITE_OPTIONS[file_format]).save(
        folder, file_format, mode="append"
    )


def _validate_log_args(folder: str, file_format: str) -> None:
    if not folder:
        raise ValueError("the location of the files is required")
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the file format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
