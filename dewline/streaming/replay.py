"""Replay a recorded feed through a streaming job, for backfills or testing on historical data."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dewline.concurrency import run_concurrently
from dewline.sources.message_log import BYTES_PER_BATCH, read_records
from dewline.sources.scratch import new_folder

BY_RECEPTION = "unix_micros(reception_time)"


class Inbox:
    """A landing directory that receives a recorded feed incrementally and unmodified."""

    def __init__(self, feed: DataFrame):
        self._recording = feed
        self.folder = new_folder(feed.sparkSession, "inbox")

    def deliver(self, predicate: str) -> None:
        """Append the rows matching ``predicate`` to the landing directory."""
        self._recording.filter(predicate).write.parquet(self.folder, mode="append")

    def stream(self, bytes_per_batch: int | None = BYTES_PER_BATCH) -> DataFrame:
        """Read the landing directory as a stream. Requires at least one prior delivery."""
        read_stream = partial(
            read_records, streaming=True, bytes_per_batch=bytes_per_batch
        )
        return read_stream(
            self._recording.sparkSession, self.folder, self._recording.schema
        )


def compute_delivery_boundaries(
    feed: DataFrame, position: str, deliveries: int
) -> list[int]:
    """Return quantiles of the integer expression ``position`` that split a feed roughly evenly."""
    probabilities = [i / deliveries for i in range(1, deliveries)]
    positions = feed.selectExpr(f"{position} AS position")
    return sorted(
        {
            int(quantile)
            for quantile in positions.approxQuantile("position", probabilities, 0.01)
        }
    )


def between_cuts(position: str, cuts: Sequence[int]) -> list[str]:
    """Build one range predicate per delivery, in order. Each row matches exactly one."""
    bounds = [
        "true",
        *(f"({position} >= {boundary}) IS TRUE" for boundary in cuts),
        "false",
    ]
    return [f"({lower}) AND NOT ({upper})" for lower, upper in pairwise(bounds)]


def replay(
    feeds: Sequence[DataFrame],
    position: str,
    start: Callable[..., StreamingQuery],
    deliveries: int,
    in_order: bool = False,
) -> None:
    """Replay the feeds in ``position`` order, running the job to completion after each delivery.

    ``start`` is called with one stream per feed. Every run after the first resumes from the
    previous run's checkpoint and tables. Files within a delivery are unordered, so set
    ``in_order`` for an order-sensitive job to process each delivery as a single batch.
    """
    spark = feeds[0].sparkSession
    inboxes = [Inbox(feed) for feed in feeds]
    for predicate in between_cuts(
        position, compute_delivery_boundaries(feeds[0], position, deliveries)
    ):
        run_concurrently(
            spark, *(partial(inbox.deliver, predicate) for inbox in inboxes)
        )
        streams = (
            inbox.stream(None if in_order else BYTES_PER_BATCH) for inbox in inboxes
        )
        start(*streams).awaitTermination()
