"""Streaming source for staged events, with event-time and watermark helpers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import epoch_micros, from_epoch_millis, hour_start
from playmart.functions.events import ALLOWED_DELAY_DAYS, arrival_delay_days
from playmart.schemas import DELIVERED_EVENTS_SCHEMA
from playmart.sources.raw_files import parse_delivery_date
from playmart.sources.records import build_event_format

_OPEN_DAYS = ALLOWED_DELAY_DAYS + 1
_DAY_MICROS = 86_400 * 10**6
# Spark's initial watermark is the Unix epoch. Offset event times by whole days so none precedes it.
_EVENT_TIME_OFFSET_MICROS = 720_000 * _DAY_MICROS


def stream_events(
    spark: SparkSession, prefix: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events, including ``log_date``, from the Parquet files that land under a prefix."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    reader = spark.readStream.schema(DELIVERED_EVENTS_SCHEMA).options(
        recursiveFileLookup=True, **rate_limit_options
    )
    return reader.parquet(prefix)


def parse_log_events(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Parse raw log lines into the same schema as ``stream_events``, dropping invalid records."""
    valid_df = build_event_format(paths).parse(lines).filter(F.isnull("reason"))
    return valid_df.withColumn("log_date", parse_delivery_date()).select(
        DELIVERED_EVENTS_SCHEMA.fieldNames()
    )


def filter_on_time_events(events: DataFrame) -> DataFrame:
    """Return the events that were delivered within the allowed delay.

    Lateness is computed from the row alone, so it does not depend on micro-batch boundaries, and
    a timestamp that is years in the future cannot advance the watermark.
    """
    return events.filter(_is_on_time())


def filter_late_events(
    events: DataFrame, max_event_micros: int | None = None
) -> DataFrame:
    """Return the events that ``filter_on_time_events`` excludes.

    This includes events with a null timestamp or delivery date. Given ``max_event_micros``, the
    latest on-time event time from earlier batches, it also includes events whose hour is behind
    the watermark because they were delivered out of order. Spark applies the watermark one batch
    late, so a job may still have counted the first of those.
    """
    is_counted = F.coalesce(_is_on_time(), F.lit(False))
    if max_event_micros is not None:
        is_counted &= (
            epoch_micros(hour_start("ts")) > max_event_micros - _OPEN_DAYS * _DAY_MICROS
        )
    return events.filter(~is_counted)


def event_time_to_ts(event_time: Column | str) -> Column:
    """Convert an offset ``event_time`` back to ``ts``, with millisecond precision."""
    return from_epoch_millis(
        F.unix_millis(event_time) - _EVENT_TIME_OFFSET_MICROS // 1000
    )


def with_event_time_watermark(df: DataFrame) -> DataFrame:
    """Prepare on-time events for ``dropDuplicates``, adding a watermarked ``event_time`` column.

    ``event_time`` is derived from ``ts``. The watermark is only used to evict state: as long as
    deliveries arrive in date order, it stays behind every on-time event still to come. Otherwise,
    ``filter_late_events`` returns the events that fell behind it.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a heavily
    duplicated row would skew a single task. Spark has no streaming operator for map-side
    deduplication, so each Arrow record batch is deduplicated here first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema.toNullable())
        .withColumn(
            "event_time",
            F.timestamp_micros(epoch_micros("ts") + _EVENT_TIME_OFFSET_MICROS),
        )
        .withWatermark("event_time", f"{_OPEN_DAYS} days")
    )


def _is_on_time() -> Column:
    return arrival_delay_days().between(0, ALLOWED_DELAY_DAYS)
