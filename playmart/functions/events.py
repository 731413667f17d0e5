"""Constants, predicates and derived columns for activity log events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.dates import day_of
from playmart.functions.hashing import row_fingerprint
from playmart.schemas import STAGING_EVENTS

# Values of the log's page column.
PLAY = "NextSong"
LIKE = "Like"
DISLIKE = "Dislike"
ADVERT = "Advert"
PLANS = "Plans"
CHECKOUT = "Checkout"
SUBSCRIBE = "Subscribe"

# Maximum arrival delay, in days, before an event is classified as very late.
ALLOWED_DELAY_DAYS = 3


def is_page(page: str) -> Column:
    return F.col("page") == page


def is_play() -> Column:
    return is_page(PLAY)


def is_failure() -> Column:
    return F.col("status") >= 400


def arrival_delay_days() -> Column:
    """Return the number of days from the event date to its delivery date (``log_date``)."""
    return F.datediff("log_date", day_of("ts"))


def event_dedup_key() -> Column:
    """Return a deduplication key that identifies an event across deliveries."""
    return row_fingerprint(STAGING_EVENTS.columns)
