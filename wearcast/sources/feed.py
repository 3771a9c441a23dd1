"""Current readings from the live sensor feed.

The feed is delivered at least once and out of order: a message can be
re-delivered with the same ``reading_id``, a unit's cycle can be corrected
later under a new id, and some messages arrive days late. The current value
of an engine cycle is the message received last (largest ``reading_id`` on a
tie). The reduction is a keyed aggregate, so Spark combines map-side before
the shuffle and a hot engine is spread over its many cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.config import READINGS
from wearcast.functions import nan_to_null

#: The message with the largest of these is the current one of its engine cycle.
RECEIVED = ["received_at", "reading_id"]
FEED_COLUMNS = ["reading_id", "fleet", "unit", "cycle", "recorded_at", "received_at", *READINGS]


def clean_feed(feed: DataFrame) -> DataFrame:
    """The feed with NaN readings stored as NULL."""
    return feed.select(
        *[nan_to_null(c).alias(c) if c in READINGS else F.col(c) for c in FEED_COLUMNS])


def feed_messages(feed: DataFrame, columns: list[str]) -> DataFrame:
    """All messages with their keys, ``columns`` and what tells which one was received last."""
    return clean_feed(feed.select(*FEED_COLUMNS)).select("fleet", "unit", "cycle", *columns, *RECEIVED)


def current_readings(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (fleet, unit, cycle): the latest-received message.

    ``columns`` limits the carried payload (column pruning at the scan);
    NULL fleet is one group of its own.
    """
    payload = [c for c in (columns or FEED_COLUMNS) if c not in ("fleet", "unit", "cycle")]
    df = clean_feed(feed.select(*FEED_COLUMNS))
    latest = F.max_by(F.struct(*[F.col(c) for c in payload]),
                      F.struct("received_at", "reading_id")).alias("_m")
    out = df.groupBy("fleet", "unit", "cycle").agg(latest)
    return out.select("fleet", "unit", "cycle", *[F.col(f"_m.{c}").alias(c) for c in payload])
