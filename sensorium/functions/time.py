"""Event-time arithmetic as native column expressions.

Wire times are ``yyyy-MM-ddTHH:mm:ss`` in UTC with no offset. Parsing appends an
explicit ``Z``, so the instant does not depend on the session time zone, and a
regular expression first insists on exactly that shape, so that fractions, a
``Z`` suffix, a space or a date alone are rejected rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorium.schemas import BUCKET_SECONDS, WIRE_TIME_FORMAT

_WIRE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_event_time(text: Column) -> Column:
    """The instant named by a wire timestamp; null unless the text has exactly the wire
    shape and names a valid time."""
    return F.when(text.rlike(_WIRE_SHAPE), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def floor_bucket(ts: Column, width: int = BUCKET_SECONDS) -> Column:
    """Epoch seconds rounded down to a multiple of ``width``; agrees with ``window()``
    also before 1970."""
    s = F.unix_seconds(ts)
    return s - F.pmod(s, F.lit(width))


def next_boundary(ts: Column, width: int = BUCKET_SECONDS) -> Column:
    """The smallest multiple of ``width`` epoch seconds strictly after ``ts`` (fractions count)."""
    micros = F.unix_micros(ts)
    step = F.lit(width * 1_000_000)
    return ((micros - F.pmod(micros, step)) / F.lit(1_000_000)).cast("long") + F.lit(width)


def format_event_time(epoch_seconds: Column) -> Column:
    """Epoch seconds as wire text (UTC session required)."""
    return F.date_format(F.timestamp_seconds(epoch_seconds.cast("long")), WIRE_TIME_FORMAT)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def context_id(bucket: Column) -> Column:
    """``ctx_`` then the bucket's epoch seconds, zero-padded to 12 digits."""
    return F.concat(F.lit("ctx_"), F.lpad(bucket.cast("string"), 12, "0"))


def processing_time() -> Column:
    """Wall-clock time of the run as wire text, the ``created_at`` of a context."""
    return F.date_format(F.current_timestamp(), WIRE_TIME_FORMAT)
