"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_instant(value: datetime | str) -> Column:
    """A timestamp literal for an instant; naive datetimes and ISO text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(_to_micros(value)))


def utc_date(col: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def lookback_cutoff(now: datetime, hours: float | None = None, days: float | None = None) -> datetime:
    """``now`` minus the lookback, cut to whole seconds, in UTC.

    Hours win over days; with neither, the lookback is 24 hours. Fractions are allowed.
    """
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    if hours is not None:
        span_micros = round(hours * 3_600_000_000)
    elif days is not None:
        span_micros = round(days * _MICROS_PER_DAY)
    else:
        span_micros = 24 * 3_600_000_000
    micros = _to_micros(now) - span_micros
    seconds = micros // 1_000_000
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def cutoff_text(cutoff: datetime) -> str:
    """An instant as UTC ISO-8601 text ending in ``Z``, as modified-since filters take it."""
    return cutoff.astimezone(timezone.utc).replace(microsecond=0).strftime("%Y-%m-%dT%H:%M:%SZ")


def _to_micros(value: datetime) -> int:
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    delta = value.astimezone(timezone.utc) - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
