"""Time conversions and window labels as column expressions.

All arithmetic is on integer epoch milliseconds, so results do not depend on
the session time zone and agree with any engine that uses integer maths.
Windows are aligned to the epoch: a window of length ``L`` ms covers
``[k*L, k*L + L)`` and is labelled by its end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Epoch milliseconds of the whole days that a timestamp can hold (64-bit
# microseconds), so that the end of a message's window fits as well.
DAY_MS = 86400000
MAX_EPOCH_MS = 2**63 // 1000 // DAY_MS * DAY_MS - 1
MIN_EPOCH_MS = -MAX_EPOCH_MS - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: Column | str, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact for any long."""
    v = _col(value)
    return F.call_function("div", v - F.pmod(v, F.lit(divisor)), F.lit(divisor))


def epoch_millis(ts: Column | str, data_type: T.DataType | None = None) -> Column:
    """Epoch milliseconds of a timestamp, rounded toward minus infinity.

    A ``TIMESTAMP_NTZ`` value is read as UTC wall-clock time, independent of
    the session zone.
    """
    c = _col(ts)
    if isinstance(data_type, T.TimestampNTZType):
        micros = F.timestamp_diff("MICROSECOND", _ntz_epoch(), c)
    else:
        micros = F.unix_micros(c)
    return floor_div(micros, 1000)


def utc_instant(ts: Column | str, data_type: T.DataType) -> Column:
    """A timestamp of either type as an instant; ``TIMESTAMP_NTZ`` is read as UTC wall-clock time."""
    if isinstance(data_type, T.TimestampNTZType):
        return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _ntz_epoch(), _col(ts)))
    return _col(ts)


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """The instant ``ms`` milliseconds after the epoch."""
    return F.timestamp_millis(_col(ms))


def window_start_ms(ms: Column | str, length_ms: int = 5000) -> Column:
    """Start of the epoch-aligned window ``[start, start + length)`` holding ``ms``."""
    v = _col(ms)
    return v - F.pmod(v, F.lit(length_ms))


def window_end_ms(ms: Column | str, length_ms: int = 5000, closed: str = "left") -> Column:
    """End of the window holding ``ms``, in epoch ms.

    ``closed="left"`` uses ``[k*L, k*L + L)``: an instant on a boundary opens
    the next window. ``closed="right"`` uses ``(k*L, k*L + L]``: it closes the
    window that ends there.
    """
    v = _col(ms)
    if closed == "right":
        v = v - F.lit(1)
    elif closed != "left":
        raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")
    return window_start_ms(v, length_ms) + F.lit(length_ms)


def window_end_label(ms: Column | str, length_ms: int = 5000, closed: str = "left") -> Column:
    """End of the window holding ``ms`` as a timestamp."""
    return epoch_ms_to_timestamp(window_end_ms(ms, length_ms, closed))


def utc_text(ms: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format epoch milliseconds as UTC text, whatever the session zone."""
    ntz = F.timestamp_add("MILLISECOND", _col(ms), _ntz_epoch())
    return F.date_format(ntz, pattern)


# Accepted forms of a document's window time: 'yyyy-MM-dd HH:mm:ss' as the
# sender writes it, and ISO text with 'T', an optional fraction and 'Z' as the
# stream processor writes it.
_PLAIN_WT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_WT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"


def normalize_window_time(wt: Column | str) -> Column:
    """Read either form of ``wt`` as a UTC instant; null when it is neither.

    Fractions beyond microseconds are truncated, the precision of a Spark
    timestamp.
    """
    c = _col(wt)
    iso = F.regexp_like(c, F.lit(_ISO_WT))
    plain = F.regexp_like(c, F.lit(_PLAIN_WT))
    text = F.when(plain, F.concat(c, F.lit("+00:00"))).when(
        iso, F.concat(F.regexp_replace(F.regexp_replace(c, "T", " "), "Z$", ""), F.lit("+00:00")))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]XXX"))
