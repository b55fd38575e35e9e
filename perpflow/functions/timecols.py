"""Column expressions for epoch-millisecond time.

All stored times are BIGINT epoch milliseconds, UTC. These helpers never go
through the session time zone, so results do not depend on session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..feeds import HOUR_MS, PERIOD_MS

DAY_MS = 86400000


def floor_time(col: Column | str, step_ms: int = HOUR_MS) -> Column:
    """Truncate epoch ms to the start of its step: ``t - t mod step``.

    Integer division keeps this exact; ``/`` would give a double.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c - F.pmod(c, F.lit(step_ms))).cast("bigint")


def ceil_time(ms: int, step_ms: int = HOUR_MS) -> int:
    """Smallest multiple of ``step_ms`` at or above ``ms``, for literal bounds."""
    return -((-ms) // step_ms) * step_ms


def epoch_ms(col: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP column, truncating sub-millisecond digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c)


def elapsed_ms(later: Column | str, earlier: Column | str) -> Column:
    """Milliseconds between two TIMESTAMP columns, truncated toward zero."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    diff_us = F.unix_micros(a) - F.unix_micros(b)
    rem = F.when(diff_us >= 0, F.pmod(diff_us, F.lit(1000))).otherwise(-F.pmod(-diff_us, F.lit(1000)))
    return ((diff_us - rem) / F.lit(1000)).cast("bigint")


def period_ms(col: Column | str) -> Column:
    """Length in ms of a period string such as ``'1h'``; NULL for unknown periods."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for name, ms in PERIOD_MS.items():
        expr = (F.when(c == name, F.lit(ms)) if expr is None else expr.when(c == name, F.lit(ms)))
    return expr.otherwise(F.lit(None).cast("bigint"))


def year_of(col: Column | str) -> Column:
    """Calendar year (UTC) of an epoch-ms column, as an int partition value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(F.date_from_unix_date(F.floor(c / DAY_MS).cast("int"))).cast("int")


def iso_utc(ms: int) -> str:
    """ISO-8601 text with a ``+00:00`` offset, the form watermark rows store."""
    import datetime as _dt

    return _dt.datetime.fromtimestamp(ms / 1000, tz=_dt.timezone.utc).isoformat()
