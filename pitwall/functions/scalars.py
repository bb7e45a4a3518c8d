"""Scalar Column functions: time conversions, flags, labels and null-strict means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.util import as_column

COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")
"""The five tyre compound names; anything else is reported as UNKNOWN."""

UNKNOWN_COMPOUND = "UNKNOWN"

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EPOCH_UTC = "TIMESTAMP '1970-01-01 00:00:00 UTC'"
_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def millis_to_timestamp(ms, origin_ms: int = 0) -> Column:
    """Milliseconds since ``origin_ms`` (default the Unix epoch) as a UTC instant, keeping milliseconds."""
    col = as_column(ms).cast("long")
    if origin_ms:
        col = col + F.lit(int(origin_ms))
    return F.timestamp_millis(col)


def millis_to_duration(ms) -> Column:
    """Whole milliseconds as an exact ``INTERVAL DAY TO SECOND``; null stays null."""
    return (F.expr("INTERVAL '0.001' SECOND") * as_column(ms).cast("long")).cast(
        "interval day to second"
    )


def duration_to_millis(d) -> Column:
    """Inverse of :func:`millis_to_duration`: a day-time interval as whole milliseconds."""
    return F.unix_millis(F.expr(_EPOCH_UTC) + as_column(d))


def utc_wall_clock(epoch_ms) -> Column:
    """Epoch milliseconds as the UTC wall-clock reading (``TIMESTAMP_NTZ``), independent of the session zone."""
    return F.expr(_EPOCH_NTZ) + millis_to_duration(epoch_ms)


def local_wall_clock(epoch_ms, zone) -> Column:
    """Wall-clock time of the instant ``epoch_ms`` in ``zone`` (IANA name), as ``TIMESTAMP_NTZ``.

    The instant is unchanged; only how it is shown moves with the zone and its
    daylight-saving rules.  A null instant or zone gives null.
    """
    zone_col = as_column(zone)
    local = F.convert_timezone(F.lit("UTC"), zone_col, utc_wall_clock(epoch_ms))
    return F.when(zone_col.isNotNull(), local)


def flag_to_percent(flag) -> Column:
    """Boolean channel on a 0/100 scale: true is 100.0, false 0.0, null stays null."""
    return as_column(flag).cast("double") * F.lit(100.0)


def category_label(x) -> Column:
    """A whole number as a category label: ``2`` and never ``2.0``."""
    return as_column(x).cast("long").cast("string")


def strict_mean(x) -> Column:
    """Mean over all rows of the group that is null as soon as one input is null.

    Spark's ``avg`` skips nulls; the metrics here must not, so one missing
    sample makes the whole mean unknown.
    """
    col = as_column(x)
    return F.when(F.count(col) == F.count(F.lit(1)), F.avg(col.cast("double")))


def strict_share(predicate) -> Column:
    """Share (0 to 1) of rows where ``predicate`` holds; null if any row's test is null."""
    return strict_mean(as_column(predicate).cast("double"))


def clean_compound(raw) -> Column:
    """Raw compound text, trimmed and upper-cased, mapped to one of :data:`COMPOUNDS` or ``UNKNOWN``."""
    norm = F.upper(F.trim(as_column(raw)))
    return F.when(norm.isin(*COMPOUNDS), norm).otherwise(F.lit(UNKNOWN_COMPOUND))


def trimmed_upper(raw) -> Column:
    """Raw text trimmed of white space and upper-cased; null stays null."""
    return F.upper(F.trim(as_column(raw)))


def parse_millis(text) -> Column:
    """Millisecond text or number as whole milliseconds, rounded half away from zero.

    Accepts plain or exponent notation (``98560``, ``98.560e3``, ``1e5``) and
    parses it exactly as a decimal.  Anything that is not a number gives null.
    """
    raw = F.trim(as_column(text).cast("string"))
    numeric = raw.rlike(_NUMBER_PATTERN)
    return F.when(numeric, raw.try_cast("decimal(38,0)")).try_cast("long")


def parse_double(text) -> Column:
    """Number or numeric text as a double; anything else gives null."""
    raw = F.trim(as_column(text).cast("string"))
    return F.when(raw.rlike(_NUMBER_PATTERN), raw.try_cast("double"))
