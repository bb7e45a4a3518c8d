"""Column-level helpers.  All are built from ``pyspark.sql.functions`` and stay in whole-stage codegen."""

from pitwall.functions.scalars import (
    category_label,
    clean_compound,
    duration_to_millis,
    flag_to_percent,
    local_wall_clock,
    millis_to_duration,
    millis_to_timestamp,
    parse_double,
    parse_millis,
    strict_mean,
    utc_wall_clock,
)

__all__ = [
    "category_label",
    "clean_compound",
    "duration_to_millis",
    "flag_to_percent",
    "local_wall_clock",
    "millis_to_duration",
    "millis_to_timestamp",
    "parse_double",
    "parse_millis",
    "strict_mean",
    "utc_wall_clock",
]
