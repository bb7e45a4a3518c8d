"""Small shared helpers for Column code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """A Column, or a column name turned into one."""
    return c if isinstance(c, Column) else F.col(c)
