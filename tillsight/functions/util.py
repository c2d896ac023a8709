"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accepts a column name or a Column and returns a Column."""
    return c if isinstance(c, Column) else F.col(c)
