"""Numeric helpers that keep values finite."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import when


def clamp(value: Column, limit: float = sys.float_info.max) -> Column:
    """Clamp a value to ``[-limit, limit]``. Unlike ``least``, this preserves nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
