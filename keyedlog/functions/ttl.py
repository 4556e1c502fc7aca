"""Time-to-live of a keyed-table write from its (timeout, time unit) pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyedlog.schemas import TIME_UNIT_MS

# Largest number of milliseconds; longer times-to-live and later expiries are cut to it.
LONGEST = 2**63 - 1


def ttl_ms(timeout: Column, unit: Column) -> Column:
    """Timeout in milliseconds; NULL (no expiry) when zero or less or the unit is unknown."""
    per_unit = F.coalesce(*[F.when(unit == F.lit(name), F.lit(ms)) for name, ms in TIME_UNIT_MS.items()],
                          F.lit(None).cast("bigint"))
    return F.when(timeout > 0, F.coalesce(F.try_multiply(timeout.cast("long"), per_unit), F.when(per_unit.isNotNull(), F.lit(LONGEST))))


def expires_ms(write_ms: Column, ttl: Column) -> Column:
    """Expiry instant of a write; NULL when it never expires."""
    return F.when(ttl.isNotNull(), F.when(ttl > F.lit(LONGEST) - write_ms, F.lit(LONGEST)).otherwise(write_ms + ttl))
