"""Bounded-memory summaries of the log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, counters: int = 2000, report_share: float = 0.005) -> DataFrame:
    """Items holding at least about ``report_share`` of all rows, with estimated counts.

    One pass, in which each task sends a single sketch.  An estimate is off by N / ``counters`` at most:
    Spark's sketch errs by 3.5 / m with a table of m places, of which it fills three quarters.
    """
    tracked = 3 * counters
    # Fewer than this many items can have an estimate that large.
    most = min(tracked, math.ceil(2 / report_share))
    summary = df.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"))
    return (summary.select("total", F.inline("top").alias("item", "count")).where(F.col("count") >= F.col("total") * F.lit(report_share))
            .select(F.col("item").alias(col), F.col("count").cast("bigint").alias("est_writes")))
