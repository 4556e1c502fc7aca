"""Splitting documents into those that models learn from and those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, parts: int) -> Column:
    """Number from 0 to ``parts`` - 1 that depends on the id alone; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts, F.lit(0))


def bounded_sample(rows: DataFrame, by: str, per_group: int) -> DataFrame:
    """About ``per_group`` whole rows at most of each value of ``by``, always the same ones."""
    share = rows.groupBy(by).agg((F.lit(float(per_group)) / F.count(F.lit(1))).alias("_share"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return rows.join(F.broadcast(share), by).where(draw < F.col("_share")).drop("_share")
