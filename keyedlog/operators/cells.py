"""Cells of the exported keyed tables: versions, expiry and visibility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["table_name", "row_key", "family", "qualifier"]


def cell_versions(cells: DataFrame) -> DataFrame:
    """Cells with ``write_ms`` and ``expires_ms`` (write time + TTL; NULL when it never expires)."""
    write_ms = F.unix_millis(F.col("write_ts"))
    return cells.select(
        *CELL, "val", write_ms.alias("write_ms"), "ttl_ms",
        F.when(F.col("ttl_ms").isNotNull(), write_ms + F.col("ttl_ms")).alias("expires_ms"))


def newest_versions(cells: DataFrame) -> DataFrame:
    """The newest version of every cell; repeated rows are copies and count once.

    One aggregation keyed by the cell, partially aggregated before its shuffle.
    """
    v = cell_versions(cells)
    newest = F.max(F.struct("write_ms", "val", "ttl_ms", "expires_ms")).alias("_v")
    return v.groupBy(*CELL).agg(newest).select(*CELL, "_v.*")


def live_at(expires_ms: Column, at_ms: Column) -> Column:
    """A value is live through its expiry instant; NULL expiry never expires."""
    return expires_ms.isNull() | (at_ms <= expires_ms)


def visible_cells(cells: DataFrame, at_ms: int) -> DataFrame:
    """Cells whose newest version is live at ``at_ms``; an expired newest version hides the cell
    even when an older version would still be live."""
    newest = newest_versions(cells)
    return newest.where(live_at(F.col("expires_ms"), F.lit(at_ms)))
