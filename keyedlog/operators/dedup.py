"""First-write-wins deduplication with a time-to-live, as a distributed fold.

Per key, writes are applied in ``(write_ms, topic, partition, offset)`` order.  The first write
is accepted; a later write is accepted only when its ``write_ms`` exceeds the expiry
(``write_ms + ttl``) of the last *accepted* write.  Rejected writes extend nothing, so the
decision depends on the chain of accepted writes and no single window function expresses it.

How it runs.  Time is cut into buckets no wider than the smallest TTL.  Two accepted writes of
one key are more than a TTL apart, so each bucket holds at most one accepted write per key: the
smallest write of the bucket that is later than the key's current expiry.  The job therefore
walks the buckets in time order; each step is a join of that bucket's writes with the expiries
still in force (one row per key) and a ``min(struct(...))`` per key, which Spark partially
aggregates before the shuffle.  A key holding a third of all rows is thus spread over every task
of every step instead of being gathered into one list; AQE broadcasts the expiry side when it is
small and splits skewed partitions otherwise.  The number of steps is the time span divided by
the bucket width (4 for a month at 10 days), and each step reads only its bucket's Parquet
partition.  Every step's output is staged, so the lineage stays one step deep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.session import stage

NEVER = 9_223_372_036_854_775_807  # expiry of a value without TTL (Long.MAX_VALUE ms)

_ORDER_FIELDS = ["write_ms", "topic", "partition", "offset"]


def first_write_wins(writes: DataFrame, ttl_ms: int | None = None, *, ttl_col: str | None = None,
                     bucket_ms: int | None = None, seed: DataFrame | None = None,
                     group_cols: Sequence[str] = (), payload_cols: Sequence[str] = ("val",),
                     time_range: tuple[int, int] | None = None) -> DataFrame:
    """Accepted writes of a first-write-wins table.

    ``writes`` has ``key``, ``write_ms``, ``topic``, ``partition``, ``offset``, the
    ``payload_cols`` and any ``group_cols`` (independent tables, e.g. one per TTL).  Identical
    copies of a write change nothing.  The TTL is either the constant ``ttl_ms`` or the per-row
    column ``ttl_col`` (then ``bucket_ms`` must not exceed its smallest value).  ``ttl_ms=None``
    without ``ttl_col`` keeps the first value forever.

    ``seed`` (``group_cols + key, blocked_until``) holds values already in the table: a write at
    or before ``blocked_until`` is rejected, as an accepted write would reject it.

    ``time_range`` (smallest, largest ``write_ms``), when the caller knows it, saves the job
    that would otherwise find the buckets spanned.

    Returns the accepted rows with ``expires_ms`` (NULL without TTL).
    """
    keys = [*group_cols, "key"]
    carried = [c for c in payload_cols] + ([ttl_col] if ttl_col else [])
    order = F.struct(*[F.col(c) for c in _ORDER_FIELDS], *[F.col(c) for c in carried])

    def smallest_per_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.min(order).alias("_w")).select(*keys, "_w.*")

    if ttl_ms is None and ttl_col is None:
        cand = writes
        if seed is not None:
            cand = cand.join(seed.select(*keys).distinct(), keys, "left_anti")
        return smallest_per_key(cand).withColumn("expires_ms", F.lit(None).cast("bigint"))

    width = bucket_ms or ttl_ms
    if not width or width <= 0:
        raise ValueError("TTL and bucket width must be positive")
    ttl = F.lit(ttl_ms) if ttl_col is None else F.col(ttl_col)

    bucketed = (writes.select(*keys, *_ORDER_FIELDS, *carried)
                .withColumn("_bucket", F.floor(F.col("write_ms") / F.lit(width))))
    if time_range is not None:
        spans = (time_range[0] // width, time_range[1] // width)
    else:
        spans = bucketed.agg(F.min("_bucket"), F.max("_bucket")).first()
    if spans[0] is None:
        return bucketed.drop("_bucket").limit(0).withColumn("expires_ms", F.lit(None).cast("bigint"))
    if spans[0] == spans[1]:
        # One bucket: a single step, no staging and no lineage to cut.
        return _step(bucketed.drop("_bucket"), [], seed, keys, ttl, spans[0] * width,
                     smallest_per_key).withColumn("expires_ms", F.col("write_ms") + ttl)

    staged = stage(bucketed, "writes", partition_by=["_bucket"])
    buckets = sorted(r[0] for r in staged.select("_bucket").distinct().collect())
    if not buckets:
        return staged.drop("_bucket").withColumn("expires_ms", F.lit(None).cast("bigint"))
    state = seed.select(*keys, "blocked_until") if seed is not None else None
    accepted: list[DataFrame] = []
    for i, b in enumerate(buckets):
        step = _step(staged.where(F.col("_bucket") == F.lit(b)).drop("_bucket"),
                     [] if state is None else [state], None, keys, ttl, b * width, smallest_per_key)
        if i == len(buckets) - 1:
            accepted.append(step)
            break
        # The expiries in force for the next bucket: the previous ones still running and those
        # of this bucket's accepted writes, one per key.  They are saved together with the
        # accepted rows in one staged table, so every step's plan has the same small size.
        nxt = buckets[i + 1] * width
        blockers = step.select(*keys, (F.col("write_ms") + ttl).alias("blocked_until"))
        if state is not None:
            blockers = blockers.unionByName(state)
        new_state = (blockers.where(F.col("blocked_until") >= F.lit(nxt)).groupBy(*keys)
                     .agg(F.max("blocked_until").alias("blocked_until")))
        both = stage(
            step.withColumn("_kind", F.lit("accepted")).withColumn("blocked_until", F.lit(None).cast("bigint"))
            .unionByName(new_state.withColumn("_kind", F.lit("state")), allowMissingColumns=True), "step")
        accepted.append(both.where(F.col("_kind") == "accepted").drop("_kind", "blocked_until"))
        state = both.where(F.col("_kind") == "state").select(*keys, "blocked_until")

    out = accepted[0]
    for acc in accepted[1:]:
        out = out.unionByName(acc)
    return out.withColumn("expires_ms", F.col("write_ms") + ttl)


def _step(bucket_writes: DataFrame, in_force: list[DataFrame], seed: DataFrame | None,
          keys: list[str], ttl, lo: int, smallest_per_key) -> DataFrame:
    """Accepted writes of one bucket given the expiries in force (``keys, blocked_until``)."""
    blockers = list(in_force)
    if seed is not None:
        blockers.append(seed.select(*keys, "blocked_until"))
    if blockers:
        expiry = blockers[0]
        for extra in blockers[1:]:
            expiry = expiry.unionByName(extra)
        expiry = (expiry.where(F.col("blocked_until") >= F.lit(lo))
                  .groupBy(*keys).agg(F.max("blocked_until").alias("blocked_until")))
        bucket_writes = (bucket_writes.join(expiry, keys, "left")
                         .where(F.col("blocked_until").isNull()
                                | (F.col("write_ms") > F.col("blocked_until")))
                         .drop("blocked_until"))
    return smallest_per_key(bucket_writes)


def seed_from_expiry(table: DataFrame, key_col: str, expires_col: str,
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Seed rows (``group_cols + key, blocked_until``) from a table of live values; NULL expiry
    means the value never expires."""
    return table.select(*group_cols, F.col(key_col).alias("key"),
                        F.coalesce(F.col(expires_col), F.lit(NEVER)).alias("blocked_until"))


def last_write_wins(writes: DataFrame, group_cols: Sequence[str] = (),
                    payload_cols: Sequence[str] = ("val",)) -> DataFrame:
    """Per key, the write greatest in ``(write_ms, topic, partition, offset)``; one partially
    aggregated shuffle, order-insensitive, so it also merges late or replayed input."""
    keys = [*group_cols, "key"]
    order = F.struct(*[F.col(c) for c in _ORDER_FIELDS], *[F.col(c) for c in payload_cols])
    return writes.groupBy(*keys).agg(F.max(order).alias("_w")).select(*keys, "_w.*")
