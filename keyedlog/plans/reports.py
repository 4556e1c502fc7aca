"""Reports over the dedup job's inputs and its accepted writes.

Each report is a plain aggregation or join plan; none gathers a key's history in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedlog.functions.payload import utc_day, utc_day_of_ms, with_id_val
from keyedlog.operators.cells import live_at
from keyedlog.operators.messages import valid_writes, validate_messages
from keyedlog.operators.positions import max_before
from keyedlog.schemas import DAY_MS, DEFAULT_TTL_MS, POSITION
from keyedlog.session import scratch_scope, stage


def acceptance_summary(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per topic and UTC day: messages, invalid, valid, accepted and suppressed counts."""
    checked = with_id_val(records.select(*POSITION, "timestamp", "value")).select(
        *POSITION, utc_day("timestamp").alias("day"), "reason").distinct()
    flags = accepted.select(*POSITION, F.lit(1).alias("_acc"))
    rows = checked.join(flags, POSITION, "left")
    out = rows.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("reason").alias("invalid"),
        F.count("_acc").alias("accepted"))
    return out.select("topic", "day", "messages", "invalid",
                      (F.col("messages") - F.col("invalid")).alias("valid"), "accepted",
                      (F.col("messages") - F.col("invalid") - F.col("accepted")).alias("suppressed"))


def rejected_summary(records: DataFrame) -> DataFrame:
    """Rejected messages per topic and reason with their share of the topic's messages."""
    checked = validate_messages(records.select("topic", "partition", "offset", "value"))
    per = checked.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return (per.withColumn("_total", topic_total).where(F.col("reason").isNotNull())
            .select("topic", "reason", "messages",
                    (F.col("messages") / F.col("_total")).cast("double").alias("share")))


def _with_bucket(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col("write_ms") / F.lit(width)))


def suppressed_conflicts(writes: DataFrame, accepted: DataFrame, ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """Suppressed writes whose value differs from the value the table kept.

    The write that suppressed another is the last accepted write of its key before it; it lies
    within one TTL before the suppressed write, so in the same TTL-wide bucket or the previous
    one.  Accepted writes are therefore copied into their own and the next bucket and joined on
    ``(key, bucket)``: each write meets at most two accepted writes, however hot its key.
    """
    acc = accepted.select("key", *POSITION, "write_ms", F.col("val").alias("kept_val"))
    acc = _with_bucket(acc, ttl_ms).withColumn(
        "_bucket", F.explode(F.array(F.col("_bucket"), F.col("_bucket") + 1)))
    acc = acc.select("key", "_bucket",
                     F.struct(F.col("write_ms").alias("w"), F.col("topic").alias("t"),
                              F.col("partition").alias("p"), F.col("offset").alias("o"),
                              F.col("kept_val").alias("v")).alias("_a"))
    acc_pos = accepted.select(*POSITION, F.lit(True).alias("_is_acc"))
    sup = (writes.join(acc_pos, POSITION, "left").where(F.col("_is_acc").isNull()).drop("_is_acc"))
    sup = _with_bucket(sup, ttl_ms)
    sup_order = F.struct(F.col("write_ms").alias("w"), F.col("topic").alias("t"),
                         F.col("partition").alias("p"), F.col("offset").alias("o"))
    acc_order = F.struct(F.col("_a.w").alias("w"), F.col("_a.t").alias("t"),
                         F.col("_a.p").alias("p"), F.col("_a.o").alias("o"))
    pairs = sup.join(acc, ["key", "_bucket"]).where(acc_order < sup_order)
    best = pairs.groupBy("key", *POSITION, "write_ms", "val").agg(F.max("_a").alias("_k"))
    return best.where(F.col("val") != F.col("_k.v")).select(
        "key", "topic", "partition", "offset", "write_ms", "val",
        F.col("_k.v").alias("kept_val"), F.col("_k.w").alias("kept_write_ms"))


def key_history(writes: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per key: valid writes, accepted writes, first and last write time and distinct topics."""
    per = writes.groupBy("key").agg(
        F.count(F.lit(1)).alias("writes"), F.min("write_ms").alias("first_write_ms"),
        F.max("write_ms").alias("last_write_ms"), F.count_distinct("topic").alias("topics"))
    acc = accepted.groupBy("key").agg(F.count(F.lit(1)).alias("accepted"))
    return per.join(acc, "key", "left").select(
        "key", "writes", F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        "first_write_ms", "last_write_ms", "topics")


def hot_ids_top(writes: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` keys with the most valid writes (ties by key bytes) and their share."""
    per = stage(writes.groupBy("key").agg(F.count(F.lit(1)).alias("writes")), "writes-per-key", keep=True)
    total = per.select(F.sum("writes")).scalar()
    best = per.orderBy(F.col("writes").desc(), F.col("key").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("writes").desc(), F.col("key").asc()))
    return best.select(rank.cast("int").alias("rank"), "key", "writes",
                       (F.col("writes") / total).cast("double").alias("share"))


def expiry_schedule(accepted: DataFrame) -> DataFrame:
    """Accepted values expiring per UTC day and the distinct keys among them."""
    return (accepted.where(F.col("expires_ms").isNotNull())
            .groupBy(utc_day_of_ms("expires_ms").alias("day"))
            .agg(F.count(F.lit(1)).alias("expiring"), F.count_distinct("key").alias("keys")))


def live_keys_daily(accepted: DataFrame, first_midnight_ms: int, last_midnight_ms: int) -> DataFrame:
    """Live keys at each UTC midnight of a range, zeros included.

    Each accepted write lists the midnights it covers (at most TTL / 1 day + 1), so the count is
    one aggregation, not a join of every write with every midnight.
    """
    spark = accepted.sparkSession
    first_day = first_midnight_ms // DAY_MS
    last_day = last_midnight_ms // DAY_MS
    lo = F.greatest(F.ceil(F.col("write_ms") / F.lit(DAY_MS)), F.lit(first_day)).cast("bigint")
    hi = F.least(F.floor(F.coalesce("expires_ms", F.lit(last_midnight_ms)) / F.lit(DAY_MS)),
                 F.lit(last_day)).cast("bigint")
    covered = (accepted.select("key", lo.alias("_lo"), hi.alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
               .select("key", F.explode(F.sequence("_lo", "_hi")).alias("_day")))
    counts = covered.groupBy("_day").agg(F.count_distinct("key").alias("live_keys"))
    days = spark.range(first_day, last_day + 1).withColumnRenamed("id", "_day")
    return days.join(counts, "_day", "left").select(
        F.timestamp_millis(F.col("_day") * F.lit(DAY_MS)).alias("at"),
        F.coalesce("live_keys", F.lit(0)).cast("bigint").alias("live_keys"))


def state_at(accepted: DataFrame, at_ms: int) -> DataFrame:
    """Per key, the latest accepted write at or before ``at_ms`` if still live then."""
    latest = (accepted.where(F.col("write_ms") <= F.lit(at_ms)).groupBy("key")
              .agg(F.max(F.struct("write_ms", "expires_ms", "val", *POSITION)).alias("_s")))
    return latest.where(F.col("_s.expires_ms").isNull() | (F.lit(at_ms) <= F.col("_s.expires_ms"))) \
        .select("key", "_s.*")


def current_view(table: DataFrame, as_of_ms: int) -> DataFrame:
    """Current contents of an append-only keyed table: the latest write per key, if live."""
    latest = table.groupBy("key").agg(F.max(F.struct("write_ms", "expires_ms", "val")).alias("_s"))
    return latest.where(F.col("_s.expires_ms").isNull() | (F.lit(as_of_ms) <= F.col("_s.expires_ms"))) \
        .select("key", F.col("_s.val").alias("val"), F.col("_s.write_ms").alias("write_ms"),
                F.col("_s.expires_ms").alias("expires_ms"))


def table_changes(accepted: DataFrame, t1_ms: int, t2_ms: int) -> DataFrame:
    """Keys whose state differs between two instants: inserted, expired or replaced."""
    a = state_at(accepted, t1_ms).select("key", F.col("write_ms").alias("w1"), F.col("val").alias("old_val"))
    b = state_at(accepted, t2_ms).select("key", F.col("write_ms").alias("w2"), F.col("val").alias("new_val"))
    j = a.join(b, "key", "full_outer")
    change = (F.when(F.col("w1").isNull(), "inserted").when(F.col("w2").isNull(), "expired")
              .when(F.col("w1") != F.col("w2"), "replaced"))
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "key", "change", "old_val", "new_val")


def id_variant_collisions(writes: DataFrame) -> DataFrame:
    """Raw ids that the byte-exact table keeps apart but that differ only in case, surrounding
    white space or Unicode form.  Normalization runs once per distinct id, vectorized."""
    from keyedlog.functions.text import normalized_id

    per = writes.groupBy("key").agg(F.count(F.lit(1)).alias("writes"))
    per = per.withColumn("norm_id", normalized_id(F.col("key")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("norm_id"))
    return (per.withColumn("variants", variants).where(F.col("variants") > 1)
            .select("norm_id", F.col("key").alias("raw_id"), "writes", F.col("variants").cast("bigint")))


def approx_distinct_ids(writes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic and UTC day: exact valid writes and a HyperLogLog++ estimate of distinct keys."""
    return writes.groupBy("topic", utc_day_of_ms("write_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("writes"),
        F.approx_count_distinct("key", rsd).cast("bigint").alias("est_ids"))


def approx_quantiles(df: DataFrame, group_col: str, value_col: str, qs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and max with ``percentile_approx`` estimates (rank error 1/accuracy)."""
    pct = F.percentile_approx(value_col, list(qs), accuracy)
    agg = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"), pct.alias("_q"),
                                    F.max(value_col).alias("_max"))
    return agg.select(group_col, "_n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)],
                      F.col("_max").cast("bigint").alias("_max"))


def state_sizes(arrived: DataFrame, writes: DataFrame, accepted: DataFrame, lateness_ms: int) -> DataFrame:
    """What the streaming dedup job has to remember after each daily batch.

    ``arrived`` names each message's ``batch_day``.  ``limit_ms`` is the newest time read so far minus the
    allowed lateness.  ``kept_keys`` have a value accepted before it that expires at or after it, and
    ``held_writes`` are the valid writes read but not yet before it.  Every value and write counts for an
    interval of batches, so it adds one where this begins and takes one away where it ends; only the
    batches themselves, one row a day, are then summed up in order.
    """
    newest = arrived.groupBy("batch_day").agg(F.max(F.unix_millis("timestamp")).alias("_max"))
    in_order = Window.orderBy("batch_day")
    batches = newest.select("batch_day", (F.max("_max").over(in_order) - F.lit(lateness_ms)).alias("limit_ms"),
                            F.row_number().over(in_order).alias("batch")).collect()
    days = {b.batch_day: b.batch for b in batches}
    if not days:
        return newest.select("batch_day", F.col("_max").alias("limit_ms"), F.lit(0).cast("long").alias("kept_keys"), F.lit(0).cast("long").alias("held_writes"))
    limits = F.array(*[F.lit(b.limit_ms).cast("long") for b in batches])

    def first_beyond(ms: str):
        """The first batch whose limit lies after a time."""
        return F.size(F.filter(limits, lambda limit: limit <= F.col(ms))) + 1

    own = F.element_at(F.create_map(*[F.lit(x) for pair in days.items() for x in pair]), F.col("batch_day"))
    held = (writes.join(arrived.select(*POSITION, own.alias("_begin")).distinct(), POSITION)
            .select(F.col("_begin"), first_beyond("write_ms").alias("_end"), F.lit(0).alias("_kept")).where("_begin < _end"))
    kept = accepted.select(first_beyond("write_ms").alias("_begin"), first_beyond("expires_ms").alias("_end"), F.lit(1).alias("_kept"))
    steps = held.unionByName(kept).select(
        "_kept", F.inline(F.array(F.struct(F.col("_begin").alias("batch"), F.lit(1).alias("_step")), F.struct(F.col("_end").alias("batch"), F.lit(-1).alias("_step")))))
    change = steps.groupBy("batch").agg(*[F.sum(F.when(F.col("_kept") == k, F.col("_step")).otherwise(0)).alias(f"_{k}") for k in (0, 1)])
    every = writes.sparkSession.createDataFrame([tuple(b) for b in batches], "batch_day date, limit_ms long, batch int")
    so_far = Window.orderBy("batch")
    return every.join(change, "batch", "left").select(
        "batch_day", "limit_ms", F.coalesce(F.sum("_1").over(so_far), F.lit(0)).alias("kept_keys"), F.coalesce(F.sum("_0").over(so_far), F.lit(0)).alias("held_writes"))


def value_history(writes: DataFrame) -> DataFrame:
    """Periods in which each key held one value: ``key, val, valid_from_ms, valid_to_ms``.

    Every write sets its key's value; of writes at the same time the one at the greatest position
    counts.  A period ends (exclusively) where another value is written, and the last one has no end.
    Writes are compared with their neighbours an hour at a time, so a hot key spreads over many tasks.
    """
    last = F.max(F.struct(*POSITION, "val")).getField("val").alias("val")
    hour = DAY_MS // 24
    with scratch_scope(writes.sparkSession):
        sets = stage(writes.groupBy("key", "write_ms").agg(last).withColumn("_own", F.struct("write_ms", "val")), "sets")
        begun = stage(max_before(sets, ["key"], "write_ms", "_own", hour, "_held").where("_held is null or _held.val <> val")
                      .select("key", "val", "write_ms", (-F.col("write_ms")).alias("_back")), "periods", keep=True)
    return max_before(begun, ["key"], "_back", "_back", hour, "_next").select(
        "key", "val", F.col("write_ms").alias("valid_from_ms"), (-F.col("_next")).alias("valid_to_ms"))


def cutover_differences(current: DataFrame, rebuilt: DataFrame, at_ms: int) -> DataFrame:
    """Keys for which two tables (``key, val, write_ms, expires_ms``) show different values at ``at_ms``.

    A table shows a key's latest write if that is still live.  ``difference`` is ``lost`` or ``new``
    where only the current or only the rebuilt table shows the key, and ``changed`` where both do.
    """
    def shown(table: DataFrame, name: str) -> DataFrame:
        latest = table.groupBy("key").agg(F.max(F.struct("write_ms", "val", "expires_ms")).alias("_w"))
        return latest.where(live_at(F.col("_w.expires_ms"), F.lit(at_ms))).select("key", F.col("_w.val").alias(name), F.lit(True).alias(f"_{name}"))

    both = shown(current, "current_val").join(shown(rebuilt, "rebuilt_val"), "key", "full_outer")
    difference = (F.when(F.col("_rebuilt_val").isNull(), "lost").when(F.col("_current_val").isNull(), "new")
                  .when(~F.col("current_val").eqNullSafe(F.col("rebuilt_val")), "changed"))
    return both.select("key", difference.alias("difference"), "current_val", "rebuilt_val").where("difference is not null")
