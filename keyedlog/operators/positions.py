"""Log positions: offset ranges, gaps, bounds, redeliveries, late messages, group commits.

Per-partition scans of the log are written so that a single huge (topic, partition) does not
land in one task: aggregates are partially aggregated, gap detection uses equi-joins on the full
position, and the running maximum of ``late_records`` is a two-level scan over offset chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedlog.functions.payload import utc_day
from keyedlog.schemas import POSITION

TP = ["topic", "partition"]

# Offsets per chunk of the two-level running-maximum scan: few enough that the chunks of a busy
# partition spread over all tasks.
SCAN_CHUNK = 1 << 16
# Commit-time span (one day, in microseconds) per chunk of the same scan over commits.
COMMIT_CHUNK_US = 86_400_000_000


def redelivered(records: DataFrame) -> DataFrame:
    """Positions that occur in more than one row of the log, with their number of copies."""
    return (records.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per partition: first offset, end offset (last + 1), distinct offsets and time span."""
    pos = records.select(*POSITION, "timestamp").distinct()
    return pos.groupBy(*TP).agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def log_end(records: DataFrame) -> DataFrame:
    """Per partition, one past its largest offset."""
    return records.groupBy(*TP).agg((F.max("offset") + 1).alias("log_end"))


def batch_ranges(records: DataFrame) -> DataFrame:
    """Per UTC day (one batch each) and partition: offset range read and distinct messages."""
    pos = records.select(*POSITION, utc_day("timestamp").alias("batch_day")).distinct()
    return pos.groupBy("batch_day", *TP).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Holes between consecutive retained offsets of each partition.

    An offset ends a run when its successor is absent and starts one when its predecessor is
    absent; both tests are anti-joins on the whole position, which hash evenly.  Each run end is then
    paired with the next run start, a chunk of offsets at a time.
    """
    pos = records.select(*POSITION).distinct()
    nxt = pos.select(*TP, (F.col("offset") - 1).alias("offset"))
    prv = pos.select(*TP, (F.col("offset") + 1).alias("offset"))
    ends = pos.join(nxt, POSITION, "left_anti").select(*TP, "offset", F.lit(1).alias("_end"))
    starts = pos.join(prv, POSITION, "left_anti").select(*TP, "offset", F.lit(0).alias("_end"))
    bounds = ends.unionByName(starts)
    back = bounds.withColumn("_back", -F.col("offset")).withColumn("_start", F.when(F.col("_end") == 0, F.col("_back")))
    marked = (max_before(back, TP, "_back", "_start", SCAN_CHUNK, "_next").where("_end = 1 and _next is not null")
              .withColumn("_next", -F.col("_next")))
    return marked.select(*TP, (F.col("offset") + 1).alias("gap_from"), F.col("_next").alias("gap_until"),
                         (F.col("_next") - F.col("offset") - 1).alias("missing"))


def max_before(df: DataFrame, groups: list[str], order: str, value: str, chunk: int, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same group with a smaller ``order``.

    A running maximum computed in two levels so that no window spans a whole group: the maximum
    per chunk of ``chunk`` order units, a running maximum over the (few) chunks, and a running
    maximum inside each chunk seeded with the chunks before it.  ``order`` is integral; rows
    with equal ``order`` do not see each other.
    """
    keyed = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    per_chunk = keyed.groupBy(*groups, "_chunk").agg(F.max(value).alias("_cmax"))
    before = F.max("_cmax").over(Window.partitionBy(*groups).orderBy("_chunk")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_chunk.withColumn("_carry", before).drop("_cmax")
    inner = F.max(value).over(Window.partitionBy(*groups, "_chunk").orderBy(order)
                              .rangeBetween(Window.unboundedPreceding, -1))
    scanned = keyed.withColumn("_inner", inner).join(carry, [*groups, "_chunk"])
    return scanned.withColumn(out, F.greatest("_inner", "_carry")).drop("_chunk", "_inner", "_carry")


def arrival_days(records: DataFrame, chunk: int = SCAN_CHUNK) -> DataFrame:
    """``records`` with ``batch_day``: the UTC day that had come when each message arrived, taken from the
    newest timestamp at or below its offset in its partition."""
    seen = max_before(records.withColumn("_ts", F.col("timestamp")), TP, "offset", "_ts", chunk, "_prior")
    return seen.withColumn("batch_day", utc_day(F.greatest("timestamp", "_prior"))).drop("_ts", "_prior")


def late_records(records: DataFrame, chunk: int = SCAN_CHUNK) -> DataFrame:
    """Messages older than some message at a lower offset of the same partition, with
    ``lateness_ms`` behind the newest such message."""
    pos = records.select(*POSITION, "timestamp").distinct()
    scanned = max_before(pos, TP, "offset", "timestamp", chunk, "_prior")
    late = scanned.where(F.col("timestamp") < F.col("_prior"))
    return late.select(*POSITION, "timestamp",
                       (F.unix_millis("_prior") - F.unix_millis("timestamp")).alias("lateness_ms"))


def group_positions(commits: DataFrame) -> DataFrame:
    """Per group and partition: the committed position (offset of the last commit to land, ties
    to the larger offset), its commit time, and the largest offset ever committed."""
    c = commits.select("group_id", *TP, "offset", "commit_ts").distinct()
    return c.groupBy("group_id", *TP).agg(
        F.max(F.struct("commit_ts", "offset")).alias("_last"), F.max("offset").alias("max_offset")
    ).select("group_id", *TP, F.col("_last.offset").alias("offset"),
             F.col("_last.commit_ts").alias("commit_ts"), "max_offset")


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group trails the end of each partition it committed in.

    Offsets are counted once between neighbouring positions of a partition, and a group's lag
    adds up the counts beyond its own, so the log isn't repeated for every group.
    """
    posn = group_positions(commits).select("group_id", *TP, F.col("offset").alias("position"))
    ends = log_end(records)
    offsets = records.select(*POSITION).distinct()
    cuts = posn.groupBy(*TP).agg(F.collect_set("position").alias("_cuts"))
    reached = F.array_max(F.filter("_cuts", lambda c: c <= F.col("offset")))
    counted = offsets.join(cuts, TP).groupBy(*TP, reached.alias("_reached")).agg(F.count(F.lit(1)).alias("_n"))
    behind = (posn.join(counted, TP).where(F.col("_reached") >= F.col("position"))
              .groupBy("group_id", *TP).agg(F.sum("_n").alias("lag_messages")))
    return (posn.join(ends, TP, "left").join(behind, ["group_id", *TP], "left")
            .select("group_id", *TP, "position", "log_end",
                    (F.col("log_end") - F.col("position")).alias("lag_offsets"),
                    F.coalesce("lag_messages", F.lit(0)).cast("bigint").alias("lag_messages")))


def commit_anomalies(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Commits that moved a position backwards or point past the end of the log."""
    c = (commits.select("group_id", *TP, "offset", "commit_ts").distinct()
         .withColumn("_us", F.unix_micros("commit_ts")))
    c = max_before(c, ["group_id", *TP], "_us", "offset", COMMIT_CHUNK_US, "_prior")
    c = c.join(log_end(records), TP, "left")
    issues = F.array_compact(F.array(
        F.when(F.col("offset") < F.col("_prior"), F.lit("regressed")),
        F.when(F.col("offset") > F.col("log_end"), F.lit("beyond_end"))))
    return c.select("group_id", *TP, "offset", "commit_ts", F.explode(issues).alias("issue"))


def running_total(df: DataFrame, groups: list[str], order: str, value: str, chunk: int, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group up to this one in ``order``.

    Summed per chunk of ``chunk`` order units first, like :func:`max_before`; ``order`` is unique within a group.
    """
    keyed = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    before = F.sum("_own").over(Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    carry = (keyed.groupBy(*groups, "_chunk").agg(F.sum(value).alias("_own"))
             .select(*groups, "_chunk", F.coalesce(before, F.lit(0)).alias("_carry")))
    inner = F.sum(value).over(Window.partitionBy(*groups, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return (keyed.withColumn("_inner", inner).join(carry, [*groups, "_chunk"])
            .withColumn(out, F.col("_inner") + F.col("_carry")).drop("_chunk", "_inner", "_carry"))


def reread_ranges(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Offset ranges that a group reads more than once if it restarts after each of its commits.

    A commit ends a read that began at the offset committed before it (by commit time, then offset).
    Ranges are as long as the number of ``reads`` stays the same; ``messages`` counts the distinct
    offsets of the log within them.
    """
    group = ["group_id", *TP]
    landed = commits.select(*group, "offset", F.unix_micros("commit_ts").alias("_us")).distinct()
    landed = max_before(landed.withColumn("_place", F.struct("_us", "offset")), group, "_us", "_place", COMMIT_CHUNK_US, "_before")
    same_time = F.lag("offset").over(Window.partitionBy(*group, "_us").orderBy("offset"))
    read = landed.withColumn("_from", F.coalesce(same_time, F.col("_before.offset"))).where("_from < offset")

    # One more read from where each began, one less from where it ended.
    turns = (read.select(*group, F.expr("inline(array(struct(_from as at, 1 as turn), struct(offset as at, -1 as turn)))"))
             .groupBy(*group, "at").agg(F.sum("turn").alias("turn")).where("turn <> 0"))
    depth = running_total(turns, group, "at", "turn", SCAN_CHUNK, "reads").withColumn("_back", -F.col("at"))
    ranges = max_before(depth, group, "_back", "_back", SCAN_CHUNK, "_next").where("reads > 1").select(
        *group, F.col("at").alias("from_offset"), (-F.col("_next")).alias("until_offset"), "reads")

    # Messages below each end of a range, counted once for all groups.
    ends = ranges.select(*TP, F.explode(F.array("from_offset", "until_offset")).alias("at"), F.lit(0).alias("n"))
    marks = (records.select(*TP, F.col("offset").alias("at")).distinct().withColumn("n", F.lit(1)).unionByName(ends)
             .groupBy(*TP, "at").agg(F.max("n").alias("n"), F.min("n").alias("_message_only")))
    below = (running_total(marks, TP, "at", "n", SCAN_CHUNK, "_upto").where("_message_only = 0")
             .select(*TP, "at", (F.col("_upto") - F.col("n")).alias("below")))
    return (ranges.join(below.toDF(*TP, "from_offset", "_low"), [*TP, "from_offset"])
            .join(below.toDF(*TP, "until_offset", "_high"), [*TP, "until_offset"])
            .select(*group, "from_offset", "until_offset", "reads", (F.col("_high") - F.col("_low")).alias("messages")))
