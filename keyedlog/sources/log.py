"""Subscribing to topics and choosing where each partition starts reading.

The job's four start modes are expressed over the archived log (a Kafka topic dump with the
record layout).  On a live cluster the same choices become the Kafka source options built by
:func:`kafka_reader_options`.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.functions.payload import ts_literal
from keyedlog.operators.positions import TP, group_positions
from keyedlog.schemas import RECORD_COLUMNS
from keyedlog.session import exists, stage

START_MODES = {0: "earliest", 1: "offsets", 2: "latest"}


def split_topics(topics: str) -> list[str]:
    """Topic names of a comma-separated list, exactly as written: no trimming, case kept, empty
    pieces dropped, repeats once."""
    seen: list[str] = []
    for piece in topics.split(","):
        if piece and piece not in seen:
            seen.append(piece)
    return seen


def topic_pieces(topics: Column) -> Column:
    """Column version of :func:`split_topics`: distinct non-empty pieces in list order."""
    return F.array_distinct(F.filter(F.split(topics, ",", -1), lambda p: p != F.lit("")))


def start_mode(start_type: Column) -> Column:
    """Name of the start mode of a launch argument; anything but 0, 1, 2 resumes."""
    return (F.when(start_type == 0, "earliest").when(start_type == 1, "offsets")
            .when(start_type == 2, "latest").otherwise("committed"))


def one_copy(records: DataFrame) -> DataFrame:
    """A log holds each position once; redelivered copies (identical rows) collapse to one."""
    return records.select(*RECORD_COLUMNS).distinct()


def subscribe(records: DataFrame, topics: str) -> DataFrame:
    """Messages of a comma-separated topic list as one stream (S1); the topic filter reaches the
    Parquet scan."""
    names = split_topics(topics)
    return one_copy(records.where(F.col("topic").isin(names)))


def subscribe_job(records: DataFrame, job_configs: DataFrame, job_id: int) -> DataFrame:
    """Messages of the topics configured for one job, read from its configuration row."""
    topics = (job_configs.where(F.col("job_id") == F.lit(job_id))
              .select(F.explode(topic_pieces(F.col("topics"))).alias("topic")))
    return one_copy(records.join(topics, "topic", "left_semi"))


def from_earliest(records: DataFrame, topics: str) -> DataFrame:
    """Every retained message of the subscribed partitions, whatever was committed."""
    return subscribe(records, topics)


def end_offsets_at(records: DataFrame, cut_ms: int) -> DataFrame:
    """End of every partition at an instant: 1 + the largest offset written before it, or the
    partition's smallest offset when nothing was."""
    before = F.when(F.col("timestamp") < ts_literal(cut_ms), F.col("offset"))
    return records.groupBy(*TP).agg(
        F.coalesce(F.max(before) + 1, F.min("offset")).alias("start_offset"))


def _starts(starts: DataFrame) -> DataFrame:
    """Start offsets written out: one row per partition, so that their true size, not an estimate from
    the log's, decides whether the log has to be shuffled to meet them."""
    return stage(starts, "start-offsets", keep=True)


def from_latest(records: DataFrame, topics: str | None, cut_ms: int) -> DataFrame:
    """Messages at or after each partition's end at the start instant, late ones included."""
    scope = records if topics is None else records.where(F.col("topic").isin(split_topics(topics)))
    ends = _starts(end_offsets_at(scope, cut_ms))
    return one_copy(scope.join(ends, TP).where(F.col("offset") >= F.col("start_offset")))


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after a per-partition start offset; partitions without one yield nothing."""
    start = _starts(positions.select(*TP, F.col("offset").alias("_start")))
    return one_copy(records.join(start, TP).where(F.col("offset") >= F.col("_start")))


def committed_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """A group's position per partition: its last commit to land (ties to the larger offset)."""
    return group_positions(commits.where(F.col("group_id") == F.lit(group_id))).select(*TP, "offset")


def resume_committed(records: DataFrame, commits: DataFrame, group_id: str, topics: str) -> DataFrame:
    """Restart a group where it last committed; partitions it never committed yield nothing."""
    scope = records.where(F.col("topic").isin(split_topics(topics)))
    return from_positions(scope, committed_positions(commits, group_id))


def at_offsets(records: DataFrame, commits: DataFrame, group_id: str, topics: str,
               seek: DataFrame) -> DataFrame:
    """Start listed partitions at inclusive offsets; unlisted ones resume at the group's
    committed position.  Entries for unsubscribed topics are ignored."""
    names = split_topics(topics)
    scope = records.where(F.col("topic").isin(names))
    listed = seek.where(F.col("topic").isin(names)).select(*TP, "offset")
    resumed = committed_positions(commits, group_id).join(listed.select(*TP), TP, "left_anti")
    return from_positions(scope, listed.unionByName(resumed))


def kafka_reader_options(brokers: str, topics: str, start_type: int,
                         offsets: Mapping[str, Mapping[int, int]] | None = None,
                         group_id: str | None = None) -> dict[str, str]:
    """Options of ``spark.readStream.format("kafka")`` for a job's launch arguments.

    Spark's Kafka source keeps its own progress in the checkpoint; a restart on the same
    checkpoint resumes where the last committed batch ended, whatever the start mode.  If unread
    messages are gone by then, the query fails rather than skip them.
    """
    names = split_topics(topics)
    opts = {"kafka.bootstrap.servers": brokers}
    if any(n != n.strip() for n in names):
        # The source trims the names of a plain subscription; an exact pattern keeps them as
        # written (a name with surrounding spaces matches no real topic).
        opts["subscribePattern"] = "|".join(r"\Q" + n + r"\E" for n in names)
    else:
        opts["subscribe"] = ",".join(names)
    if group_id:
        opts["kafka.group.id"] = group_id
    if offsets:
        opts["startingOffsets"] = json.dumps({t: {str(p): int(o) for p, o in parts.items()}
                                              for t, parts in offsets.items()})
    elif start_type == 0:
        opts["startingOffsets"] = "earliest"
    elif start_type == 2:
        opts["startingOffsets"] = "latest"
    return opts


def read_kafka_stream(spark, brokers: str, topics: str, start_type: int,
                      offsets: Mapping[str, Mapping[int, int]] | None = None,
                      group_id: str | None = None, max_offsets_per_trigger: int | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """The live log as a stream in the record layout, from Spark's Kafka source.

    ``max_offsets_per_trigger`` bounds each micro-batch, and with it the rows any one
    partition hands to a per-partition processor.  Needs the spark-sql-kafka package on the
    classpath.

    ``offsets`` names the start of every partition; :func:`starting_offsets` gives them for a job.
    Spark prefers the progress in a stream's ``checkpoint`` to any start position.  A job that asks
    for the earliest or latest messages would then resume unnoticed, so such a checkpoint is refused.
    """
    if start_type in (0, 2) and checkpoint and exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        raise ValueError(f"{checkpoint} holds the progress of an earlier run, which would override start type {start_type}; "
                         "name a new checkpoint, or resume with start type 1")
    opts = kafka_reader_options(brokers, topics, start_type, offsets, group_id)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.select("key", "value", "topic", "partition", "offset", "timestamp",
                      F.col("timestampType").alias("timestamp_type"))


def starting_offsets(starts: DataFrame, job_id: int) -> dict[str, dict[int, int]]:
    """Start of every partition of a job by topic, from :func:`start_offsets`: one number a partition."""
    found: dict[str, dict[int, int]] = {}
    for row in starts.where(F.col("job_id") == job_id).select(*TP, "start_offset").collect():
        found.setdefault(row.topic, {})[row.partition] = row.start_offset
    return found


def seek_map(entries: Iterable[tuple[str, int, int]], spark) -> DataFrame:
    """A small seek map DataFrame from (topic, partition, offset) entries."""
    return spark.createDataFrame(list(entries), "topic string, partition int, offset bigint")


def start_offsets(job_configs: DataFrame, records: DataFrame, commits: DataFrame) -> DataFrame:
    """``job_id, topic, partition, start_offset, start_from``: where each configured job begins.

    Every partition of a job's topics is named, as a live source needs it.  Modes other than
    earliest and latest resume at the group's committed position, taken as it is; a partition
    that the group never committed starts at its end.
    """
    bounds = records.groupBy(*TP).agg(F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_end"))
    jobs = job_configs.select("job_id", "group_id", "start_type", F.explode(topic_pieces(F.col("topics"))).alias("topic")).distinct()
    held = group_positions(commits).select("group_id", *TP, F.col("offset").alias("_committed"))
    start_from = (F.when(F.col("start_type") == 0, "earliest").when(F.col("start_type") == 2, "latest")
                  .when(F.col("_committed").isNotNull(), "committed").otherwise("latest"))
    return (jobs.join(bounds, "topic").join(held, ["group_id", *TP], "left").withColumn("start_from", start_from)
            .select("job_id", *TP, F.when(F.col("start_from") == "earliest", F.col("_first"))
                    .when(F.col("start_from") == "latest", F.col("_end")).otherwise(F.col("_committed")).alias("start_offset"),
                    "start_from"))
