"""Launch arguments of configured jobs: checking them and running every job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.operators.dedup import first_write_wins, seed_from_expiry
from keyedlog.operators.messages import valid_writes
from keyedlog.operators.positions import group_positions
from keyedlog.plans.dedup_jobs import stored_values, write_snapshot
from keyedlog.schemas import DEFAULT_TTL_MS, POSITION
from keyedlog.session import scratch_path
from keyedlog.sources.log import start_mode, topic_pieces


def check_launch_args(job_configs: DataFrame, records: DataFrame) -> DataFrame:
    """One row per (job, topic piece): the start mode, whether the topic has messages, and the
    issues found: 'space' (surrounding white space), 'repeated', 'unknown'."""
    pieces = job_configs.select("job_id", "start_type",
                                F.explode(F.split("topics", ",", -1)).alias("topic_name"))
    pieces = pieces.where(F.col("topic_name") != "").groupBy("job_id", "start_type", "topic_name").agg(
        F.count(F.lit(1)).alias("_n"))
    known = records.select(F.col("topic").alias("topic_name")).distinct().withColumn("_known", F.lit(True))
    j = pieces.join(known, "topic_name", "left")
    exists = F.coalesce(F.col("_known"), F.lit(False))
    issues = F.array_join(F.array_sort(F.array_compact(F.array(
        F.when(F.col("topic_name").rlike(r"^\s|\s$"), F.lit("space")),
        F.when(F.col("_n") > 1, F.lit("repeated")),
        F.when(~exists, F.lit("unknown"))))), ",")
    return j.select("job_id", "topic_name", start_mode(F.col("start_type")).alias("start_mode"),
                    exists.alias("exists"), issues.alias("issues"))


def unusable_jobs(job_configs: DataFrame, records: DataFrame) -> DataFrame:
    """Jobs whose launch arguments name no topic with messages; such a job is rejected."""
    usable = check_launch_args(job_configs, records).where("exists").select("job_id")
    return job_configs.select("job_id").distinct().join(usable, "job_id", "left_anti")


def configured_runs(job_configs: DataFrame, records: DataFrame, commits: DataFrame, cells: DataFrame,
                    ttl_ms: int = DEFAULT_TTL_MS, out_path: str | None = None) -> DataFrame:
    """Run every configured job: resolve its topics and start positions, then set-if-absent its
    messages into its existing table with the TTL.

    Start type 0 reads every message of the job's topics, 2 none, anything else resumes at the
    group's committed position (nothing without a commit).  Jobs sharing a table share its keys;
    a message read for one table by several jobs counts once, under the smallest job id.  The
    accepted writes are appended per table, then the groups' new positions are recorded.  Jobs
    without a usable topic are listed in the output folder's ``rejected`` table and don't run.
    """
    spark = records.sparkSession
    path = out_path or scratch_path(spark, "configured-tables")
    rejected = write_snapshot(unusable_jobs(job_configs, records), f"{path}/rejected")
    jobs = job_configs.join(rejected, "job_id", "left_anti").select(
        "job_id", "group_id", "start_type", "table_name", F.explode(topic_pieces(F.col("topics"))).alias("topic"))
    records = records.join(jobs.select("topic").distinct(), "topic", "left_semi")
    writes = valid_writes(records, distinct=False).join(jobs, "topic")
    # One row per group and partition, however long the log: without the hint the writes would be
    # shuffled by partition.
    posn = F.broadcast(group_positions(commits).select("group_id", "topic", "partition", F.col("offset").alias("_pos")))
    writes = writes.join(posn, ["group_id", "topic", "partition"], "left")
    keep = (F.col("start_type") == 0) | (
        (F.col("start_type") != 2) & F.col("_pos").isNotNull() & (F.col("offset") >= F.col("_pos")))
    # Copies of a message differ in the job at most, and the fold takes the smallest.
    read = writes.where(keep).select("table_name", "job_id", "key", "val", "write_ms", *POSITION)
    seed = seed_from_expiry(stored_values(cells), "row_key", "expires_ms", group_cols=["table_name"])
    acc = first_write_wins(read, ttl_ms, seed=seed, group_cols=["table_name"],
                           payload_cols=["val", "job_id"])
    out = acc.select("table_name", "job_id", "key", "val", "write_ms", "expires_ms", *POSITION)
    out.write.mode("errorifexists").partitionBy("table_name").parquet(f"{path}/data")
    # Invalid messages were read as well, so positions move past them.
    passed = records.select("topic", "partition", "offset").join(jobs, "topic").join(posn, ["group_id", "topic", "partition"], "left")
    committed = passed.where(keep).groupBy("group_id", "topic", "partition").agg((F.max("offset") + 1).alias("offset"))
    committed.write.mode("errorifexists").parquet(f"{path}/positions")
    return spark.read.schema(out.schema).parquet(f"{path}/data").select(*out.columns)
