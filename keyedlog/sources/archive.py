"""Exactly-once archive of the consumed log, partitioned by topic and UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedlog.functions.payload import utc_day, with_id_val
from keyedlog.schemas import POSITION, RECORD, RECORD_COLUMNS
from keyedlog.session import exists

ARCHIVE = T.StructType(RECORD.fields + [T.StructField("day", T.DateType())])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive folder with the record columns and ``day``, in that order."""
    return spark.read.schema(ARCHIVE).parquet(path).select(*[f.name for f in ARCHIVE.fields])


def archive_records(records: DataFrame, path: str) -> DataFrame:
    """Append the positions not yet archived to ``path`` (partitioned by topic and day).

    Copies within the input collapse to one, and positions already in the folder are skipped
    with an anti-join on (topic, day, partition, offset), so a rerun adds nothing.  Returns the
    folder read back.
    """
    spark = records.sparkSession
    fresh = records.select(*RECORD_COLUMNS).withColumn("day", utc_day("timestamp")).distinct()
    if exists(spark, path):
        done = read_archive(spark, path).select("topic", "day", "partition", "offset")
        fresh = fresh.join(done, ["topic", "day", "partition", "offset"], "left_anti")
    # Without this, every task could write a file for every topic and day; large days are split again.
    (fresh.select(*[f.name for f in ARCHIVE.fields]).hint("rebalance", "topic", "day").write.mode("append")
     .partitionBy("topic", "day").parquet(path))
    return read_archive(spark, path)


def without_deleted(records: DataFrame, deletions: DataFrame) -> DataFrame:
    """Messages that no deletion (``row_key``, ``call_ts``) covers.

    A deletion covers the messages up to its own time whose id or record key equals its row key
    byte for byte.  Only ids and keys that were deleted meet in the join, so the many messages
    without a record key don't gather in one task.
    """
    last = (deletions.where("row_key <> ''").groupBy(F.col("row_key").cast("binary").alias("name"))
            .agg(F.max("call_ts").alias("deleted_ts")))
    named = with_id_val(records.select(*POSITION, "timestamp", "key", "value")).select(
        *POSITION, "timestamp", F.explode(F.array(F.col("id").cast("binary"), F.col("key"))).alias("name"))
    covered = named.join(last, "name").where(F.col("timestamp") <= F.col("deleted_ts")).select(*POSITION)
    return records.join(covered, POSITION, "left_anti")
