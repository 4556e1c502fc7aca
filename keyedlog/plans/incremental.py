"""The dedup job as daily incremental batch runs that carry a compact state between runs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedlog.functions.payload import ts_literal, utc_day_of_ms
from keyedlog.operators.dedup import first_write_wins
from keyedlog.operators.messages import valid_writes
from keyedlog.schemas import ACCEPTED_COLUMNS, DAY_MS, DEFAULT_TTL_MS
from keyedlog.session import scratch_scope

STATE = T.StructType([T.StructField("key", T.StringType()), T.StructField("blocked_until", T.LongType())])


def run_day(spark: SparkSession, records: DataFrame, day_start_ms: int, table_path: str,
            state_in: str | None, state_out: str, ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """One daily run: read only that day's messages and the kept state (one expiry per key),
    append the accepted writes to the table and write the next state.

    The state keeps only expiries that can still block a later write, so it holds the keys
    accepted within the last TTL, not every key ever seen.
    """
    day_end_ms = day_start_ms + DAY_MS
    todays = records.where((F.col("timestamp") >= ts_literal(day_start_ms))
                           & (F.col("timestamp") < ts_literal(day_end_ms)))
    if "day" in records.columns:
        # An archive partitioned by day: read only that day's folders.
        todays = todays.where(F.col("day") == utc_day_of_ms(F.lit(day_start_ms)))
    seed = spark.read.schema(STATE).parquet(state_in) if state_in else None
    out = f"{table_path.rstrip('/')}/day_start_ms={day_start_ms}"
    with scratch_scope(spark):
        acc = first_write_wins(valid_writes(todays, distinct=False), ttl_ms, seed=seed,
                               time_range=(day_start_ms, day_end_ms - 1)).select(*ACCEPTED_COLUMNS)
        acc.write.mode("errorifexists").parquet(out)
    written = spark.read.schema(acc.schema).parquet(out)
    carried = written.select("key", F.col("expires_ms").alias("blocked_until"))
    if seed is not None:
        carried = carried.unionByName(seed)
    (carried.where(F.col("blocked_until") >= F.lit(day_end_ms)).groupBy("key")
     .agg(F.max("blocked_until").alias("blocked_until"))
     .write.mode("errorifexists").parquet(state_out))
    return written


def run_daily(spark: SparkSession, records: DataFrame, days_ms: Iterable[int], table_path: str,
              state_path: str, ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """Run :func:`run_day` for the UTC days that begin at ``days_ms``, in order of time, and return
    the union of the rows all runs appended.  Days without messages can be left out."""
    state_in = None
    for day_ms in sorted(days_ms):
        state_out = f"{state_path.rstrip('/')}/day_start_ms={day_ms}"
        run_day(spark, records, day_ms, table_path, state_in, state_out, ttl_ms)
        state_in = state_out
    schema = T.StructType([
        T.StructField("key", T.StringType()), T.StructField("val", T.StringType()),
        T.StructField("write_ms", T.LongType()), T.StructField("expires_ms", T.LongType()),
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType())])
    return spark.read.schema(schema).parquet(table_path).select(*ACCEPTED_COLUMNS)
