"""Parquet tables of a data folder, read with pruning-friendly plain scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedlog.schemas import RECORD


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The archived message log with the record layout."""
    return read_table(spark, root, "records")


def read_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream of Parquet files, with the fixed record schema."""
    reader = spark.readStream.schema(RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
