"""Fields of schemaless message bodies at any depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.functions.payload import JSON_OPTIONS, decode_utf8, looks_like_object, variant_type
from keyedlog.schemas import POSITION
from keyedlog.session import scratch_scope, stage


def _step(name: Column) -> Column:
    """A field's name as a step of a path; signs that have a meaning in paths are escaped."""
    for sign, escaped in (("~", "~0"), ("/", "~1"), ("*", "~2")):
        name = F.replace(name, F.lit(sign), F.lit(escaped))
    return F.concat(F.lit("/"), name)


def path_profile(records: DataFrame) -> DataFrame:
    """``topic, path, type, messages, occurrences`` of every value inside the bodies.

    A path has a step for each field (``/name``) and array element (``/*``) that leads to the value.
    A name repeated within an object counts once, with its last value.  Redelivered messages count
    once; bodies that aren't one JSON object have no values.

    Values are unfolded one level at a time, for all messages together, so there are as many steps as
    the deepest body has levels.
    """
    spark = records.sparkSession
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    once = records.select(*POSITION, "value").distinct().withColumn("body", decode_utf8("value"))
    # The generator keeps the filter from parsing each body again.
    parsed = once.select(*POSITION, F.inline(F.array(F.struct(
        looks_like_object(F.col("body")).alias("is_object"),
        F.map_entries(F.from_json("body", "map<string,variant>", JSON_OPTIONS)).alias("entries")))))
    last = F.filter("entries", lambda e, i: F.array_position(F.reverse("entries.key"), e["key"]) == F.size("entries") - i)
    values = parsed.where("is_object").select(*POSITION, F.inline(last).alias("key", "value")).select(
        *POSITION, _step(F.col("key")).alias("path"), "value")
    levels = []
    with scratch_scope(spark):
        while True:
            values = stage(values.withColumn("type", variant_type(F.col("value"))), "values")
            bodies = values.groupBy(*POSITION, "path", "type").agg(F.count(F.lit(1)).alias("n"))
            levels.append(stage(bodies.groupBy("topic", "path", "type").agg(
                F.count(F.lit(1)).alias("messages"), F.sum("n").alias("occurrences")), "paths", keep=True))
            holders = values.where("type in ('array', 'object')").select(*POSITION, "path", F.col("value").alias("holder"))
            if holders.isEmpty():
                return reduce(DataFrame.unionByName, levels)
            step = F.coalesce(_step(F.col("key")), F.lit("/*"))
            values = holders.lateralJoin(spark.tvf.variant_explode(F.col("holder").outer())).select(
                *POSITION, F.concat("path", step).alias("path"), "value")
