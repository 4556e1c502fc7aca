"""Column layouts shared by the jobs."""

from pyspark.sql import types as T

# The message log as a Kafka-style source delivers it.
RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]

# A position names one message of the log.
POSITION = ["topic", "partition", "offset"]

# Order in which writes of one key are applied: time first, then log position.
WRITE_ORDER = ["write_ms", "topic", "partition", "offset"]

# One accepted write of a first-write-wins keyed table.
ACCEPTED_COLUMNS = ["key", "val", "write_ms", "expires_ms", "topic", "partition", "offset"]

# Milliseconds per unit of the store API's (timeout, time unit) pairs.
TIME_UNIT_MS = {
    "DAYS": 86_400_000,
    "HOURS": 3_600_000,
    "MINUTES": 60_000,
    "SECONDS": 1_000,
    "MILLISECONDS": 1,
}

DAY_MS = 86_400_000
DEFAULT_TTL_MS = 10 * DAY_MS
