"""keyedlog: deduplicate partitioned logs of JSON messages into keyed tables with expiring rows.

The library reads a message log (topic, partition, offset, timestamp, key and value bytes),
validates each JSON body, and keeps per payload ``id`` the first ``val`` written within a
time-to-live.  Everything is expressed with Spark DataFrames and Structured Streaming so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["session", "schemas"]
