"""Ordered changes of a keyed table, applied with joins.

A change sets a key's value, sets it only where the key has no live value, or deletes the row.  Sets
and deletes always apply, and cut a key's history into stretches that don't depend on each other.
Within a stretch the conditional writes form chains: an accepted write is followed by the first write
after its expiry.  Each write is linked to that follower, whether or not it is accepted itself, and the
accepted ones are those that the first write of the stretch reaches.  Links are doubled while they are
followed (one step, then two, four, ...), so the number of joins grows with the logarithm of the
longest chain.

No key's history has to fit in one task: searches for the neighbouring change run within chunks of time
and then over one row per chunk.

Columns of changes: the key columns, ``at_ms`` and ``id`` (their order; see :func:`change_id`), ``op``
(``set``, ``set_if_absent`` or ``delete``), ``val``, ``write_ms`` and ``expires_ms`` (null: never).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedlog.operators.cells import live_at
from keyedlog.session import stage

# Time of values that a table holds before the first change.
BEFORE_ALL = -(2**50)
# Times from here on are never reached.
BEYOND_ALL = 2**50
CHUNK_MS = 600_000

_NONE = "struct<source:int,topic:string,partition:int,offset:bigint>"


def change_id(source: int | Column, topic: Column, partition: Column, offset: Column) -> Column:
    """Name of a change, unique over all sources; equal times are ordered by it."""
    return F.struct(F.lit(source).cast("int").alias("source"), topic.alias("topic"), partition.cast("int").alias("partition"), offset.alias("offset"))


def _nearest(df: DataFrame, groups: Sequence[str], order: list[Column], value: str, out: str, forwards: bool) -> DataFrame:
    """Add ``out``: the non-null ``value`` nearest before each row of its group in ``order``.

    ``value`` is a struct that begins with ``at_ms`` and sorts like the rows.  ``forwards`` tells
    whether ``order`` goes up in time; if not, the nearest value is the smallest one.
    """
    best: Callable = F.max if forwards else F.min
    pick = F.greatest if forwards else F.least
    chunked = df.withColumn("_chunk", F.floor(F.col("at_ms") / F.lit(CHUNK_MS)))
    turn = F.col("_chunk") if forwards else F.col("_chunk").desc()
    earlier = Window.partitionBy(*groups).orderBy(turn).rowsBetween(Window.unboundedPreceding, -1)
    carried = (chunked.groupBy(*groups, "_chunk").agg(best(value).alias("_own"))
               .select(*groups, "_chunk", best("_own").over(earlier).alias("_carried")))
    within = Window.partitionBy(*groups, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (chunked.withColumn("_within", best(value).over(within)).join(carried, [*groups, "_chunk"])
            .withColumn(out, pick("_within", "_carried")).drop("_chunk", "_within", "_carried"))


def _follow(first: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` of everything that ``first`` (``id``) reaches over ``links`` (``id, next``), itself included."""
    reached, links = stage(first, "reached"), stage(links, "links")
    while True:
        new = stage(reached.join(links, "id").select(F.col("next").alias("id")), "reached")
        if new.isEmpty():
            return reached
        reached = reached.unionByName(new)
        ahead = links.select(F.col("id").alias("next"), F.col("next").alias("_next"))
        links = stage(links.join(ahead, "next").select("id", F.col("_next").alias("next")), "links")


def accepted_conditional(writes: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``id`` of the accepted among conditional writes (``groups, at_ms, id, expires_ms``).

    Each group's first write is accepted, and after it the first one later than the last accepted
    one's expiry.  ``id`` must be unique.
    """
    place = F.struct("at_ms", "id")
    first = writes.groupBy(*groups).agg(F.min(place).alias("_first")).select(F.col("_first.id").alias("id"))
    # A probe stands at the expiry of every write, before (seen backwards) the writes of that instant.
    written = writes.select(*groups, "at_ms", F.lit(1).alias("_kind"), "id", place.alias("_place"))
    probes = writes.where(F.col("expires_ms") < F.lit(BEYOND_ALL)).select(
        *groups, F.col("expires_ms").alias("at_ms"), F.lit(0).alias("_kind"), "id", F.lit(None).cast(written.schema["_place"].dataType).alias("_place"))
    found = _nearest(written.unionByName(probes), groups, [F.col("at_ms").desc(), F.col("_kind")], "_place", "_next", forwards=False)
    links = found.where((F.col("_kind") == 0) & F.col("_next").isNotNull()).select("id", F.col("_next.id").alias("next"))
    return _follow(first, links)


def applied_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The changes that take effect: all sets and deletes, and the conditional writes that met no live value."""
    changes = stage(changes, "changes")
    always = F.col("op") != "set_if_absent"
    blocked = F.when(F.col("op") == "delete", F.lit(BEFORE_ALL)).otherwise(F.coalesce("expires_ms", F.lit(2**63 - 1)))
    cut = F.when(always, F.struct("at_ms", "id", blocked.alias("blocked_until")))
    ahead = _nearest(changes.drop("val").withColumn("_cut", cut), keys, [F.col("at_ms"), F.col("id")], "_cut", "_since", forwards=True)
    open_ = ahead.where(~always & (F.col("_since").isNull() | (F.col("at_ms") > F.col("_since.blocked_until"))))
    start = F.coalesce("_since.id", F.from_json(F.lit('{"source": -1}'), _NONE)).alias("_start")
    accepted = accepted_conditional(open_.select(*keys, start, "at_ms", "id", "expires_ms"), [*keys, "_start"])
    return stage(changes.where(always).unionByName(changes.join(accepted, "id", "left_semi")), "applied")


def last_changes(applied: DataFrame, keys: Sequence[str], columns: Sequence[str] = ("op", "val", "write_ms", "expires_ms")) -> DataFrame:
    """The last applied change of every key, deletes included."""
    return (applied.groupBy(*keys).agg(F.max(F.struct("at_ms", "id", *columns)).alias("_last"))
            .select(*keys, "_last.*"))


def live_values(applied: DataFrame, keys: Sequence[str], as_of_ms: int, columns: Sequence[str] = ("op", "val", "write_ms", "expires_ms")) -> DataFrame:
    """The value of every key that has a live one at ``as_of_ms``."""
    return last_changes(applied, keys, columns).where((F.col("op") != "delete") & live_at(F.col("expires_ms"), F.lit(as_of_ms)))


def seen_cells(reads: DataFrame, applied: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Live cells that each read finds: ``id, family, qualifier, val, write_ms``, no row where there is none.

    ``reads`` (``keys, at_ms, id``) see every change before them and none after.  The changes write the
    cell with family and qualifier ``i``; ``others`` are the rest of the cells, which only a delete ends.
    """
    value = F.struct("at_ms", "id", "op", "val", "write_ms", "expires_ms")
    written = applied.select(*keys, "at_ms", "id", value.alias("_value"))
    asked = reads.select(*keys, "at_ms", "id", F.lit(None).cast(written.schema["_value"].dataType).alias("_value"))
    both = _nearest(written.unionByName(asked), keys, [F.col("at_ms"), F.col("id")], "_value", "_found", forwards=True)
    own = (both.where(F.col("_value").isNull() & (F.col("_found.op") != "delete") & live_at(F.col("_found.expires_ms"), F.col("at_ms")))
           .select("id", F.lit("i").alias("family"), F.lit("i").alias("qualifier"), "_found.val", "_found.write_ms"))
    ended = applied.where(F.col("op") == "delete").groupBy(*keys).agg(F.min(F.struct("at_ms", "id")).alias("_ended"))
    rest_of_row = others.select(*keys, "family", "qualifier", "val", "write_ms", "expires_ms")
    rest = (reads.select(*keys, "at_ms", "id").join(rest_of_row.join(ended, keys, "left"), keys)
            .where(live_at(F.col("expires_ms"), F.col("at_ms")) & (F.col("_ended").isNull() | (F.struct("at_ms", "id") < F.col("_ended"))))
            .select("id", "family", "qualifier", "val", "write_ms"))
    return own.unionByName(rest)
