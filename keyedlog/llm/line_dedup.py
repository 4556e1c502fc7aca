"""Removal of long lines and runs of lines that stand earlier in the corpus, found by winnowing.

Every ``min_lines`` consecutive lines have a hash, and the smallest hash of each few neighbours is a
fingerprint, and so is every single long line.  A repeated run shares its fingerprints with earlier
occurrences.  From there the match is extended both ways, as far as the next fingerprint can be, and
the later copy of the run goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.session import scratch_scope, stage


def _once(expression: str) -> Column:
    """The expression as the output of a generator, so that later uses don't compute it again."""
    return F.explode(F.array(F.expr(expression)))


def _run(at: str, n: int) -> str:
    """Hash of ``n`` lines from ``at`` on.  Unlike a slice, it doesn't copy the whole text's lines."""
    return f"xxhash64({', '.join(f'get(hashes, {at} + {j})' for j in range(n))})"


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2, window: int = 2, long_line: int = 50) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with repeated lines taken out of
    ``text``, and the columns ``n_lines`` and ``n_removed``.

    Lines are compared without surrounding spaces.  Any run of ``min_lines + window - 1`` lines or
    more that also stands in a document with a smaller ``doc_id``, or further up in the same one,
    loses its later copy as a whole; of shorter runs, down to ``min_lines``, those with a fingerprint
    do.  A line of ``long_line`` characters or more is such a run by itself, as it can hold a whole
    passage; shorter lines alone, like headings, stay.  Null texts stay null and have no lines.  Rows
    equal in ``doc_id`` and ``text`` don't shorten each other, and rows without a ``doc_id`` come last.

    The tables of fingerprints and of removed lines grow with the corpus, so they are never broadcast.
    """
    given = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    docs = docs.select(*given).withColumn("_row", F.xxhash64("doc_id", "text"))
    # The lowest bit of a line's hash tells whether the line is long.
    hashes = f"transform(split(text, '\\n', -1), x -> shiftleft(xxhash64(trim(x)), 1) + int(length(trim(x)) >= {long_line}))"
    grams = (f"if(size(hashes) < {min_lines}, cast(array() as array<long>), "
             f"transform(sequence(0, size(hashes) - {min_lines}), i -> {_run('i', min_lines)}))")
    # Places are whole numbers, which Spark tells apart by hashing; structs it would compare pair by pair.
    near = ", ".join(f"if(i + {j} < size(grams), struct(get(grams, i + {j}) as run, i + {j} as at), null)" for j in range(window))
    places = (f"array_distinct(transform(if(size(grams) = 0, cast(array() as array<int>), sequence(0, greatest(size(grams) - {window}, 0))), "
              f"i -> array_min(array({near})).at))")
    minima = f"transform({places}, at -> struct(get(grams, at) as run, at))"
    wider = "".join(
        f", if(x.at >= {n - min_lines}, struct({_run(f'x.at - {n - min_lines}', n)} as run, x.at - {n - min_lines} as at, {n} as n), null)"
        f", if(x.at + {n} <= size(hashes), struct({_run('x.at', n)} as run, x.at as at, {n} as n), null)"
        for n in range(min_lines + 1, min_lines + window))
    matches = f"transform({minima}, x -> struct(x.run as mark, array(struct(x.run as run, x.at as at, {min_lines} as n){wider}) as runs))"
    longs = "transform(filter(transform(hashes, (h, i) -> struct(h as run, i as at, 1 as n)), x -> x.run & 1 = 1), x -> struct(x.run as mark, array(x) as runs))"
    with scratch_scope(docs.sparkSession):
        prints = stage(
            docs.where("text is not null")
            .select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), "_row", _once(hashes).alias("hashes"))
            .select("doc", "_row", "hashes", _once(grams).alias("grams"))
            .select("doc", "_row", F.expr(f"inline(concat({matches}, {longs}))")), "fingerprints")
        shared = stage(prints.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark"), "shared")
        runs = stage(prints.join(shared.hint("merge"), "mark", "left_semi")
                     .select("doc", "_row", F.expr("inline(filter(runs, x -> x is not null))")), "runs")
        first = stage(runs.groupBy("run").agg(F.min(F.struct("doc", "_row", "at")).alias("first"), F.count(F.lit(1)).alias("copies"))
                      .where("copies > 1").drop("copies"), "first")
        later = (runs.join(first.hint("merge"), "run").where("struct(doc, _row, at) > first")
                 .select("_row", F.explode(F.expr("sequence(at, at + n - 1)")).alias("line")))
        gone = stage(later.groupBy("_row").agg(F.collect_set("line").alias("_gone")), "repeated-lines", keep=True)
    kept = F.expr("array_join(transform(array_except(sequence(0, size(_lines) - 1), _gone), i -> _lines[i]), '\n')")
    return (docs.join(gone.hint("merge"), "_row", "left").withColumn("_lines", _once("split(text, '\\n', -1)"))
            .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long"))
            .withColumn("n_removed", F.size(F.expr("coalesce(_gone, array())")).cast("long"))
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
            .select(*given, "n_lines", "n_removed"))


def line_dedup_report(spark, folder: str) -> DataFrame:
    """What is left of every document without the long lines and runs of lines that stand earlier."""
    cleaned = remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")
