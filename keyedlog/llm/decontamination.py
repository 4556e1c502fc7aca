"""Benchmark items that stand in a corpus, word for word or changed, found by their word shingles.

Every shingle of the texts is looked up among those of the items.  A window can only be similar to an
item if it holds a certain share of the item's shingles, in whatever order, so just the stretches with
that many are measured.  No similar window is missed, and the measure itself is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.session import scratch_scope, stage

_WORDS = r"filter(split(lower(text), '[\\x20\\x09-\\x0D]+'), w -> w <> '')"


def find_contamination(docs: DataFrame, items: DataFrame, k: int = 5, similarity: float = 0.75) -> DataFrame:
    """``doc_id, item_id, similarity`` for each document and item (``item_id``, ``text``) where some
    window of the document, as long as the item or cut off by an end of the text, is similar to it.

    The similarity is that of the bags of ``k``-word shingles: the smaller counts over the larger
    ones.  Case is ignored.  Items with fewer than ``k`` words, and null texts, match nothing.  Rows
    that share an id count as one document or item with several texts; null ids match nothing.
    """
    with scratch_scope(docs.sparkSession):
        # Generators keep the words from being split anew for each shingle.
        words, shingle = F.explode(F.array(F.expr(_WORDS))).alias("words"), f"xxhash64({', '.join(f'words[at + {j}]' for j in range(k))}) as shingle"
        places, length = f"explode(sequence(0, size(words) - {k})) as at", f"size(words) - {k - 1}"
        # Staged, so that its true size decides whether the texts' shingles need a shuffle.
        held = stage(items.where("item_id is not null").select("item_id", "text").distinct()
                     .select("item_id", F.xxhash64("text").alias("version"), words).where(F.size("words") >= k)
                     .selectExpr("*", places).selectExpr("item_id", "version", f"{length} as n", shingle)
                     .groupBy("item_id", "version", "n", "shingle").agg(F.count(F.lit(1)).alias("held")), "items")
        texts = (docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("row"), words)
                 .where(F.size("words") >= k).selectExpr("*", places).selectExpr("doc_id", "row", f"{length} as length", "at", shingle))
        hits = (texts.join(held, "shingle").groupBy("doc_id", "row", "length", "item_id", "version", "n")
                .agg(F.sort_array(F.collect_set(F.struct("at", "shingle", "held"))).alias("hits")))
        # Of the windows with the same hits, the most similar one begins with a hit, or is cut off by the text's start and ends with one.
        windows = ("concat(transform(hits, (h, i) -> struct(filter(slice(hits, i + 1, n), x -> x.at < h.at + n) as part, least(n, length - h.at) as size)), "
                   "transform(filter(slice(hits, 1, n), h -> h.at < n), (h, i) -> struct(slice(hits, 1, i + 1) as part, h.at + 1 as size)))")
        enough = f"ceil({similarity} * n - 1e-9)"
        near = hits.where(f"size(hits) >= {enough}").selectExpr("doc_id", "item_id", "n", f"inline(filter({windows}, w -> size(w.part) >= {enough}))")
        shared = ("aggregate(array_distinct(transform(part, x -> struct(x.shingle, x.held))), 0L, "
                  "(sum, y) -> sum + least(y.held, size(filter(part, x -> x.shingle = y.shingle))))")
        near = near.selectExpr("doc_id", "item_id", "n + size as total", f"{shared} as shared")
        return stage(near.groupBy("doc_id", "item_id").agg(F.max(F.col("shared") / (F.col("total") - F.col("shared"))).alias("similarity"))
                     .where(F.col("similarity") >= similarity), "contamination", keep=True)


def contamination_report(spark, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and how similar their passage is to it."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
