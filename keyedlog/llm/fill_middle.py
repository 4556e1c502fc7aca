"""Fill-in-the-middle training texts by rotating blocks of a byte buffer in place.

A text is cut into prefix, middle and suffix at two drawn code points.  The sentinels go in at the
cuts, and the segments change places by rotation: reversing two neighbouring blocks and then both
together exchanges them without a second buffer.  The same rotations run backwards give the text
back exactly, byte for byte.

Orders: ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, and ``spm`` is ``<S>`` suffix ``<P>``
prefix ``<M>`` middle.  ``plain`` leaves a text as it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENTINELS = (b"<P>", b"<M>", b"<S>")
SLICE_BYTES = 1 << 20
_FORMATTED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def rotate(buffer: bytearray, begin: int, cut: int, end: int) -> None:
    """Exchange ``buffer[begin:cut]`` and ``buffer[cut:end]`` in place by three reversals."""
    for i, j in ((begin, cut), (cut, end), (begin, end)):
        buffer[i:j] = buffer[i:j][::-1]


def arrange(text: str, first: int, second: int, form: str) -> str:
    """``text`` with its middle, the code points from ``first`` to ``second``, at the end."""
    buffer = bytearray(text, "utf-8")
    p, m, s = SENTINELS
    # From the back, so that the earlier cut stays where it is.
    a, b = len(text[:first].encode()), len(text[:second].encode())
    buffer[b:b] = s
    buffer[a:a] = m
    buffer[0:0] = p
    middle, suffix = a + len(p), b + len(p) + len(m)
    if form == "psm":
        rotate(buffer, middle, suffix, len(buffer))
    else:
        rotate(buffer, 0, suffix, len(buffer))
    return buffer.decode()


def restore(output: str | None, form: str | None) -> str:
    """The text that :func:`arrange` was given; ``plain`` outputs are their own text."""
    if form not in ("psm", "spm"):
        return output or ""
    buffer = bytearray(output or "", "utf-8")
    p, m, s = SENTINELS
    if form == "psm":
        begin = buffer.index(s)
        rotate(buffer, begin, buffer.index(m), len(buffer))
    else:
        rotate(buffer, 0, buffer.index(p), len(buffer))
    for sentinel in (s, m, p):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return buffer.decode()


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about a megabyte of text each, so that a task's memory stays small."""
    begin = size = 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        size += n or 0
        if size >= SLICE_BYTES:
            yield batch.slice(begin, i + 1 - begin)
            begin, size = i + 1, 0
    if begin < len(batch):
        yield batch.slice(begin)


def fill_in_middle(docs: DataFrame, percent: int = 90, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """Texts of ``docs`` (``doc_id``, ``text``) arranged for training a model to fill gaps.

    ``percent`` of the texts are rearranged, ``spm_percent`` of those as ``spm``.  A text that is
    empty or null or contains a sentinel stays ``plain``, with null cuts.  One row comes back for
    each row given, repeated ids included (equal ids draw equal numbers, a null id too); further
    columns are left out.  Returns ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.
    """
    def one(doc_id: int | None, text: str | None) -> tuple:
        text = text or ""
        n = len(text)
        h1, h2, h3, h4 = draws(doc_id, seed)
        if not text or any(s.decode() in text for s in SENTINELS) or h3 % 100 >= percent:
            return doc_id, n, "plain", None, None, text
        first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
        form = "spm" if h4 % 100 < spm_percent else "psm"
        return doc_id, n, form, first, second - first, arrange(text, first, second, form)

    names = [f.split()[0] for f in _FORMATTED.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, "text"):
                rows = zip(*map(one, part["doc_id"].to_pylist(), part["text"].to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _FORMATTED)


def restore_texts(formatted: DataFrame) -> DataFrame:
    """``formatted`` with the column ``restored``: each text rebuilt from ``output`` and ``form`` alone."""
    kept = [f for f in formatted.columns if f not in ("output", "restored")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, "output"):
                texts = map(restore, part["output"].to_pylist(), part["form"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in [*kept, "output"]), pa.array(texts, pa.string())], [*kept, "output", "restored"])

    schema = formatted.select(*kept, "output").schema.add("restored", "string")
    return formatted.select(*kept, "output").mapInArrow(run, schema)


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, and digests of its output and of the text rebuilt from it."""
    out = restore_texts(fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet")))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
