"""Removal of word sequences that an earlier document already has, found by recompression.

Recompression shortens all texts by the same rules: a run of one symbol becomes one symbol, then
neighbours whose names carry the bits 0 and 1 become a pair.  Names are hashes of what they stand
for, so the same phrase gets the same name in every partition without a dictionary.  A symbol is
certain inside a stretch of text when the words that decided it lie in that stretch; equal
stretches then share it.  So a window of text that holds a certain symbol seen only once in the
corpus cannot be repeated.  Only the windows left over are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.chunks import bucket_bits, pack, reduce, send, unpack
from keyedlog.llm.words import U64, Words, mix, sequences, word_blocks
from keyedlog.session import scratch_scope, stage

ROUNDS = 2
_FAR = 1 << 60


def recompress(names: np.ndarray, rows: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols that ``rounds`` of run and pair naming leave, and for each the first
    word and the end of the words that decided it.  Symbols that the edge of a row decided reach
    beyond every row."""
    low = np.arange(len(names))
    high = low + 1
    for r in range(rounds):
        if not len(names):
            break
        joined = rows[1:] == rows[:-1]
        heads = np.flatnonzero(np.concatenate(([True], ~(joined & (names[1:] == names[:-1])))))
        length = np.diff(np.append(heads, len(names)))
        tails = heads + length - 1
        run = length > 1
        names, rows = names[heads], rows[heads]
        names[run] = mix(names[run] + length[run].astype(U64) * U64(0xA0761D6478BD642F))
        joined = rows[1:] == rows[:-1]
        low, high = low[heads], high[tails]
        low, high = (np.concatenate(([-_FAR], np.where(joined, low[:-1], -_FAR))),
                     np.concatenate((np.where(joined, high[1:], _FAR), [_FAR])))

        bit = (mix(names + U64(r + 1)) & U64(1)).astype(bool)
        pair = np.append(joined & ~bit[:-1] & bit[1:], False)
        second = np.concatenate(([False], pair[:-1]))
        before = np.concatenate(([-_FAR], np.where(joined, low[:-1], -_FAR)))
        after = np.concatenate((np.where(joined, high[1:], _FAR), [_FAR]))
        low, high = np.where(bit & ~second, before, low), np.where(pair | ~bit, after, high)
        at = np.flatnonzero(pair)
        named = names.copy()
        named[at] = mix(names[at] * U64(0xE7037ED1A0B428DB) + names[at + 1])
        names, rows, low, high = (x[~second] for x in (named, rows, low, high))
    return names, low, high


def _symbols(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return recompress(words.hashes, np.repeat(np.arange(len(words.counts)), words.counts))


def _blocks(batches: list[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words]]:
    """Document ids and words of each block; a null id sorts after all others."""
    for batch in batches:
        ids = batch.column(0).fill_null(2**63 - 1).to_numpy(zero_copy_only=False)
        for begin, end, words in word_blocks(batch.column(1), lower=False):
            yield ids[begin:end], words


def _names(width: int):
    """Distinct symbols of a chunk, cut to their leading ``width`` bits."""
    def find(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, None]:
        names = [_symbols(words)[0] for _, words in _blocks(batches)]
        return _cut(np.concatenate(names), width)[0], None
    return find


def _cut(names: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct leading bits of the names, and whether each occurs here more than once."""
    keys = np.sort(names >> U64(64 - width) << U64(64 - width))
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, int)
    return keys[heads], np.diff(np.append(heads, len(keys))) > 1


def _seen_elsewhere(keys: np.ndarray, _: None, bounds: np.ndarray) -> list[bytes]:
    order = np.argsort(keys, kind="stable")
    own = keys[order]
    same = own[1:] == own[:-1]
    shared = np.empty(len(keys), bool)
    shared[order] = np.concatenate(([False], same)) | np.append(same, False)
    return [shared[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _windows(width: int, k: int):
    """Distinct ``k``-word windows of a chunk that may be repeated, each with the smallest and the
    largest document that has it."""
    def find(batches: list[pa.RecordBatch], answers: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
        names, repeated = _cut(np.concatenate([_symbols(words)[0] for _, words in _blocks(batches)]), width)
        repeated |= np.frombuffer(b"".join(answers or []), bool)
        single = names[~repeated]
        keys, docs = [], []
        # Parsed a second time: a chunk's words take far more room than its text.
        for ids, words in _blocks(batches):
            own, low, high = _symbols(words)
            own = own >> U64(64 - width) << U64(64 - width)
            at = np.searchsorted(single, own)
            once = (at < len(single)) & (single[np.minimum(at, len(single) - 1)] == own) if len(single) else np.zeros(len(own), bool)
            once &= high - low <= k
            row = np.repeat(np.arange(len(ids)), words.counts)
            n = len(words.hashes)
            change = np.zeros(n + 1, np.int64)
            np.add.at(change, np.maximum(high[once] - k, words.first[row[low[once]]]), 1)
            np.add.at(change, low[once] + 1, -1)
            open_ = np.cumsum(change[:n]) == 0
            open_ &= np.arange(n) + k <= words.first[1:][row]
            starts = np.flatnonzero(open_)
            keys.append(sequences(words.hashes, k)[starts])
            docs.append(ids[row[starts]])
        keys, docs = np.concatenate(keys), np.concatenate(docs)
        order = np.argsort(keys, kind="stable")
        keys, docs = keys[order], docs[order]
        del order
        heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, int)
        if not len(heads):
            return keys, np.empty((0, 2), np.int64)
        ends = np.empty((len(heads), 2), np.int64)
        np.minimum.reduceat(docs, heads, out=ends[:, 0])
        np.maximum.reduceat(docs, heads, out=ends[:, 1])
        return keys[heads], ends
    return find


def _earliest(keys: np.ndarray, docs: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """For each sender, its windows that a smaller document has, each followed by that document."""
    docs = docs.reshape(-1, 2)
    order = np.argsort(keys, kind="stable")
    own = keys[order]
    heads = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
    least = np.empty(len(keys), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(docs[order, 0], heads), np.diff(np.append(heads, len(own))))
    later = docs[:, 1] > least
    told = np.stack([keys.view(np.int64), least], axis=1)
    return [told[a:b][later[a:b]].tobytes() or None for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def kept_text(words: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each row, joined by one space."""
    n = len(words.data)
    starts, ends = words.starts[keep], words.ends[keep]
    held = np.concatenate(([0], np.cumsum(keep)))[words.first]
    last = np.zeros(len(starts), bool)
    last[held[1:][held[1:] > held[:-1]] - 1] = True
    change = np.zeros(n + 2, np.int8)
    change[starts] += 1
    change[ends + ~last] -= 1
    mask = np.cumsum(change[:n], dtype=np.int8).astype(bool)
    data = words.data.copy()
    gap = ends[~last]
    data[gap] = 0x20
    sizes = np.concatenate(([0], np.cumsum(ends - starts + ~last)))
    out = data[mask].tobytes()
    cuts = sizes[held].tolist()
    return [out[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _clean(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                told = np.frombuffer(b"".join(row["answers"] or []), np.int64).reshape(-1, 2)
                keys, least = told[:, 0].view(U64), told[:, 1]
                for packed in unpack(row["rows"]):
                    for begin, end, words in word_blocks(packed.column(1), lower=False):
                        ids = packed.column(0).slice(begin, end - begin)
                        own = np.repeat(ids.fill_null(2**63 - 1).to_numpy(zero_copy_only=False), words.counts)
                        n = len(words.hashes)
                        change = np.zeros(n + 1, np.int64)
                        if len(keys) and n >= k:
                            found = sequences(words.hashes, k)
                            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                            last = np.repeat(words.first[1:], words.counts)[:len(found)]
                            hit = (keys[at] == found) & (least[at] < own[:len(found)]) & (np.arange(len(found)) + k <= last)
                            starts = np.flatnonzero(hit)
                            change[starts] += 1
                            change[starts + k] -= 1
                        keep = np.cumsum(change[:n]) == 0
                        gone = np.concatenate(([0], np.cumsum(~keep)))[words.first]
                        yield pa.RecordBatch.from_arrays(
                            [ids, pa.array(words.counts, pa.int64()), pa.array(np.diff(gone), pa.int64()),
                             pa.array(kept_text(words, keep), pa.binary()).cast(pa.string())],
                            ["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeated_sequences(docs: DataFrame, k: int = 13) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs`` (``doc_id``, ``text``), where
    ``text`` is the words left, joined by one space.

    A word goes when any ``k`` consecutive words around it also stand, in the same order, in a
    document with a smaller ``doc_id``.  Documents are judged as they came, not by what is left of
    them.  Words are compared exactly, case included.  Null texts have no words and shorter texts
    no windows.  Rows that share a ``doc_id`` never shorten each other; those without one count as
    the last.  Other columns are ignored.
    """
    with scratch_scope(docs.sparkSession):
        chunks = pack(docs.select(F.col("doc_id").cast("long"), "text"), keep=True)
        bits = bucket_bits(chunks)
        # Leading bits enough for a few thousand times as many names as there are words.
        width = min(64, bits + 20 + 13)
        repeated = reduce(send(chunks, bits, _names(width)), _seen_elsewhere)
        windows = send(chunks.join(repeated, "chunk", "left"), bits, _windows(width, k))
        earlier = stage(reduce(windows, _earliest, np.int64), "earlier", keep=True)
    return chunks.join(earlier, "chunk", "left").mapInArrow(
        _clean(k), "doc_id long, n_words long, n_removed long, text string")


def substring_dedup_report(spark, folder: str) -> DataFrame:
    """What removing repeated 13-word sequences leaves of each document, as counts and a digest."""
    cleaned = remove_repeated_sequences(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
