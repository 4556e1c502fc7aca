"""Facts about keys that all of a corpus shares, gathered from and returned to chunks of it.

Counting every word or phrase of a corpus as a row of its own costs far more than the text.  Here
rows are packed into chunks of some 32 MB.  A chunk sends the sorted distinct keys it holds, cut
into buckets by their leading bits, as packed arrays; each bucket is reduced on its own and its
answers go back to the chunks that asked.  A very common key is sent once per chunk, so no task
receives more than its share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.words import U64
from keyedlog.session import stage

CHUNK_BYTES = 32 << 20
_ROWS = "chunk long, size long, rows binary"
_SENT = "bucket int, chunk long, keys binary, facts binary"


def _dump(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        for batch in batches:
            out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(rows: bytes) -> list[pa.RecordBatch]:
    """The record batches of a chunk."""
    return list(pa.ipc.open_stream(rows))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    made, held, size = 0, [], 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"chunk": [(TaskContext.get().partitionId() << 24) + made], "size": [size], "rows": [_dump(held)]},
            pa.schema([("chunk", pa.int64()), ("size", pa.int64()), ("rows", pa.binary())]))

    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            yield row()
            made, held, size = made + 1, [], 0
    if held:
        yield row()


def pack(df: DataFrame, keep: bool = False) -> DataFrame:
    """Stage ``df`` as chunks: ``chunk`` (unique), ``size`` in bytes and the packed ``rows``."""
    return stage(df.mapInArrow(_pack, _ROWS), "chunks", keep=keep)


def bucket_bits(chunks: DataFrame, bytes_per_key: int = 8, keys: int = 1 << 20) -> int:
    """Leading key bits that split the keys of all chunks into buckets of about ``keys`` each."""
    total = chunks.agg(F.sum("size")).first()[0] or 0
    return min(30, max(4, (total // (bytes_per_key * keys)).bit_length()))


def shares(keys: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Bucket, begin and end of each non-empty bucket's part of sorted keys."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=U64) << U64(64 - bits)).tolist()
    return [(b, i, j) for b, (i, j) in enumerate(zip([0, *cuts], [*cuts, len(keys)], strict=True)) if i < j]


def send(chunks: DataFrame, bits: int, find: Callable[..., tuple[np.ndarray, np.ndarray | None]]) -> DataFrame:
    """One row for each bucket of each chunk, with the keys and facts that ``find`` returns for it.

    ``find`` takes the chunk's record batches, and the answers column if ``chunks`` has one, and
    returns sorted distinct 64-bit keys with an equally long array of facts (or None)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, facts = find(unpack(row["rows"]), *([row["answers"]] if "answers" in row else []))
                # A few buckets at a time, since every copy of a whole chunk's keys takes as much room again.
                for cuts in batched(shares(keys, bits), 8):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([b for b, _, _ in cuts], pa.int32()), pa.array([row["chunk"]] * len(cuts), pa.int64()),
                        pa.array([keys[i:j].tobytes() for _, i, j in cuts], pa.binary()),
                        pa.array([None if facts is None else facts[i:j].tobytes() for _, i, j in cuts], pa.binary()),
                    ], ["bucket", "chunk", "keys", "facts"])
    return chunks.mapInArrow(run, _SENT)


def reduce(sent: DataFrame, answer: Callable[[np.ndarray, np.ndarray | None, np.ndarray], list[bytes | None]],
           facts: type | None = None) -> DataFrame:
    """``chunk, answers``: for each chunk, its buckets' answers in the order of the keys.

    ``answer`` takes all keys and facts of a bucket and the bounds of each sender's share, and
    returns one answer per sender."""
    def run(group: pa.Table) -> pa.Table:
        keys, told, bounds = gathered(group, facts)
        return pa.table({"chunk": group["chunk"], "bucket": group["bucket"], "answer": pa.array(answer(keys, told, bounds), pa.binary())})
    answers = sent.groupBy("bucket").applyInArrow(run, "chunk long, bucket int, answer binary")
    return (answers.where("answer is not null").groupBy("chunk")
            .agg(F.sort_array(F.collect_list(F.struct("bucket", "answer")))["answer"].alias("answers")))


def gathered(group: pa.Table, facts: type | None = None) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """All keys and facts of a bucket, and the bounds of each sender's share."""
    keys = [np.frombuffer(x.as_py(), U64) for x in group["keys"]]
    told = None if facts is None else np.concatenate([np.frombuffer(x.as_py(), facts) for x in group["facts"]])
    return np.concatenate(keys), told, np.cumsum([0, *map(len, keys)])
