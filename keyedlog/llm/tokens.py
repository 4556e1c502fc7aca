"""Token ids of Arrow text columns with a byte-level BPE tokenizer.

Such a tokenizer cuts a text into words, spaces and signs before it merges bytes.  Most of these
pieces recur, so a batch is cut with array operations, each distinct piece is encoded once, and the
ids are gathered.  Texts with characters other than ASCII and Latin letters go through the tokenizer
whole, since only it knows how to cut them.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from keyedlog.llm.words import span_hashes, text_blocks

_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = _LETTER
# First bytes of two-byte characters that are all letters but the signs for times and divide.
_LATIN = np.ones(256, bool)
_LATIN[0xC0:] = False
_LATIN[0xC3:0xC9] = True
_CACHED = 400_000
# The character that stands for each byte in a byte-level vocabulary: printable ones for themselves.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: b for b in _PRINTED} | {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _PRINTED))}


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the pieces that rows of ASCII and Latin letters are cut into before merging.

    A piece is a run of letters, digits or signs with one space before it if there is one, a run of
    white space, or an English contraction such as ``'s`` where a run of signs would begin.
    """
    n = len(data)
    kind = _KIND[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = edge[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word stands alone, or opens the word's piece if it is a space.
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~edge[1:n])
    start[last] = True
    start[last[data[last] == 0x20] + 1] = False
    quote = np.flatnonzero(start & (data == 0x27))
    ahead = np.concatenate([data, np.zeros(3, np.uint8)])
    for ending in (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"):
        at = quote
        for i, c in enumerate(ending, 1):
            at = at[(ahead[at + i] == c) & ~edge[np.minimum(at + i, n)]]
        start[at + 1] = False
        after = at + 1 + len(ending)
        start[after[after < n]] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes text columns with a tokenizer given as JSON; special tokens in texts are plain text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.known: dict[int, bytes] = {}

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null texts have none."""
        out: list[np.ndarray] = []
        for begin, end, data, offsets in text_blocks(column):
            if not len(data):
                out += [np.empty(0, np.uint32)] * (end - begin)
                continue
            odd = ~_LATIN[data]
            odd[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
            odd = np.diff(np.concatenate(([0], np.cumsum(odd)))[offsets]) > 0
            starts = cut_pieces(data, offsets)
            ends = np.append(starts[1:], len(data))
            _, index, place = np.unique(hashes := span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            ids = self._pieces(data.tobytes(), hashes[index].tolist(), starts[index].tolist(), ends[index].tolist())
            sizes = np.array([len(x) for x in ids]) // 4
            pool, where = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
            count = sizes[place]
            total = np.concatenate(([0], np.cumsum(count)))
            every = pool[np.arange(total[-1]) + np.repeat(where[place] - total[:-1], count)]
            own = np.split(every, total[np.searchsorted(starts, offsets[1:-1])])
            if odd.any():
                rows = np.flatnonzero(odd).tolist()
                for r in rows:
                    own[r] = np.array(self.tokenizer.encode(column[begin + r].as_py(), add_special_tokens=False).ids, np.uint32)
            out += own
        return out

    def _pieces(self, data: bytes, keys: list[int], starts: list[int], ends: list[int]) -> list[bytes]:
        if len(self.known) > _CACHED:
            self.known.clear()
        known, merges = self.known, self.merges
        # A piece is not cut any further, so it goes to the merges alone.
        text = data.decode("latin-1").translate(_BYTE_CHARS)
        for key, a, b in zip(keys, starts, ends, strict=True):
            if key not in known:
                known[key] = array("I", [token.id for token in merges.tokenize(text[a:b])]).tobytes()
        return [known[k] for k in keys]
