"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Words are what stands between ASCII white space (blank, tab to carriage return).
Each has a 64-bit hash of its bytes; sequences of words are hashed from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tarifa.llm.pretokens import give_back_memory, mix, powers
from tarifa.llm.tokens import worker_encoder

#: Bytes of text handled at once; it bounds the memory of a task. A longer text is handled alone.
SLICE_BYTES = 500_000
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of some texts: where they lie in the joined bytes, and each text's first word."""

    row: int
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        if not len(self.data):
            return np.zeros(0, np.uint64)
        forward, inverse = powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        data = LOWER[self.data] if lower else self.data
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[: len(data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts] + (self.ends - self.starts).astype(np.uint64))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` hashes; entry i starts at i."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    forward, inverse = powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * forward[: len(hashes)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * inverse[: len(sums) - length])


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The words of one slice of the texts after another; a null text has none.

    A worker that has encoded texts before drops its tokenizer, whose tables are as large as several slices,
    and gives back the memory of earlier batches.
    """
    worker_encoder.cache_clear()
    give_back_memory()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    cuts = (offsets[1:] - offsets[0]) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(cuts)) + 1).tolist(), len(texts)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        part, text_starts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        inside = ~WHITE[part]
        opens = np.zeros(len(part) + 1, bool)
        opens[text_starts] = True
        before = np.concatenate([[False], inside[:-1]]) & ~opens[:-1] if len(part) else inside
        after = np.concatenate([inside[1:], [False]]) & ~opens[1:] if len(part) else inside
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        yield Words(a, part, text_starts, starts, ends, np.searchsorted(starts, text_starts))
