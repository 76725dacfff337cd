"""Hashes of a whole corpus, dealt out in packed blocks so that equal ones meet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text that one task handles together when documents are dealt out, and text per bucket of hashes.
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0


def bucket_bits(n_bytes: int) -> int:
    """Buckets grow with the corpus, so a bucket does not."""
    return max(3, (n_bytes // BUCKET_BYTES).bit_length())


def once_and_more(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and which of them occur more than once."""
    hashes = np.sort(hashes)
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    return hashes[at], np.diff(at, append=len(hashes)) > 1


def dealt(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets of sorted 64-bit hashes by their leading bits."""
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.diff(buckets, prepend=-1, append=1 << bits)).tolist()
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(buckets[a]), slice(a, b)


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """All values of a column of packed arrays, without a copy where they lie together."""
    parts = []
    for chunk in column.chunks:
        if len(chunk):
            first, last = np.frombuffer(chunk.buffers()[1], np.int32)[[chunk.offset, chunk.offset + len(chunk)]].tolist()
            parts.append(np.frombuffer(chunk.buffers()[2] or b"", kind, (last - first) // np.dtype(kind).itemsize, first))
    return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, kind), *parts])
