"""Removing passages that occur more than once in a corpus, by recompression.

Every round names adjacent pairs of symbols, starting from words. Which pairs
merge depends on the two symbols alone (one drawn to the left half of the
alphabet, one to the right), and a pair's name is a hash, so equal passages get
equal symbols in all documents, but for a few at their ends. A run of one symbol
has no pair in it and keeps that symbol's name. A passage can only be repeated
where all symbols inside it are shared; its windows are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.llm.exchange import CHUNK_BYTES, bucket_bits, dealt, joined, once_and_more, packed, text_bytes
from tarifa.llm.pretokens import mix
from tarifa.llm.words import Words, sequence_hashes, words_of

WINDOW = 35
ROUNDS = 3
#: After so many rounds this many words at each end of a passage may belong to symbols that reach beyond it.
UNSURE = 2**ROUNDS - 1
#: Shared symbols are kept as a set of this many bits: 16 MB for any corpus. A fuller set only lets more windows through.
FILTER_BITS = 27


def recompress(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols after all rounds, and the word at which each starts."""
    starts = np.arange(len(symbols))
    for level in range(ROUNDS):
        if len(symbols) < 2:
            break
        right = (mix(symbols + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        pair = ~right[:-1] & right[1:] & (text[:-1] == text[1:])
        named = symbols.copy()
        at = np.flatnonzero(pair)
        named[at] = mix(symbols[at] * np.uint64(0xD6E8FEB86659FD93) + mix(symbols[at + 1] + np.uint64(level)))
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, text, starts = named[stay], text[stay], starts[stay]
    return symbols, starts


def candidate_windows(words: Words, hashes: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """First words of the windows in which every symbol that is surely inside is shared."""
    symbols, starts = recompress(hashes, words.text)
    n = len(hashes)
    slots = (symbols >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    alone = (shared[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 0
    # A symbol of the words a to b - 1 is surely inside the windows from b + UNSURE - WINDOW to a - UNSURE.
    a, b = starts[alone], np.append(starts, n)[1:][alone]
    low, high = np.maximum(b + UNSURE - WINDOW, 0), a - UNSURE + 1
    some = high > low
    change = np.bincount(low[some], minlength=n + 1) - np.bincount(high[some], minlength=n + 1)
    whole = np.arange(n) + WINDOW <= words.first[1:][words.text]
    return np.flatnonzero((np.cumsum(change)[:n] == 0) & whole)


def shared_symbols(docs: DataFrame, bits: int) -> Broadcast:
    """The set of symbols that occur at least twice among all documents."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [recompress(words.hashes(), words.text)[0] for words in words_of(batch.column(0))]
            symbols, more = once_and_more(np.concatenate([np.zeros(0, np.uint64), *found]))
            # The bucket and the next 32 bits name a symbol here; a mix-up only lets a window through.
            short = (symbols << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
            rows = [{"bucket": k, "names": packed(short[at]), "again": packed(short[at][more[at]])} for k, at in dealt(symbols, bits)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def share(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        names, more = once_and_more(np.concatenate([joined(rows["names"], np.uint32), joined(rows["again"], np.uint32)]))
        slots = np.unique((np.uint64(key[0].as_py()) << np.uint64(32) | names[more].astype(np.uint64)) << np.uint64(32 - bits) >> np.uint64(64 - FILTER_BITS))
        return pa.table({"slots": [packed(slots.astype(np.uint32))]})

    schema = pa.schema([("bucket", pa.int64()), ("names", pa.binary()), ("again", pa.binary())])
    named = docs.select("text").mapInArrow(name, "bucket long, names binary, again binary")
    shared = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in named.groupBy("bucket").applyInArrow(share, "slots binary").toLocalIterator():
        slots = np.frombuffer(row[0], np.uint32)
        np.bitwise_or.at(shared, slots >> 3, np.left_shift(1, slots & 7).astype(np.uint8))
    return docs.sparkSession.sparkContext.broadcast(shared)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the words of passages that also start anywhere else.

    A passage is a window of 35 consecutive words of one document; it is judged
    on the texts as they came in, and a second start in the same document counts.
    ``n_words`` and ``n_removed`` are added. A text that loses nothing stays as it
    is, a null one too; in the others the words go with the white space behind
    them. Repeated rows and copies remove each other whole.
    """
    spark, size = docs.sparkSession, text_bytes(docs)
    bits, n_chunks = bucket_bits(size), size // CHUNK_BYTES + 1
    shared = shared_symbols(docs, bits)
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed", "_chunk")]
    chunk = F.pmod(F.xxhash64("text", *(["doc_id"] if "doc_id" in columns else [])), F.lit(n_chunks))
    # Both uses of this frame read one and the same shuffle.
    parts = docs.select(*columns, chunk.alias("_chunk"))
    place = columns.index("text")

    def windows(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for words in words_of(rows.column(place).combine_chunks()):
            hashes = words.hashes()
            if len(hashes) >= WINDOW:
                found.append(sequence_hashes(hashes, WINDOW)[candidate_windows(words, hashes, shared.value)])
        hashes, more = once_and_more(np.concatenate(found))
        rows = [{"chunk": key[0].as_py(), "bucket": k, "hashes": packed(hashes[at]), "more": packed(more[at])} for k, at in dealt(hashes, bits)]
        return pa.Table.from_pylist(rows, schema=schema)

    def repeated(rows: pa.Table) -> pa.Table:
        hashes, again = joined(rows["hashes"], np.uint64), joined(rows["more"], bool)
        names, more = once_and_more(np.concatenate([hashes, hashes[again]]))
        names, out, at = names[more], [], 0
        for chunk_id, own in zip(rows["chunk"].to_pylist(), rows["hashes"].to_pylist(), strict=True):
            mine = hashes[at : at + len(own) // 8]
            at += len(mine)
            place_in = np.minimum(np.searchsorted(names, mine), max(len(names) - 1, 0))
            if len(names) and (hit := names[place_in] == mine).any():
                out.append({"chunk": chunk_id, "hashes": packed(mine[hit])})
        return pa.Table.from_pylist(out, schema=pa.schema([("chunk", pa.int64()), ("hashes", pa.binary())]))

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        repeats = np.sort(joined(found["hashes"], np.uint64))
        quick = np.zeros(1 << 22, bool)
        quick[(repeats >> np.uint64(42)).astype(np.int64)] = True
        texts, n_words, n_removed = [], [], []
        column = rows.column(place).combine_chunks()
        for words in words_of(column):
            covered = _covered(words, repeats, quick)
            counts = np.bincount(words.text[covered], minlength=len(words.counts))
            n_words.append(words.counts)
            n_removed.append(counts)
            texts += _without(words, covered, counts, column.slice(words.row, len(counts)))
        table = rows.drop_columns(["_chunk"]).set_column(place, "text", pa.array(texts, pa.string()))
        for name, values in (("n_words", n_words), ("n_removed", n_removed)):
            table = table.append_column(name, pa.array(np.concatenate([np.zeros(0, np.int64), *values])))
        return table

    schema = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary()), ("more", pa.binary())])
    sent = parts.groupBy("_chunk").applyInArrow(windows, "chunk long, bucket long, hashes binary, more binary")
    back = sent.groupBy("bucket").applyInArrow(repeated, "chunk long, hashes binary")
    result = parts.drop("_chunk").schema.add("n_words", "long").add("n_removed", "long")
    return parts.groupBy("_chunk").cogroup(back.groupBy("chunk")).applyInArrow(cut, result)


def _covered(words: Words, repeats: np.ndarray, quick: np.ndarray) -> np.ndarray:
    """Which words lie in a window whose hash is among the repeats."""
    hashes = words.hashes()
    n = len(hashes)
    if n < WINDOW or not len(repeats):
        return np.zeros(n, bool)
    windows = sequence_hashes(hashes, WINDOW)
    at = np.flatnonzero(quick[(windows >> np.uint64(42)).astype(np.int64)])
    at = at[at + WINDOW <= words.first[1:][words.text[at]]]
    at = at[repeats[np.minimum(np.searchsorted(repeats, windows[at]), len(repeats) - 1)] == windows[at]]
    change = np.bincount(at, minlength=n + 1) - np.bincount(at + WINDOW, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _without(words: Words, covered: np.ndarray, counts: np.ndarray, texts: pa.Array) -> list[str | None]:
    """The texts without their covered words."""
    out = texts.to_pylist()
    for i in np.flatnonzero(counts).tolist():
        a, b = words.first[i], words.first[i + 1]
        edges = np.append(words.starts[a:b], words.text_starts[i + 1])
        keep = np.ones(edges[-1] - words.text_starts[i], bool)
        change = np.zeros(len(keep) + 1, np.int8)
        own = np.flatnonzero(covered[a:b])
        change[edges[own] - words.text_starts[i]] += 1
        change[edges[own + 1] - words.text_starts[i]] -= 1
        keep = np.cumsum(change, dtype=np.int8)[:-1] == 0
        out[i] = words.data[words.text_starts[i] : words.text_starts[i + 1]][keep].tobytes().decode()
    return out
