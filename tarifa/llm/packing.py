"""Packing token sequences into training sequences of a fixed length by bin completion."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.llm.pretokens import give_back_memory
from tarifa.llm.tokens import share_tokenizer, worker_encoder
from tarifa.session import materialize

#: Tokens that are packed at once.
WINDOW_TOKENS = 2 << 20
#: A sequence with more free space than this share stays open for other pieces.
OPEN_SHARE = 1 / 32
#: A task takes open pieces into its next window up to this share of it; more of them wait for those of other tasks.
CARRIED_SHARE = 1 / 4
#: Nodes that the search for one sequence visits before it keeps the best filling so far.
SEARCH_NODES = 400

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("place", pa.int64()),
])


def next_shorter(stock: list[int], length: int) -> int:
    """The largest length in stock that is no longer than this one; 0 if there is none."""
    while length > 0 and not stock[length]:
        length -= 1
    return max(length, 0)


def best_filling(stock: list[int], tokens: int, room: int) -> list[int]:
    """The lengths in stock that fill the room with the least waste.

    ``stock`` counts the pieces of each length, ``tokens`` is their sum. Branch
    and bound over fillings in falling order of length. The first one found
    always takes the longest piece that fits: this best-fit filling is the
    incumbent. A branch ends when all that is in stock cannot beat the
    incumbent's waste, and a filling counts only once no piece in stock fits
    into what it leaves, since any other is dominated.
    """
    best: list[int] = []
    best_waste, left, nodes = room, room, SEARCH_NODES
    chosen: list[int] = []
    length = next_shorter(stock, room)
    while True:
        while length:
            chosen.append(length)
            stock[length] -= 1
            left -= length
            length = next_shorter(stock, min(length, left))
        nodes -= 1
        if left < best_waste:
            best, best_waste = chosen.copy(), left
        while chosen and not length:  # back to the last choice that a shorter piece could replace
            last = chosen.pop()
            stock[last] += 1
            left += last
            if best_waste and nodes > 0 and tokens - (room - left) > left - best_waste:
                length = next_shorter(stock, last - 1)
        if not length:
            return best


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and what each sequence holds.

    Sequences are completed one after another, each around the longest piece left.
    """
    order = np.argsort(lengths, kind="stable")
    next_of = np.searchsorted(lengths[order], np.arange(size + 2)).tolist()
    stock, order, tokens = np.bincount(lengths, minlength=size + 1).tolist(), order.tolist(), int(lengths.sum())
    sequences, offsets, held = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    longest = size
    while longest := next_shorter(stock, longest):
        stock[longest] -= 1
        filling = best_filling(stock, tokens - longest, size - longest)
        at = 0
        for i, length in enumerate([longest, *filling]):
            stock[length] -= i > 0
            piece = order[next_of[length]]
            next_of[length] += 1
            sequences[piece], offsets[piece] = len(held), at
            at += length
        held.append(at)
        tokens -= at
    return sequences, offsets, np.array(held, np.int64)


def _cut(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray, size: int, end_id: int) -> pa.Table:
    """The pieces of some documents: only a document longer than ``size`` has more than one."""
    n = counts + 1
    ends = np.cumsum(n)
    full = np.empty(int(ends[-1]), np.uint32)
    is_end = np.zeros(len(full), bool)
    is_end[ends - 1] = True
    full[is_end], full[~is_end] = end_id, ids
    pieces = -(-n // size)
    doc = np.repeat(np.arange(len(n)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = n - (pieces - 1) * size
    length = np.where(piece == 0, first[doc], size)
    start = np.where(piece == 0, 0, first[doc] + (piece - 1) * size)
    bounds = np.concatenate([[0], np.cumsum(length) * 4])
    binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(full)])
    return pa.table({"doc_id": doc_ids.take(pa.array(doc)), "piece": piece.astype(np.int32), "start": start, "length": length, "ids": binary})


def _close(pieces: pa.Table, size: int, first_id: int, open_share: float = 1.0) -> tuple[pa.Table, pa.Table]:
    """Pack the pieces; those of sequences with more free space than ``open_share`` come back unpacked."""
    bins, offsets, held = pack_lengths(pieces["length"].to_numpy(), size)
    rest = (size - held > open_share * size)[bins]
    packed = pieces.append_column("sequence_id", pa.array(first_id + bins)).append_column("offset", pa.array(offsets))
    return packed.filter(pa.array(~rest)), pieces.filter(pa.array(rest))


def _rows(table: pa.Table, first_place: int) -> Iterator[pa.RecordBatch]:
    for name in ("sequence_id", "offset"):
        if name not in table.column_names:
            table = table.append_column(name, pa.nulls(len(table), pa.int64()))
    table = table.append_column("place", pa.array(first_place + np.arange(len(table))))
    yield from table.select(PIECES.names).cast(PIECES).to_batches(max_chunksize=4096)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens; one row for each piece.

    A document is its token ids and ``end_id``; a null text is an empty one. One
    longer than ``size`` is cut, its first piece taking the remainder. Every task
    packs its own documents. Only the pieces of sequences that it cannot fill cross
    the network: they are dealt out evenly over groups, so that each group mixes
    pieces of all tasks, and packed there. Repeated rows are documents of their own. The result has
    ``doc_id, piece, start, length, ids`` (little-endian unsigned 32-bit ids),
    ``sequence_id`` and ``offset``.
    """
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_file)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = worker_encoder(tokenizer.value), TaskContext.get().partitionId()
        waiting: list[pa.Table] = []
        tokens, next_id = 0, task << 32  # also numbers the rows
        for batch in batches:
            for row, counts, ids in encoder.encode(batch.column(1)):
                waiting.append(_cut(batch.column(0).slice(row, len(counts)), counts, ids, size, end_id))
                tokens += len(ids)
                if tokens >= WINDOW_TOKENS:
                    closed, rest = _close(pa.concat_tables(waiting).combine_chunks(), size, next_id, OPEN_SHARE)
                    yield from _rows(closed, next_id)
                    waiting, tokens = [rest], pc.sum(rest["length"]).as_py() or 0
                    if tokens > CARRIED_SHARE * WINDOW_TOKENS:
                        yield from _rows(rest, next_id + len(closed))
                        waiting, tokens = [], 0
                    next_id += len(closed) + len(rest)
        if waiting:
            closed, rest = _close(pa.concat_tables(waiting).combine_chunks(), size, next_id, OPEN_SHARE)
            yield from _rows(closed, next_id)
            yield from _rows(rest, next_id + len(closed))
        # Idle workers stay alive while the result is written: their tokenizers would take memory beside the writers.
        del encoder
        worker_encoder.cache_clear()
        give_back_memory()

    def pack_rest(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        group = key[0].as_py()
        closed, _ = _close(pieces.sort_by("place"), size, -(group + 1) << 32)
        return closed.select(PIECES.names[:-1])

    columns = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, f"{columns}, place long")
    stored = materialize(rows, "packed", "zstd")
    result = stored.where("sequence_id is not null").drop("place")
    rest = stored.where("sequence_id is null").drop("sequence_id", "offset")
    n_groups = -(-(rest.agg(F.sum("length")).first()[0] or 1) // WINDOW_TOKENS)
    group = F.pmod(F.xxhash64("place"), F.lit(n_groups))
    return result.unionByName(rest.groupBy(group).applyInArrow(pack_rest, columns))
