"""Token ids of a corpus in compressed blocks, in document order.

The files are Parquet; each row is a page of whole documents. A page holds its
ids in blocks of 1,024, coded by patched frame of reference: a block's smallest
id is subtracted, the rest is packed at the width that fits most of the block,
and the high bits of the few larger ids stand in a list of exceptions. The page
indexes where each block starts, so one block can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifa.llm.tokens import share_tokenizer, worker_encoder

BLOCK = 1024
LANES = 64
#: A block's width fits this share of its ids.
FITTING = 0.9
PAGE_TOKENS = 1 << 18

PAGE = (
    "part int, first long, n_ids long, doc_ids array<long>, n_tokens array<long>, bases binary, widths binary, "
    "block_starts binary, words binary, exception_places binary, exception_bits binary"
)


def encode_blocks(ids: np.ndarray) -> dict[str, bytes]:
    """The blocks of one page; the last one is filled up with its own last id."""
    n_blocks = -(-len(ids) // BLOCK)
    values = np.empty((n_blocks, BLOCK), np.uint64)
    values.ravel()[: len(ids)] = ids
    values.ravel()[len(ids) :] = ids[-1] if len(ids) else 0
    bases = values.min(axis=1)
    values -= bases[:, None]
    at = int(FITTING * (BLOCK - 1))
    fitting = np.partition(values, at, axis=1)[:, at]
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    sizes = widths.astype(np.int64) * (BLOCK // LANES)
    starts = np.cumsum(sizes) - sizes
    high = values >> widths[:, None].astype(np.uint64)
    places = np.flatnonzero(high)
    words = np.zeros(int(sizes.sum()), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        low = (values[own] & np.uint64((1 << width) - 1)).reshape(-1, LANES)
        packed = np.zeros((len(low), width), np.uint64)
        for lane in range(LANES):
            word, shift = divmod(lane * width, 64)
            packed[:, word] |= low[:, lane] << np.uint64(shift)
            if shift + width > 64:
                packed[:, word + 1] |= low[:, lane] >> np.uint64(64 - shift)
        words[starts[own][:, None] + np.arange(sizes[own[0]])] = packed.reshape(len(own), -1)
    return {
        "bases": bases.astype("<u4").tobytes(), "widths": widths.tobytes(), "block_starts": starts.astype("<u4").tobytes(),
        "words": words.astype("<u8").tobytes(), "exception_places": places.astype("<u4").tobytes(),
        "exception_bits": high.ravel()[places].astype("<u4").tobytes(),
    }


def decode_blocks(page: dict[str, bytes], n_ids: int) -> np.ndarray:
    """The ids that ``encode_blocks`` was given."""
    bases, starts = np.frombuffer(page["bases"], "<u4"), np.frombuffer(page["block_starts"], "<u4").astype(np.int64)
    widths, words = np.frombuffer(page["widths"], np.uint8), np.frombuffer(page["words"], "<u8")
    values = np.zeros((len(bases), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        packed = words[starts[own][:, None] + np.arange(width * (BLOCK // LANES))].reshape(-1, width)
        low = np.empty((len(packed), LANES), np.uint64)
        for lane in range(LANES):
            word, shift = divmod(lane * width, 64)
            low[:, lane] = packed[:, word] >> np.uint64(shift)
            if shift + width > 64:
                low[:, lane] |= packed[:, word + 1] << np.uint64(64 - shift)
        values[own] = (low & np.uint64((1 << width) - 1)).reshape(len(own), BLOCK)
    places = np.frombuffer(page["exception_places"], "<u4").astype(np.int64)
    values.ravel()[places] |= np.frombuffer(page["exception_bits"], "<u4").astype(np.uint64) << widths[places // BLOCK].astype(np.uint64)
    return (values + bases[:, None]).ravel()[:n_ids].astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Write the token ids of all documents in ascending order of ``doc_id``, each followed by ``end_id``.

    A null text is an empty one. Documents without an id come first; rows with
    the same id are all kept, in the order of their texts.
    """
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_file)

    def page(part: int, first: int, doc_ids: list[pa.Array], counts: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        flat = np.concatenate(ids)
        row = {"part": part, "first": first, "n_ids": len(flat), "doc_ids": pa.chunked_array(doc_ids).to_pylist(), "n_tokens": np.concatenate(counts)}
        return pa.RecordBatch.from_pylist([row | encode_blocks(flat)], schema=schema)

    schema = pa.schema([
        ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
        *((name, pa.binary()) for name in ("bases", "widths", "block_starts", "words", "exception_places", "exception_bits")),
    ])

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(tokenizer.value), TaskContext.get().partitionId()
        first, waiting = 0, ([], [], [])
        for batch in batches:
            for row, counts, ids in encoder.encode(batch.column(1)):
                ends = np.cumsum(counts)
                waiting[0].append(batch.column(0).slice(row, len(counts)))
                waiting[1].append(counts + 1)
                waiting[2].append(np.insert(ids, ends, end_id))
                if sum(map(len, waiting[2])) >= PAGE_TOKENS:
                    yield page(part, first, *waiting)
                    first += sum(map(len, waiting[2]))
                    waiting = ([], [], [])
        if waiting[0]:
            yield page(part, first, *waiting)

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(pages, PAGE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of the files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    pages = spark.read.schema(PAGE).parquet(path)
    # One row for each file: few enough to add up in order.
    parts = pages.groupBy("part").agg(F.sum("n_ids").alias("held"))
    before = F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = pages.join(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")), "part")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):  # a page at a time
                one = batch.slice(row, 1).to_pylist()[0]
                ids = decode_blocks(one, one["n_ids"])
                lengths = np.array(one["n_tokens"], np.int64)
                starts = np.cumsum(lengths) - lengths
                bounds = np.append(starts, len(ids)) * 4
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                table = pa.table({
                    "doc_id": pa.array(one["doc_ids"], pa.int64()), "start": one["before"] + one["first"] + starts, "n_tokens": lengths, "ids": binary.cast(pa.binary()),
                })
                yield from table.to_batches()

    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
