"""How two tokenizers cut the same texts: shared boundaries, aligned groups and overlapping tokens.

The tokens of both tokenizers end at known byte offsets. The shorter list of ends
drives a galloping search into the longer one: from where the search stands it
looks 1, 2, 4, ... ends ahead until it has passed the wanted offset, then halves
that range. An offset found in both lists closes a group. The rank of each end
among the other tokenizer's ends gives the range of tokens that it overlaps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarifa.llm.exchange import joined, packed
from tarifa.llm.pretokens import BatchEncoder, byte_alphabet, ragged
from tarifa.session import materialize

#: A longer text is encoded in parts, cut where a blank stands between other characters; both tokenizers cut there as well.
PART_CHARS = 250_000
#: Tokens of both kinds that are aligned at once; it bounds the memory of a task.
SLICE_TOKENS = 1_000_000
#: Pairs whose counts every task knows, the most frequent ones; a table of fixed size. Others are joined.
KNOWN_PAIRS = 1 << 18
STRIDE = 8
NONE = np.zeros(0, np.int64)
OPEN_BLANK = re.compile(r"(?s)(?<=\S) (?=.)")


@dataclass
class Spelling:
    """The bytes of every token of a vocabulary."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Spelling:
        lengths = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.lengths[ids])

    def text(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.starts[ids], self.lengths[ids])]


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a sentencepiece model (B); special strings count as plain text."""

    def __init__(self, tokenizer_json: str, model: bytes) -> None:
        self.a = BatchEncoder(tokenizer_json)
        self.a.tokenizer.encode_special_tokens = True
        self.a.special = []
        alphabet, vocabulary = byte_alphabet(), self.a.tokenizer.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        self.spelling_a = Spelling.of(tokens)
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.spelling_b = Spelling.of([
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) or self.b.is_unknown(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ])
        #: No piece goes on over a blank, so a text may be encoded in parts.
        self.in_parts = not any(re.search("[^▁]▁", p) for p in pieces)

    def parts(self, text: str) -> list[str]:
        """The text cut at blanks that follow another character, without those blanks."""
        out, start = [], 0
        while self.in_parts and len(text) - start > PART_CHARS and (cut := OPEN_BLANK.search(text, start + PART_CHARS)):
            out.append(text[start : cut.start()])
            start = cut.end()
        return [*out, text[start:]]

    def encode(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """The joined ids of each text and the tokens by text: of a blank and the text by A, of the text by B.

        A text that either tokenizer does not give back byte for byte has none.
        """
        parts = [self.parts(text) if text else [] for text in texts]
        text_of = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        parts = [part for own in parts for part in own]
        lines = [" " + part for part in parts]
        found_a = [(counts, ids) for _, counts, ids in self.a.encode(pa.array(lines, pa.string()))]
        ids_b = self.b.encode(parts, num_threads=1)
        counts = [np.concatenate([NONE, *(c for c, _ in found_a)]), np.fromiter(map(len, ids_b), np.int64, len(parts))]
        ids = [np.concatenate([NONE, *(i for _, i in found_a)]), np.fromiter(chain.from_iterable(ids_b), np.int64, int(counts[1].sum()))]
        raw = "".join(lines).encode()
        sizes = np.array([len(line) if line.isascii() else len(line.encode()) for line in lines], np.int64)
        wrong = np.zeros(len(texts), bool)
        for spelling, own, n in zip((self.spelling_a, self.spelling_b), ids, counts, strict=True):
            if spelling.text(own).tobytes() != raw:  # rare, so only then is it looked up where
                starts, at = np.cumsum(sizes) - sizes, np.cumsum(n) - n
                for i in range(len(parts)):
                    if spelling.text(own[at[i] : at[i] + n[i]]).tobytes() != raw[starts[i] : starts[i] + sizes[i]]:
                        wrong[text_of[i]] = True
        out = []
        for own, n in zip(ids, counts, strict=True):
            kept = ~wrong[text_of]
            out.append((own[np.repeat(kept, n)], np.bincount(text_of[kept], n[kept], len(texts)).astype(np.int64)))
        return out[0], out[1]


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many of the sorted ``ends`` lie below each wanted offset; at least ``start`` of them do."""
    low, last = start - 1, len(ends)  # ends[low] < wanted <= ends[high]
    high = np.full(len(wanted), last)
    active, reach = np.arange(len(wanted)), 1
    while len(active):
        probe = np.minimum(low[active] + reach, last)
        below = probe < last
        below[below] = ends[probe[below]] < wanted[active[below]]
        high[active[~below]] = probe[~below]
        active = active[below]
        low[active] = probe[below]
        reach *= 2
    active = np.flatnonzero(high - low > 1)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = ends[middle] < wanted[active]
        low[active[below]], high[active[~below]] = middle[below], middle[~below]
        active = active[high[active] - low[active] > 1]
    return high


def ranks(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """The rank of each end of the shorter list in the longer one.

    Every ``STRIDE``-th end is placed first; the ones behind it start their search there.
    """
    found = np.zeros(len(shorter), np.int64)
    stride = STRIDE ** max(0, int(np.log(max(1, len(shorter))) / np.log(STRIDE)))
    before = np.zeros(len(shorter), np.int64)
    while stride:
        at = np.arange(0, len(shorter), stride)
        found[at] = gallop(shorter[at], longer, before[at])
        if stride > 1:
            before = np.repeat(found[at], stride)[: len(shorter)]
        stride //= STRIDE
    return found


@dataclass
class Alignment:
    """Tokens of both kinds over the same joined bytes.

    ``closes_a`` and ``closes_b`` are the tokens that end a group. Links name a
    token of A and a token of B that overlap, in order.
    """

    closes_a: np.ndarray
    closes_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two tokenizations by the byte offsets at which their tokens end; both end at the same one."""
    swapped = len(ends_a) > len(ends_b)
    shorter, longer = (ends_b, ends_a) if swapped else (ends_a, ends_b)
    if not len(shorter):
        return Alignment(NONE, NONE, NONE, NONE)
    rank = ranks(shorter, longer)
    shared = longer[rank] == shorter
    # A token starts in the other's token of its left neighbour's rank, or in the next one where both end there.
    first = np.concatenate([[0], (rank + shared)[:-1]])
    counts = rank - first + 1
    own, other = np.repeat(np.arange(len(shorter)), counts), ragged(first, counts)
    closes = np.flatnonzero(shared), rank[shared]
    return Alignment(*closes[::-1], other, own) if swapped else Alignment(*closes, own, other)


def notation(ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """The characters ``a1,a2|b1;a3|b2,b3;`` of all groups, and where each group ends in them."""
    size_a, size_b = np.diff(found.closes_a, prepend=-1), np.diff(found.closes_b, prepend=-1)
    # Tokens of A move behind the B tokens of earlier groups, those of B behind the A tokens of their own group.
    group_a, group_b = np.repeat(np.arange(len(size_a)), size_a), np.repeat(np.arange(len(size_b)), size_b)
    ids, marks = np.zeros(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    at_a = np.arange(len(ids_a)) + (np.cumsum(size_b) - size_b)[group_a]
    at_b = np.arange(len(ids_b)) + np.cumsum(size_a)[group_b]
    ids[at_a], ids[at_b] = ids_a, ids_b
    marks[at_a[found.closes_a]], marks[at_b[found.closes_b]] = ord("|"), ord(";")
    digits = len(str(int(ids.max(initial=0))))
    text = np.zeros((len(ids), digits + 1), np.uint8)
    text[:, digits] = marks
    kept = np.ones(text.shape, bool)
    rest = ids
    for column in range(digits - 1, -1, -1):
        kept[:, column] = (rest > 0) | (column == digits - 1)
        rest, digit = np.divmod(rest, 10)
        text[:, column] = digit + ord("0")
    ends = np.cumsum(kept.sum(axis=1))
    return text[kept], ends[at_b[found.closes_b]] if len(ids) else np.zeros(0, np.int64)


@lru_cache(maxsize=1)
def worker_pair(tokenizer_json: str, model: bytes) -> TokenizerPair:
    """One pair for all tasks of a worker."""
    return TokenizerPair(tokenizer_json, model)


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``SLICE_TOKENS`` in all; a longer row stands alone."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_TOKENS)) + 1
    edges = [0, *cuts.tolist(), len(sizes)]
    yield from ((a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if a < b)


PAIRS = pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int64())]))


def _pair_lists(owner: np.ndarray, pairs: np.ndarray, counts: np.ndarray, rows: int) -> pa.Array:
    """For each row its pairs and their counts; ``owner`` is in order."""
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(pairs), pa.array(counts)], fields=list(PAIRS.value_type)))


def _packed_rows(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    ends, raw = [0, *(np.cumsum(counts) * 4).tolist()], packed(ids.astype(np.uint32))
    return pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined ids of packed rows, and their number by row."""
    return joined(pa.chunked_array([column]), np.uint32).astype(np.int64), pc.binary_length(column).to_numpy().astype(np.int64) // 4


def encode_both(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """``doc_id, a, b, pairs``: packed ids of each text by both tokenizers, stored.

    ``pairs`` counts the overlapping ids of a whole slice of texts and stands in its first row.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((Path(tokenizer_file).read_text(), Path(model_file).read_bytes()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = worker_pair(*files.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for first, end in _slices(pc.binary_length(texts).to_numpy().astype(np.int64)):
                (ids_a, n_a), (ids_b, n_b) = pair.encode(texts.slice(first, end - first).to_pylist())
                found = align(pair.spelling_a.ends(ids_a), pair.spelling_b.ends(ids_b))
                pairs, counts = np.unique(ids_b[found.link_b] << 32 | ids_a[found.link_a], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, end - first), "a": _packed_rows(ids_a, n_a), "b": _packed_rows(ids_b, n_b),
                    "pairs": _pair_lists(np.zeros(len(pairs), np.int64), pairs, counts, end - first),
                })

    schema = "doc_id long, a binary, b binary, pairs array<struct<pair: long, n: long>>"
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
    return materialize(rows, "token-pairs", "zstd")


def pair_counts(tokens: DataFrame) -> DataFrame:
    """``pair, count, best``: how many links hold a pair of ids, and whether no other pair of its B id has more."""
    totals = tokens.select(F.inline("pairs")).groupBy("pair").agg(F.sum("n").alias("count"))
    stored = materialize(totals, "pair-counts")
    highest = stored.groupBy(F.shiftright("pair", 32).alias("b")).agg(F.max("count").alias("highest"))
    own = stored.withColumn("b", F.shiftright("pair", 32)).join(highest, "b")
    return materialize(own.select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair-counts")


def align_tokenizers(docs: DataFrame, tokenizer_file: str, model_file: str, **kept: Column) -> DataFrame:
    """How a byte-level BPE tokenizer (A) and a sentencepiece model (B) cut each text.

    Returns, for each row of the documents, ``doc_id, n_a, n_b, n_groups, n_links,
    n_best, count_sum`` and ``groups``. A encodes a blank and the text, B the text,
    to which it adds that blank. ``groups`` lists the ids between offsets where
    tokens of both end, as ``a1,a2|b1;a3|b2,b3``. Links are all pairs of tokens whose
    bytes overlap. A pair of ids counts as many links as hold it in the whole corpus:
    ``count_sum`` adds up these counts over a text's links, and ``n_best`` is the
    number of links whose pair has the highest count of its B id, ties included.

    ``groups`` is several times as long as the text, and the result is stored. To
    store less, name columns that are made from it, such as ``digest=F.sha2("groups", 256)``;
    they take its place. A text that is null, empty, or that a tokenizer does not give back
    byte for byte has no tokens: zeros and ''. Other columns are not carried over.
    """
    spark = docs.sparkSession
    tokens = encode_both(docs, tokenizer_file, model_file)
    counts = pair_counts(tokens)
    frequent = counts.orderBy(F.desc("count"), "pair").limit(KNOWN_PAIRS).toArrow().sort_by("pair")
    pair = TokenizerPair(Path(tokenizer_file).read_text(), Path(model_file).read_bytes())
    shared = spark.sparkContext.broadcast((pair.spelling_a, pair.spelling_b, *(frequent[c].to_numpy() for c in ("pair", "count", "best"))))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling_a, spelling_b, known, known_counts, known_best = shared.value
        for batch in batches:
            for first, end in _slices(pc.binary_length(batch.column("a")).to_numpy().astype(np.int64) // 2):
                part = batch.slice(first, end - first)
                (ids_a, n_a), (ids_b, n_b) = _unpacked(part.column("a")), _unpacked(part.column("b"))
                found = align(spelling_a.ends(ids_a), spelling_b.ends(ids_b))
                rows, ends_b = len(part), np.cumsum(n_b)
                text, group_ends = notation(ids_a, ids_b, found)
                groups = np.searchsorted(found.closes_b, ends_b)
                links = np.searchsorted(found.link_b, ends_b)
                edges = np.concatenate([[0], group_ends])[groups]
                text, starts = text.tobytes().decode("ascii"), [0, *edges.tolist()]
                pairs = ids_b[found.link_b] << 32 | ids_a[found.link_a]
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                hit = known[at] == pairs if len(known) else np.zeros(0, bool)
                sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(np.where(hit, values[at], 0))])[np.concatenate([[0], links])])
                owner = np.repeat(np.arange(rows), np.diff(links, prepend=0))[~hit]
                order = np.lexsort((pairs[~hit], owner))
                owner, rare = owner[order], pairs[~hit][order]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_a": n_a, "n_b": n_b,
                    "n_groups": np.diff(groups, prepend=0), "n_links": np.diff(links, prepend=0),
                    "n_best": sums(known_best.astype(np.int64)), "count_sum": sums(known_counts),
                    "groups": pa.array([text[a : max(a, b - 1)] for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.string()),
                    "rare": _pair_lists(owner, rare, np.ones(len(rare), np.int64), rows),
                })

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = f"doc_id long, {', '.join(f'{c} long' for c in numbers)}, groups string, rare array<struct<pair: long, n: long>>"
    described = tokens.select("doc_id", "a", "b").mapInArrow(describe, schema)
    columns = kept or {"groups": F.col("groups")}
    rows = described.select("doc_id", *numbers, *(c.alias(name) for name, c in columns.items()), "rare", F.monotonically_increasing_id().alias("_row"))
    stored = materialize(rows, "aligned")
    rare = stored.select("_row", F.inline("rare")).join(counts, "pair").groupBy("_row").agg(
        F.sum(F.col("n") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("n") * F.col("count")).alias("_sum")
    )
    more = {"n_best": "_best", "count_sum": "_sum"}
    return stored.join(rare, "_row", "left").select(
        "doc_id", *(F.col(c) + F.coalesce(more[c], F.lit(0)) if c in more else F.col(c) for c in numbers), *columns
    ).toDF("doc_id", *numbers, *columns)
