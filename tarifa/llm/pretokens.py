"""Byte-level BPE encoding of many texts at once, through tables of known pre-tokens.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with the
blank before it, a number, a run of signs, white space) and then encodes each
of them on its own. So the ids of a text are the joined ids of its pre-tokens,
and the same few pre-tokens make up most of any corpus. Here NumPy finds the
cuts of a whole slice of texts, a 64-bit hash names each pre-token, and a
fixed-size table answers for those already seen. The rest are encoded once each, by the
merges of the tokenizer file. The tokenizers library itself encodes any text
with one of its special strings or with a character that this Python's Unicode
tables do not know.
"""

from __future__ import annotations

import ctypes
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

LETTER, NUMBER, SIGN, SPACE, UNKNOWN = range(5)
LINE_END, BLANK, APOSTROPHE = 10, 32, 39
#: Code points handled at once; it bounds the memory of a task.
SLICE_CHARS = 500_000
_BASE = 0x9E3779B97F4A7C15 | 1
_WHITE = "\t\n\x0b\x0c\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


def give_back_memory() -> None:
    """Return to the system what Arrow and the C library keep of earlier batches; workers live through many tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point: letter, number, sign, white space or unassigned."""
    by_category = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter(
        (UNKNOWN if c == "Cn" else by_category.get(c[0], SIGN) for c in map(unicodedata.category, map(chr, range(0x110000)))),
        np.uint8, 0x110000,
    )
    kinds[[ord(c) for c in _WHITE]] = SPACE
    return kinds


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    forward, inverse = _powers(1 << max(20, (size - 1).bit_length()))
    return forward[:size], inverse[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def pretoken_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of the joined texts start; no pre-token spans two texts."""
    size = len(codes)
    kinds = character_kinds()[codes]
    opens = np.zeros(size + 1, bool)
    opens[text_starts] = True
    new = opens[:size].copy()
    new[1:] |= kinds[1:] != kinds[:-1]
    white = kinds == SPACE
    start = new.copy()
    # A blank belongs to the word, number or signs behind it.
    start[1:] &= ~(~white[1:] & (codes[:-1] == BLANK) & ~opens[1:size])
    # Of a longer white space, the last character stands apart from the rest.
    start[:-1] |= white[:-1] & ~white[1:] & ~opens[1:size]
    # 's 't 'm 'd 're 've 'll are pre-tokens where the apostrophe opens one.
    at = np.flatnonzero(start & (codes == APOSTROPHE))
    at = at[at + 1 < size]
    at = at[~opens[at + 1]]
    one, two = codes[at + 1], codes[np.minimum(at + 2, size - 1)]
    two = np.where((at + 2 < size) & ~opens[np.minimum(at + 2, size)], two, 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    start[at[short | long] + 1] = False
    rest = np.concatenate([at[short] + 2, at[long] + 3])
    rest = rest[rest < size]
    start[rest[kinds[rest] == LETTER]] = True
    return np.flatnonzero(start)


def pretoken_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit name of each pre-token's characters."""
    forward, inverse = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * forward[: len(codes)], out=sums[1:])
    ends = np.append(starts[1:], len(codes))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class KnownPretokens:
    """A fixed-size table from pre-token hashes to ids; a later pre-token takes the place of an earlier one.

    ``limit`` is the number of ids at which the table starts again. Positions
    found before stay valid in the ``pool`` of that time, which is never overwritten.
    """

    def __init__(self, bits: int = 20, limit: int = 4 << 20) -> None:
        self.limit = limit
        self.shift = np.uint64(64 - bits)
        self.names = np.zeros(1 << bits, np.uint64)
        self.lengths = np.zeros(1 << bits, np.int32)
        self.places = np.zeros(1 << bits, np.int64)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = (names >> self.shift).astype(np.int64)
        return slots, self.names[slots] == names

    def add(self, names: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        if self.used + len(ids) > self.limit:  # start again rather than grow without bound
            self.names[:] = 0
            self.pool = np.zeros(max(1 << 16, len(ids)), np.uint32)
            self.used = 0
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
        slots = (names >> self.shift).astype(np.int64)
        self.pool[self.used : self.used + len(ids)] = ids
        self.names[slots] = names
        self.lengths[slots] = lengths
        self.places[slots] = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every piece, joined."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total) + shift


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_encoder(model: dict, special: list[str]) -> tiktoken.Encoding | None:
    """An encoder of single pre-tokens, where the vocabulary numbers its merges in order."""
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    made = [model["vocab"].get(a + b, -1) for a, b in merges]
    if any(b <= a for a, b in zip(made, made[1:], strict=False)):
        return None
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("pretokens", pat_str=r"[^\n]+|\n", mergeable_ranks=ranks, special_tokens={})


class BatchEncoder:
    """Token ids and token counts of batches of texts, as the tokenizers library gives them.

    ``frequent`` is the table of ``frequent_lengths``; counting looks there first.
    """

    def __init__(self, tokenizer_json: str, frequent: dict[str, np.ndarray] | None = None) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        cut = spec.get("pre_tokenizer") or {}
        plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        #: Only this kind of tokenizer encodes pre-tokens one by one as described above.
        self.by_pretoken = bool(plain and not spec.get("normalizer") and spec["model"]["type"] == "BPE")
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        self.merges = merge_encoder(spec["model"], self.special) if self.by_pretoken else None
        self.line_end = self._library(["\n"])[0][0] if self.merges else None
        self.known = KnownPretokens()
        self.frequent = frequent

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode each distinct missing pre-token once: where each is in the result, lengths, ids."""
        names, first, back = np.unique(names, return_index=True, return_inverse=True)
        starts, sizes = starts[first], (ends - starts)[first]
        if self.merges:
            # All in one call: a line for each pre-token, then cut at the ids of the line ends.
            at = ragged(starts, sizes + 1)
            line_ends = np.cumsum(sizes + 1) - 1
            at[line_ends] = 0
            lines = codes[at]
            broken = np.add.reduceat(lines == LINE_END, line_ends - sizes) > 0
            lines[line_ends] = LINE_END
            lines[np.repeat(broken, sizes + 1) & (lines == LINE_END)] = BLANK
            lines[line_ends] = LINE_END
            flat = self.merges.encode_to_numpy(lines.tobytes().decode("utf-32-le"), disallowed_special=())
            cuts = np.flatnonzero(flat == self.line_end)
            lengths = np.diff(cuts, prepend=-1) - 1
            flat = np.delete(flat, cuts)
        else:
            broken = np.ones(len(names), bool)
            lengths, flat = np.zeros(len(names), np.int64), np.zeros(0, np.uint32)
        if broken.any():  # white space with line ends
            pieces = np.split(flat, np.cumsum(lengths)[:-1])
            at = np.flatnonzero(broken)
            words = [codes[a : a + n].tobytes().decode("utf-32-le") for a, n in zip(starts[at].tolist(), sizes[at].tolist(), strict=True)]
            for i, ids in zip(at.tolist(), self._library(words), strict=True):
                pieces[i] = np.array(ids, np.uint32)
                lengths[i] = len(ids)
            flat = np.concatenate(pieces)
        self.known.add(names, lengths, flat)
        return back, lengths, flat

    def _encode_slice(self, codes: np.ndarray, text_starts: np.ndarray, with_ids: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Counts by text, and the joined ids."""
        if not len(codes):
            return np.zeros(len(text_starts) - 1, np.int64), np.zeros(0, np.uint32)
        starts = pretoken_starts(codes, text_starts)
        names = pretoken_hashes(codes, starts)
        ends = np.append(starts[1:], len(codes))
        lengths = np.zeros(len(names), np.int64)
        rest = slice(None)
        if self.frequent is not None and not with_ids:
            slots = (names >> self.frequent["shift"]).astype(np.int64)
            lengths = np.where(self.frequent["names"][slots] == names, self.frequent["lengths"][slots], 0).astype(np.int64)
            rest = np.flatnonzero(lengths == 0)
        slots, hit = self.known.find(names[rest])
        found = np.where(hit, self.known.lengths[slots], 0)
        places = self.known.places[slots] if with_ids else None
        new = np.flatnonzero(~hit)
        pool = self.known.pool
        if len(new):
            at = new if isinstance(rest, slice) else rest[new]
            back, new_lengths, flat = self._learn(codes, starts[at], ends[at], names[at])
            found[new] = new_lengths[back]
            if with_ids:
                places[new] = len(pool) + (np.cumsum(new_lengths) - new_lengths)[back]
                pool = np.concatenate([pool, flat])
        lengths[rest] = found
        token_ends = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(token_ends[np.searchsorted(starts, text_starts)])
        return counts, pool[ragged(places, lengths)] if with_ids else None

    def encode(self, texts: pa.Array, with_ids: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
        """(first row, tokens by text, joined ids) of one slice of the texts after another; a null text is empty."""
        give_back_memory()
        texts = texts.fill_null("").cast(pa.large_string())
        sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        direct = np.full(len(texts), not self.by_pretoken)
        for special in self.special if self.by_pretoken else ():
            direct |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        cuts = np.cumsum(sizes) // SLICE_CHARS
        edges = [0, *(np.flatnonzero(np.diff(cuts)) + 1).tolist(), len(texts)] if len(texts) else [0]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            part, odd = texts.slice(a, b - a), direct[a:b]
            codes, starts = self._characters(part, sizes[a:b])
            strange = np.flatnonzero(character_kinds()[codes] == UNKNOWN) if codes.max(initial=0) > 0x36F else []
            odd[np.searchsorted(starts, strange, side="right") - 1] = True
            if odd.any():
                kept = pc.if_else(pa.array(odd), pa.scalar("", pa.large_string()), part)
                codes, starts = self._characters(kept, np.where(odd, 0, sizes[a:b]))
            counts, ids = self._encode_slice(codes, starts, with_ids)
            if odd.any():
                own = dict(zip(np.flatnonzero(odd).tolist(), self._library(part.filter(pa.array(odd)).to_pylist()), strict=True))
                if with_ids:
                    pieces = np.split(ids, np.cumsum(counts)[:-1])
                    ids = np.concatenate([np.array(own[i], np.uint32) if i in own else p for i, p in enumerate(pieces)])
                for i, x in own.items():
                    counts[i] = len(x)
            yield a, counts, ids

    @staticmethod
    def _characters(texts: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code points of the joined texts, and where each text starts in them."""
        codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
        return codes, np.concatenate([[0], np.cumsum(sizes)])


def frequent_lengths(tokenizer_json: str, bits: int = 17) -> dict[str, np.ndarray]:
    """A compact hash table of frequent pre-tokens and their token counts.

    BPE gives its ids to the most frequent strings of a language first, so the
    pre-tokens that the vocabulary holds are the frequent ones. The table has a
    fixed size (2 ** bits slots) whatever the corpus; a lower id keeps its slot.
    """
    encoder = BatchEncoder(tokenizer_json)
    table = {"shift": np.uint64(64 - bits), "names": np.zeros(1 << bits, np.uint64), "lengths": np.zeros(1 << bits, np.uint16)}
    if not encoder.by_pretoken:
        return table
    alphabet = byte_alphabet()
    words = []
    for token in sorted(encoder.tokenizer.get_vocab().items(), key=lambda x: -x[1]):
        if token[0] not in encoder.special:
            try:
                words.append(bytes(alphabet[c] for c in token[0]).decode())
            except UnicodeDecodeError:  # a part of a character is no pre-token
                continue
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    word_starts = np.cumsum([0, *map(len, words)])
    starts = pretoken_starts(codes, word_starts)
    names = pretoken_hashes(codes, starts)
    first = np.searchsorted(starts, word_starts)
    whole = np.flatnonzero(np.diff(first) == 1)
    counts = np.array([len(x) for x in encoder._library([words[i] for i in whole])])
    slots = (names[first[whole]] >> table["shift"]).astype(np.int64)
    table["names"][slots] = names[first[whole]]
    table["lengths"][slots] = counts
    return table
