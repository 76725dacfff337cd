"""Fill-in-the-middle texts and tokenizer alignment against plain Python, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarifa.llm import alignment, fill_middle, pretokens

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up for the test: copies, null, empty, marks, control strings, blanks of every kind and characters of several bytes.
TEXTS = [
    "one\ntwo\n\nthree", "one\ntwo\n\nthree", "\n", "\n\n\n", "a", "", None, "ends\n", "has <P> inside\nof it", "é\n\U00010570\nß ﬁn\n", "a<\n<P\n S>\n",
    "x<|endoftext|>  y </s> <unk> <0x41>", "  two  blanks ", "tab\there\r\nand\x00there", "a ▁ b", "it's WE'LL 12345 ''s", "word " * 3000, *(f"line {i}\n" * i for i in range(2, 30)),
]
ROWS = [(i, t, "kept", 5) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "kept", 5), (None, "no id\nhere", None, 5)]
SCHEMA = "doc_id long, text string, form string, N int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def rearranged(doc_id, text, seed, share, suffix_first):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return doc_id, n, "plain", None, None, text, text
    if h[3] % 100 < suffix_first:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


@pytest.mark.parametrize("choice", [(7, 100, 50), (1, 60, 100), (2, 0, 50)])
def test_rearranged_texts(docs, choice):
    got = fill_middle.fill_in_middle(docs, *choice)
    got = got.withColumn("restored", fill_middle.restored_text(F.col("output"), F.col("form")))
    assert got.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
    assert Counter(tuple(r) for r in got.drop("text").collect()) == Counter(rearranged(r[0], r[1], *choice) for r in ROWS)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fill_middle.fill_in_middle(empty).count() == 0
    assert alignment.align_tokenizers(empty, *FILES).count() == 0


def token_bytes(text, library, pieces):
    """(id, bytes) of both tokenizers' tokens, or none where they do not give the text back."""
    if not text:
        return [], []
    alphabet = pretokens.byte_alphabet()
    a = [(i, bytes(alphabet[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    return (a, b) if all(b"".join(t for _, t in own) == whole for own in (a, b)) else ([], [])


def test_alignment_against_all_overlaps(docs, monkeypatch):
    library, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    library.encode_special_tokens = True
    links, expected = {}, []
    for row, (_, text, *_) in enumerate(ROWS):
        a, b = token_bytes(text, library, pieces)
        ends = [np.cumsum([0, *(len(t) for _, t in own)]).tolist() for own in (a, b)]
        links[row] = [
            (b[j][0], a[i][0]) for i in range(len(a)) for j in range(len(b)) if ends[0][i] < ends[1][j + 1] and ends[1][j] < ends[0][i + 1]
        ] if len(a) < 500 else None
        shared, groups = sorted(set(ends[0][1:]) & set(ends[1][1:])), []
        for low, high in zip([0, *shared], shared):
            groups.append("|".join(",".join(str(t) for (t, _), e in zip(own, edge[1:]) if low < e <= high) for own, edge in zip((a, b), ends)))
        expected.append([ROWS[row][0], len(a), len(b), len(shared), ";".join(groups)])
    # The long text repeats one word, whose tokens align one to one.
    long = next(i for i, own in links.items() if own is None)
    a, b = token_bytes(ROWS[long][1], library, pieces)
    links[long] = list(zip((i for i, _ in b[: len(a)]), (i for i, _ in a)))
    assert len(a) == len(b) == expected[long][3]
    counts = Counter(pair for own in links.values() for pair in own)
    highest = defaultdict(int)
    for (b_id, _), n in counts.items():
        highest[b_id] = max(highest[b_id], n)
    want = Counter(
        (*e[:4], len(links[i]), sum(counts[p] == highest[p[0]] for p in links[i]), sum(counts[p] for p in links[i]), e[4]) for i, e in enumerate(expected)
    )
    for known in (1 << 18, 5):  # most pairs are joined where few are known to every task
        monkeypatch.setattr(alignment, "KNOWN_PAIRS", known)
        assert Counter(tuple(r) for r in alignment.align_tokenizers(docs, *FILES).collect()) == want


def test_long_texts_are_encoded_in_parts(monkeypatch):
    pair = alignment.TokenizerPair(*(open(f, mode).read() for f, mode in zip(FILES, ("r", "rb"))))
    texts = [t for t in TEXTS if t] + [" ".join(t for t in TEXTS if t and "▁" not in t)]
    whole = pair.encode(texts)
    monkeypatch.setattr(alignment, "PART_CHARS", 7)
    assert len(pair.parts(texts[-1])) > 100
    for one, other in zip(whole, pair.encode(texts)):
        assert all(np.array_equal(x, y) for x, y in zip(one, other))


def test_gallop_finds_every_rank():
    draw = np.random.default_rng(1)
    for size in (1, 2, 9, 70, 5000):
        longer = np.unique(draw.integers(1, 9 * size, size * 2))
        shorter = np.unique(np.append(draw.choice(longer, max(1, size // 3)), longer[-1]))
        assert np.array_equal(alignment.ranks(shorter, longer), np.searchsorted(longer, shorter))
