"""Each operator against brute force, an exact round trip or held-out labels, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarifa.llm import chat, components, mixing, near_duplicates, packing, pretokens, quality, substrings, token_files, tokens, vectors

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, source string, text string, n_words long, size string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, repeated rows, null, empty and control strings."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 6)))
    base = [[word() for _ in range(draw.randint(1, 150))] for _ in range(40)]
    passage = [word() for _ in range(45)]
    texts = [" ".join(b) for b in base] + ["  A b\tC\n", "a b c", "", None, "\n \n", "x<|endoftext|>  y", "it's WE'LL ''s\n 's 12", "la " * 90, "\U00010570 q", " ".join(word() for _ in range(9000))]
    for b in base[:12]:
        near = list(b)
        near[draw.randrange(len(near))] = "changed"
        texts += [" ".join(b), " ".join(near), " ".join([*b[:20], *passage, *b[20:]])]
    out = [(i, draw.choice(["a", "b", "Z", None]), t, 7, "other") for i, t in enumerate(texts)]
    return [*out, out[0], (None, "a", texts[1], 7, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids():
    library = Tokenizer.from_file(TOKENIZER)
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs, rows, ids, empty):
    got = Counter((r.doc_id, r.n_tokens, r.n_bytes, r.over_limit) for r in tokens.count_tokens(docs, TOKENIZER).collect())
    assert got == Counter((r[0], len(ids(r[2])), len((r[2] or "").encode()), len(ids(r[2])) > 1024) for r in rows)
    assert tokens.count_tokens(empty, TOKENIZER).count() == 0


def test_ids_stay_right_when_known_pretokens_start_again(ids):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=7))
    common = [word() for _ in range(50)]
    encoder = pretokens.BatchEncoder(Path(TOKENIZER).read_text())
    encoder.known = pretokens.KnownPretokens(limit=1000)
    for _ in range(8):
        texts = [" ".join([*common, *(word() for _ in range(60))]) for _ in range(2)]
        found = np.concatenate([own for _, _, own in encoder.encode(pa.array(texts))])
        assert found.tolist() == [i for text in texts for i in ids(text)]


def test_packing_keeps_every_token_once(docs, rows, ids, empty):
    size = 256
    pieces = packing.pack_documents(docs, TOKENIZER, size).collect()
    by_sequence, expected = defaultdict(list), Counter()
    for p in pieces:
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, _, text, *_ in rows:
        own = np.array([*ids(text), 0], "<u4")
        first = (len(own) - 1) % size + 1  # only the first piece may be shorter
        for piece, start in enumerate([0, *range(first, len(own), size)]):
            expected[doc_id, piece, start, own[start : start + size if piece else first].tobytes()] += 1
    assert Counter((p.doc_id, p.piece, p.start, bytes(p.ids)) for p in pieces) == expected
    for held in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= size
    assert len(by_sequence) <= -(-sum(p.length for p in pieces) // size) + 1
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_sequences_are_filled_from_other_partitions(spark):
    texts = [" a" * 139] * 60 + [" a" * 115] * 60  # with the end: 140 and 116 tokens
    rows = spark.sparkContext.parallelize(list(enumerate(texts)), 2)
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, 256)
    held = Counter()
    for p in pieces.collect():
        held[p.sequence_id] += p.length
    assert list(held.values()) == [256] * 60


def test_best_filling_wastes_least():
    draw = np.random.default_rng(5)
    for _ in range(200):
        lengths, room = draw.integers(1, 40, draw.integers(1, 9)), int(draw.integers(1, 90))
        sums = {0}
        for length in lengths.tolist():
            sums |= {s + length for s in sums if s + length <= room}
        assert sum(packing.best_filling(np.bincount(lengths, minlength=91).tolist(), int(lengths.sum()), room)) == max(sums)


def test_token_files_round_trip(spark, docs, rows, ids, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "some"), TOKENIZER)
    at = 0
    for r in token_files.read_token_files(spark, str(tmp_path / "some")).orderBy("start").collect():
        texts = [x[2] for x in rows if x[0] == r.doc_id]
        assert r.start == at and bytes(r.ids) == np.array([*ids(texts[0]), 2], "<u4").tobytes()
        at += r.n_tokens
    assert at == sum(len(ids(x[2])) + 1 for x in rows)
    token_files.write_token_files(empty, str(tmp_path / "none"), TOKENIZER)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    for values in ([2**32 - 1, 0, 5], list(range(5000)), []):
        assert token_files.decode_blocks(token_files.encode_blocks(np.array(values, np.uint32)), len(values)).tolist() == values


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    def shingles(text):
        own = words_of(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(own[i : i + 5]) for i in range(max(len(own) - 4, 1))} if own else set()

    sets = [(r[0], shingles(r[2])) for r in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((sets[i][0] for i in range(len(sets)) if group[i] == g and sets[i][0] is not None), default=None) for g in group}
    expected = Counter((d, len(s), least[g] if s else d) for (d, s), g in zip(sets, group, strict=True))
    assert Counter(map(tuple, near_duplicates.near_duplicates(docs).collect())) == expected
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_group_linked_time_and_again_keeps_few_links(spark):
    # Thirty of a hundred nodes are each linked with all others; two more nodes lie apart.
    links = spark.createDataFrame([(a, b) for a in range(30) for b in range(100)] + [(201, 200)], "a long, b long")
    assert components.nearer_links(links).count() == 100
    assert {tuple(r) for r in components.connected_components(links).collect()} == {(i, 0) for i in range(100)} | {(200, 200), (201, 200)}


def test_one_row_of_each_group_stays(spark, empty):
    # Made-up texts of 40 words each; "near" differs from "a" in its last word only.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    near = a.rsplit(" ", 1)[0] + " changed"
    rows = [(1, a), (1, a), (2, near), (2, b), (None, c), (None, c), (None, c.upper()), (None, a), (3, d), (3, d.upper()), (4, d), (5, None), (5, None), (6, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = Counter((r.doc_id, r.text and r.text.lower()) for r in near_duplicates.keep_one_of_each(table).collect())
    assert kept == Counter([(1, a), (2, b), (None, c), (3, d), (5, None), (5, None), (6, "")])
    assert near_duplicates.keep_one_of_each(empty).count() == 0


def test_repeated_windows_go_and_the_rest_stays(docs, rows, empty):
    seen = Counter(tuple(w[i : i + 35]) for w in (words_of(r[2]) for r in rows) for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, _, text, *_ in rows:
        own = words_of(text)
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id, len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)] += 1
    got = substrings.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text))) for r in got) == expected
    texts = {(r[0], r[2]) for r in rows}
    assert all((r.doc_id, r.text) in texts for r in got if not r.n_removed)
    assert substrings.remove_repeats(empty).count() == 0


def test_mix_reaches_targets(docs, rows, empty):
    planned = mixing.plan_mix(docs).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[1]] += len(words_of(r[2]))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets, left = dict(zip(order, (3, 1, 2, 3), strict=True)), dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-9:
        free = [s for s in order if targets[s] < 2 * sizes[s]]
        share, left = left / sum(weights[s] for s in free), 0.0
        for s in free:
            targets[s] += share * weights[s]
            left += max(0.0, targets[s] - 2 * sizes[s])
            targets[s] = min(targets[s], 2.0 * sizes[s])
    for r in planned:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and 0 <= r.taken <= 2 * r.size
    assert sorted(map(str, planned)) == sorted(map(str, mixing.plan_mix(docs).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in planned)
    assert mixing.plan_mix(empty).count() == 0


def test_quality_on_held_out_texts(spark, empty):
    draw = random.Random(8)
    prose = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 9))) for _ in range(draw.randint(20, 90))) + "."
    junk = lambda: " ".join([draw.choice(["BUY!!", "$$$", "###"])] * draw.randint(20, 90))
    table = spark.createDataFrame([(i, junk() if i % 4 == 0 else prose(), int(i % 4 > 0)) for i in range(400)] + [(None, None, None), (1, "", 1)], "doc_id long, text string, quality int")
    model = quality.fit_quality(table, table.select("doc_id", "quality").where("doc_id < 300"))
    scored = quality.score_quality(table, model).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 402
    assert np.mean([(r.score >= 0.3) == bool(r.quality) for r in scored if (r.doc_id or 0) >= 300]) > 0.97
    none = quality.fit_quality(table, table.select("doc_id", "quality").where("false"))
    assert {r.score for r in quality.score_quality(table, none).collect()} == {0.5}


def test_vector_searches_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    table = {i: (draw.standard_normal(16) if i % 5 else np.full(16, 0.5)).astype(np.float32).tolist() for i in range(300)}
    odd = [(300, None), (301, [float("nan")] * 16), (302, [None] * 16), (303, [0.0] * 16), (None, table[1]), (7, table[7])]
    frame = spark.createDataFrame([*table.items(), *odd], "vec_id long, embedding array<float>")
    asked = frame["vec_id"] % 20 == 0
    near, top = defaultdict(list), defaultdict(list)
    for r in vectors.nearest_vectors(frame, asked).orderBy("query_id", "rank").collect():
        near[r.query_id].append((r.score, r.vec_id))
    for r in vectors.largest_products(frame, asked).orderBy("query_id", "rank").collect():
        top[r.query_id].append((-r.score, r.vec_id))
    hits = 0
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in (table | {303: odd[3][1]}).items()}
    for q in range(0, 300, 20):
        exact = sorted((float(np.sqrt(((np.array(v) - np.array(table[q])) ** 2).sum())), i) for i, v in table.items() if i != q)[:10]
        hits += len({i for _, i in exact} & {i for _, i in near[q]})
        assert top[q] == sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:20]
    assert hits >= 0.9 * 150
    assert vectors.nearest_vectors(frame.where("false"), asked).count() == 0


def test_chat_layouts_and_marks_come_back(spark):
    # Made-up turns that hold the marks and escapes themselves.
    said = [("user", "<turn user> \\0 \\1 </turn>\n"), ("assistant", "a\\<b>"), ("assistant", ""), ("user", "é")]
    by_turn = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)] + [(2, 0, None, None)], "conv_id long, turn int, role string, text string")
    lists = spark.createDataFrame([(1, [{"role": r, "content": t} for r, t in said], "x")], "conv_id long, messages array<struct<role:string,content:string>>, text string")
    for records in (by_turn, lists):
        formatted = chat.format_turns(chat.canonical_turns(records)).where("conv_id = 1")
        row = formatted.select(chat.read_turns(formatted["formatted"]).alias("turns"), chat.read_learned(formatted["formatted"], formatted["loss_spans"]).alias("learned")).first()
        assert [tuple(t) for t in row.turns] == said and row.learned == "a\\<b>"
    asked = spark.createDataFrame([(1, "do", "", "done")], "conv_id long, instruction string, input string, output string")
    assert [(r.role, r.text) for r in chat.canonical_turns(asked).orderBy("turn").collect()] == [("user", "do"), ("assistant", "done")]
    with pytest.raises(ValueError, match="no chat layout"):
        chat.canonical_turns(spark.range(1))


def test_chat_records_of_several_layouts_in_one_table(spark):
    # Made-up records: each has the fields of its own layout, the others are null.
    fields = "conv_id long, messages array<struct<role:string,content:string>>, prompt string, completion string, instruction string, output string, turn int, role string, text string, answer string"
    records = [
        (1, [("user", "a"), ("assistant", "b")], *[None] * 8), (2, None, "c", "d", *[None] * 6), (3, [], None, None, "e", "f", *[None] * 4),
        (4, *[None] * 5, 7, "user", "g", None), (5, None, "h", *[None] * 7), (6, *[None] * 9), (7, None, "i", "j", *[None] * 5, "ignored"),
    ]
    got = chat.canonical_turns(spark.createDataFrame(records, fields)).orderBy("conv_id", "turn").collect()
    pairs = {1: "ab", 2: "cd", 3: "ef", 5: ("h", ""), 7: "ij"}
    expected = [(i, turn, role, text) for i, said in pairs.items() for turn, role, text in zip((0, 1), ("user", "assistant"), said, strict=True)]
    assert list(map(tuple, got)) == sorted([*expected, (4, 7, "user", "g")])
    for lost in ((8, None, "k", *[None] * 6, "l"), (9, *[None] * 8, "m")):
        with pytest.raises(Exception, match=f"no chat layout fits the record {lost[0]}"):
            chat.canonical_turns(spark.createDataFrame([*records, lost], fields)).collect()


def test_rows_that_may_be_wanted(spark):
    rows = spark.range(3000).select("id", F.xxhash64("id").alias("key"))
    kept = near_duplicates.possibly_among(rows, F.col("key"), rows.where("id % 100 = 7").select("key"))
    ids = {r.id for r in kept.collect()}
    assert {i for i in range(3000) if i % 100 == 7} <= ids and len(ids) < 40
