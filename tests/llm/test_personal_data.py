"""Personal data: strict patterns against plain Python, and what the classifier learns from a small corpus.

All names, addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarifa.llm import personal_data as pd

CARD, WRONG_CARD = "4111 1111 1111 1111", "4111 1111 1111 1112"
TEXTS = [
    None, "", " ", "nobody here", "a.b+c@mail.example.com.", "x@y", "@@a@b.c@d.e", "a@b.c+d@e.f_g@h.i", "é@a.b \U00010570 q@w.e",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.0000255 1.2.3 9.9.9.9.", f"{CARD} {CARD}", WRONG_CARD, CARD.replace(" ", "-") + "x", "12345678901234567890123",
    "+1 (269) 555-3296, +49-30-1234567 and +1 2", "+12345678 +1((((( +1234567890123456", "+ 1 +1+2 555-1234 at 10:30", "7" * 5000 + " " + "a" * 50_000 + "@", "1 " * 3000,
    " ".join(f"u{i}@h{i}.org 10.0.{i % 256}.1" for i in range(700)),
]
SCHEMA = "doc_id long, text string, Spans int"


def strict_spans(text):
    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text if len(text) < 50_000 else ""):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text if len(text) < 50_000 else ""):
        if all(int(part) <= 255 for part in m.group().split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        if 16 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0:
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
            out.append(("phone", *m.span()))
    return tuple(out)


def test_strict_spans_equal_plain_python(spark):
    rows = [(i, t, 3) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], 3), (None, TEXTS[4], None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = pd.find_personal_data(docs, {})
    assert found.columns == ["doc_id", "text", "spans"]
    got = Counter((r.doc_id, tuple((s.kind, s.start, s.end) for s in r.spans)) for r in found.collect())
    assert got == Counter((i, strict_spans(t)) for i, t, _ in rows)
    assert pd.find_personal_data(docs.limit(0), pd.fit_classifier(docs.limit(0))).count() == 0


@pytest.fixture(scope="module")
def corpus(spark):
    usual = [f"mail me: user{i}@host{i % 7}.com or call +1 (212) 555-0{100 + i} soon." for i in range(60)]
    other = [f"write to user{i} (at) host (dot) org please, phone (0211) 555 {1000 + i}." for i in range(25)]
    clean = [f"order {10_000_000 + 37 * i} weighs 20 kg, invoice 77-{2000 + i}-{100 + i} paid" for i in range(60)]
    return spark.createDataFrame([(i, t) for i, t in enumerate(usual + other + clean)], "doc_id long, text string").cache()


def test_classifier_adds_other_spellings_and_leaves_clean_texts(corpus):
    model = pd.fit_classifier(corpus)
    rows = pd.find_personal_data(corpus, model).collect()
    for r in rows:
        added = {r.text[s.start : s.end] for s in r.spans if not s.strict}
        if "order" in r.text:
            assert not r.spans
        elif "(at)" in r.text:
            assert any(x.endswith("org") for x in added)
        else:
            assert [s.kind for s in r.spans] == ["email", "phone"] and not added


def test_estimate_finds_reliable_labelers():
    # Two labelers agree, a third votes at random.
    patterns = {(1, 1, 0): 200.0, (1, 1, 1): 200.0, (0, 0, 1): 300.0, (0, 0, 0): 300.0, (None, 1, 0): 5.0}
    likely = pd.estimate(patterns)
    assert likely[1, 1, 0] > 0.99 and likely[0, 0, 1] < 0.01 and likely[None, 1, 0] > 0.9


def test_running_totals(spark):
    for values in ([], [4], [1, 2, 3], list(range(50))):
        row = spark.range(1).select(pd.running_totals(F.lit(values).cast("array<bigint>")).alias("t")).first()
        assert row.t == [sum(values[:i]) for i in range(len(values))]
