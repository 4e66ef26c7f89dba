"""Personal data against plain regular expressions. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from sensorium.llm import pii

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def by_hand(text):
    spans = [(m.start(), k, m.end()) for k, kind in enumerate(FORMS) for m in re.finditer(FORMS[kind], text or "") if passes(kind, m[0])]
    return ",".join(f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_fixed_forms_match_plain_patterns(spark):
    rng = random.Random(4)
    bits = ["a.b@c.d", "x@y", "@", ".", "_", "é", " ", "-", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "1.2.3.4", "1.2.3.400", "12", "+", "\n", "a@b.c_d@e.f", "00000000000000"]
    texts = [None, "", "7" * 20_000, "a" * 50_000, "1.2.3.4.5.6.7.8", *("".join(rng.choice(bits) for _ in range(rng.randint(1, 25))) for _ in range(400))]
    frame = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, base int")
    found = {r.doc_id: r.base for r in pii.find_identifiers(frame).select("doc_id", pii.listed(F.col("base")).alias("base")).collect()}
    assert found == {k: by_hand(t) for k, t in enumerate(texts)}
    assert pii.find_identifiers(frame.limit(0)).count() == 0


def test_patterns_of_known_data_find_unseen_identifiers(spark):
    rows = [(k, f"Well, my contact is user{k}@mail.example ok") for k in range(30)]
    rows += [(100, "Here my contact is XK-7730012 ok"), (101, "the serial was XK-7730013 ok"), (100, "Here my contact is XK-7730012 ok"), (None, "é my contact is Q1234567")]
    found = pii.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string"))
    extra = found.where("size(spans) > size(base)").select("doc_id", pii.listed(F.col("spans")).alias("spans")).collect()
    assert sorted((r.doc_id or 0, r.spans) for r in extra) == [(0, "id:16:24"), (100, "id:19:29"), (100, "id:19:29")]


def test_labels_and_values_are_patterns_and_found_values_hide_everywhere(spark):
    rows = [(k, f"tel 555-01{k} id user{k}@mail.example") for k in range(30)] + [(k, f"Passport user{k}@post.example") for k in range(30, 60)]
    rows += [(k, f"see the user{k}@web.example in the house by the lake of the town") for k in range(60, 90)]
    rows += [(100, "tel 555-0100 id AB1234567"), (101, "Passport CD1234567"), (102, "We met (AB1234567), who left"), (103, "and the EF1234567"), (104, "Bob id GH1234567")]
    found = pii.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string"))
    extra = found.where("size(spans) > size(base)").select("doc_id", pii.listed(F.col("spans")).alias("spans")).collect()
    assert sorted((r.doc_id, r.spans) for r in extra) == [(100, "id:16:25"), (101, "id:9:18"), (102, "id:7:19"), (104, "id:7:16")]


def test_many_matches_in_one_text(spark):
    """Long lists of numbers and addresses, across the borders of the blocks they are worked on in, and found in time that grows with their number."""
    rng = random.Random(5)
    bits = ["+1 555 010 9999,", "a@b.c", "1.2.3.4", "é 12345 x", "word", "7"]
    texts = [" ".join(rng.choice(bits) for _ in range(n)) for n in (127, 128, 129, 400, 5000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_identifiers(frame).select("doc_id", "base", pii.listed(F.col("base")).alias("listed")).join(frame, "doc_id")
    for r in found.select("doc_id", "listed", "base", pii.redact(F.col("text"), F.col("base")).alias("hidden")).collect():
        text = texts[r.doc_id]
        assert r.listed == by_hand(text)
        parts, at = [], 0
        for s in r.base:
            if s.start >= at:
                parts += [text[at : s.start], f"<{pii.KINDS[s.kind].upper()}>"]
            at = max(at, s.end)
        assert r.hidden == "".join(parts) + text[at:]

    def seconds(n):
        long = spark.createDataFrame([(1, "a 1.2.3.4 b@c.de " * n)], "doc_id long, text string")
        begin = time.monotonic()
        assert pii.find_identifiers(long).select(F.size("base")).first()[0] == 2 * n
        return time.monotonic() - begin

    seconds(100)
    assert seconds(40_000) < 5 * seconds(10_000) + 10


def test_redaction_joins_overlaps(spark):
    frame = spark.createDataFrame([("ab+1 555 010 9999cd", [(2, 3, 17), (3, 2, 17)]), ("plain", []), (None, [])], "text string, spans array<struct<start: int, kind: int, end: int>>")
    assert [r[0] for r in frame.select(pii.redact(F.col("text"), F.col("spans"))).collect()] == ["ab<PHONE>cd", "plain", None]
