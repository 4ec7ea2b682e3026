"""Known forms against plain patterns, and identifiers found by their context.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re

from arearank.llm.personal_data import document_personal_data, find_personal_data, known_data


def plain_data(text):
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c not in " -"]
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.findall("[0-9]", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def test_known_forms_match_plain_patterns():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "x-1", ".", "..", "12", "255", "0300", "7", " ", "-", "+", "(017)", "é", "\n", "4111 1111 1111 1111", "_%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 24)))
        assert known_data(text) == plain_data(text), text


def test_very_long_texts_take_no_long_time():
    assert known_data("a" * 2_000_000 + " @ " + "1" * 1_000_000 + "+" + "." * 1_000_000) == []


def test_context_finds_identifiers_without_a_known_form(spark):
    rows = [(k, f"Text {k}. My contact number +1 (0{k:02}) 555-77{k:02} is here") for k in range(10, 40)]
    rows += [(100, "Again my contact number AB-99120-7 is here"), (101, "some other thing AB-11111-7"), (102, None), (103, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, known string").repartition(3)
    got = {r.doc_id: r for r in find_personal_data(docs.union(docs.where("doc_id = 100"))).collect()}
    assert len(got) == len(rows)
    text = dict(rows)
    assert [(text[100][s.start : s.end], s.kind) for s in got[100].found] == [("AB-99120-7", 4)]
    assert all(not r.found for k, r in got.items() if k != 100)
    assert got[12].known[0].kind == 3 and got[102].known == [] == got[103].known


def test_labels_are_found_on_their_own_line(spark):
    names = ["".join(chr(97 + int(c)) for c in f"{k:03}") for k in range(200)]
    rows = [f"Anna {names[k]}\nAccount: +1 (0{k}) 555-77{k}" for k in range(10, 30)]
    others = [f"{names[k]} 7\nAccount: AB-99{k:03}-7" for k in range(50)]
    linked = [f"Write to {names[k]} with member id {x}" for k, x in enumerate(["+1 555 123 4561", "+1 555 123 4562", "+1 555 123 4563"])]
    linked += [f"Our member id AB-99{k:03}-7" for k in range(10)] + [f"Her member id CD-55{k:03}" for k in range(12)]
    plain = [f"{names[k]}\nOrder: +1 555 888 {k:04}" for k in range(5)] + [f"{names[k]}\nOrder: 77{k:05}" for k in range(100)]
    texts = rows + others + linked + plain
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r.doc_id][s.start : s.end] for r in find_personal_data(docs).collect() for s in r.found}
    assert found == {f"AB-99{k:03}-7" for k in range(50)} | {f"CD-55{k:03}" for k in range(12)}


def test_each_kind_is_counted_on_its_own(spark, tmp_path):
    rows = [
        (1, "card 4111 1111 1111 1111", (0, 0, 1, 0)),
        (2, "10.0.0.1, then 10.0.0.2 and +1 555 123 4567", (0, 2, 0, 1)),
        (3, "ann@example.org bob@example.org +1 555 123 4567", (2, 0, 0, 1)),
        (4, None, (0, 0, 0, 0)),
    ]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert got == {k: counts for k, _, counts in rows}


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
