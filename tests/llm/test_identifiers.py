"""Personal identifiers against Python's own pattern matching, and the learned contexts."""

import os
import re

from urna.llm import identifiers

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return {kind: [(m.start(), m.end()) for m in re.finditer(p, text or "") if is_valid(kind, m[0])]
            for kind, p in PATTERNS.items()}


# Made-up identifiers; none belongs to anyone.
TEXTS = [
    None, "", "no identifiers here", "mail a.b@c.de, x@y or @z.com or a@b@c.org; a@b.c_d@e.fg", "é😀 mail ü@x.yz é@q.rs",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 and 0255.01.1.1 and 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111",
    "call +49 (30) 123-456-78 or +1 2 or + 1234567890 or +12345678901234567890", "12 34 " * 3000, "+1 " * 2000, "9" * 50_000,
    "a" * 50_000, "a@" * 5_000 + "b.c", "😀 +33 1 23 45 67 89 😀 8.8.8.8\n8.8.4.4",
]


def test_known_formats_in_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, email string")
    got = {r.doc_id: {k: [tuple(s) for s in r[k]] for k in PATTERNS} for r in identifiers.find_identifiers(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i] == plain_spans(text), (text or "")[:60]
    assert identifiers.find_identifiers(docs.limit(0)).count() == 0


def test_known_formats_in_the_documents_table(spark, sf01, odd):
    for folder in (sf01, odd):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in identifiers.find_identifiers(docs).collect():
            assert {k: [tuple(s) for s in r[k]] for k in PATTERNS} == plain_spans(texts[r.doc_id])


def test_contexts_of_known_identifiers_find_unknown_ones(spark):
    # Made-up contact lines and account numbers.
    rows = [(i, f"hello there\ncontact: user{i}@example.org bye") for i in range(40)]
    rows += [(100, "hello there\ncontact: acc-99-1234x bye"), (101, "it took 100200 steps"), (102, "took 100201 steps")]
    found = {r.doc_id: r.other for r in identifiers.find_identifiers(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [rows[40][1][s.start:s.end] for s in found[100]] == ["acc-99-1234x"]
    assert found[101] == found[102] == []


def test_long_plain_and_grouped_secrets(spark):
    # Made-up credentials and account numbers.
    long = "eyJ0" + "aB3-_x" * 30 + ".c2ln" + "Zz9" * 20
    secrets = {1: ("token = ", long, " end"), 2: ('secret: "', "open sesame", '" he said'), 3: ("Password: ", "swordfish", ", then log in"),
               4: ("token = ", "DE89 3704 0044 0532 0130 00", " is it"), 5: ("contact: ", "GB29 NWBK 6016 1331 9268 19", ". Bye"),
               6: ("contact: ", long, " bye"), 7: ("IBAN: ", "FR14 2004 1010 0505 0001 3M02 606", "\nbye")}
    rows = [(i, "".join(parts)) for i, parts in secrets.items()] + [(i, f"contact: user{i}@example.org bye") for i in range(100, 140)]
    rows += [(8, "the token was lost in 2020 300 times"), (9, "password:")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in identifiers.redact(docs).collect()}
    assert {i: clean[i] for i in secrets} == {i: f"{a}[OTHER]{b}" for i, (a, _, b) in secrets.items()}
    assert (clean[8], clean[9]) == (rows[-2][1], rows[-1][1])


def test_redaction_keeps_the_rest(spark):
    rows = [(1, "mail a@b.org or 😀 8.8.8.8.", "en"), (2, None, "de"), (3, "nothing", None), (4, "+4111111111111111", "fr")]
    got = {r.doc_id: (r.text, r.start) for r in identifiers.redact(
        spark.createDataFrame(rows, "doc_id long, text string, start string")).collect()}
    assert got == {1: ("mail [EMAIL] or 😀 [IP].", "en"), 2: (None, "de"), 3: ("nothing", None), 4: ("+[CARD]", "fr")}


def test_redaction_of_rows_without_an_id_or_with_a_shared_one(spark):
    # Made-up addresses.
    rows = [(None, "to a@b.org"), (None, "to 8.8.8.8 now"), (1, "a long way to c@d.org"), (1, "e@f.org"), (1, "e@f.org"), (1, None)]
    got = [r.text for r in identifiers.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted(["to [EMAIL]", "to [IP] now", "a long way to [EMAIL]", "[EMAIL]", "[EMAIL]", None], key=str)


def test_redaction_of_many_and_overlapping_identifiers(spark):
    # Made-up addresses and numbers.
    rows = [(1, "é😀 10.0.0.1," * 2_000), (2, "4111 1111 1111 1111 and a@b.org" + " x" * 2000 + " 8.8.8.8")]
    got = {r.doc_id: r.text for r in identifiers.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "é😀 [IP]," * 2_000, 2: "[CARD] and [EMAIL]" + " x" * 2000 + " [IP]"}


def test_many_addresses_in_one_text(spark):
    # Made-up addresses, and one secret among them.
    text = "from 10.0.0.1 to b7@example.org, " * 15_000 + "password: x1y2z3 10.0.0.1"
    (row,) = identifiers.find_identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (len(row.ip), len(row.email)) == (15_001, 15_000)
    assert [text[s.start:s.end] for s in row.other] == ["x1y2z3"]
