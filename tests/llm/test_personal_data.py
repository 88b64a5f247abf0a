"""Pattern spans against the plain patterns, and disguised forms that only the random field finds.  All personal data here is made up."""

import os
import random
import re

import pytest

from churnlens.llm.personal_data import KINDS, added_spans, find_personal_data, luhn, mask_personal_data, pattern_spans, personal_data, trained_field

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), m.end(), KINDS.index(kind)))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_patterns_on_random_texts():
    rng = random.Random(8)
    for _ in range(6000):
        text = "".join(rng.choices(["1", "23", "0", "456", ".", ".", "@", "a", "b-", "+", "-", " ", "(", ")", "é", "%", "4111111111111111", "10.0.0.1", "\n"], k=rng.randrange(1, 25)))
        assert pattern_spans(text) == plain_spans(text), text


@pytest.mark.parametrize(("text", "want"), [
    ("write to jane.roe (at) mail.example.com today", "jane.roe (at) mail.example.com:email"),
    ("write to jane.roe (at) mail(dot)example(dot)com today", "jane.roe (at) mail(dot)example(dot)com:email"),
    ("write to jane.roe [at] mail dot cs dot example dot com today", "jane.roe [at] mail dot cs dot example dot com:email"),
    ("host 10[.]20[.]30[.]40 was down", "10[.]20[.]30[.]40:ip"),
    ("paid by 4111.1111.1111.1111 on Monday", "4111.1111.1111.1111:card"),
    ("call (212) 555-0100 now", "(212) 555-0100:phone"),
    ("order 20230405123456 of 2023-04-05, 12:30:15, costs 1,250.00 for 17 units", ""),
    ('token = "cb1a9fee807a05366fcb8b6c95c7c565ede51a72" here', ""),
    ("room 12 is free", ""),
    ("see @someone or 3.5 @ noon", ""),
])
def test_what_the_field_adds(text, want):
    assert ",".join(f"{text[s:e]}:{KINDS[k]}" for s, e, k in added_spans(text, pattern_spans(text), trained_field())) == want


def test_documents(spark):
    text = "é a.b@c.de +1 (212) 555-0100 and (212) 555-0100"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (None, "", None), (1, text, "x"), (3, "1" * 200_000, "x")], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [s.kind for s in got[1].base] == ["email", "phone"] and [tuple(s) for s in got[1].spans][-1] == ("phone", 33, 47)
    assert got[2].base == got[2].spans == got[None].spans == got[3].spans == []
    assert {r.text for r in mask_personal_data(docs).where("doc_id < 3").collect()} == {"é [email] [phone] and [phone]", None}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_counts_by_kind(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    for r in personal_data(spark, folder).collect():
        found = [k for *_, k in plain_spans(texts[r.doc_id] or "")]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [found.count(k) for k in range(4)]
