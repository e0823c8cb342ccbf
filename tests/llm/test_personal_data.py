"""All personal data here is made up for the tests."""

from __future__ import annotations

import random
import re

from documents import documents
from quarry.llm import personal_data


def check_digit_fits(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and check_digit_fits(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def expected(text):
    return [
        (i, m.start(), m.end())
        for i, (pattern, fits) in enumerate(DEFINITIONS.values())
        for m in re.finditer(pattern, text or "")
        if fits(m[0])
    ]


TEXTS = [
    None,
    "",
    "mail jo.doe@mail.example.com, or a@b@c.de and x@y.z.+w@v.u; é🙂 me@home",
    "servers 10.0.0.1 1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.0255 1..2.3.4",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 5500005555555559 12345678901234567890",
    "call +1 (555) 010-9999 or +49 30 1234567 or +1 2 or 555-010-9999 or (555) 010-9999 x",
    "a" * 60_000 + " " + "1" * 60_000 + " " + "x." * 30_000 + "@" + "b." * 30_000 + "c +1" + " " * 50_000,
]


def test_certain_spans_follow_the_definitions(spark):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice("0123 45.-+@ab()é\n") for _ in range(300)) for _ in range(80)]
    df = documents(spark, list(enumerate(texts)) + [(3, texts[3]), (None, texts[4])]).selectExpr("*", "1 AS spans")
    got = personal_data.find_personal_data(df).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        certain = [(s.kind, s.start, s.end) for s in row.spans if s.certain]
        assert certain == expected(texts[4 if row.doc_id is None else row.doc_id])


def test_labelers_add_likely_spans_only(spark):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        rows.append((i, f"some text, phone +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} and more"))
    rows.append((300, "some text, phone (555) 010-9999 and more"))
    rows += [(301 + i, f"part number {rng.randrange(10**12, 10**13)}x in stock") for i in range(100)]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert all(len(got[i]) == 1 for i in range(300))
    assert sum(not s.certain for i in range(301, 401) for s in got[i]) == 0


def test_secrets_are_told_from_harmless_values(spark):
    rng = random.Random(9)
    digits = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    secrets = [f'some words {rng.choice(["token", "api_key", "Password"])} = "{digits(40)}" and more' for _ in range(60)]
    harmless = [f'{rng.choice(["commit", "color", "checksum"])} = "{digits(40)}" and more' for _ in range(60)]
    harmless += ["see http://site.example/a-long-path-with-words", "title: internationalization", "token = short", 'x = "']
    texts = secrets + harmless
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        found = [text[s.start : s.end] for s in got[i] if s.kind == personal_data.KINDS.index("secret")]
        assert found == (re.findall(r'"(\w+)"', text) if i < len(secrets) else []), text


def test_empty_table(spark):
    assert personal_data.find_personal_data(documents(spark, {})).collect() == []
