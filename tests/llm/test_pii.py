"""Personal data. All names, addresses and numbers are made up for these tests."""

import hashlib
import re

from riskloom.llm import pii

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    return sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(map(int, reversed(digits)))) % 10 == 0


def _expected(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(found)


TEXTS = ["a@b.c_d@e.f.g@h.i", "x@@y.z a@b", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.255", "+1 (736) 555-2678. +12 3", "4111 1111-1111 1111 0",
         "4111111111111111", "+4111111111111111", "😀 me@x.org 10.0.0.1😀", "a@b-.c-..d", "@a.b", "1.2.3", "++49 30 1234567 (", "%@x.y,%%a@b.cc"]


def test_plain_identifiers_match_their_patterns():
    for text in [*TEXTS, " ".join(TEXTS), "".join(TEXTS)]:
        assert pii.listed(pii.find_plain(text)) == _expected(text), text


def test_documents(documents, odd_docs, no_docs):
    for docs in (documents, odd_docs, no_docs):
        texts = sorted(hashlib.sha256(_expected(r.text).encode()).hexdigest() for r in docs.collect())
        rows = pii.pii_spans(docs).collect()
        assert sorted(r.base_sha256 for r in rows) == texts
        assert all(r.n_email + r.n_ip + r.n_card + r.n_phone + r.n_disguised == len(r.spans.split(",")) * bool(r.spans) for r in rows)


def test_disguises_map_back_to_their_source():
    cases = {"write to jane.doe [at] example [dot] org now": ("email", "jane.doe [at] example [dot] org"),
             "or jane at example dot org.": ("email", "jane at example dot org"),
             "mail jаne@exаmple.org soon": ("email", "jаne@exаmple.org"),  # Cyrillic a
             "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｏｒｇ": ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
             "host 10 dot 20 dot 30 dot 40 is up": ("ip", "10 dot 20 dot 30 dot 40"),
             "call +one two zero two five five five zero one four three today": ("phone", "+one two zero two five five five zero one four three"),
             "card four one one one 1111 1111 1111, thanks": ("card", "four one one one 1111 1111 1111"),
             "ja​ne@example.org": ("email", "ja​ne@example.org")}
    for text, (kind, part) in cases.items():
        found = pii.find_disguised(text, known := pii.find_plain(text))
        spans = found[kind] + known[kind]
        assert part in [text[a:b] for a, b in spans], (text, [text[a:b] for a, b in spans])


def test_each_bracketed_sign_is_enough():
    for kind, part in [("email", "jane@example[.]org"), ("ip", "10.0.0[.]1"), ("email", "jane [ at ] example.org"),
                       ("email", "jane {at} example.org"), ("email", "jane <at> example.org")]:
        text = f"see {part} now"
        assert [text[a:b] for a, b in pii.find_disguised(text, pii.find_plain(text))[kind]] == [part]
        assert pii.redact(text) == f"see <{kind.upper()}> now"


def test_no_disguise_is_passed_over():
    signs = [f"{a}{b}{sign}{b}{c}" for a in "[({<" for c in "])}>" for b in ("", " ", "\t") for sign in ("at", "AT", "@", "dot", "Dot", ".")]
    for text in [f"x{sign}y" for sign in signs] + ["x dot y", "x DOT y", *(f"x at y{sign}" for sign in (" dot ", "[.]", " ( dot ) "))]:
        assert pii.AT.search(text) or pii.DOT.search(text)
        assert pii.deobfuscate(text).text != text


def test_digit_words_with_foreign_letters_stay():
    text = "f\u0131ve 1 2 3 and x[.]y"  # dotless i, which matches "i" where case doesn't count
    assert pii.deobfuscate(text).text == "f\u0131ve 1 2 3 and x.y"


def test_ordinary_prose_has_no_disguise():
    for text in ["Meet me at noon. One or two dots, at most.", "look at example.org or ask one of nine people",
                 "Привет, как дела? Встреча в 10.", "one two three go"]:
        assert not pii.listed(pii.find_disguised(text, pii.find_plain(text)))


def test_redaction(odd_docs, spark):
    docs = spark.createDataFrame([(1, "a@b.cc or +1 (736) 555-2678!", 0), (2, None, 0)], "doc_id bigint, text string, n_chars bigint")
    assert [tuple(r) for r in pii.without_pii(docs).collect()] == [(1, "<EMAIL> or <PHONE>!", 19), (2, None, None)]
    assert pii.without_pii(odd_docs).columns == odd_docs.columns
    assert sorted(map(str, pii.without_pii(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))
