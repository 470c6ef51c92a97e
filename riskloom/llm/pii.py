"""Personal data in texts, also in disguise, with exact source positions.

Transducers rewrite a text step by step (look-alike letters, spelled digits,
"at" and "dot" in words or brackets) and keep, for each character they put
out, the source range it stands for. Identifiers found in the rewritten text
are mapped back through these ranges.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.texts import map_batches, map_texts

KINDS = ("email", "ip", "card", "phone")
Spans = list[tuple[int, int]]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Where numeric identifiers can be: runs of what they are made of, from the first digit or plus sign on.
NUMERIC = re.compile(r"[+0-9][ ().0-9+-]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα", "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoa"))
FULL_WIDTH = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
INVISIBLE = "­​‌‍⁠﻿"
TO_LATIN = str.maketrans(LOOKALIKES | FULL_WIDTH)
FOREIGN = re.compile(f"[{''.join(LOOKALIKES)}{INVISIBLE}！-～]")
HIDDEN = re.compile(f"[{INVISIBLE}]+")

DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
          "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(DIGITS) + ")"
SPELLED = re.compile(rf"(?i)\b{_DIGIT}(?=[ -]{{1,3}}(?:{_DIGIT}\b|[0-9]))|(?<=[0-9a-z][ -]){_DIGIT}\b")
SPELLED_RUN = re.compile(rf"(?i)\b(?:{_DIGIT}|[0-9]+)(?:[ -]{{1,3}}(?:{_DIGIT}|[0-9]+)){{3,}}\b")
AT = re.compile(r"(?i)\s{0,3}[\[({<]\s?(?:at|@)\s?[\])}>]\s{0,3}"
                r"|(?<=[a-z0-9]) at (?=[a-z0-9-]{1,63}(?: dot | ?[\[({<] ?(?:dot|\.) ?[\])}>]))")
DOT = re.compile(r"(?i)\s{0,3}[\[({<]\s?(?:dot|\.)\s?[\])}>]\s{0,3}|(?<=[a-z0-9]) dot (?=[a-z0-9])")
#: Every match of AT or DOT has this in it, or " dot ".
BRACKETED = re.compile(r"(?i)[\[({<]\s?(?:at|@|dot|\.)\s?[\])}>]")


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def find_plain(text: str) -> dict[str, Spans]:
    """Undisguised identifiers by kind: leftmost, without overlap within a kind, in linear time."""
    found: dict[str, Spans] = {kind: [] for kind in KINDS}
    found["email"] = list(_emails(text))
    for run in NUMERIC.finditer(text):
        span = run.span()
        for m in IP.finditer(text, *span):
            if all(len(x) < 3 or len(x) == 3 and x <= "255" for x in (p.lstrip("0") for p in m[0].split("."))):
                found["ip"].append(m.span())
        for m in CARD.finditer(text, *span):
            digits = NOT_DIGITS.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found["card"].append(m.span())
        for m in PHONE.finditer(text, *span):
            if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
                found["phone"].append(m.span())
    return found


class Rewritten:
    """A text after transducers, each character with the source range that it stands for."""

    def __init__(self, source: str):
        self.text = source
        self.starts, self.ends = list(range(len(source))), list(range(1, len(source) + 1))

    def rewrite(self, pattern: re.Pattern, output: Callable[[re.Match], str | None]) -> None:
        """Put ``output`` in the place of each match; None leaves it."""
        text, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            if (new := output(m)) is not None and m.end() > m.start():
                a, b = m.span()
                text += self.text[at:a], new
                starts += self.starts[at:a] + self.starts[a:a + 1] * len(new)
                ends += self.ends[at:a] + self.ends[b - 1:b] * len(new)
                at = b
        if at:
            self.text = "".join(text) + self.text[at:]
            self.starts, self.ends = starts + self.starts[at:], ends + self.ends[at:]


def deobfuscate(text: str) -> Rewritten | None:
    """The text in plain characters, digits and signs; None if nothing in it is in disguise."""
    low = text.lower()
    foreign = not text.isascii() and FOREIGN.search(text)
    spelled = (foreign or any(word in low for word in DIGITS)) and SPELLED_RUN.search(text.translate(TO_LATIN))
    if not (foreign or spelled or " dot " in low or BRACKETED.search(text)):
        return None
    plain = Rewritten(text)
    if foreign:
        plain.rewrite(HIDDEN, lambda m: "")
        plain.text = plain.text.translate(TO_LATIN)
    runs = iter([m.span() for m in SPELLED_RUN.finditer(plain.text)])
    run = next(runs, None)

    def digit(m: re.Match) -> str | None:
        nonlocal run
        while run and run[1] <= m.start():
            run = next(runs, None)
        return DIGITS.get(m[0].lower()) if run and run[0] <= m.start() else None

    plain.rewrite(SPELLED, digit)
    plain.rewrite(AT, lambda m: "@")
    plain.rewrite(DOT, lambda m: ".")
    return plain


def find_disguised(text: str, known: dict[str, Spans]) -> dict[str, Spans]:
    """Source spans of identifiers that only the rewritten text shows whole: those not within a ``known`` one of their kind."""
    plain = deobfuscate(text)
    found: dict[str, Spans] = {kind: [] for kind in KINDS}
    if plain:
        for kind, spans in find_plain(plain.text).items():
            taken = iter(known[kind])
            near = next(taken, None)
            for a, b in spans:
                start, end = plain.starts[a], plain.ends[b - 1]
                while near and near[1] <= start:
                    near = next(taken, None)
                if not near or start < near[0] or near[1] < end:
                    found[kind].append((start, end))
    return found


def listed(found: dict[str, Spans]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(found[kind]))


def pii_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_disguised) for every document.

    ``n_<kind>`` count the plain identifiers and ``base_sha256`` digests their
    list; ``spans`` lists these and the ``n_disguised`` others as
    kind:start:end in code points, end exclusive, by kind and start. NULL is
    the empty text, with nothing to find; repeated rows stay repeated.
    """
    def run(texts: list[str]) -> list[tuple]:
        rows = []
        for text in texts:
            plain = find_plain(text)
            more = find_disguised(text, plain)
            rows.append((*(len(plain[k]) for k in KINDS), hashlib.sha256(listed(plain).encode()).hexdigest(),
                         listed({k: plain[k] + more[k] for k in KINDS}), sum(map(len, more.values()))))
        return rows

    return map_texts(docs, lambda: run, {**{f"n_{k}": "bigint" for k in KINDS}, "base_sha256": "string",
                                         "spans": "string", "n_disguised": "bigint"})


def redact(text: str) -> str:
    """The text with a tag such as <EMAIL> for each identifier; of overlapping ones, for the first."""
    plain = find_plain(text)
    more = find_disguised(text, plain)
    parts, at = [], 0
    for start, end, kind in sorted((a, b, k) for found in (plain, more) for k in KINDS for a, b in found[k]):
        if start >= at:
            parts += text[at:start], f"<{kind.upper()}>"
        at = max(at, end)
    return "".join(parts) + text[at:]


def without_pii(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, with identifiers in ``text`` replaced by tags.

    ``n_chars``, where there is one, counts the new text. NULL texts stay NULL.
    """
    names = docs.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            texts = [None if t is None else redact(t) for t in columns["text"].to_pylist()]
            columns["text"] = pa.array(texts, columns["text"].type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return map_batches(docs, work, docs.schema)
