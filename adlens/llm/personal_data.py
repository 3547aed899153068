"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.documents import id_and_text, map_rows

# The kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits is tried from its first digit only: a later one could not end otherwise.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?0?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9.-])")

# Words that make a span of each kind more likely when they stand close before it.
CONTEXT = {
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
}
NEAR = 40  # characters before a span that are searched for such words
SURE = 0.5  # spans with a lower score are dropped
SCORES = {"iban": 0.9, "local_phone": 0.2}  # without context
BOOST = 0.4


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number without spaces has valid check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def emails(text: str) -> Iterator[Span]:
    """An at sign with what may stand before it and a domain with a dot behind it.

    Looking from the at signs keeps the time linear in texts with long runs of letters.
    """
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        name = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if name else None
        if domain:
            yield Span("email", at - name, domain.end())
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """E-mail addresses, IPv4 addresses, payment cards and international phone numbers."""
    found = list(emails(text))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(Span("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(Span("phone", *m.span()))
    return found


def scored_spans(text: str, taken: list[Span]) -> Iterator[Span]:
    """Bank accounts and local phone numbers, where checksum and context speak for them.

    ``taken`` holds spans by their start, which the new ones may not overlap.
    """
    starts, reach = [s.start for s in taken], list(accumulate((s.end for s in taken), max))
    for kind, pattern in (("iban", IBAN), ("local_phone", LOCAL_PHONE)):
        for m in pattern.finditer(text):
            if kind == "iban" and not mod_97(m[0].replace(" ", "")):
                continue
            before = bisect_left(starts, m.end())
            if before and reach[before - 1] > m.start():
                continue
            near = re.findall(r"\w+", text[max(0, m.start() - NEAR) : m.start()].lower())
            if SCORES[kind] + BOOST * any(word in near for word in CONTEXT[kind]) >= SURE:
                yield Span(kind, *m.span())


def find(text: str) -> tuple[list[Span], list[Span]]:
    """The base spans of a text and all its spans, each by start and then by kind."""
    order = lambda s: (s.start, KINDS.index(s.kind))
    base = sorted(base_spans(text), key=order)
    return base, sorted([*base, *scored_spans(text, base)], key=order)


def written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


FOUND = pa.schema(
    [("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in BASE_KINDS), ("base_sha256", pa.string()), ("spans", pa.string())]
)


def report(docs: DataFrame) -> DataFrame:
    """Per document: how many base spans of each kind it has, a digest of them, and all spans.

    Spans are written ``kind:start:end`` in code points, the end exclusive. A null or empty text
    has none. Repeated rows are reported each.
    """

    def start():
        def each(doc_id, text):
            base, spans = find(text)
            kinds = [s.kind for s in base]
            return doc_id, *map(kinds.count, BASE_KINDS), hashlib.sha256(written(base).encode()).hexdigest(), written(spans)

        return each

    return map_rows(id_and_text(docs), start, FOUND)


def masked(text: str) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for span in find(text)[1]:
        if span.start >= done:
            parts += [text[done : span.start], f"[{span.kind}]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def mask(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data masked in ``text``; a null text stays null."""

    @F.pandas_udf("string")
    def masked_texts(texts):
        return texts.map(masked, na_action="ignore")

    return docs.withColumn("text", masked_texts("text"))
