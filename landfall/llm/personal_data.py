"""Find personal data in texts: patterns propose spans, checksums confirm them,
words nearby adjust the score.

Kinds and how sure a span is before its surroundings are read:

- ``email``, ``ip`` (four parts up to 255), ``card`` (12 to 19 digits that pass
  the Luhn check) and ``phone`` (``+`` and 9 to 15 digits) are sure by form;
- ``iban`` is sure once its mod-97 check passes;
- ``ssn`` (three, two and four digits) looks like many other numbers and is
  only reported when a word about identity stands near it.

Every pattern runs in time proportional to the text, also on very long runs of
letters or digits.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from landfall.llm.batches import map_texts

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
SPANS = "spans array<struct<kind: string, start: int, end: int, score: double>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Words that make a number nearby more likely to be, or not to be, personal.
FOR = re.compile(r"ssn|social|security|identity|passport|account|bank|iban|card|visa|phone|call|mail|contact", re.I)
AGAINST = re.compile(r"version|order|invoice|serial|part no|isbn|example", re.I)
FORM_SCORE = {"email": 0.9, "ip": 0.75, "card": 0.85, "phone": 0.8, "iban": 0.95, "ssn": 0.45}
NEAR, STEP, REPORTED = 40, 0.1, 0.5


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod_97(iban: str) -> bool:
    text = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    free = 0
    for domain in DOMAIN.finditer(text):
        at = start = domain.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free


def _ibans(text: str):
    for match in IBAN.finditer(text):
        end = match.end()
        while end - match.start() >= 15 and not mod_97(text[match.start():end]):
            end = text.rfind(" ", match.start(), end)  # a following word can look like one more group
        if end - match.start() >= 15:
            yield match.start(), end


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of the personal data in ``text``, by start
    and then in the order of ``KINDS``; offsets count code points."""
    found = []
    if "@" in text:
        found += [(start, 0, end) for start, end in _emails(text)]
    if re.search("[0-9]", text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for match in CARD.finditer(text):
            digits = _digits(match[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
        found += [(start, 4, end) for start, end in _ibans(text)]
        found += [(m.start(), 5, m.end()) for m in SSN.finditer(text)]
    spans = []
    for start, kind, end in sorted(found):
        around = text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]
        score = FORM_SCORE[KINDS[kind]] + STEP * bool(FOR.search(around)) - STEP * bool(AGAINST.search(around))
        if score >= REPORTED:
            spans.append((KINDS[kind], start, end, round(min(score, 1.0), 2)))
    return spans


def mask(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; spans that
    overlap become one, named after the first."""
    merged: list[list] = []
    for kind, start, end, _ in spans:
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([kind, start, end])
    parts, done = [], 0
    for kind, start, end in merged:
        parts += [text[done:start], f"<{kind}>"]
        done = end
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``spans``, the personal data of each whole text (kind, start,
    end, score). Null and empty texts have no spans. Other columns in ``keep``
    (default: all) stay; one named ``spans`` is replaced."""
    return map_texts(docs, lambda: lambda texts: [[
        [{"kind": k, "start": s, "end": e, "score": p} for k, s, e, p in find_spans(t or "")]
        for t in texts]], SPANS, text, keep)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by the kind, such as
    ``<email>``. A null text stays null; no row is dropped."""
    columns = docs.columns
    return map_texts(docs, lambda: lambda texts: [[
        None if t is None else mask(t, find_spans(t)) for t in texts]],
        f"`{text}` string", text).select(*columns)
