"""Finding personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Fixed patterns find the usual notations exactly. What digits they leave is read by a semi-Markov
conditional random field, which also knows other ways to write such numbers.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from leadflow.llm.span_model import BestLabels, find_spans, luhn, train
from leadflow.llm.spans import Span, find_in_texts

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")  # possessive: long runs leave no way back to store
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBERS = re.compile(r"[+(]?[0-9][0-9 ()./+-]*")
DIGIT = re.compile(r"[0-9]+")
LETTER = re.compile(r"[A-Za-z]")
EXTENSION = re.compile(r"(?:x|ext)[. ]{0,2}[0-9]", re.IGNORECASE)
HAS_DIGIT = bytes(1 if 48 <= b < 58 else 0 for b in range(256))
#: Fewer digits than any phone, card or IP number that the model is to find.
LEAST_DIGITS = 8


def _emails(text: str) -> list[Span]:
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            spans.append(("email", start, done, True))
        at = text.find("@", max(at + 1, done))
    return spans


def _phones(text: str) -> list[Span]:
    """Matches of PHONE with 8 to 15 digits."""
    return [("phone", *m.span(), True) for m in PHONE.finditer(text) if 8 <= sum(map(len, DIGIT.findall(m[0]))) <= 15]


def _cards(text: str) -> list[Span]:
    found = []
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span(), True))
    return found


def _ips(text: str) -> list[Span]:
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
    return [("ip", *m.span(), True) for m in IP.finditer(text) if all(small(p) for p in m[0].split("."))]


def _rest(text: str, fixed: list[Span], labels: BestLabels) -> list[Span]:
    """Spans that the model finds in stretches of digits outside the fixed ones."""
    taken, spans, k = sorted((s, e) for _, s, e, _ in fixed), [], 0
    for m in NUMBERS.finditer(text):
        start, stop = m.span()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        cuts, i = [], k
        while i < len(taken) and taken[i][0] < stop:
            if taken[i][0] > start:
                cuts.append((start, taken[i][0]))
            start = max(start, taken[i][1])
            i += 1
        for a, b in [*cuts, (start, stop)]:
            a, b = _without_codes(text, a, a + len(text[a:b].rstrip(" ()./+-")))
            part = text[a:b]
            if sum(map(len, DIGIT.findall(part))) < LEAST_DIGITS:
                continue
            spans += [(kind, a + s, a + e, False) for s, e, kind in find_spans(part, labels)]
    return spans


def _without_codes(text: str, start: int, stop: int) -> tuple[int, int]:
    """The stretch without a first or last group of digits that touches a letter, as in B2 or 2nd.

    Only A-Z count, as other scripts write numbers without a blank; an extension after the number does not count.
    """
    if LETTER.match(text, start - 1) and start and (group := DIGIT.match(text, start)):
        start = min(stop, group.end())
        while start < stop and text[start] in " )./-":
            start += 1
    if LETTER.match(text, stop) and not EXTENSION.match(text, stop):
        while stop > start and text[stop - 1] in "0123456789":
            stop -= 1
        while stop > start and text[stop - 1] in " ()./+-":
            stop -= 1
    return start, stop


def personal_spans(text: str, labels: BestLabels) -> list[Span]:
    spans = _emails(text)
    if 1 in text.encode("ascii", "replace").translate(HAS_DIGIT):
        spans += _ips(text) + _cards(text) + (_phones(text) if "+" in text else [])
        spans += _rest(text, spans, labels)
    return spans


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row, with the spans of personal data in its text.

    ``fixed`` tells spans of the fixed patterns from those that the model adds, which never overlap them.
    NULL and empty texts have no spans; repeated rows and NULL ids come back as they are.
    """
    weights = train()

    def finder():
        labels = BestLabels(weights)
        return lambda text: personal_spans(text, labels)

    return find_in_texts(docs, finder, id_col, text_col)
