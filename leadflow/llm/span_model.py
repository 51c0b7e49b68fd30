"""A semi-Markov conditional random field that finds phone, card and IP numbers in any notation.

It reads a stretch of digits and separators and scores whole candidate segments, so a feature
can look at all of a span: its groups of digits, its separators, its check digit. Dynamic
programming over segments of bounded length chooses boundaries and types together.

The model is trained on examples that are written by rule: each notation below with random
digits, between numbers of other kinds. Training takes a few seconds and needs no data.
"""

from __future__ import annotations

import random
import re
import zlib
from functools import lru_cache

import numpy as np

LABELS = ("other", "ip", "card", "phone")
LONGEST = 16       # pieces in a segment; a piece is a run of digits or one other character
FEATURES = 1 << 12
REMEMBERED = 1 << 15
PIECE = re.compile(r"[0-9]+|[^0-9]")

# 9 stands for any digit, C for a number with a valid check digit in groups of four, B for 0 to 255.
NOTATIONS = {
    "phone": ("(999) 999-9999", "999-999-9999", "999.999.9999", "+99 999 9999999", "+9 (999) 999-9999", "+99 (0)99 99999999",
              "00 99 999 9999999", "9-999-999-9999", "(099) 9999-9999", "(999)999-9999", "+9-999-999-9999"),
    "card": ("C C C C", "C-C-C-C", "CCCC", "C.C.C.C"),
    "ip": ("B.B.B.B",),
    "other": ("9", "99", "9.9", "9.99", "9.9.9", "9999-99-99", "99/99/9999", "99.99.9999", "9999", "99999", "9999999",
              "9999999999999999", "99999999999999", "9999 9999 9999 9999", "9999-9999", "99-99", "999.999.999", "99 99", "(9)",
              "(9999)", "9-9", "99.9.9.9999", "999999999999", "99999999", "9999999999", "999 999 999 999"),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def features(segment: str) -> list[int]:
    """Numbers of the features that hold for a whole candidate segment."""
    digits = re.sub(r"[^0-9]", "", segment)
    groups = [len(g) for g in re.findall(r"[0-9]+", segment)]
    shape = re.sub(r"[0-9]+", lambda m: str(len(m[0])), segment)
    separators = "".join(sorted(set(re.sub(r"[0-9]", "", segment))))
    octets = segment.count(".") == 3 and all(
        g.isdigit() and len(g.lstrip("0")) < 4 and int(g[-3:]) < 256 for g in segment.split("."))
    valid = 16 <= len(digits) <= 19 and luhn(digits)
    names = ("any", f"shape {shape}", f"digits {len(digits)}", f"groups {len(groups)}", f"separators {separators}",
             f"octets {octets}", f"check digit {valid}", f"check digit {valid} {separators}",
             f"ends {segment[0].isdigit()} {segment[-1].isdigit()}", f"last group {groups[-1] if groups else 0} {separators}")
    return [zlib.crc32(n.encode()) % FEATURES for n in names]


N_FEATURES = len(features("0"))


def _write(notation: str, rng: random.Random) -> str:
    card = "".join(rng.choice("0123456789") for _ in range(15))
    card += next(d for d in "0123456789" if luhn(card + d))
    fours = iter([card[i:i + 4] for i in range(0, 16, 4)])
    out = "".join({"9": lambda: rng.choice("0123456789"), "B": lambda: str(rng.randrange(256)),
                   "C": lambda: next(fours)}.get(c, lambda c=c: c)() for c in notation)
    return out


def examples(count: int, seed: int) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Made-up stretches of one to three numbers, with the spans of those that are personal data."""
    rng, out = random.Random(seed), []
    while len(out) < count:
        text, spans = "", []
        for _ in range(rng.choice((1, 1, 2, 3))):
            kind = rng.choice(("other", "other", "phone", "card", "ip"))
            number = _write(rng.choice(NOTATIONS[kind]), rng)
            if kind == "other" and 16 <= len(re.sub("[^0-9]", "", number)) and luhn(re.sub("[^0-9]", "", number)):
                continue
            text += " " if text else ""
            if kind != "other":
                spans.append((len(text), len(text) + len(number), kind))
            text += number
        if text:
            out.append((text, spans))
    return out


def _ends(text: str) -> list[int]:
    """Ends of the pieces, after a 0."""
    return [0, *(m.end() for m in PIECE.finditer(text))]


def _candidates(text: str) -> tuple[list[int], np.ndarray]:
    """Ends of the pieces, and the features of the segment of each length up to each piece (-1: none)."""
    ends = _ends(text)
    found = np.full((len(ends), LONGEST + 1, N_FEATURES), -1, np.int32)
    for stop in range(1, len(ends)):
        for n in range(1, min(LONGEST, stop) + 1):
            segment = text[ends[stop - n]:ends[stop]]
            if n == 1 or (segment[0] in "+(0123456789" and segment[-1].isdigit()):
                found[stop, n] = features(segment)
    return ends, found


def _scores(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of every candidate segment for each label; single pieces only may be ``other``."""
    score = weights[:, found].sum(-1)
    score = np.where(found[..., 0] < 0, -np.inf, score)
    score[0, ..., 2:] = -np.inf
    return np.moveaxis(score, 0, -1)


@lru_cache(maxsize=1)
def train(count: int = 300, rounds: int = 30, rate: float = 0.4, seed: int = 1) -> np.ndarray:
    """Weights for each label and feature: likelihood ascent with the gradient from forward and backward sums."""
    data = [(_candidates(text), spans) for text, spans in examples(count, seed)]
    most = max(len(ends) for (ends, _), _ in data)
    found = np.full((count, most, LONGEST + 1, N_FEATURES), -1, np.int32)
    gold = np.zeros((count, most, LONGEST + 1, len(LABELS)))
    last = np.array([len(ends) - 1 for (ends, _), _ in data])
    for k, ((ends, own), spans) in enumerate(data):
        found[k, :len(ends)] = own
        inside = set()
        for a, b, kind in spans:
            start, stop = ends.index(a), ends.index(b)
            gold[k, stop, stop - start, LABELS.index(kind)] = 1
            inside.update(range(start + 1, stop + 1))
        for stop in set(range(1, len(ends))) - inside:
            gold[k, stop, 1, 0] = 1
    exists = found[..., 0] >= 0
    flat = found[exists]
    weights, squares = np.zeros((len(LABELS), FEATURES)), np.full((len(LABELS), FEATURES), 1e-6)
    rows = np.arange(count)
    for _ in range(rounds):
        score = _scores(found, weights)
        forward = np.full((count, most), -np.inf)
        backward = np.full((count, most), -np.inf)
        forward[:, 0], backward[rows, last] = 0, 0
        lengths = range(1, LONGEST + 1)
        best = np.logaddexp.reduce(score, axis=-1)
        for stop in range(1, most):
            forward[:, stop] = np.logaddexp.reduce(
                [forward[:, stop - n] + best[:, stop, n] for n in lengths if n <= stop], axis=0)
        for start in range(most - 2, -1, -1):
            ways = [backward[:, start + n] + best[:, start + n, n] for n in lengths if start + n < most]
            backward[:, start] = np.where(last == start, 0, np.logaddexp.reduce(ways, axis=0))
        total = forward[rows, last]
        chance = np.zeros_like(score)
        for n in lengths:
            for stop in range(n, most):
                chance[:, stop, n] = np.exp(score[:, stop, n] + (forward[:, stop - n] + backward[:, stop] - total)[:, None])
        error = (gold - chance)[exists]
        for label in range(len(LABELS)):
            step = np.bincount(flat.ravel(), np.repeat(error[:, label], N_FEATURES), FEATURES) - 0.01 * weights[label]
            squares[label] += step ** 2
            weights[label] += rate * step / np.sqrt(squares[label])
    return weights


class BestLabels(dict):
    """For each segment asked for, its best label and the label's score; forgets all when there are too many."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, segment: str) -> tuple[float, int]:
        score = self.weights[:, features(segment)].sum(-1).tolist()
        first = 0 if PIECE.fullmatch(segment) else 1  # only single pieces may be ``other``
        found = max((s, label) for label, s in enumerate(score[first:], first))
        if len(self) > REMEMBERED:
            self.clear()
        if len(segment) < 64:
            self[segment] = found
        return found


def find_spans(text: str, labels: BestLabels) -> list[tuple[int, int, str]]:
    """The likeliest segmentation's spans that are personal data, as (start, end, kind)."""
    ends = _ends(text)
    best, back = [0.0], bytearray(2)  # best scores up to the last pieces; each piece's segment length and label
    for stop in range(1, len(ends)):
        end, ways = ends[stop], []
        closes = text[end - 1].isdigit()
        for n in range(1, min(LONGEST, stop) + 1):
            start = ends[stop - n]
            if n == 1 or (closes and text[start] in "+(0123456789"):
                score, label = labels[text[start:end]]
                ways.append((best[-n] + score, n, label))
        value, n, label = max(ways)
        best = [*best[-LONGEST + 1:], value]
        back += bytes((n, label))
    spans, stop = [], len(ends) - 1
    while stop:
        n, label = back[2 * stop:2 * stop + 2]
        if label:
            spans.append((ends[stop - n], ends[stop], LABELS[label]))
        stop -= n
    return spans[::-1]
