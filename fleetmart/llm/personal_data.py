"""Personal data: plain patterns, and a semi-Markov conditional random field.

The field looks at stretches of digits, signs and addresses, scores whole
candidate spans by their features, and chooses boundaries and types together by
dynamic programming over entities of at most ``MOST_TOKENS`` tokens. So it parts
a phone number from a card number beside it, which one greedy pattern runs
together. Spans that the plain patterns accept always stay; the field adds those
that touch none of them.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.spans import Span, span_finder, span_masker

KINDS = ("email", "ip", "card", "phone")
MOST_TOKENS = 16

LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = bytes(c for c in range(256) if c not in b"0123456789")

#: Stretches that the field looks at: numbers with signs between them, and written-out addresses.
STRETCH = re.compile(rb"[+(]?[0-9][0-9\x20().+:/-]{5,}[0-9]|[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,64}(?:\.[A-Za-z0-9-]{1,64}){1,8}")
TOKEN = re.compile(rb"[0-9]+|[A-Za-z]+|.", re.S)


def digits(raw: bytes) -> bytes:
    return raw.translate(None, NOT_DIGITS)


def luhn(number: bytes) -> bool:
    """Whether the last digit checks the others."""
    values = [c - 48 for c in reversed(number)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def small_parts(address: bytes) -> bool:
    return all(len(p.lstrip(b"0")) <= 3 and int(p[-3:]) <= 255 for p in address.split(b"."))


def find_patterns(raw: bytes) -> list[Span]:
    """Spans of the plain patterns in byte offsets, by kind, then start."""
    spans: list[Span] = []
    free, at = 0, raw.find(b"@")
    while at >= 0:
        start = at
        while start > free and raw[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := DOMAIN.match(raw, at + 1)):
            free = match.end()
            spans.append(("email", start, free, False))
        at = raw.find(b"@", at + 1)
    spans += [("ip", *m.span(), False) for m in ADDRESS.finditer(raw) if small_parts(m[0])]
    spans += [("card", *m.span(), False) for m in CARD.finditer(raw) if 16 <= len(number := digits(m[0])) <= 19 and luhn(number)]
    spans += [("phone", *m.span(), False) for m in PHONE.finditer(raw) if 8 <= len(digits(m[0])) <= 15]
    return spans


#: Features of a whole span, given its text, the text before it and the text after it.
FEATURES = (
    lambda s, a, b: 1.0,
    lambda s, a, b: bool(re.fullmatch(rb"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", s)) and small_parts(s),
    lambda s, a, b: bool(CARD.fullmatch(s)) and 16 <= len(digits(s)) <= 19 and luhn(digits(s)),
    lambda s, a, b: bool(re.fullmatch(rb"[0-9]{16}|[0-9]{4}(?:[\x20-][0-9]{4}){3}", s)),
    lambda s, a, b: s[:1] == b"+" and bool(PHONE.fullmatch(s)) and 8 <= len(digits(s)) <= 15,
    lambda s, a, b: bool(re.fullmatch(rb"(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[\x20.-][0-9]{4}", s)),
    lambda s, a, b: bool(re.fullmatch(rb"[A-Za-z0-9._%+-]+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", s)),
    lambda s, a, b: a[-1:].isalnum() or b[:1].isalnum() or bool(re.search(rb"[0-9][.:/-]$", a) or re.match(rb"[.:/-][0-9A-Za-z]", b)),
    lambda s, a, b: len(digits(s)) < 8 or len(digits(s)) > 19,
    lambda s, a, b: bool(re.search(rb"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[:/][0-9]{2}", s)),
)

#: Candidate spans of a stretch: first token, token after the last, features.
Candidates = list[tuple[int, int, np.ndarray]]


def candidates(raw: bytes, start: int, end: int) -> tuple[list[int], Candidates]:
    """Token boundaries of a stretch, and its candidate spans."""
    bounds = [start, *(m.end() for m in TOKEN.finditer(raw, start, end))]
    found = []
    for i in range(len(bounds) - 1):
        if not (raw[bounds[i]:bounds[i] + 1].isalnum() or raw[bounds[i]] in b"+("):
            continue
        for j in range(i + 1, min(i + MOST_TOKENS, len(bounds) - 1) + 1):
            a, b = bounds[i], bounds[j]
            if b - a >= 7 and raw[b - 1:b].isalnum():
                values = [float(f(raw[a:b], raw[max(0, a - 2):a], raw[b:b + 2])) for f in FEATURES]
                if any(values[1:7]):
                    found.append((i, j, np.array(values)))
    return bounds, found


def decode(tokens: int, spans: Candidates, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best non-overlapping spans with their kinds: (first token, token after the last, kind)."""
    by_end: dict[int, list] = {}
    for i, j, x in spans:
        scores = weights @ x
        by_end.setdefault(j, []).append((i, int(scores.argmax()), float(scores.max())))
    best, back = [0.0] * (tokens + 1), [None] * (tokens + 1)
    for j in range(1, tokens + 1):
        best[j] = best[j - 1]
        for i, kind, score in by_end.get(j, ()):
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (i, j, kind)
    chosen, j = [], tokens
    while j > 0:
        if back[j]:
            chosen.append(back[j])
            j = back[j][0]
        else:
            j -= 1
    return chosen[::-1]


def expected(tokens: int, spans: Candidates, weights: np.ndarray) -> np.ndarray:
    """Expected features by kind over all segmentations, by the forward and backward sums."""
    scored = [(i, j, x, weights @ x) for i, j, x in spans]
    ahead, behind = np.full(tokens + 1, -np.inf), np.full(tokens + 1, -np.inf)
    ahead[0] = behind[tokens] = 0.0
    for j in range(1, tokens + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i, k, _, each in scored if k == j for s in each)])
    for i in range(tokens - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[j] + s for k, j, _, each in scored if k == i for s in each)])
    total = np.zeros_like(weights)
    for i, j, x, each in scored:
        total += np.exp(ahead[i] + each + behind[j] - ahead[tokens])[:, None] * x
    return total


def labelled_lines(count: int, seed: int) -> list[tuple[bytes, set[tuple[int, int, str]]]]:
    """Made-up lines with their true spans, among dates, prices and part numbers that are none."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choices("0123456789", k=n))

    def card() -> str:
        body = number(15)
        full = next(body + d for d in "0123456789" if luhn((body + d).encode()))
        return full if rng.random() < 0.6 else rng.choice(" -").join(full[i:i + 4] for i in range(0, 16, 4))

    make = {
        "card": card,
        "phone": lambda: rng.choice(["+1 ({}) {}-{}", "+1 {} {} {}", "({}) {}-{}", "{}-{}-{}", "+44 {} {} {}"]).format(number(3), number(3), number(4)),
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "email": lambda: f"user{number(2)} (at) mail{number(1)}.example.com",
        None: lambda: rng.choice([f"2024-{rng.randint(10, 12)}-{rng.randint(10, 28)} {rng.randint(10, 23)}:{rng.randint(10, 59)}",
                                  f"{number(4)}.{number(3)}.{number(3)}.{number(4)}", f"{number(7)}-{number(2)}", number(12), number(23)]),
    }
    lines = []
    for _ in range(count):
        text, spans = "at ", set()
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice([*make])
            value = make[kind]()
            if kind:
                spans.add((len(text), len(text) + len(value), kind))
            text += value + rng.choice([" ", " ", ", ", " and "])
        lines.append((text.encode(), spans))
    return lines


@lru_cache(maxsize=1)
def train(lines: int = 240, steps: int = 60, seed: int = 7) -> np.ndarray:
    """Weights by kind and feature: ascent on the likelihood of made-up labelled lines."""
    examples, truth = [], np.zeros((len(KINDS), len(FEATURES)))
    for raw, spans in labelled_lines(lines, seed):
        for stretch in STRETCH.finditer(raw):
            bounds, found = candidates(raw, *stretch.span())
            examples.append((len(bounds) - 1, found))
            for i, j, x in found:
                for k, kind in enumerate(KINDS):
                    if (bounds[i], bounds[j], kind) in spans:
                        truth[k] += x
    weights, squares = np.zeros_like(truth), np.full_like(truth, 1e-6)
    for _ in range(steps):
        slope = truth - sum(expected(n, found, weights) for n, found in examples) - 0.1 * weights
        squares += slope ** 2
        weights += slope / np.sqrt(squares)
    return weights


def find_personal(raw: bytes, weights: np.ndarray) -> list[Span]:
    """Spans of the plain patterns and those that the field adds, by kind, then start."""
    spans = find_patterns(raw)
    taken = sorted((a, b) for _, a, b, _ in spans)
    starts, furthest = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    reach = lambda at: furthest[bisect_left(starts, at)]  # where the spans that start before ``at`` end
    for stretch in STRETCH.finditer(raw):
        start, end = stretch.span()
        if reach(start + 1) >= end:
            continue
        bounds, found = candidates(raw, start, end)
        for i, j, kind in decode(len(bounds) - 1, found, weights) if found else ():
            if reach(bounds[j]) <= bounds[i]:
                spans.append((KINDS[kind], bounds[i], bounds[j], True))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_spans(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: doc_id and its personal data as ``spans``.

    A null or empty text has no spans; null or repeated keys are returned as they come.
    """
    weights = train()
    find = span_finder(lambda raw: find_personal(raw, weights))
    return docs.select(F.col(id_col).alias("doc_id"), find(F.col(text_col)).alias("spans"))


def mask_personal(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every piece of personal data in the text replaced by its kind in brackets; a null text stays null."""
    weights = train()
    return docs.withColumn(text_col, span_masker(lambda raw: find_personal(raw, weights))(F.col(text_col)))
