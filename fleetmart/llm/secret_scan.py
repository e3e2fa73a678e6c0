"""Secret scan: keyword automaton, anchored patterns at its hits, checksum validation.

Kinds of spans, in the order that breaks ties at one start:
  assign  a password, secret, token or API key assigned a value of 6 or more characters
  access  an access key id: AKIA and upper-case letters or digits, 20 or more in all
  hex     24 or more lower-case hexadecimal digits
  github, npm  tokens whose last six characters are the CRC-32 of the thirty before them
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.spans import Span, span_finder, span_masker

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")

ASSIGN = re.compile(rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

#: Lower-cased keywords of the automaton, with the kind whose pattern they start.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign", "api_key": "assign",
    "akia": "access",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm",
}
DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_CLASS = bytes(104 if c in b"0123456789abcdef" else 32 for c in range(256))
HEX_RUN = b"h" * 24


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum(body: bytes) -> bytes:
    """The CRC-32 of ``body`` as six base-62 digits."""
    value, out = zlib.crc32(body), b""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = DIGITS[digit:digit + 1] + out
    return out


def find_secrets(raw: bytes) -> list[Span]:
    """Spans in byte offsets by start, then kind."""
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start
    # One character per byte, so that hits are byte offsets; only ASCII letters change case.
    for last, (kind, length) in _automaton().iter(raw.lower().decode("latin-1")):
        start = last - length + 1
        if start < free[kind]:
            continue
        if kind == "assign":
            if match := ASSIGN.match(raw, start):
                free[kind] = match.end()
                if len(match[2]) >= 6:
                    spans.append((kind, start, match.end(), False))
        elif kind == "access":
            if match := ACCESS.match(raw, start):
                free[kind] = match.end()
                if match.end() - start >= 20:
                    spans.append((kind, start, match.end(), False))
        elif (match := CHECKED.match(raw, start)) and checksum(match[1]) == match[2]:
            free[kind] = match.end()
            spans.append((kind, start, match.end(), True))
    classes = raw.translate(HEX_CLASS)
    start = classes.find(HEX_RUN)
    while start >= 0:
        end = HEX.match(raw, start).end()
        spans.append(("hex", start, end, False))
        start = classes.find(HEX_RUN, end)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


secrets = span_finder(find_secrets)


def secret_spans(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: doc_id and its secrets as ``spans``.

    A null or empty text has no spans; null or repeated keys are returned as they come.
    """
    return docs.select(F.col(id_col).alias("doc_id"), secrets(F.col(text_col)).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by its kind in brackets; a null text stays null."""
    return docs.withColumn(text_col, span_masker(find_secrets)(F.col(text_col)))
