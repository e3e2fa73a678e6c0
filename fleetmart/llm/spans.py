"""Typed spans of text: their schema, and columns derived from them."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("added", "boolean"))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())]))

#: Kind, start, end, and whether a method beyond the plain patterns added it.
Span = tuple[str, int, int, bool]


def span_finder(find: Callable[[bytes], list[Span]]) -> Callable[[Column], Column]:
    """A column function from text to spans, given a finder over UTF-8 bytes.

    Offsets become code points, ends exclusive. A null text is treated as empty.
    """
    @F.arrow_udf(SPANS)
    def run(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            found.append([{"kind": k, "start": a, "end": b, "added": x} for k, a, b, x in code_points(raw, find(raw))])
        return pa.array(found, ARROW_SPANS)

    return run


def code_points(raw: bytes, spans: list[Span]) -> list[Span]:
    """Turn byte offsets into code point offsets, in one pass over the text."""
    if not spans or raw.isascii():
        return spans
    at, chars, place = 0, 0, {}
    for stop in sorted({x for _, a, b, _ in spans for x in (a, b)}):
        chars += len(raw[at:stop].decode("utf-8", "ignore"))
        at = stop
        place[stop] = chars
    return [(k, place[a], place[b], x) for k, a, b, x in spans]


def by_pattern(spans: Column) -> Column:
    """Only the spans that the plain patterns found."""
    return F.filter(spans, lambda s: ~s["added"])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas; empty without spans."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(raw: bytes, spans: list[Span]) -> bytes:
    """``raw`` with every span replaced by its kind in brackets; overlapping spans count as one."""
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end > at:
            if start >= at:
                out += [raw[at:start], b"[", kind.encode(), b"]"]
            at = end
    return b"".join([*out, raw[at:]])


def span_masker(find: Callable[[bytes], list[Span]]) -> Callable[[Column], Column]:
    """A column function that masks what a finder over UTF-8 bytes finds; a null text stays null."""
    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        found = (t.as_buffer().to_pybytes() if t.is_valid else None for t in texts)
        return pa.array([None if raw is None else masked(raw, find(raw)) for raw in found], pa.string())

    return run
