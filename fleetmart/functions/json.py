"""JSON validation and typed field access.

Validity is decided by Spark's strict JSON parser (``try_parse_json``), key
presence by the object's key list (a key holding JSON null is present), and
values by ``from_json`` with every field read as text and then cast, so a
number written as a quoted string still converts. The text route is several
times cheaper than casting variant fields one by one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_fault(text: Column, required) -> Column:
    """'invalid_json' unless the whole of ``text`` is one valid JSON object, 'missing_key' if it lacks one of ``required``, else NULL.

    An object that repeats a key is not valid; a key that holds JSON null is not missing.
    The parser stops after the first value. So it gets the text as the first of
    two elements of an array, and both must come out. The lambda reads the parsed
    text, so that a text is parsed once for all these questions.
    """
    def fault(pair: Column) -> Column:
        whole = (F.try_variant_get(pair, "$[1]", "int") == 7) & F.variant_get(pair, "$[2]", "variant").isNull()
        missing = [F.variant_get(pair, f"$[0].{key}", "variant").isNull() for key in dict.fromkeys(required)]
        return F.when(~F.coalesce(whole, F.lit(False)), "invalid_json").when(reduce(or_, missing), "missing_key")

    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",7]")))
    return F.when(text.rlike(r"^[ \t\n\r]*\{"), F.transform(F.array(parsed), fault)[0]).otherwise("invalid_json")


def text_fields(text: Column, fields) -> Column:
    """Struct of the named top-level fields as text (nested objects as compact JSON text)."""
    return F.from_json(text, ", ".join(f"`{f}` string" for f in fields))


def json_number(text: Column) -> Column:
    """Double of ``text`` when it is a number as JSON writes it, else NULL."""
    return F.when(text.rlike(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"), text.try_cast("double"))
