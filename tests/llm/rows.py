"""Small made-up tables, with the odd rows that every operator has to take."""

from __future__ import annotations

import random

#: Texts made up for the tests; none of the credentials, cards or addresses is real.
ODD = [None, "", " ", "\n\t ", "a", "a  b\t\tc ", "Ünï \U0001f600 日本 text", "same text here for all", "same text here for all",
       "token = \"0123456789abcdef0123456789\" é password: hunter22", "+1 (578) 555-6437 4012888888881881 x@mail.example.com 10.0.0.1"]


def texts(count: int, seed: int = 1) -> list[str | None]:
    """Odd texts, random ones, near copies of some, and one very long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    out: list[str | None] = list(ODD)
    while len(out) < count:
        own = rng.choices(words, k=rng.randint(1, 120))
        out.append(" ".join(own))
        for _ in range(rng.randint(0, 3)):
            copy = list(own)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return [*out[:count], " ".join(rng.choices(words, k=40_000))]


def documents(spark, rows: list[str | None]):
    """Rows keyed by position, one more with a null key, and columns whose names operators use inside."""
    data = [(i, t, f"src{i % 3}" if i % 7 else None, "x") for i, t in enumerate(rows)] + [(None, "a row without a key", None, "x")]
    return spark.createDataFrame(data, "doc_id long, text string, source string, spans string")
