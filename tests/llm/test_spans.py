import random
import re
import time

from fleetmart.llm.personal_data import labelled_lines, luhn, mask_personal, personal_spans, find_personal, train
from fleetmart.llm.secret_scan import checksum, find_secrets, redact_secrets, secret_spans
from fleetmart.llm.spans import masked
from tests.llm.rows import documents, texts

SECRETS = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
number = lambda m: re.sub("[^0-9]", "", m[0])
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(number(m)) <= 19 and luhn(number(m).encode())),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(number(m)) <= 15),
}


def check(found, rows, patterns):
    by_key = {r.doc_id: {(s.kind, s.start, s.end) for s in r.spans if not s.added} for r in found.collect()}
    assert len(by_key) == len(rows) + 1
    for i, text in enumerate(rows):
        assert by_key[i] == {(k, *m.span()) for k, (p, passes) in patterns.items() for m in re.finditer(p, text or "") if passes(m)}, text


def mixed_up(parts: list[str], count: int = 400) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(count)]


def test_secrets_equal_plain_patterns(spark):
    # Made-up pieces of credentials in any order.
    rows = texts(60) + mixed_up(["token", "=", "SECRET", '"', ":", " ", "ABCDEF", "AKIA", "0123456789abcdef", "é", "api_key", "passwd", "ſecret"])
    check(secret_spans(documents(spark, rows)), rows, SECRETS)


def test_checksums_tell_tokens_from_lookalikes(spark):
    body = "a1B2" * 7 + "zz"  # made up
    good, bad = f"ghp_{body}{checksum(body.encode()).decode()}", f"ghp_{body}000000"
    found = [r.text for r in redact_secrets(documents(spark, [f"é {good}.", bad])).orderBy("doc_id").collect()]
    assert found == ["a row without a key", "é [github].", bad]


def test_personal_patterns_equal_plain_ones(spark):
    rows = texts(60) + mixed_up(["a", "b1", "@", "@c.d", ".", " ", "-", "+1", "(", "4012888888881881", "0", "255", "256.", "1.2.3.4", "é", "12345678", ")"])
    check(personal_spans(documents(spark, rows)), rows, PERSONAL)


def test_field_parts_neighbours_and_finds_unseen_lines(spark):
    masked = mask_personal(documents(spark, ["call +1 (578) 555-6437 4012888888881881 now", None])).orderBy("doc_id").collect()
    assert [r.text for r in masked[1:]] == ["call [phone] [card] now", None]
    weights, hits, total = train(), 0, 0
    for raw, spans in labelled_lines(200, seed=99):
        found = {(a, b, k) for k, a, b, _ in find_personal(raw, weights)}
        hits, total = hits + len(found & spans), total + len(spans)
    assert hits >= 0.9 * total


def test_overlapping_spans_are_masked_as_one():
    spans = [("hex", 2, 5, False), ("assign", 1, 4, False), ("access", 4, 5, False), ("npm", 6, 7, True)]
    assert masked(b"0123456789", spans) == b"0[assign]5[npm]789" and masked(b"", []) == b""


def test_time_follows_the_number_of_spans():
    weights, seconds = train(), []
    for find, part in ((lambda raw: find_personal(raw, weights), b"+1 578 555 6437, (578) 555-6437, "), (find_secrets, b"token=abcdef1 ")):  # made up
        for count in (16_000, 32_000):
            raw, start = part * count, time.perf_counter()
            spans = find(raw)
            assert len(spans) >= count and masked(raw, spans).count(b"[") == len(spans)
            seconds.append(time.perf_counter() - start)
        assert seconds[-1] < 4 * seconds[-2] + 1
