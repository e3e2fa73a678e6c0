import random
import re
from collections import Counter

import numpy as np

from fleetmart.llm import language_id
from fleetmart.llm.language_id import ORDER, languages, letter_groups, letter_models, smoothed, train
from fleetmart.llm.spelling_variants import spelling_variants
from tests.llm.rows import documents, texts


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_loops(rows: list[str | None], shortest: int, least: int, apart: int) -> dict:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if one_letter_apart(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= apart * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aabÀßé", k=rng.randint(2, 7))) for _ in range(60)]
    for w in list(words):
        at = rng.randrange(len(w))
        words += [w[:at] + w[at + 1:], w[:at] + rng.choice("aé×") + w[at:], w[:at] + "b" + w[at + 1:]]
    pool = [w for w in words for _ in range(int(1.06 ** rng.randint(0, 110)))]
    rows = texts(40) + [rng.choice([" ", ", ", "1", "日"]).join(rng.choices(pool, k=200)) for _ in range(120)] + ["z" * 30_000, "z" * 30_001] * 2
    for limits in ((2, 2, 3), (4, 5, 5)):
        found = {r.word: tuple(r)[1:] for r in spelling_variants(documents(spark, rows), *limits).collect()}
        short = [t for t in rows if t != rows[-1] and t != rows[-2]]
        expected = by_loops([*short, "a row without a key"], *limits)
        ends = {w: found.pop(w) for w in list(found) if len(w) >= 30_000}
        assert found == expected and sum(v[0] is not None for v in expected.values()) > 20
        assert len({v[1] for v in expected.values()}) < len(expected)
        assert not ends or ends == {rows[-1]: (None, rows[-1], 2, 1, None), rows[-2]: (None, rows[-2], 2, 1, None)}
    assert spelling_variants(documents(spark, []).limit(0)).count() == 0


def test_letter_chances_add_up_to_one(spark):
    words = spark.createDataFrame([("a", "abc", 3), ("a", "abd", 1), ("a", "b", 2), ("b", "ébc", 1)], "lang string, word string, n long")
    for entries in (1000, 4):  # the second drops rare groups
        names, models = letter_models(smoothed(words, entries))
        assert names == ("a", "b")
        for context in ([], [97], [97, 98], [98, 99, 100, 101]):
            before = sum(c << language_id.BITS * (i + 1) for i, c in enumerate(reversed(context)))
            for model in models:
                assert abs(model.chances(before + np.arange(language_id.CODES)).sum() - 1) < 1e-9
    groups, sizes = letter_groups(["ab", "cdefgh"])
    assert sizes.tolist() == [3, 7] and groups[2] == (97 << 24) + (98 << 12)
    assert groups[8] == sum(c << 12 * i for i, c in enumerate(reversed([100, 101, 102, 103, 104][-ORDER:])))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    # Made-up languages that share letters but not their order.
    parts = {"xa": ["tion", "the", "ing", "ed"], "xb": ["noit", "eht", "gni", "de"], "xc": ["жук", "дом", "лес", "мир"], "xd": ["日本", "本日", "東京", "京"]}
    make = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(n)).title()
    rows = [(i, make(lang, rng.choice([2, 20, 60])), lang, "x") for i, lang in enumerate(rng.choices([*parts], k=1200))]
    odd = [(2000, None, "xa", "x"), (2001, "", None, "x"), (2002, "12 34 _ ...", "xb", "x"), (None, make("xb", 50), None, "x"), (2003, "Ω" * 300, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    model = train(docs.where("doc_id % 3 <> 1"))
    found = {r.doc_id: r for r in languages(docs, model).collect()}
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found.values())
    unseen = [(i, lang) for i, _, lang, _ in rows if i % 3 == 1]
    assert np.mean([found[i].lang == lang for i, lang in unseen]) > 0.98 and np.mean([found[i].fits for i, _ in unseen]) > 0.95
    assert found[None].lang == "xb" and not found[2003].fits
    assert all((found[i].lang, found[i].score) == ("und", 0) for i in (2000, 2001, 2002))
    nothing = train(docs.limit(0))
    assert languages(docs, nothing).where("lang = 'und' and score = 0").count() == len(found) and languages(docs.limit(0), model).count() == 0
