import random

import numpy as np
import pytest

from fleetmart.llm.page_layouts import MARK, labelled_pages
from fleetmart.llm.page_text import Trees, main_texts, page_texts, parse, train
from fleetmart.llm.toxicity import dictionaries, drop_toxic, fit, toxicity
from fleetmart.llm.toxicity import train as train_toxicity
from tests.llm.rows import texts


def test_main_text_of_unseen_pages():
    pages, right = labelled_pages(120, seed=31), 0
    for page, text in zip(pages, main_texts(pages, train())):
        trees = Trees()
        parse(page, trees)
        right += text == "\n".join(t for t in trees.texts.values() if MARK in t)
    assert right >= 0.95 * len(pages)


def test_odd_pages(spark):
    story = "<article><h1>A &amp; B</h1><p>One\n two<br>three &lt;b&gt;<p>Four <b>five</article>"
    pages = [None, "", "plain", "<p", "<nav><a href='/'>Home</a></nav>" + story + "<footer>&copy; x</footer>", "<div>" * 3000 + "deep", "<!-- open", "<script>var a='</p>'"]
    table = spark.createDataFrame([(i, "u", p, "x") for i, p in enumerate(pages)] + [(None, None, None, "x")], "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in page_texts(table).collect()}
    assert found[4].text == "A & B\nOne two three <b>\nFour five" and found[4].n_chars == len(found[4].text)
    assert len(found) == len(pages) + 1 and found[0].text == found[1].text == found[6].text == found[7].text == ""
    assert page_texts(table.limit(0)).count() == 0


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(8)
    plain = [t for t in texts(900, seed=6) if t]
    insults = ["idiot", "moron", "worthless", "pathetic"]

    def row(i: int) -> tuple:
        words = plain[i % len(plain)].split() or ["a"]
        bad = i * 7919 % 11 < 3
        for _ in range(3 * bad):
            words.insert(rng.randrange(len(words) + 1), rng.choice(insults))
        return i, " ".join(words), int(bad), "x"

    rows = [row(i) for i in range(1600)]
    docs = spark.createDataFrame([*rows, (None, None, None, "x"), (5000, "", None, "x")], "doc_id long, text string, toxic int, score string")
    model = train_toxicity(docs, docs.where("doc_id % 8 < 5").select("doc_id", "toxic"))
    score = {r.doc_id: r.score for r in toxicity(docs, model).collect()}
    truth = {i: bad for i, _, bad, _ in rows if i % 8 >= 5}
    assert np.mean([(score[i] >= 0.5) == bool(bad) for i, bad in truth.items()]) > 0.9
    assert len(score) == len(rows) + 2 and all(0 <= s <= 1 for s in score.values())
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(s < 0.7 for s in score.values())
    assert toxicity(docs.limit(0), model).count() == 0
    assert toxicity(docs, train_toxicity(docs, docs.limit(0).select("doc_id", "toxic"))).where("score = 0.5").count() == len(rows) + 2


def test_toxic_words_of_a_rare_language_count():
    # Words and texts made up for this test: 90 telling words of a common language, 15 of a rare one.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
    plain, usual, rare = ([word() for _ in range(n)] for n in (500, 90, 15))

    def row(own: list[str]) -> str:
        words = rng.choices(plain, k=60)
        for w in rng.sample(own, min(len(own), 12)):
            words.insert(rng.randrange(len(words)), w)
        return " ".join(words)

    copied = " ".join(word() for _ in range(40))
    kinds = [usual] * 600 + [rare] * 60 + [[]] * 1340
    rng.shuffle(kinds)
    rows, toxic = [row(k) for k in kinds] + [copied] * 60, np.array([bool(k) for k in kinds] + [True] * 60)
    bad = [t for t, y in zip(rows, toxic) if y]
    words = dictionaries(bad, [t for t, y in zip(rows, toxic) if not y])[0].decode().split()[-105:]
    assert set(words) == {*usual, *rare}  # and none of the text that was only copied
    scores = fit(rows, toxic, np.ones(len(rows))).scores([row(rare) for _ in range(100)] + [row([]) for _ in range(100)])
    assert np.mean(scores[:100] >= 0.7) > 0.9 and np.mean(scores[100:] < 0.7) > 0.9


# Pages made up for this test, in layouts that the model was not trained on.
@pytest.mark.parametrize("page, text", [
    ("<main><h1>Pumps</h1><p>One two three.</p><aside class=notice>Cookies</aside><p>Four.</p>"
     "<section id=comments><h2>Comments</h2><p>I like this very much, thanks for writing it.</p></section></main>", "Pumps\nOne two three.\nFour."),
    ("<article><h1>Pumps</h1><ul><li>first</li></ul><form><label>Email</label><input></form></article>", "Pumps\nfirst"),
    ("<article><p>Body.</p><aside><p>An aside of some words in the article.</p></aside><p><a href='/b'>All linked</a></p></article>", "Body.\nAll linked"),
    ("<div role='banner'>Site</div><div><p>Paragraph one is here.</p></div><div class='sidebar'><p>Related words</p></div>", "Paragraph one is here."),
    ("just text without any markup", "just text without any markup"),
])
def test_main_text_in_other_layouts(page, text):
    assert main_texts([page], train()) == [text]
