import itertools

import numpy as np
import pytest

from fleetmart.llm import shingles
from fleetmart.llm.components import connected_components
from fleetmart.llm.embedding_near_duplicates import embedding_links
from fleetmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fleetmart.llm.stored import Run
from tests.llm.rows import documents, texts


def smallest_reachable(count: int, links) -> list[int]:
    name = list(range(count))
    for a, b in links:
        low, high = sorted((name[a], name[b]))
        name = [low if n == high else n for n in name]
    return name


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, i) for i in range(51, 60)] + [(70, 70)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long"), Run(spark, "test")).collect())
    assert found == {**{i: 0 for i in range(1, 31)}, **{i: 50 for i in range(51, 60)}}


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_text_groups_equal_all_pairs(spark, words, percent):
    rows = texts(160)
    sets = []
    for text in rows:
        parts = (text or "").split()
        sets.append({tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    names = smallest_reachable(len(rows), links)
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in near_duplicate_groups(docs, words, percent).collect()}
    assert len(links) > 20 and len(found) == len(rows) + 1 and found[None].kept
    for i, name in enumerate(names):
        assert found[i][1:] == (len(sets[i]), name, i == name)
    kept = drop_near_duplicates(docs, words, percent)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, *names}


def test_rows_that_share_a_key_are_dropped_by_their_text(spark):
    text = lambda start: " ".join(f"w{i}" for i in range(start, start + 60))
    rows = [(1, text(0)), (2, text(0) + " more"), (2, text(100)), (3, text(200)), (3, text(200)), (3, text(300)), (4, text(300)),
            (5, text(400)), (5, text(400).replace(" ", "  ")), (None, text(500)), (None, text(500))]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, " ".join(r.text.split())) for r in kept)
    assert found == sorted([(0, text(500))] * 2 + [(1, text(0)), (2, text(100)), (3, text(200)), (3, text(300)), (5, text(400))])


def test_no_texts_give_no_groups(spark):
    assert near_duplicate_groups(documents(spark, []).limit(0)).count() == 0


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(c + rng.normal(size=8) * s).tolist() for c in centres for s in (0, 0.1, 0.2, 0.4, 0.4)]
    vectors += [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, vectors[0], [1e300] * 8]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)] + [(None, vectors[0], "x")], "vec_id long, embedding array<double>, block string")
    usable = {i: np.array(v) / max(map(abs, v)) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, b in itertools.combinations(usable, 2) if usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.9]
    names = smallest_reachable(len(vectors), links)
    found = {r.vec_id: r for r in embedding_links(table).collect()}
    assert len(links) > 20 and len(found) == len(vectors) + 1
    for i, name in enumerate(names):
        assert found[i][1:] == (sum(i in pair for pair in links), name, i == name)
    assert embedding_links(table.limit(0)).count() == 0


def test_few_word_hashes_are_kept():
    for part in range(4):  # words made up for this test
        shingles.shingle_sets([" ".join(f"w{part}x{i}" for i in range(100_000))], 3)
    assert len(shingles._hashes()) <= 200_000
