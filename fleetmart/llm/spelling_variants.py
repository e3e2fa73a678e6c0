"""Groups of words that differ by one letter, by a dictionary of pairs of trie nodes.

Every prefix of a word is a node of a trie, every suffix one of the trie of
reversed words. A node's number is worked out from the letters on the way to it, so
all tasks number both tries alike without holding them. Two words differ in one
letter if skipping that letter leaves the same pair (prefix node, suffix node); one
has a letter more if skipping it leaves a pair that parts the other in two. Joining
the pairs finds all neighbours, and as letters are few, no pair has many words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.stored import Run, written_order

#: Latin letters from A to z and from U+00C0 to U+00FF, capitals of the first range as small ones; all else parts words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 300_000
#: Rows that leave a task at once.
BATCH_ROWS = 100_000
GAP, SKIP, SKIP_AGAIN = 0, 1, 2


def word_counts(docs: DataFrame, shortest: int = 1, text_col: str = "text") -> DataFrame:
    """(word, n): every word of at least ``shortest`` letters in all texts, and how often it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in held], pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # One byte a character; those outside the range become question marks.
                words = text.as_py().encode("latin-1", "replace").translate(LETTERS).split()
                held.update([w for w in words if len(w) >= shortest])
                if len(held) > HELD_WORDS:
                    yield passed_on()
                    held.clear()
        yield passed_on()

    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def trie_numbers(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, backwards: bool = False) -> np.ndarray:
    """Node numbers of every prefix (or suffix) of all words, from the empty one to the whole word, word after word.

    ``letters`` holds the words end to end. The number at place i is that of the first
    i letters, or with ``backwards`` of the letters from i on.
    """
    first = starts + np.arange(len(starts))  # every word has one node more than letters
    out = np.zeros(len(letters) + len(starts), np.uint64)
    at, words = np.full(len(starts), 0x9E3779B97F4A7C15, np.uint64), np.arange(len(starts))
    step = 0
    while len(words):
        out[first[words] + (lengths[words] - step if backwards else step)] = at
        more = lengths[words] > step
        words, at = words[more], at[more]
        own = letters[starts[words] + (lengths[words] - 1 - step if backwards else step)]
        at = (at ^ own) * np.uint64(0xBF58476D1CE4E5B9)
        at = (at ^ (at >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        at ^= at >> np.uint64(32)
        step += 1
    return out.view(np.int64)


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of the words: prefix node, suffix node, kind, and the word's place in ``words``.

    GAP parts the word in two; SKIP leaves a letter out, the first of a row of equal ones; SKIP_AGAIN another of them.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    ahead, behind = (trie_numbers(letters, starts, lengths, b) for b in (False, True))
    owner = np.repeat(np.arange(len(words)), lengths)
    before = np.arange(len(letters)) + owner  # the node before every letter
    again = np.zeros(len(letters), bool)
    again[1:] = (letters[1:] == letters[:-1]) & (owner[1:] == owner[:-1])
    return (np.concatenate([ahead, ahead[before]]), np.concatenate([behind, behind[before + 1]]),
            np.concatenate([np.full(len(ahead), GAP), np.where(again, SKIP_AGAIN, SKIP)]),
            np.concatenate([np.repeat(np.arange(len(words)), lengths + 1), owner]))


def near_words(words: DataFrame) -> DataFrame:
    """Per ``place`` of (place, word): how many words are one letter away, and the smallest place among them, as (place, n_near, best).

    Places are unique numbers. Words without such neighbours are absent.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                prefix, suffix, kind, owner = node_pairs(part.column(1).to_pylist())
                rows = pa.RecordBatch.from_pydict({"prefix": prefix, "suffix": suffix, "kind": kind, "place": part.column(0).take(pa.array(owner))})
                for at in range(0, rows.num_rows, BATCH_ROWS):
                    yield rows.slice(at, BATCH_ROWS)

    # A group holds at most one parted word, and one word for each letter that fits the skipped place.
    groups = (words.select("place", "word").mapInArrow(pairs, "prefix long, suffix long, kind long, place long")
              .groupBy("prefix", "suffix").agg(F.collect_list(F.struct("kind", "place")).alias("own")).where("size(own) > 1"))
    places = lambda keep: F.array_sort(F.transform(F.filter("own", keep), lambda x: x["place"]))
    groups = groups.select("own", places(lambda x: x["kind"] == GAP).alias("parted"), places(lambda x: x["kind"] > GAP).alias("changed"),
                           places(lambda x: x["kind"] == SKIP).alias("longer"))
    groups = groups.select(F.explode("own").alias("own"), F.get("parted", F.lit(0)).alias("parted"), F.get("longer", F.lit(0)).alias("longest"),
                           F.size("longer").alias("n_longer"), F.slice("changed", 1, 2).alias("first"), F.size("changed").alias("n_changed"))
    kind, place = F.col("own.kind"), F.col("own.place")
    shorter = F.when(kind == SKIP, F.col("parted"))
    other = F.get("first", F.when(place == F.get("first", F.lit(0)), 1).otherwise(0))
    found = groups.select(
        place.alias("place"),
        F.when(kind == GAP, F.col("n_longer")).otherwise(F.col("n_changed") - 1 + shorter.isNotNull().cast("int")).alias("n_near"),
        F.when(kind == GAP, F.col("longest")).otherwise(F.least(other, shorter)).alias("best"))
    return found.where("n_near > 0").groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame, run: Run) -> DataFrame:
    """(place, root): the end of the chain of (place, form) that starts at every place.

    Every step joins twice as long a part of the chains; forms grow more frequent
    along a chain, so there is no circle and few steps are needed.
    """
    chains = run.store(forms.select("place", F.col("form").alias("root")), "chains")
    while True:
        further = chains.select(F.col("place").alias("root"), F.col("root").alias("_next"))
        joined = run.store(chains.join(further, "root", "left"), "steps")
        chains = joined.select("place", F.coalesce("_next", "root").alias("root"))
        if joined.where("_next is not null").isEmpty():
            return chains


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, apart: int = 5, text_col: str = "text") -> DataFrame:
    """Every frequent word with the far more frequent word that it may be a misspelling of.

    Words are runs of Latin letters, with A-Z lower-cased, of at least ``shortest``
    letters and ``least`` occurrences in all texts. Returns word; form, the most
    frequent word one letter away (ties: the first by code points) if it occurs
    ``apart`` times as often, else null; root, the last form of the chain of forms;
    n; n_near, the number of words one letter away; form_n, how often the form
    occurs. Null and empty texts hold no words; without words the result is empty.
    """
    run = Run(docs.sparkSession, "spelling-variants")
    ranked = run.store(word_counts(docs, shortest, text_col).where(F.col("n") >= least).orderBy(F.desc("n"), "word"), "words")
    words = ranked.select(written_order().alias("place"), "word", "n")  # small places are frequent words
    near = run.store(near_words(words), "near")
    form = words.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = words.join(near, "place", "left").join(form, "best", "left")
    enough = F.col("form_n") >= apart * F.col("n")
    found = run.store(found.select("place", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                   *[F.when(enough, F.col(c)).alias(c) for c in ("best", "form", "form_n")]), "forms")
    ends = roots(found.where("best is not null").select("place", F.col("best").alias("form")), run)
    root = words.select(F.col("place").alias("root"), F.col("word").alias("_root"))
    return found.join(ends.join(root, "root").select("place", "_root"), "place", "left").select(
        "word", "form", F.coalesce("_root", "word").alias("root"), "n", "n_near", "form_n")
