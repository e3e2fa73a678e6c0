"""Language of texts by character models with interpolated Kneser-Ney smoothing.

Every language has a model of the letters within words: how likely a letter is
after the up to four letters before it. Counts come from all labelled texts, by
Spark; the smoothed probabilities are kept in sorted arrays of hashed letter groups.
A text belongs to the language under whose model it needs the fewest nats a letter.
Texts set aside from the counts calibrate the score, and the limit beyond which a
text fits no model.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.llm.batches import keyed_text, slices

WORD = re.compile(r"[^\W\d_]+")
#: Letters that a model looks at, the predicted one included, and bits of the hash of each.
ORDER, BITS = 5, 12
CODES = 1 << BITS
#: Letters of the words whose costs a task remembers.
HELD_LETTERS = 5_000_000
HELD_WORDS = 300_000
UNKNOWN = "und"


def words_of(text: str) -> Counter[str]:
    return Counter(WORD.findall(text.lower()))


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every letter of all words with the four before it, and each word's end, as one number; and the number of them per word.

    0 stands for what lies before and behind a word. Letters from U+0F00 on share
    codes with others of their block, enough to tell languages by script.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.zeros(len(letters) + len(words), np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    codes[np.arange(len(letters)) + owner] = np.where(letters < 0xF00, letters, 0xF00 + (letters >> 8) % 0x100)
    sizes = lengths + 1
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    groups = codes.copy()
    for back in range(1, ORDER):
        groups[back:] |= np.where(place[back:] >= back, codes[:-back], 0) << (BITS * back)
    return groups, sizes


@dataclass(frozen=True)
class Letters:
    """One language: per order sorted letter groups with their discounted shares, and sorted contexts with what is left for shorter ones."""
    groups: tuple[np.ndarray, ...]
    shares: tuple[np.ndarray, ...]
    contexts: tuple[np.ndarray, ...]
    rests: tuple[np.ndarray, ...]

    def chances(self, groups: np.ndarray) -> np.ndarray:
        """The chance of the last letter of every group after those before it."""
        found = np.full(len(groups), 1 / CODES)
        for k in range(ORDER):
            own = groups & ((1 << BITS * (k + 1)) - 1)
            found = _look_up(self.groups[k], self.shares[k], own, 0.0) + _look_up(self.contexts[k], self.rests[k], own >> BITS, 1.0) * found
        return found


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    letters: tuple[Letters, ...]
    #: Weights of the score; per language the usual nats a letter, and how far texts stray from them.
    curve: tuple[float, float] = (0.0, 4.0)
    usual: tuple[float, ...] = ()
    stray: tuple[float, ...] = ()

    def costs(self, words: list[str]) -> np.ndarray:
        """Nats that each word needs under every model, and its number of letters with its end."""
        groups, sizes = letter_groups(words)
        starts = np.cumsum(sizes) - sizes
        return np.column_stack([*(np.add.reduceat(-np.log(m.chances(groups)), starts) for m in self.letters), sizes])

    def measure(self, texts: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """Per batch of texts: best language (-1 without letters), its nats a letter, the distance to the next best model, letters."""
        place: dict[str, int] = {}
        known, letters = np.zeros((0, len(self.languages) + 1)), 0
        for batch in texts:
            counts = [words_of(text or "") for text in batch.to_pylist()]
            if letters > HELD_LETTERS or len(place) > HELD_WORDS:
                place, known, letters = {}, known[:0], 0
            new = list({w for words in counts for w in words if w not in place})
            if new:
                place.update(zip(new, range(len(place), len(place) + len(new))))
                known, letters = np.concatenate([known, self.costs(new)]), letters + sum(map(len, new))
            out = np.tile([-1.0, 0.0, 0.0, 0.0], (len(counts), 1))
            for row, words in zip(out, counts):
                if words and self.languages:
                    total = np.fromiter(words.values(), np.float64, len(words)) @ known[[place[w] for w in words]]
                    nats = np.append(total[:-1] / total[-1], np.log(CODES))  # the last knows no language
                    best = int(nats[:-1].argmin())
                    row[:] = best, nats[best], np.delete(nats, best).min() - nats[best], total[-1]
            yield out

    def score(self, measured: np.ndarray) -> np.ndarray:
        """How likely the best language is right, from 0 to 1."""
        lead = self.curve[0] + self.curve[1] * measured[:, 2] * np.sqrt(measured[:, 3])
        return np.where(measured[:, 0] < 0, 0.0, 1 / (1 + np.exp(-np.clip(lead, -30, 30))))

    def fits(self, measured: np.ndarray) -> np.ndarray:
        """Whether a text needs no more nats than texts of its language do."""
        best = measured[:, 0].astype(int)
        usual, stray = (np.append(side, 0.0)[best] for side in (self.usual, self.stray))
        return (best >= 0) & (measured[:, 1] <= usual + stray / np.sqrt(np.maximum(measured[:, 3], 1)))


def word_counts(rows: DataFrame) -> DataFrame:
    """(lang, word, n) over all rows of (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter[str]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, words in held.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words)), pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                                 ["lang", "word", "n"])

        for batch in slices(batches):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                held.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from passed_on()
                held.clear()
        yield from passed_on()

    return rows.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def smoothed(words: DataFrame, entries: int) -> DataFrame:
    """(lang, size, letters, share): discounted shares of the letter groups of every size, from (lang, word, n).

    The longest groups count by their occurrences, shorter ones by the number of
    different letters before them. A group stays if it makes up one part in
    ``entries`` or more of its language and size, so no more than ``entries`` can.
    What the others weigh goes to shorter groups.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 10_000):
            groups, sizes = letter_groups(batch.column(1).to_pylist())
            owner = pa.array(np.repeat(np.arange(batch.num_rows), sizes))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), pa.array(groups), batch.column(2).take(owner)], ["lang", "letters", "n"])

    level = words.mapInArrow(explode, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    level, out = level.checkpoint(), None
    for size in range(ORDER, 0, -1):
        once, twice = (F.count(F.when(F.col("n") == i, 1)) for i in (1, 2))
        whole = level.groupBy("lang").agg(F.sum("n").alias("_all"), ((once + 0.5) / (once + 2 * twice + 1)).alias("_less"))  # one row a language
        after = Window.partitionBy("lang", F.shiftright("letters", BITS))  # no more rows than there are codes
        shares = level.withColumn("_after", F.sum("n").over(after)).join(F.broadcast(whole), "lang").where(F.col("n") * entries >= F.col("_all"))
        shares = shares.select("lang", F.lit(size).alias("size"), "letters", ((F.col("n") - F.col("_less")) / F.col("_after")).alias("share"))
        out = shares if out is None else out.unionByName(shares)
        level = level.groupBy("lang", F.col("letters").bitwiseAND((1 << BITS * (size - 1)) - 1).alias("letters")).agg(F.count("*").alias("n"))
    return out


def letter_models(shares: DataFrame) -> tuple[tuple[str, ...], tuple[Letters, ...]]:
    """The languages and their models, from the rows of ``smoothed``: at most five times its ``entries`` a language."""
    table = shares.toPandas().sort_values(["lang", "size", "letters"])
    models = {}
    for lang, own in table.groupby("lang"):
        parts = []
        for size in range(1, ORDER + 1):
            rows = own[own["size"] == size]
            letters, share = rows.letters.to_numpy(np.int64), rows.share.to_numpy()
            contexts, first = np.unique(letters >> BITS, return_index=True)
            parts.append((letters, share, contexts, np.maximum(1 - np.add.reduceat(share, first), 1e-9) if len(first) else share))
        models[lang] = Letters(*zip(*parts))
    return tuple(models), tuple(models.values())


def calibrated(model: Model, truth: np.ndarray, measured: np.ndarray, steps: int = 30) -> Model:
    """Fit the score to how often the best language was right, and the limits to texts of each language.

    The weights are drawn to (0, 4), which they keep without any text.
    """
    if not len(measured):
        return Model(model.languages, model.letters, model.curve, tuple([np.inf] * len(model.languages)), tuple([0.0] * len(model.languages)))
    right = measured[:, 0] == truth
    x = np.column_stack([np.ones(len(measured)), measured[:, 2] * np.sqrt(measured[:, 3])])
    start = weights = np.array(model.curve)
    for _ in range(steps):  # Newton's method with a light penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (right - p) - (weights - start)
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
    usual, stray = [], []
    for i in range(len(model.languages)):
        own = measured[right & (truth == i)]
        usual.append(float(np.average(own[:, 1], weights=own[:, 3])) if len(own) else np.inf)
        stray.append(1.5 * float(np.quantile(np.abs(own[:, 1] - usual[-1]) * np.sqrt(own[:, 3]), 0.999)) if len(own) else 0.0)
    return Model(model.languages, model.letters, tuple(weights.tolist()), tuple(usual), tuple(stray))


def train(docs: DataFrame, entries: int = 200_000, calibration_rows: int = 5000, text_col: str = "text", id_col: str = "doc_id", lang_col: str = "lang") -> Model:
    """Models of all languages that ``docs`` names, from all their texts.

    A tenth of the rows, by a hash of text and language, is set aside from the
    counts; up to ``calibration_rows`` of them calibrate the model. Rows with a null
    language or text are left out. Without any row the model knows no language.
    """
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where("lang is not null and text is not null")
    rows = rows.withColumn("mark", F.xxhash64("text", "lang"))
    aside = F.pmod("mark", F.lit(10)) == 0
    languages, letters = letter_models(smoothed(word_counts(rows.where(~aside)), entries))
    model, place = Model(languages, letters), {lang: i for i, lang in enumerate(languages)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = next(model.measure([batch.column(2)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, found.T)], ["mark", "lang", "best", "nats", "lead", "letters"])

    drawn = rows.where(aside).select("mark", "lang", "text").mapInArrow(measure, "mark long, lang string, best double, nats double, lead double, letters double")
    drawn = drawn.where("best >= 0").orderBy("mark", "lang").limit(calibration_rows).toPandas()
    return calibrated(model, np.array([place.get(lang, -2) for lang in drawn.lang]), drawn[["best", "nats", "lead", "letters"]].to_numpy())


def languages(docs: DataFrame, model: Model, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """doc_id, lang, score and fits of every row.

    ``lang`` is the language whose model fits best, ``score`` from 0 to 1 how likely
    that is right, and ``fits`` whether the text looks like that language at all: to
    reject texts in none of the languages, keep rows with ``fits``. A text that is
    null or has no letter is 'und' with a score of 0.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = []

        def texts() -> Iterator[pa.Array]:
            for part in slices(batches):
                keys.append(part.column(0))
                yield part.column(1)

        for found in model.measure(texts()):
            yield pa.RecordBatch.from_arrays([keys.pop(), pa.array(names[found[:, 0].astype(int)], pa.string()), pa.array(model.score(found)),
                                              pa.array(model.fits(found))], ["doc_id", "lang", "score", "fits"])

    rows = keyed_text(docs, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.dtypes[0][1]}, lang string, score double, fits boolean")
