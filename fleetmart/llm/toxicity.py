"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Both hold the words that are common everywhere, and each ends with the terms that
set its own class apart. A text is cut into short windows, and each is
compressed with either dictionary: the more bytes the toxic one saves, the closer
the window is to toxic text. A logistic curve over the largest savings turns them
into a score from 0 to 1. It is fitted on savings with dictionaries that haven't
seen the row, while the final dictionaries learn from all rows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.batches import keyed_text, slices

#: Bytes of a window, about; it ends with a word.
WINDOW = 72
#: Words in both dictionaries.
COMMON = 3000
#: A term that sets a class apart is this many times as common there, and on average at most so many terms get in by luck.
APART, LUCKY = 5, 1.0
#: Parts of the labelled rows, each judged by dictionaries from the others.
PARTS = 4
LEVEL = 9


@dataclass(frozen=True)
class Model:
    toxic: bytes
    ordinary: bytes
    centre: tuple[float, ...]
    width: tuple[float, ...]
    weights: tuple[float, ...]

    def scores(self, texts: list[str]) -> np.ndarray:
        x = (savings(texts, self.toxic, self.ordinary) - self.centre) / self.width
        return 1 / (1 + np.exp(-np.clip(np.column_stack([x, np.ones(len(x))]) @ np.array(self.weights), -30, 30)))


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstd.ZstdCompressor:
    """Frames without header fields, so that lengths differ by content alone."""
    plain = zstd.ZstdCompressionParameters.from_level(LEVEL, format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=False,
                                                      write_checksum=False, write_dict_id=False)
    words = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=plain)
    return zstd.ZstdCompressor(dict_data=words, compression_params=plain)


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split()


def windows(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts end to end, the bounds of their windows, and the number of windows of each."""
    joined, bounds, counts, at = [], [np.zeros(1, np.int64)], [], 0
    for text in texts:
        words = words_of(text)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        last = np.flatnonzero(np.diff((ends - 1) // WINDOW, append=-1))  # words that end a window
        joined.append(b" ".join([*words, b""]))
        bounds.append(ends[last] + at)
        counts.append(len(last))
        at += len(joined[-1])
    return b"".join(joined), np.concatenate(bounds), np.array(counts)


def savings(texts: list[str], toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Per text: the three largest savings of a window, how many are clear, and the logarithm of the number of windows."""
    data, bounds, counts = windows(texts)
    out = np.zeros((len(texts), 6))
    if len(bounds) > 1:
        cuts = zstd.BufferWithSegments(data, np.column_stack([bounds[:-1], np.diff(bounds)]).astype("<u8").tobytes())
        sizes = []
        for content in (ordinary, toxic):
            frames = _compressor(content).multi_compress_to_buffer(cuts)
            sizes.append(np.fromiter((len(frames[i]) for i in range(len(frames))), np.int64, len(frames)))
        for row, own in zip(out, np.split(sizes[0] - sizes[1], np.cumsum(counts)[:-1])):
            if len(own):
                top = np.sort(own)[::-1][:3]
                row[:len(top)] = np.minimum(top, 8)
                row[3:] = np.log1p((own >= 3).sum()), np.log1p((own >= 5).sum()), np.log1p(len(own))
    return out


def evidence(own: int, other: int, share: float) -> float:
    """Minus the logarithm of a bound on the chance that ``own`` or more of all places of a word fall to a class with that share of places."""
    part = own / (own + other)
    return own * np.log(part / share) + (other * np.log((1 - part) / (1 - share)) if other else 0.0)


def dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The contents of both dictionaries; what lies at the end is the cheapest to refer to.

    Every word that sets its class apart beyond chance enters, so more texts bring
    in rarer words. A word counts once between the same neighbours: copies of a
    text are no further evidence.
    """
    common, per_class = Counter(), []
    for texts in (toxic, ordinary):
        places = set()
        for text in texts:
            words = words_of(text)
            common.update(words)
            places.update(zip([b"", *words], words, [*words[1:], b""]))
        per_class.append((Counter(word for _, word, _ in places), max(1, len(places))))
    least, contents = np.log(max(1, len(common)) / LUCKY), []
    for (own, n), (other, m) in (per_class, per_class[::-1]):
        apart = {w: evidence(c, other[w], n / (n + m)) for w, c in own.items() if (c + 0.5) / n >= APART * (other[w] + 0.5) / m}
        contents.append(sorted((w for w in apart if apart[w] >= least), key=lambda w: (-apart[w], w)))
    marked = set(contents[0])
    base = [w for w, _ in sorted(common.items(), key=lambda x: (-x[1], x[0])) if w not in marked][:COMMON]
    first, second = (b" ".join([*base[::-1], *own[::-1], b""]) for own in contents)
    return first or b" ", second or b" "


def fit(texts: list[str], toxic: np.ndarray, importance: np.ndarray, steps: int = 50) -> Model:
    """Train the dictionaries, and the curve on every row's savings with dictionaries from the other parts of the rows."""
    part, y, w = np.arange(len(texts)) % PARTS, toxic.astype(float), importance
    pick = lambda mask: [texts[i] for i in np.flatnonzero(mask)]
    contents, x = dictionaries(pick(toxic), pick(~toxic)), np.zeros((len(texts), 6))
    for own in (part == i for i in range(PARTS)):
        x[own] = savings(pick(own), *dictionaries(pick(~own & toxic), pick(~own & ~toxic)))
    if not len(x):
        return Model(*contents, (0.0,) * 6, (1.0,) * 6, (0.0,) * 7)
    centre, width = x.mean(0), x.std(0) + 1e-9
    x = np.column_stack([(x - centre) / width, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method with a light penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (w * (y - p)) - 0.1 * weights
        weights += np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return Model(*contents, tuple(centre), tuple(width), tuple(weights))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000, text_col: str = "text", id_col: str = "doc_id",
          label_col: str = "toxic") -> Model:
    """Fit a model on at most ``per_class`` labelled texts of each class, drawn by a hash of the key.

    Rows weigh as much as their class has among all ``labels``. Rows with a null
    key or label are left out. With no labelled text every score is one half.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    # A sort with a limit keeps no more than per_class rows of every task, whatever share of the labels a class has.
    first = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for t in (0, 1)]
    drawn = first[0].unionByName(first[1])
    rows = (keyed_text(docs, id_col, text_col).join(F.broadcast(drawn), "doc_id")  # 2 * per_class short rows
            .select("doc_id", "toxic", "text").toPandas().sort_values("doc_id"))
    totals = dict(known.groupBy("toxic").count().collect())
    toxic = rows.toxic.to_numpy() == 1
    drawn_of = {1: max(1, toxic.sum()), 0: max(1, (~toxic).sum())}
    importance = np.array([totals[t] / drawn_of[t] for t in rows.toxic]) * len(rows) / max(1, sum(totals.values()))
    return fit(rows.text.tolist(), toxic, importance)


def toxicity(docs: DataFrame, model: Model, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """doc_id and score, from 0 to 1, of every row; null and empty texts get the score of a text without windows."""
    def run(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(part.column(1).to_pylist()))], ["doc_id", "score"])

    rows = keyed_text(docs, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.dtypes[0][1]}, score double")


def score_column(text: Column, model: Model) -> Column:
    """The score of a text column, to filter a table without a join."""
    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        found = [model.scores([t or "" for t in texts.slice(i, 256).to_pylist()]) for i in range(0, len(texts), 256)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return run(text)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``."""
    return docs.where(score_column(F.col(text_col), model) < threshold)
