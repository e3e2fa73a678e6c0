"""Byte-level BPE encoding and decoding with batched numpy merge rounds.

The symbols of many words lie in one flat array. Each round finds the lowest
merge rank of every word, joins all its occurrences in that word, and looks up
only the pairs that changed, by binary search over the sorted pair keys.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fleetmart.llm.batches import keyed_text, slices
from fleetmart.llm.unit_table import UnitTable

#: The published split pattern of byte-level BPE vocabularies of this family.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Encoder and decoder for a byte-level BPE vocabulary in tokenizers JSON."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.symbol = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.symbol[b] = vocab[letter]
        self.size = size
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        joined = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.joined = keys[order], order.astype(np.int64), joined

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words laid end to end; returns their ids, likewise, and the ids per word."""
        counts = np.zeros(len(lengths), np.int64)
        done_ids, done_words = [], []
        words = np.flatnonzero(lengths)
        lengths = lengths[words]
        last = np.zeros(len(symbols), bool)
        last[np.cumsum(lengths) - 1] = True
        ranks = np.full(len(symbols), NO_PAIR)
        inner = np.flatnonzero(~last)
        ranks[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(words):
            lowest = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            over = lowest == NO_PAIR
            if over.any():
                gone = np.repeat(over, lengths)
                done_ids.append(symbols[gone])
                done_words.append(np.repeat(words[over], lengths[over]))
                counts[words[over]] = lengths[over]
                symbols, ranks, last = symbols[~gone], ranks[~gone], last[~gone]
                words, lengths, lowest = words[~over], lengths[~over], lowest[~over]
                if not len(words):
                    break
            owner = np.repeat(np.arange(len(words)), lengths)
            hits = np.flatnonzero(ranks == lowest[owner])
            # In a run of overlapping pairs, as in "aaaa", every second one joins.
            opens = np.append(True, np.diff(hits) > 1)
            if not opens.all():
                nth = np.arange(len(hits))
                hits = hits[(nth - np.maximum.accumulate(np.where(opens, nth, 0))) % 2 == 0]
            symbols[hits] = self.joined[ranks[hits]]
            last[hits] = last[hits + 1]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            lengths = lengths - np.bincount(owner[hits], minlength=len(words))
            hits = hits - np.arange(len(hits))
            symbols, ranks, last = symbols[keep], ranks[keep], last[keep]
            changed = np.concatenate([hits, hits[hits > 0] - 1])
            ranks[changed[last[changed]]] = NO_PAIR
            changed = changed[~last[changed]]
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
        if not done_ids:
            return np.zeros(0, np.int64), counts
        order = np.argsort(np.concatenate(done_words), kind="stable")
        return np.concatenate(done_ids)[order], counts

    def encode_units(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, flat, and the number of ids per text."""
        pieces: list[str] = []
        ends, fixed = [], []
        for text in texts:
            if self.special_split and any(s in text for s in self.special):
                for part in self.special_split.split(text):
                    if part in self.special:
                        fixed.append((len(pieces), self.special[part]))
                        pieces.append("!")  # one symbol, replaced by the special id below
                    else:
                        pieces += WORDS.findall(part)
            else:
                pieces += WORDS.findall(text)
            ends.append(len(pieces))
        raw = [p.encode() for p in pieces]
        symbols = self.symbol[np.frombuffer(b"".join(raw), np.uint8)]
        ids, counts = self.merge(symbols, np.fromiter(map(len, raw), np.int64, len(raw)))
        before = np.append(0, np.cumsum(counts))
        for piece, i in fixed:
            ids[before[piece]] = i
        return ids, np.diff(before[np.array([0, *ends])])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def _loaded(vocabulary: str) -> tuple[BytePairs, UnitTable]:
    pairs = BytePairs(vocabulary)
    return pairs, UnitTable(pairs.encode_units)


def encode_decode(docs: DataFrame, vocabulary_path: str | None = None, text_col: str = "text", id_col: str = "doc_id",
                  keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded text in UTF-8) and, with
    ``keep_ids``, the ids as ``token_ids`` and the text as ``decoded``. A null
    or empty text has no ids and decodes to an empty text; repeated rows and
    null keys are returned as they come.
    """
    with open(vocabulary_path or default_vocabulary(), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())  # a fixed file of a few MB

    def run(batches):
        pairs, table = _loaded(vocabulary.value)
        for part in slices(batches):
            ids, ends = table.texts(part.column(1).to_pylist())
            each = np.split(ids.astype("<u4"), ends[:-1])
            decoded = [pairs.decode(x) for x in each]
            columns = [part.column(0), pa.array([len(x) for x in each], pa.int64()),
                       pa.array([hashlib.sha256(x).hexdigest() for x in each]),
                       pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns += [pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32())), pa.array(decoded)]
                names += ["token_ids", "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = keyed_text(docs, id_col, text_col)
    kind = dict(rows.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema + ", token_ids array<int>, decoded string" * keep_ids)
