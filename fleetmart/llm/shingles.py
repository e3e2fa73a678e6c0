"""Word shingle sets of texts and their SuperMinHash signatures, in NumPy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

#: Distinct words whose hashes a task keeps; the table is emptied beyond.
KNOWN_WORDS = 100_000
#: Shingles whose permutations are held at once while signing.
SIGNED_AT_ONCE = 1 << 17
RANK_BITS = 25
M1, M2, STEP = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _hashes() -> WordHashes:
    return WordHashes()


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A-Z count as a-z; words part at ASCII white space. A text with fewer words
    has one shingle, the whole sequence; one without words has none.
    """
    known = _hashes()
    if len(known) > KNOWN_WORDS:
        known.clear()
    sets = []
    for text in texts:
        parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
        hashes = np.array(list(map(known.__getitem__, parts)), np.uint64)
        size = min(words, len(parts))
        rolled = np.full(max(0, len(parts) - size + 1) if size else 0, size, np.uint64)
        for k in range(size):
            rolled = mix(rolled + hashes[k:k + len(rolled)] * STEP)
        sets.append(np.unique(rolled))
    return sets


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """SuperMinHash signatures, one row per set; the chance that two agree in a place is their Jaccard similarity.

    Each element visits the places in an order of its own and offers its step
    number plus a fraction; a set stops once no later step can lower a place.
    """
    out = np.full((len(sets), size), np.iinfo(np.uint32).max, np.uint32)
    start = 0
    while start < len(sets):
        stop, held = start, 0
        while stop < len(sets) and (stop == start or held + len(sets[stop]) <= SIGNED_AT_ONCE):
            held += len(sets[stop])
            stop += 1
        _sign(sets[start:stop], out[start:stop])
        start = stop
    return out


def _sign(sets: list[np.ndarray], out: np.ndarray) -> None:
    size = out.shape[1]
    flat = out.reshape(-1)
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    places = np.tile(np.arange(size, dtype=np.uint8), (len(elements), 1))
    rows = np.arange(len(elements))
    for step in range(size):
        chance = mix(elements + np.uint64(int(STEP) * (step + 1) % 2**64))
        pick = step + ((chance >> np.uint64(32)) * np.uint64(size - step) >> np.uint64(32)).astype(np.int64)
        place = places[rows, pick]
        places[rows, pick] = places[rows, step]
        value = (np.uint32(step << RANK_BITS) + (chance & np.uint64((1 << RANK_BITS) - 1)).astype(np.uint32))
        np.minimum.at(flat, owner * size + place, value)
        open_sets = out.max(axis=1) >= (step + 1) << RANK_BITS
        keep = open_sets[owner]
        if not keep.any():
            break
        if not keep.all():
            elements, owner, rows = elements[keep], owner[keep], rows[keep]
