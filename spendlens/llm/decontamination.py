"""Finds benchmark items inside documents, exact or slightly changed.

Item-sized windows slide over each text.  A SimHash of a window's word
shingles is compared with those of the items through a multi-index: RADIUS + 1
bit blocks, of which at least one is equal whenever two fingerprints differ in
RADIUS bits or fewer, so none within the radius is missed.  Candidates are then
verified by their exact weighted shingle similarity.

Windows in which too few shingles occur in any item of their size can't reach
the similarity and get no fingerprint.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import SHINGLE, hash_words, ngram_hashes, slices, words

# Sets with 80 % in common differ in 10 of 64 bits on average, with a standard deviation of 3.
BITS, RADIUS = 64, 21
ITEMS_PER_PASS = 5_000
SIEVE = 1 << 20


def simhashes(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The bits (rows of 0 and 1) of windows of `size` shingles that begin at `starts`."""
    first, last = starts.min(), starts.max() + size
    bits = np.unpackbits(shingles[first:last].view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(bits, axis=0)])
    return (2 * (sums[starts - first + size] - sums[starts - first]) > size).astype(np.uint8)


def near_fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs of rows (positions in left and right) that differ in RADIUS bits at most, found by equal blocks."""
    edges = np.linspace(0, BITS, RADIUS + 2).astype(int)
    candidate = np.zeros((len(left), len(right)), bool)
    for start, stop in zip(edges[:-1], edges[1:], strict=True):
        weights = 1 << np.arange(stop - start)
        candidate |= (left[:, start:stop] @ weights)[:, None] == right[:, start:stop] @ weights
    pairs = np.argwhere(candidate)
    return pairs[(left[pairs[:, 0]] != right[pairs[:, 1]]).sum(axis=1) <= RADIUS]


def weighted_similarity(one: Counter, other: Counter) -> float:
    """Jaccard similarity of shingles weighted by how often each occurs."""
    both = sum((one & other).values())
    return both / (sum(one.values()) + sum(other.values()) - both)


class ItemIndex:
    """The items of one pass, by their number of shingles."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.similarity = similarity
        self.ids: dict[int, list[int]] = defaultdict(list)
        self.counts: dict[int, list[Counter]] = defaultdict(list)
        bits: dict[int, list[np.ndarray]] = defaultdict(list)
        self.sizes: dict[int, set[int]] = defaultdict(set)
        self.sieve = np.zeros(SIEVE, bool)
        for item, text in items:
            shingles = ngram_hashes(hash_words(words(text)), SHINGLE)
            if size := len(shingles):
                self.ids[size].append(item)
                self.counts[size].append(Counter(shingles.tolist()))
                bits[size].append(simhashes(shingles, np.array([0]), size)[0])
                self.sieve[shingles % np.uint64(SIEVE)] = True
                for s in shingles.tolist():
                    self.sizes[s].add(size)
        self.bits = {size: np.array(rows) for size, rows in bits.items()}

    def find(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """The best window for every item found: item, first word, end word, similarity."""
        shingles = ngram_hashes(hash_words(words(text)), SHINGLE)
        shared: dict[int, list[int]] = defaultdict(list)
        for at in np.flatnonzero(self.sieve[shingles % np.uint64(SIEVE)]).tolist():
            for size in self.sizes.get(int(shingles[at]), ()):
                shared[size].append(at)
        best: dict[int, tuple[float, int, int]] = {}
        for size, places in shared.items():
            window = min(size, len(shingles))
            if len(places) < self.similarity * size:
                continue
            known = np.zeros(len(shingles) + 1, np.int32)
            known[np.array(places) + 1] = 1
            known = np.cumsum(known)
            starts = np.flatnonzero(known[window:] - known[: len(known) - window] >= self.similarity * size)
            for some in np.array_split(starts, -(-len(starts) // 2_000)) if len(starts) else ():
                for row, k in near_fingerprints(simhashes(shingles, some, window), self.bits[size]):
                    start, item = int(some[row]), self.ids[size][k]
                    alike = weighted_similarity(Counter(shingles[start : start + window].tolist()), self.counts[size][k])
                    if alike >= self.similarity and (alike, -start) > best.get(item, (0.0, 0, 0))[:2]:
                        best[item] = (alike, -start, start + window + SHINGLE - 1)
        return [(item, -start, end, alike) for item, (alike, start, end) in sorted(best.items())]


def contaminated(df: DataFrame, items: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `df` and item found in it: key, item_id, start_word, end_word, similarity.

    `items` has item_id and text.  Items with fewer than five words, or null
    ones, are too common to prove anything and are ignored.  Items are taken in
    passes of about ITEMS_PER_PASS, so that a long list needs no more memory.
    Null and empty texts hold nothing; repeated rows are reported each.
    """
    spark = df.sparkSession
    listed = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    passes = max(1, -(-listed.count() // ITEMS_PER_PASS))
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def one_pass(number: int) -> DataFrame:
        chosen = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        shared = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in chosen.collect()])

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = ItemIndex(shared.value, similarity)
            for batch in batches:
                texts = batch["text"].tolist()
                for start, stop in slices(texts):
                    found = [(k, *hit) for k in range(start, stop) for hit in index.find(texts[k])]
                    out = pd.DataFrame(found, columns=["row", "item_id", "start_word", "end_word", "similarity"])
                    out["key"] = batch["key"].iloc[out.pop("row").astype(int)].array
                    yield out

        kind = source.schema["key"].dataType.simpleString()
        return source.mapInPandas(search, f"key {kind}, item_id long, start_word int, end_word int, similarity double")

    return reduce(DataFrame.unionByName, map(one_pass, range(passes))).withColumnRenamed("key", key)
