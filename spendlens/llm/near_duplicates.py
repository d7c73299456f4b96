"""Near-duplicate groups by b-bit MinHash.

Every distinct set of word shingles gets 512 minima.  Bands of five make
candidate buckets from the first 125; of each minimum two bits are kept, packed
into bit planes, and counting unequal positions gives a similarity estimate
corrected for chance collisions.  Candidates that pass the estimate are confirmed on the
full sets.

A bucket never expands into all its pairs.  Its members are first compared with
the bucket's first member only, and linked texts become components.  Buckets
that still hold several components are then searched block by block, and only
links that join two components leave a block, so that none is lost and few are
passed on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import hash_words, mix, shingle_set, slices, stored, words

BANDS, ROWS = 25, 5
MINIMA, PLANES = 512, 2
PLANE_WORDS = MINIMA // 64
BLOCK_SHINGLES, BLOCK_MEMBERS = 60_000, 1_000
_RANDOM = np.random.default_rng(20_011)
_FACTORS = _RANDOM.integers(0, 2**63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**63, MINIMA, np.uint64)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima per non-empty set, each under another hash function."""
    values, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), MINIMA), np.uint64)
    for k in range(MINIMA):
        out[:, k] = np.minimum.reduceat(values * _FACTORS[k] + _TERMS[k], starts)
    return mix(out)


def band_buckets(rows: np.ndarray) -> np.ndarray:
    """One bucket number per band: a hash of the band's minima and its position."""
    bands = rows[:, : BANDS * ROWS].reshape(len(rows), BANDS, ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS)).copy()
    for k in range(ROWS):
        out = mix(out) + bands[:, :, k]
    return mix(out).view(np.int64)


def packed_bits(rows: np.ndarray) -> np.ndarray:
    """The low PLANES bits of every minimum, as 64-bit words, one bit plane after the other."""
    planes = [np.packbits((rows >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1) for b in range(PLANES)]
    return np.concatenate(planes, axis=1).view(np.int64)


def estimated_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity estimated from packed bits, corrected for minima that agree by chance."""
    unequal = F.lit(0)
    for word in range(PLANE_WORDS):
        differs = [left[k].bitwiseXOR(right[k]) for k in range(word, PLANES * PLANE_WORDS, PLANE_WORDS)]
        either = differs[0]
        for more in differs[1:]:
            either = either.bitwiseOR(more)
        unequal = unequal + F.bit_count(either)
    chance = 2.0**-PLANES
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def least_estimate(similarity: float) -> float:
    """An estimate that truly similar sets miss less than once in a million times (five standard deviations)."""
    chance = 2.0**-PLANES
    agree = similarity + (1 - similarity) * chance
    return (agree - 5 * (agree * (1 - agree) / MINIMA) ** 0.5 - chance) / (1 - chance)


def sign_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, set_key (equal for equal sets), bits and buckets (null for empty sets)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in slices(texts):
                sets = [shingle_set(hash_words(words(t))) for t in texts[start:stop]]
                filled = [k for k, s in enumerate(sets) if len(s)]
                keys, bits, buckets = ([None] * len(sets) for _ in range(3))
                if filled:
                    rows = minima([sets[k] for k in filled])
                    for k, bit_row, bucket_row in zip(filled, packed_bits(rows), band_buckets(rows), strict=True):
                        keys[k] = hashlib.blake2b(sets[k].tobytes(), digest_size=16).digest()
                        bits[k], buckets[k] = bit_row, bucket_row
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[start:stop].array, "n_shingles": [len(s) for s in sets],
                    "set_key": keys, "bits": pd.Series(bits, dtype=object), "buckets": pd.Series(buckets, dtype=object),
                })

    source = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return source.mapInPandas(sign, "doc_id long, n_shingles long, set_key binary, bits array<long>, buckets array<long>")


def full_sets(df: DataFrame) -> DataFrame:
    """The shingle sets of documents, as doc_id and packed 64-bit hashes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in slices(texts):
                sets = [shingle_set(hash_words(words(t))).tobytes() for t in texts[start:stop]]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:stop], "shingles": sets})

    return df.select("doc_id", "text").mapInPandas(pack, "doc_id long, shingles binary")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                one, other = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.loc[keep, ["a", "b"]]

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInPandas(confirm, "a long, b long")


def joining_links(placed: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members of one bucket that belong to different components.

    `placed` has bucket, doc_id, n_shingles and component; `contents` doc_id,
    bits and shingles.  Large buckets are cut into blocks of about
    BLOCK_SHINGLES, and each pair of blocks is a row of its own.
    """
    open_buckets = placed.groupBy("bucket").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_MEMBERS)).alias("blocks"), (F.min("component") != F.max("component")).alias("open")
    )
    open_buckets = stored(open_buckets.where("open").select("bucket", "blocks"), "open-buckets")
    block = F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")
    members = placed.join(open_buckets, "bucket").select("bucket", "doc_id", "component", "blocks", block).join(contents, "doc_id")
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    blocks = members.withColumn("pair", F.explode(pairs)).groupBy("bucket", "pair").agg(
        F.collect_list(F.struct("doc_id", "component", "block", "bits", "shingles")).alias("members")
    ).where(F.size("members") > 1)
    least = least_estimate(percent / 100)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for pair, held in zip(batch["pair"], batch["members"], strict=True) for link in links_in_block(held, pair["low"] != pair["high"], least, percent)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return blocks.select("pair", "members").mapInPandas(search, "a long, b long")


def links_in_block(members: list[dict], across: bool, least: float, percent: int) -> Iterator[tuple[int, int]]:
    """The links that join components among some documents; `across`: only between two different blocks."""
    part = [m["component"] for m in members]
    if len(set(part)) == 1:
        return
    part, block = np.array(part), np.array([m["block"] for m in members])
    bits = np.array([m["bits"] for m in members], np.int64)
    sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
    size = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    distinct, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    chance = 2.0**-PLANES
    for k in range(len(members) - 1):
        rest = slice(k + 1, None)
        differs = bits[rest] ^ bits[k]
        unequal = np.bitwise_count(differs[:, :PLANE_WORDS] | differs[:, PLANE_WORDS:]).sum(axis=1, dtype=np.int64)
        close = (1 - unequal / MINIMA - chance) / (1 - chance) >= least
        close &= 100 * np.minimum(size[rest], size[k]) >= percent * np.maximum(size[rest], size[k])
        close &= (part[rest] != part[k]) & ((block[rest] != block[k]) | (not across))
        if close.any():
            own = np.zeros(len(distinct), np.int32)
            own[shingle[starts[k] : starts[k] + size[k]]] = 1
            common = np.add.reduceat(own[shingle[starts[k + 1] :]], starts[rest] - starts[k + 1])
            close &= 100 * common >= percent * (size[rest] + size[k] - common)
            for other in np.flatnonzero(close) + k + 1:
                if part[other] != part[k]:
                    part[part == part[other]] = part[k]
                    yield members[k]["doc_id"], members[other]["doc_id"]


def components(links: DataFrame) -> DataFrame:
    """Columns doc_id and component (its smallest doc_id) of every linked document.

    Alternates two steps until nothing changes: larger neighbours, then smaller
    ones, are linked to the smallest neighbour.  Each step is a grouped minimum
    and a join, so a document with very many links is never gathered in one task.
    """
    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = stored(ordered(links), "links")
    seen = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least")), "smallest-neighbour")
        larger = ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        larger = stored(larger, "links")
        least = stored(larger.groupBy("a").agg(F.min("b").alias("least")), "smallest-neighbour")
        moved = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        state = stored(ordered(moved.unionByName(least.select("a", F.col("least").alias("b")))), "links")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return state.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct()
            )
        seen = now


def near_duplicate_groups(df: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (smallest linked doc_id) and kept (it is that document).

    Two texts are linked when 100 * common shingles >= percent * all their
    shingles.  Null texts and texts without words are linked with nothing.  Ids
    should be unique: texts that share one may also share their groups.  A null
    doc_id is linked with nothing, has a null component and is kept.
    """
    docs = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(sign_documents(docs), "signatures")
    usable = signed.where("doc_id is not null and n_shingles > 0")
    classes = usable.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "bits", "buckets")).alias("first"))
    classes = stored(classes.select("set_key", "first.*"), "classes")

    members = classes.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(stored(shared, "buckets"), "bucket"), "bucket-members")
    involved = members.select("doc_id").distinct()
    # Texts are shuffled at any size: which of them are involved can't be bounded, so it is never broadcast.
    sets = stored(full_sets(docs.join(involved.hint("merge"), "doc_id")), "shingle-sets")

    bits = classes.select("doc_id", F.struct(F.col("n_shingles").alias("n"), F.col("bits").alias("words")).alias("bits"))
    smaller, larger = F.least("left_bits.n", "right_bits.n"), F.greatest("left_bits.n", "right_bits.n")
    estimate = estimated_similarity(F.col("left_bits.words"), F.col("right_bits.words"))
    close = (100 * smaller >= percent * larger) & (estimate >= least_estimate(percent / 100))
    pairs = members.where("doc_id != leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    pairs = pairs.join(bits.toDF("a", "left_bits"), "a").join(bits.toDF("b", "right_bits"), "b").where(close).select("a", "b")
    links = stored(confirmed_links(pairs, sets, percent), "confirmed")

    placed = members.select("bucket", "doc_id").join(components(links), "doc_id", "left").join(classes.select("doc_id", "n_shingles"), "doc_id")
    placed = stored(placed.select("bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")), "placed-members")
    between = joining_links(placed, classes.select("doc_id", "bits").join(sets, "doc_id"), percent)
    links = links.unionByName(stored(between, "joining-links"))

    found = stored(components(links), "components")
    firsts = classes.select("set_key", F.col("doc_id").alias("first")).join(found.withColumnRenamed("doc_id", "first"), "first", "left")
    firsts = stored(firsts.select("set_key", F.coalesce("component", "first").alias("component_id")), "class-components")
    grouped = signed.select("doc_id", "n_shingles", "set_key").join(firsts, "set_key", "left")
    return grouped.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
