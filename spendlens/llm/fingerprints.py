"""Document fingerprints by SimHash, and a search for those within a few bits, all in DataFrame functions.

Every pair of neighbouring words votes on 64 bits with the bits of its hash; the
signs of the sums are the fingerprint, so texts with much in common differ in few
bits.  A pair's weight is its count, up to REPEATS, which keeps phrases that a text
repeats from drowning the rest.

For the search, fingerprints are cut into blocks.  Two that differ in `radius` bits
at most agree in all blocks but `radius`, so a table for each choice of agreeing
blocks, keyed by their bits, finds every one of them.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import stored
from spendlens.operators.sequence import POS, with_global_position

BITS = 64
RADIUS = 3
# Three of six blocks are 32 bits, which keeps buckets small for billions of fingerprints.
BLOCKS = 6
REPEATS = 2
# A sum over whole texts holds the counters of two bits, 32 bits apart.
LANES = 32
LANE = (1 << 32) + 1
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def term_hashes(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words and of the last word alone, each REPEATS times at most."""
    words = F.array_remove(F.split(F.lower(text), WHITE_SPACE), "")
    # A lambda's variable is worked out once, however often it is used.
    pairs = F.transform(F.array(words), lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.xxhash64(a, b)))
    before = F.array_repeat(F.lit(None).cast("long"), REPEATS)
    # Once sorted, a hash that equals the one REPEATS places before it has had all its votes.
    counted = F.transform(F.transform(pairs, lambda p: F.sort_array(p)), lambda s: F.zip_with(s, F.concat(before, s), lambda a, b: F.when(a == b, None).otherwise(a)))
    return F.array_compact(counted[0])


def fingerprints(df: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """A row for each row: the kept columns, text_key (a hash of the text) and fingerprint.

    Equal texts have equal fingerprints.  Null, empty and blank texts have 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    source = df.select(*keep, F.xxhash64(whole).alias("text_key"), whole.alias("__text"))
    terms = source.select(*keep, "text_key", F.posexplode_outer(term_hashes(F.col("__text"))).alias("__at", "__term"))
    # Rows that repeat are summed up together: their signs are the same, and they are told apart again by their number.
    lanes = [F.sum(F.shiftrightunsigned("__term", k).bitwiseAND(F.lit(LANE))).alias(f"__{k}") for k in range(LANES)]
    rows = F.sum((F.coalesce("__at", F.lit(0)) == 0).cast("int")).cast("int").alias("__rows")
    sums = terms.groupBy(*keep, "text_key").agg(F.count("__term").alias("__votes"), rows, *lanes)
    bits = F.lit(0).cast("long")
    for k in range(BITS):
        lane = F.col(f"__{k % LANES}")
        count = F.shiftrightunsigned(lane, 32) if k >= LANES else lane.bitwiseAND(F.lit((1 << 32) - 1))
        bits = bits.bitwiseOR(F.when(2 * count > F.col("__votes"), F.lit((1 << k) - (1 << 64) * (k == 63))).otherwise(F.lit(0)))
    signed = sums.select(*keep, "text_key", bits.alias("fingerprint"), "__rows")
    return signed.withColumn("__rows", F.explode(F.array_repeat(F.lit(0), F.col("__rows")))).drop("__rows")


def unequal_bits(left: Column, right: Column) -> Column:
    """The Hamming distance of two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def likeness(left: Column, right: Column) -> Column:
    """How much two texts have in common by their fingerprints: 1 for equal ones, 0 for unrelated ones.

    The share of unequal bits estimates the angle between the texts' weighted terms; this is its cosine.
    """
    return F.greatest(F.cos(unequal_bits(left, right) * (math.pi / BITS)), F.lit(0.0))


def block_masks(radius: int, blocks: int = BLOCKS) -> list[int]:
    """Bit masks, one for each choice of blocks that two fingerprints within `radius` bits may agree in."""
    cuts = [BITS * b // blocks for b in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def count_within(queries: DataFrame, corpus: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For every distinct fingerprint in `queries`: n_within, the rows of `corpus` within `radius` bits of it.

    Both have a column fingerprint; nulls take no part.  Equal fingerprints are searched for and compared once,
    so groups of copies cost no more than one text.
    """
    wanted = stored(queries.select("fingerprint").where("fingerprint is not null").distinct(), "wanted-fingerprints")
    known = corpus.where("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("rows"))
    known = stored(known, "known-fingerprints")
    masks = [m - (1 << 64) * (m >> 63) for m in block_masks(radius)]
    keys = lambda name: F.explode(F.array(*(
        F.struct(F.lit(t).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("bits")) for t, m in enumerate(masks)))).alias("key")
    left = wanted.select(F.col("fingerprint").alias("one"), keys("fingerprint")).select("one", "key.*")
    right = known.select(F.col("fingerprint").alias("other"), "rows", keys("fingerprint")).select("other", "rows", "key.*")
    found = left.join(right, ["table", "bits"]).where(unequal_bits(F.col("one"), F.col("other")) <= radius)
    # Two fingerprints may agree in several tables; only the first of them counts.
    agreed = [F.when(F.col("one").bitwiseXOR(F.col("other")).bitwiseAND(F.lit(m)) == 0, F.lit(t)) for t, m in enumerate(masks)]
    found = found.where(F.col("table") == F.coalesce(*agreed)).groupBy("one").agg(F.sum("rows").alias("n_within"))
    return wanted.join(found.withColumnRenamed("one", "fingerprint"), "fingerprint", "left").fillna(0, ["n_within"])


def edited_texts(df: DataFrame) -> DataFrame:
    """Texts whose last quarter is replaced by the beginning of the next document's, by ascending doc_id.

    Columns: doc_id, text (null: empty), edited, next_id and next_key (the hash of the next text).  The first document
    follows the last.  A null doc_id comes first.  Rows that share a doc_id have the same next document; where
    that has several texts, the smallest counts.
    """
    docs = df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    placed = with_global_position(docs.groupBy("doc_id").agg(F.max(quarter).alias("chars")), ["doc_id"])
    last = placed.agg(F.max(POS)).first()[0]
    follows = F.when(F.col(POS) == last, 0).otherwise(F.col(POS) + 1)
    asked = placed.select(follows.alias(POS), F.col("doc_id").alias("before"), "chars")
    asked = stored(placed.select(POS, F.col("doc_id").alias("next_id")).join(asked, POS).drop(POS), "next-documents")
    head = F.min(F.struct(F.left("text", F.col("chars")).alias("head"), F.xxhash64("text").alias("next_key"))).alias("next")
    heads = docs.join(asked, F.col("doc_id").eqNullSafe(F.col("next_id"))).groupBy("before", "next_id").agg(head)
    both = docs.join(heads, F.col("doc_id").eqNullSafe(F.col("before")))
    edited = F.concat(F.left("text", F.length("text") - quarter), F.left("next.head", quarter))
    return both.select("doc_id", "text", edited.alias("edited"), "next_id", "next.next_key")
