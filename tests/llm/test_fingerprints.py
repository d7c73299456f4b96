"""Fingerprints against a plain version, the search against all pairs, and odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from spendlens.llm import fingerprints, queries


def plain_fingerprint(text: str | None) -> int:
    """Every pair's hash votes on 64 bits, by its count up to REPEATS."""
    words = (text or "").lower().split()
    pairs = Counter(zip(words, [*words[1:], None]))
    sums = [0] * 64
    for (first, second), n in pairs.items():
        value = xxhash.xxh64(first.encode(), seed=42).intdigest()
        if second is not None:
            value = xxhash.xxh64(second.encode(), seed=value).intdigest()
        for k in range(64):
            sums[k] += min(n, fingerprints.REPEATS) * (1 if value >> k & 1 else -1)
    return sum(1 << k for k in range(64) if sums[k] > 0)


def prose(seed: int, size: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeé", k=pick.randint(1, 5))) for _ in range(size))


def test_fingerprints_match_a_plain_version(spark):
    texts = [prose(1, 200), prose(2, 7), "one", "Same same SAME same same", " \t\n", "", None, "a b " * 30_000, prose(2, 7)]
    # An extra column whose name an operator might use, and a repeated row.
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(1, texts[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = fingerprints.fingerprints(docs).collect()
    assert sorted((r["doc_id"], r["fingerprint"] % 2**64) for r in found) == sorted((k, plain_fingerprint(t)) for k, t, _ in rows)
    assert fingerprints.fingerprints(docs.where("false")).count() == 0


def test_every_fingerprint_within_the_radius_is_counted(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << k for k in pick.sample(range(64), pick.randint(0, 6))) for b in base for _ in range(8)]
    signed = lambda values: [(v - (v >> 63 << 64),) for v in values]
    corpus = spark.createDataFrame([*signed(near + near[:50]), (None,)], "fingerprint long")
    queries_ = spark.createDataFrame([*signed(base + base[:5]), (None,)], "fingerprint long")
    for radius in (0, 1, 3, 5):
        found = {r["fingerprint"] % 2**64: r["n_within"] for r in fingerprints.count_within(queries_, corpus, radius).collect()}
        assert found == {b: sum((b ^ other).bit_count() <= radius for other in near + near[:50]) for b in base}
    assert fingerprints.count_within(queries_, corpus.where("false")).where("n_within > 0").count() == 0


def test_edited_documents(spark, tmp_path):
    texts = {3: "alpha beta gamma delta epsilon zeta eta theta", 7: "éé", 8: None, 20: "ένα δύο τρία τέσσερα πέντε", 21: "ένα δύο τρία τέσσερα πέντε"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(texts)
    for k, doc_id in enumerate(order):
        text, following = texts[doc_id] or "", texts[order[(k + 1) % len(order)]] or ""
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        row = found.pop(doc_id)
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (int(row["fingerprint"], 16), int(row["edited_fingerprint"], 16)) == (plain_fingerprint(text), plain_fingerprint(edited))
        assert 0 <= row["near_edited"] <= 1 and (row["near_next"] == 1) == (plain_fingerprint(text) == plain_fingerprint(following))
    assert not found


def test_edited_documents_with_odd_ids(spark):
    rows = [(None, "no id at all"), (1, "first text here"), (1, "first text here"), (1, "another text"), (2, "last one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("chars", F.lit("clash"))
    found = sorted((r["doc_id"] or 0, r["edited"]) for r in fingerprints.edited_texts(docs).collect())
    # Among the next document's texts the smallest counts, and the document without an id comes first.
    expected = ["no id at " + "ano", "another t" + "las", "first text h" + "las", "first text h" + "las", "last o" + "no"]
    assert [edited for _, edited in found] == expected
    assert fingerprints.edited_texts(docs.where("false")).count() == 0
