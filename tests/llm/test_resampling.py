"""Importance resampling against a plain version, and on odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from spendlens.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_features(text: str | None) -> tuple[int, list[str]]:
    """The number of words, and all words and pairs of neighbours."""
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_resample(docs: list[tuple[int, str | None]], target: list[str | None]) -> dict[int, tuple]:
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(map(bucket, plain_features(text)[1]))
    for text in target:
        t.update(map(bucket, plain_features(text)[1]))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    found = {}
    for doc_id, text in docs:
        n_words, features = plain_features(text)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        found[doc_id] = [n_words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    usable = sorted((-row[3], doc_id) for doc_id, row in found.items() if row[0] >= 20)
    for rank, (_, doc_id) in enumerate(usable[: 25 * len(usable) // 100], 1):
        found[doc_id][4] = rank
    return {doc_id: tuple(row[1:]) for doc_id, row in found.items()}


def test_draw_matches_a_plain_version(spark):
    pick = random.Random(3)
    letters = ["a", "B", "é", "Ж", "7", "İ", " ", "-", " ", "  ", "\n", "\0", ".", "_", "~", "😀", "`"]
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 200))) for _ in range(120)] + [None, "", "...", "x" * 100_000, "ab " * 40_000]
    docs = list(enumerate(texts))
    target = [texts[k] for k in range(0, 120, 9)] + [None]
    table = spark.createDataFrame([(k, t, "clash", 1) for k, t in docs], "doc_id long, text string, runs string, rank int").repartition(5)
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"] and {t for _, t in found.dtypes} == {"bigint"}
    rows = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert rows == plain_resample(docs, target) and any(r[3] for r in rows.values())


def test_draw_with_odd_rows(spark):
    schema = "doc_id long, text string"
    text = "word " * 30
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], schema)
    target = spark.createDataFrame([("word word",)], "text string")
    rows = resampling.resample(docs, target, percent=100).collect()
    assert len(rows) == 4 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert resampling.resample(docs, target.where("false")).count() == 4
    assert resampling.resample(docs.where("false"), target).count() == 0
