"""Drawing documents that resemble a target collection, by hashed word runs.

Importance resampling compares how often hashed n-grams occur in all documents and
in a target collection.  A document's weight is the mean log ratio over its
n-grams; noise that depends on its id alone makes taking the highest scores a draw
without replacement in proportion to the weights.

N-grams come from one regular expression for each size.  Once every run of
separators is a single space, overlapped matches between two spaces are the
n-grams as they stand in the text, so their bytes go straight into the checksum
that picks their bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import slices, stored
from spendlens.operators.sequence import POS, SEG, with_global_position

BUCKETS = 10_000
RUN = 2
LEAST_WORDS = 20
PERCENT = 25
# ASCII letters (in lower case) and digits are kept, as are all bytes of other characters; the rest separates words.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_GAPS = regex.compile(rb"  +")


def spaced_words(text: str | None) -> bytes:
    """The words of a text as UTF-8, each between two single spaces; a single space where there are none."""
    return _GAPS.sub(b" ", b" " + text.encode("utf-8", "replace").translate(_PLAIN) + b" ") if text else b" "


class RunScanner:
    """Finds all runs of 1 to `longest` words and their buckets."""

    def __init__(self, longest: int, buckets: int):
        self.patterns = [regex.compile(rb" ([^ ]++(?: [^ ]++){%d})(?= )" % more) for more in range(longest)]
        self.buckets, self.kind = buckets, np.min_scalar_type(buckets - 1)

    def scan(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every run."""
        words = spaced_words(text)
        sums = [crc32(run[1]) for pattern in self.patterns for run in pattern.finditer(words, overlapped=True)]
        return words.count(b" ") - 1, (np.array(sums, np.uint32) % self.buckets).astype(self.kind)


def hashed_runs(df: DataFrame, keep: tuple[str, ...], text: str, longest: int, buckets: int) -> DataFrame:
    """The kept columns, n_words, n_features and runs (the packed bucket numbers) of every row."""
    source = df.select(*keep, df[text].alias("__text"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = RunScanner(longest, buckets)
        for batch in batches:
            texts = batch.pop("__text").tolist()
            for start, stop in slices(texts):
                found = [scanner.scan(t) for t in texts[start:stop]]
                yield batch.iloc[start:stop].assign(
                    n_words=[n for n, _ in found], n_features=[len(runs) for _, runs in found], runs=[runs.tobytes() for _, runs in found]
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "__text")
    return source.mapInPandas(scan, f"{', '.join([schema] * bool(schema) + ['n_words long', 'n_features long', 'runs binary'])}")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket; every task sends one row for each bucket at most."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch["runs"]:
                counts += np.bincount(np.frombuffer(runs, kind), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = np.zeros(buckets, np.int64)
    for row in hashed.select("runs").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in all documents."""
    size = len(raw)
    all_raw, all_target = float(raw.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_raw / ((s + 1.0) * all_target))) for s, t in zip(raw.tolist(), target.tolist())])


def resample(
    df: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = 7,
    longest: int = RUN, buckets: int = BUCKETS, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """A row for each row: key, n_features, weight, score and rank, all long.

    Of the rows with `least_words` words or more, `percent` percent are drawn: those with the highest scores, ties
    to the smaller key.  Their rank counts from 1, that of all others is null.  Null and blank texts have no
    features and weight 0.  Rows that repeat a key share its noise; a null key is hashed as an empty text and comes
    first in a tie.  An empty target makes rare n-grams weigh more, as nothing else is known.
    """
    hashed = stored(hashed_runs(df, (key,), text, longest, buckets), "hashed-runs")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_runs(target, (), text, longest, buckets), buckets))
    kind = np.min_scalar_type(buckets - 1)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (np.frombuffer(runs, kind) for runs in batch.pop("runs"))
            yield batch.assign(weight=[int(gains[runs].sum()) // len(runs) if len(runs) else 0 for runs in found])

    weighed = hashed.mapInPandas(weigh, f"`{key}` {hashed.schema[key].dataType.simpleString()}, n_words long, n_features long, weight long")
    noise = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 2**32)))
    usable = F.col("n_words") >= least_words
    scored = weighed.select(key, "n_features", "weight", (F.col("weight") + noise).alias("score"), usable.alias("__usable"))
    placed = with_global_position(scored, [F.desc("__usable"), F.desc("score"), F.asc(key)])
    drawn = placed.where("__usable").count() * percent // 100
    rank = F.when(F.col("__usable") & (F.col(POS) < drawn), F.col(POS) + 1)
    return placed.withColumn("rank", rank).drop("__usable", POS, SEG)
