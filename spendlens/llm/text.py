"""Shared text helpers: words, word hashes, shingles, bounded slices of rows, learning folds."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import checkpoint_root

SHINGLE = 5
SLICE_CHARS = 2_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table below a tables folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo the number of folds (null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def row_key(*columns: str) -> Column:
    """A 64-bit key for a row by its values; exact repeats share it, and it is never null."""
    return F.xxhash64(*columns)


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8 bytes; null counts as empty."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def hash_words(found: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process."""
    if not found:
        return np.empty(0, np.uint64)
    array = np.empty(len(found), dtype=object)
    array[:] = found
    return pd.util.hash_array(array, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on the whole input."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> np.uint64(32))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` consecutive words; empty when there are fewer words.

    Runs are put together from runs of half their length, so long ones cost little more than short ones.
    """
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    if size == 1:
        return mix(hashes)
    first = size - size // 2
    left = ngram_hashes(hashes, first)
    right = left if first == size // 2 else ngram_hashes(hashes, size // 2)
    count = len(hashes) - size + 1
    return mix(left[:count] * _MIX + right[first : first + count])


def shingle_set(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingles of a document; with fewer words than `size`, the whole sequence is one."""
    if 0 < len(hashes) < size:
        return ngram_hashes(hashes, len(hashes))
    return np.unique(ngram_hashes(hashes, size))


def slices(texts: list[str | None], most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together stay near `most` characters, so that memory doesn't follow batch size."""
    start, held = 0, 0
    for row, text in enumerate(texts):
        held += len(text) if text else 0
        if held >= most:
            yield start, row + 1
            start, held = row + 1, 0
    if start < len(texts):
        yield start, len(texts)


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write a frame as a new table in the shared checkpoint folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it,
    so Spark may remove the shuffle files of the write as soon as it ends.

    Writers and readers hold up to a whole row group in memory.  With `large_rows`, for rows
    of some megabytes each, every row is a group of its own.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        options = {"parquet.block.row.count.limit": 1} if large_rows else {}
        df.write.options(compression="zstd", **options).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
