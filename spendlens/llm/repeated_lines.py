"""Repeated passages, found by winnowing over line hashes, and removed where they come back.

Text is reflowed into lines of LINE words, one starting at every word, so a
passage is found wherever its line breaks fall.  Of each WINDOW consecutive
lines the one with the smallest hash is a fingerprint.  Two texts that share
PASSAGE words in a row therefore share a fingerprint, always.  Each later
occurrence is joined with the first one only, the match is extended word by
word both ways, and stretches of PASSAGE words or more are cut from the later
text.  The first text with a frequent line may lack the words around it that
later ones share, so runs of PASSAGE words that such a match leaves open are
joined with the first occurrence of the whole run.  Together this finds every
repeated run, without pairs of texts inside a group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import hash_words, ngram_hashes, row_key, slices, stored, words

PASSAGE = 50
LINE = 12
WINDOW = PASSAGE - LINE + 1
WORD = re.compile(r"[^\x20\x09-\x0d]+")


def chosen_lines(lines: np.ndarray) -> np.ndarray:
    """For every run of PASSAGE words, the place of its line with the smallest hash; of equal ones the first."""
    place = np.uint64((1 << int(len(lines)).bit_length()) - 1)
    least = (lines & ~place) | np.arange(len(lines), dtype=np.uint64)
    span = 1
    while span < WINDOW:
        step = min(span, WINDOW - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & place).astype(np.int64)


def fingerprints(hashes: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of several texts, given their word hashes in a row and how many words each has.

    Returns the line hashes and their places in the row.  Texts shorter than a passage have none.
    """
    if len(hashes) < PASSAGE:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    lines = ngram_hashes(hashes, LINE)
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = chosen_lines(lines)[text[: len(hashes) - PASSAGE + 1] == text[PASSAGE - 1 :]]
    at = at[np.diff(at, prepend=-1) != 0]
    return lines[at], at


def keyed(docs: DataFrame) -> DataFrame:
    """Rows as row_key, doc_id and text.  Exact repeats of a row share the key and count as one document."""
    return docs.select(row_key("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")


def fingerprint_documents(rows: DataFrame) -> DataFrame:
    """The fingerprints of every text: fingerprint, doc_id, row_key and word position."""

    def winnow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, stop in slices(texts):
                found = [words(t) for t in texts[start:stop]]
                sizes = [len(w) for w in found]
                hashes, at = fingerprints(hash_words([w for each in found for w in each]), sizes)
                ends = np.cumsum(sizes)
                row = np.searchsorted(ends, at, side="right")
                some = batch.iloc[start:stop].iloc[row]
                yield pd.DataFrame({
                    "fingerprint": hashes.view(np.int64), "doc_id": some["doc_id"].array, "row_key": some["row_key"].array,
                    "at": at - (ends - sizes)[row],
                })

    return rows.mapInPandas(winnow, "fingerprint long, doc_id long, row_key long, at int")


def shortened(hashes: np.ndarray) -> np.ndarray:
    """16 bits of each word's hash, enough to compare texts that share a fingerprint word by word."""
    return (hashes >> np.uint64(48)).astype(np.uint16)


def surroundings(requests: DataFrame) -> DataFrame:
    """For each requested position of a text, the word hashes before it (nearest first) and from it on."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, places in zip(batch["row_key"], batch["text"], batch["places"], strict=True):
                hashes = shortened(hash_words(words(text)))
                out += [
                    (key, p, hashes[max(0, p - PASSAGE) : p][::-1].tobytes(), hashes[p : p + LINE + PASSAGE].tobytes())
                    for p in places.tolist()
                ]
            yield pd.DataFrame(out, columns=["first_key", "first_at", "before", "after"])

    return requests.mapInPandas(cut, "first_key long, first_at int, before binary, after binary")


def agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading values two arrays share."""
    size = min(len(one), len(other))
    differs = np.flatnonzero(one[:size] != other[:size])
    return int(differs[0]) if len(differs) else size


def joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def repeated_stretches(hashes: np.ndarray, matches: list) -> list[tuple[int, int]]:
    """Word ranges of a text that its matches cover: extended both ways, and long enough."""
    short, found = shortened(hashes), []
    for match in matches:
        if match["near"]:
            continue
        at = match["at"]
        start = at - agreeing(short[max(0, at - PASSAGE) : at][::-1], np.frombuffer(match["before"], np.uint16))
        end = at + agreeing(short[at:], np.frombuffer(match["after"], np.uint16))
        if end - start >= PASSAGE:
            found.append((start, end))
    return found


def open_runs(hashes: np.ndarray, matches: list, stretches: list[tuple[int, int]]) -> np.ndarray:
    """First words of the runs whose fingerprint has a match, but which lie whole in none of the stretches.

    A line that occurs just twice was compared with its only other place already.
    """
    is_open = np.isin(chosen_lines(ngram_hashes(hashes, LINE)), [m["at"] for m in matches if m["frequent"]])
    for start, end in stretches:
        is_open[start : end - PASSAGE + 1] = False
    return np.flatnonzero(is_open)


def repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows with a passage that an earlier text has too: row_key, doc_id and `cuts`, ranges of code points.

    Earlier means a smaller doc_id (null first), or further up in the same text,
    by PASSAGE words at least.  What is cut are all runs of PASSAGE words that
    occurred earlier, also where they were cut there.  Null and short texts have no cuts.
    """
    rows = keyed(df.select(F.col(key).alias("doc_id"), F.col(text).alias("text")))
    found = stored(fingerprint_documents(rows), "fingerprints")
    first = found.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "row_key", "at")).alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").select("fingerprint", F.col("first.row_key").alias("first_key"), F.col("first.at").alias("first_at"), (F.col("n") > 2).alias("frequent")), "first-fingerprints")
    other = (F.col("row_key") != F.col("first_key")) | (F.col("at") != F.col("first_at"))
    matches = stored(found.join(first, "fingerprint").where(other).select("row_key", "at", "first_key", "first_at", "frequent").distinct(), "matches")

    wanted = matches.select("row_key").union(matches.select("first_key")).distinct()
    texts = stored(rows.join(wanted, "row_key").dropDuplicates(["row_key"]), "texts-with-matches")
    places = matches.groupBy(F.col("first_key").alias("row_key")).agg(F.collect_set("first_at").alias("places"))
    around = stored(surroundings(texts.join(places, "row_key").select("row_key", "text", "places")), "surroundings")
    # Copies in one text that overlap are no repeats of each other, but their runs may come back later.
    near = (F.col("row_key") == F.col("first_key")) & (F.col("at") - F.col("first_at") < PASSAGE)
    extended = matches.join(around, ["first_key", "first_at"]).groupBy("row_key").agg(
        F.collect_list(F.struct("at", "before", "after", "frequent", near.alias("near"))).alias("matches")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, matches in zip(batch["text"], batch["matches"], strict=True):
                hashes = hash_words(words(text))
                stretches = repeated_stretches(hashes, matches)
                at = open_runs(hashes, matches, stretches)
                places = np.array([m.start() for m in WORD.finditer(text)] + [len(text)], np.int32)
                cuts = [{"start": places[a], "end": places[b]} for a, b in joined(stretches)]
                out.append((cuts, ngram_hashes(hashes, PASSAGE)[at].view(np.int64), at.astype(np.int32), places[at], places[at + PASSAGE]))
            yield pd.concat([batch[["row_key", "doc_id"]], pd.DataFrame(out, columns=["cuts", "run", "at", "start", "end"])], axis=1)

    source = texts.join(extended, "row_key").select("row_key", "doc_id", "text", "matches")
    compared = stored(source.mapInPandas(
        compare, "row_key long, doc_id long, cuts array<struct<start:int,end:int>>, run array<long>, at array<int>, start array<int>, end array<int>"
    ), "compared")
    runs = compared.select("row_key", "doc_id", F.inline(F.arrays_zip("run", "at", "start", "end")))
    first_runs = runs.groupBy("run").agg(F.min(F.struct("doc_id", "row_key", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = (F.col("row_key") != F.col("first.row_key")) | (F.col("at") - F.col("first.at") >= PASSAGE)
    again = runs.join(first_runs, "run").where(later).select("row_key", "doc_id", F.struct("start", "end").alias("cut"))
    cuts = compared.select("row_key", "doc_id", F.explode("cuts").alias("cut")).union(again)

    def join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = [joined([(c["start"], c["end"]) for c in each]) for each in batch["cuts"]]
            yield batch.assign(cuts=[[{"start": a, "end": b} for a, b in each] for each in cuts])

    return cuts.groupBy("row_key", "doc_id").agg(F.collect_list("cut").alias("cuts")).mapInPandas(
        join_up, "row_key long, doc_id long, cuts array<struct<start:int,end:int>>"
    )


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns with repeated passages cut from the text; texts of which nothing is left go.

    Rows that had no words to begin with stay as they are.
    """
    cuts = stored(repeated_passages(df, key, text).select(F.col("row_key").alias("__key"), F.col("cuts").alias("__cuts")), "cuts")
    starts = F.concat(F.array(F.lit(0)), F.transform("__cuts", lambda c: c["end"]))
    ends = F.concat(F.transform("__cuts", lambda c: c["start"]), F.array(F.length(text)))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(F.col(text), a + 1, b - a))
    same_row = row_key(key, text) == F.col("__key")
    rest = F.when(F.col("__cuts").isNull(), F.col(text)).otherwise(F.array_join(kept, ""))
    shorter = df.join(cuts, same_row, "left").withColumn(text, rest)
    return shorter.where(F.col("__cuts").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0d]")).select(*df.columns)
