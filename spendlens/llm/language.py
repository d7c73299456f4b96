"""Language identification by cross-parsing.

For every language, a suffix automaton holds all substrings of some labelled
text.  A new text is cut greedily into the longest phrases each automaton
knows; the language that needs the fewest phrases for the text's length is the
prediction.  Many texts advance in step, one letter at a time, as rows of a
numpy array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.text import slices

# The learning sample's bounds: documents per language, letters from each, and letters per language.
SAMPLE_DOCUMENTS = 200
DOCUMENT_LETTERS = 1_000
SAMPLE_LETTERS = 30_000
# Texts are parsed in stretches of this many letters, so that a long one advances as many rows at once.
STRETCH = 512
UNDETERMINED = "und"


class LetterCodes:
    """Maps code points to small codes: 0 for runs of non-letters, 1 for letters never seen in learning."""

    def __init__(self, texts: list[str]):
        letters = sorted({c for t in texts for c in t.lower() if c.isalpha()})
        self.size = len(letters) + 2
        self.table = np.zeros(0x110000, np.uint16)
        for c in range(0x110000):
            if chr(c).isalpha():
                self.table[c] = 1
        for code, c in enumerate(letters, start=2):
            for form in (c, c.upper()):
                if len(form) == 1:
                    self.table[ord(form)] = code

    def encode(self, text: str) -> np.ndarray:
        """Codes of a text, each run of non-letters counting once."""
        codes = self.table[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0
        return codes[keep]


def suffix_automaton(codes: np.ndarray, letters: int) -> np.ndarray:
    """Transition table (states by letters) of the automaton that accepts every substring; -1 means none."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes.tolist():
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in following[at]:
            following[at][c] = new
            at = link[at]
        if at >= 0:
            target = following[at][c]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and following[at].get(c) == target:
                    following[at][c] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    table = np.full((len(following), letters), -1, np.int32)
    for state, steps in enumerate(following):
        for c, to in steps.items():
            table[state, c] = to
    return table


class CrossParser:
    """The automata of all languages, and the phrase counts of texts under each."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.codes = LetterCodes(list(samples.values()))
        self.tables = [suffix_automaton(self.codes.encode(samples[x]), self.codes.size) for x in self.languages]

    def phrases(self, stretches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases per language and stretch; rows of `stretches` are sorted by length, longest first."""
        out = np.zeros((len(self.tables), len(lengths)), np.int64)
        running = np.searchsorted(-lengths, -np.arange(stretches.shape[1]), side="left")
        columns = np.ascontiguousarray(stretches.T).astype(np.int64)
        for k, table in enumerate(self.tables):
            flat, first, letters = table.ravel(), np.maximum(table[0], 0), table.shape[1]
            state, count = np.zeros(len(lengths), np.int64), np.ones(len(lengths), np.int64)
            for column, rows in zip(columns, running, strict=True):
                letter = column[:rows]
                step = flat[state[:rows] * letters + letter]
                ended = step < 0
                count[:rows] += ended
                state[:rows] = np.where(ended, first[letter], step)
            out[k] = count
        return out

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and score (0 to 1) of every text; `und` and 0 without a letter."""
        encoded = [self.codes.encode(t) if t else np.empty(0, np.uint16) for t in texts]
        known = [bool(len(c)) and bool(c.any()) for c in encoded]
        parts = [(row, c[at : at + STRETCH]) for row, c in enumerate(encoded) if known[row] for at in range(0, len(c), STRETCH)]
        if not parts:
            return [(UNDETERMINED, 0.0)] * len(texts)
        parts.sort(key=lambda part: -len(part[1]))
        lengths = np.array([len(c) for _, c in parts])
        stretches = np.zeros((len(parts), lengths[0]), np.uint16)
        for k, (_, c) in enumerate(parts):
            stretches[k, : len(c)] = c
        needed = np.zeros((len(self.languages), len(texts)))
        for k, counts in enumerate(self.phrases(stretches, lengths)):
            needed[k] = np.bincount([row for row, _ in parts], counts, len(texts))
        # Fewer phrases win; the score is the winner's share when each language weighs exp(-phrases beyond the best's).
        excess = np.minimum(needed - needed.min(axis=0), 700)
        share = 1 / np.exp(-excess).sum(axis=0)
        best = needed.argmin(axis=0)
        return [(self.languages[b], float(s)) if k else (UNDETERMINED, 0.0) for b, s, k in zip(best, share, known, strict=True)]


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, str]:
    """A bounded sample of text per language from rows with a label.

    Takes the SAMPLE_DOCUMENTS distinct texts of each language whose hash comes
    first, DOCUMENT_LETTERS from each, up to SAMPLE_LETTERS together.  Rows with
    a null label or text, or without a letter, teach nothing.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    usable = usable.select(F.col(lang).alias("lang"), F.xxhash64(text, lang).alias("pick"), F.left(text, F.lit(DOCUMENT_LETTERS)).alias("part"))
    order = Window.partitionBy("lang").orderBy("pick")
    picked = usable.select("lang", "pick").distinct().withColumn("rank", F.row_number().over(order))
    picked = picked.where(F.col("rank") <= SAMPLE_DOCUMENTS).select("lang", "pick")
    rows = usable.join(F.broadcast(picked), ["lang", "pick"]).groupBy("lang", "pick").agg(F.min("part").alias("part")).collect()
    samples: dict[str, str] = {}
    for row in sorted(rows):
        samples[row["lang"]] = (samples.get(row["lang"], "") + " " + row["part"])[:SAMPLE_LETTERS]
    return samples


_PARSERS: dict[int, CrossParser] = {}


def parser_for(samples: dict[str, str]) -> CrossParser:
    """One parser per set of samples and process, shared by the tasks that run there."""
    key = hash(tuple(sorted(samples.items())))
    if key not in _PARSERS:
        _PARSERS.clear()
        _PARSERS[key] = CrossParser(samples)
    return _PARSERS[key]


def predict_languages(df: DataFrame, samples: dict[str, str], text: str = "text", keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns, `lang_pred` and `score` for every row.

    Null and empty texts, and texts without a letter, get `und` and 0.  An equal
    number of phrases goes to the first language by name.  Without any learned
    language every text gets `und`.
    """
    source = df.select(*keep, df[text].alias("__text"))
    shared = df.sparkSession.sparkContext.broadcast(samples)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parser = parser_for(shared.value) if shared.value else None
        for batch in batches:
            texts = batch.pop("__text").tolist()
            for start, stop in slices(texts):
                out = batch.iloc[start:stop].copy()
                found = parser.predict(texts[start:stop]) if parser else [(UNDETERMINED, 0.0)] * (stop - start)
                out["lang_pred"], out["score"] = [x for x, _ in found], [x for _, x in found]
                yield out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "__text")
    return source.mapInPandas(predict, f"{schema}, lang_pred string, score double")
