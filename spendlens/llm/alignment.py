"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both token sequences of a text cover the same bytes.  Where tokens of both end
together, a group ends; tokens whose bytes overlap are linked.  Nearly all groups of
one token each hold the same bytes, and an array that maps every A id to the B id
with its bytes tells them at once.  Those links are counted in vectors as long as the
vocabulary.  Only the other pairs of ids are shuffled.

Texts are aligned in chunks of a few megabytes.  A chunk asks once for the document
count of each irregular pair that it holds, so what is shuffled follows distinct pairs
and not tokens.  Chunks are stored before the counts are known, which saves tokenising
the texts again.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.backoff_model import first_row, gathered, one_row
from spendlens.llm.bpe import codec_for
from spendlens.llm.text import stored

CHUNK_BYTES = 4_000_000
# About as many pairs are counted in one group.
GROUP_PAIRS = 4_000_000
# A space with other white space beside it belongs to a longer run, which can be one token.
WORD_BREAK = re.compile(r" (?=\S)(?<=\S )")


class Aligner:
    """Two tokenizers: byte-level BPE (A, its JSON text) and pieces with a leading space (B, its model file)."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        # Without added tokens, their strings inside texts are plain text.
        self.codec = codec_for(json.dumps(json.loads(tokenizer_json) | {"added_tokens": []}))
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.size_a, self.size_b = len(self.codec.lengths), self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(self.size_b)]
        single = [self.pieces.is_byte(i) for i in range(self.size_b)]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if byte else n.replace("▁", " ").encode() for n, byte in zip(names, single)]
        self.lengths_b = np.array([len(b) for b in self.bytes_b], np.int64)
        # Ordinary pieces win over single-byte ones with the same bytes, as they do in texts.
        by_bytes = {self.bytes_b[i]: i for i in sorted(range(self.size_b), key=lambda i: not single[i])}
        blob, starts = self.codec.blob.tobytes(), self.codec.offsets.tolist()
        self.same = np.array([by_bytes.get(blob[s : s + n], -1) if n else -1 for s, n in zip(starts, self.codec.lengths.tolist())], np.int64)
        # Where no piece goes on with a space, no token of B reaches beyond its word.
        self.by_words = not any(re.search("[^▁]▁", n) for n in names)
        # An id as text with the character that follows it: a comma, or what ends its side of a group.
        self.text_a = np.array([f"{i}{end}" for i in range(self.size_a) for end in ",|"], object)
        self.text_b = np.array([f"{i}{end}" for i in range(self.size_b) for end in ",;"], object)

    def split(self, text: str) -> list[str]:
        """Parts of a text with a single space between them, which both tokenizers treat alike wherever they stand."""
        return WORD_BREAK.split(text) if self.by_words else [text]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of both tokenizers for words with a space before each, and which word each id belongs to.

        Words where either one's tokens don't have the word's own bytes are left out.
        """
        spelled, known = [" " + w for w in words], self.codec.pieces
        joined, b = [known.get(s) or self.codec.encode_joined(s) for s in spelled], self.pieces.encode(words, num_threads=1)
        a = np.fromstring(",".join(joined), np.int64, sep=",")
        word_a = np.repeat(np.arange(len(words)), [j.count(",") + 1 for j in joined])
        word_b = np.repeat(np.arange(len(words)), [len(ids) for ids in b])
        b = np.fromiter(chain.from_iterable(b), np.int64, len(word_b))
        own, whole = pa.array(spelled, pa.string()), np.ones(len(words), bool)
        sizes, own = pc.binary_length(own).to_numpy().astype(np.int64), np.frombuffer("".join(spelled).encode(), np.uint8)
        for found, lengths, word in ((self.codec.decode_bytes(a), self.codec.lengths[a], word_a), (b"".join(map(self.bytes_b.__getitem__, b.tolist())), self.lengths_b[b], word_b)):
            reach = np.bincount(word, weights=lengths, minlength=len(words)).astype(np.int64)
            # Words of the right length have their bytes at the same places on both sides, once all others are taken out.
            fits = reach == sizes
            differ = np.frombuffer(found, np.uint8)[np.repeat(fits, reach)] != own[np.repeat(fits, sizes)]
            whole &= fits
            whole[np.repeat(np.flatnonzero(fits), sizes[fits])[differ]] = False
        return a[whole[word_a]], word_a[whole[word_a]], b[whole[word_b]], word_b[whole[word_b]]

    def align(self, texts: list[str | None]) -> dict[str, np.ndarray | pa.Array]:
        """Everything about some texts but the corpus counts.

        n_a, n_b, n_groups, n_links and groups_sha256 have an entry for each text.  same_* list the distinct links of
        each text between tokens of the same bytes (its place, the A id, how often); odd_* list the others, where the
        pair is a place in `pairs`, the distinct pairs as A id * size of B + B id.

        Each distinct word is tokenised and aligned once; texts then put theirs together.
        """
        split = [self.split(t) if t else [] for t in texts]
        coded = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        word, text = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), [len(s) for s in split])
        count = len(coded.dictionary)
        a, word_a, b, word_b = self.encode(coded.dictionary.to_pylist())
        n_a, n_b = np.bincount(word_a, minlength=count), np.bincount(word_b, minlength=count)
        # A text has no tokens at all where one of its words has none.
        full = np.bincount(text[n_a[word] == 0], minlength=len(texts)) == 0
        word, text = word[full[text]], text[full[text]]
        # Both sides have the same bytes, so ends can be counted over all words at once.
        ends_a, ends_b = np.cumsum(self.codec.lengths[a]), np.cumsum(self.lengths_b[b])
        is_end_a, is_end_b = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 0), bool)
        is_end_a[ends_a], is_end_b[ends_b] = True, True
        last_a, last_b = is_end_b[ends_a], is_end_a[ends_b]
        # In the written groups, a token comes after all tokens of earlier groups, B after A.
        groups_a, groups_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        parts = np.empty(len(a) + len(b), object)
        parts[np.arange(len(a)) + np.concatenate([[0], np.flatnonzero(last_b) + 1])[groups_a]] = self.text_a[2 * a + last_a]
        parts[np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[groups_b]] = self.text_b[2 * b + last_b]
        reach, pieces = np.cumsum(n_a + n_b).tolist(), parts.tolist()
        written = ["".join(pieces[start:end]) for start, end in zip([0, *reach], reach)]
        reach, words = np.cumsum(np.bincount(text, minlength=len(texts))).tolist(), word.tolist()
        groups = ("".join(map(written.__getitem__, words[start:end]))[:-1] for start, end in zip([0, *reach], reach))
        digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
        # Between two neighbouring ends, of either side, lies the overlap of exactly one pair of tokens.
        ends = np.flatnonzero(is_end_a | is_end_b)
        left, right = (np.cumsum(is_end[ends]) - is_end[ends] for is_end in (is_end_a, is_end_b))
        linked, left, right = word_a[left], a[left], b[right]
        each = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(word_a[last_a], minlength=count), "n_links": np.bincount(linked, minlength=count)}
        out = {c: np.bincount(text, weights=n[word], minlength=len(texts)).astype(np.int64) for c, n in each.items()}
        same = self.same[left] == right
        at, link = in_words(word, linked[same], count)
        links, times = np.unique(text[at] * self.size_a + left[same][link], return_counts=True)
        out |= {"same_text": links // self.size_a, "same_id": links % self.size_a, "same_times": times}
        at, link = in_words(word, linked[~same], count)
        pairs, place = np.unique((left[~same] * self.size_b + right[~same])[link], return_inverse=True)
        links, times = np.unique(text[at] * len(pairs) + place, return_counts=True)
        out |= {"odd_text": links // max(len(pairs), 1), "odd_pair": links % max(len(pairs), 1), "odd_times": times, "pairs": pairs}
        return out | {"groups_sha256": pa.array(digests, pa.string())}


def in_words(word: np.ndarray, linked: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All links of a sequence of words: the place in the sequence and the link's place in `linked`, each link's word in order."""
    links = np.bincount(linked, minlength=count)
    first, size = (np.cumsum(links) - links)[word], links[word]
    at = np.repeat(np.arange(len(word)), size)
    return at, np.arange(len(at)) + (first - np.cumsum(size) + size)[at]


_ALIGNERS: dict[bytes, Aligner] = {}


def aligner_for(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """One aligner for each pair of tokenizers and process."""
    key = hashlib.sha256(tokenizer_json.encode() + piece_model).digest()
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(tokenizer_json, piece_model)
    return _ALIGNERS[key]


def piece_model(path: str | None = None) -> bytes:
    """A piece model's file; the default file lies in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


PER_TEXT = ("n_a", "n_b", "n_groups", "n_links")
LINKS = ("same_text", "same_id", "same_times", "odd_text", "odd_pair", "odd_times", "pairs")


def aligned_chunks(df: DataFrame, tokenizer_json: str, model: bytes, key: str, text: str) -> DataFrame:
    """A row for each chunk of texts: its number (block), the keys, and the arrays of `Aligner.align`."""
    shared = df.sparkSession.sparkContext.broadcast((tokenizer_json, model))
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(*shared.value)
        for table in gathered(batches, CHUNK_BYTES):
            found = aligner.align(table["text"].to_pylist())
            yield one_row(block=uuid.uuid4().int >> 65, keys=table["key"].combine_chunks(), groups_sha256=found["groups_sha256"],
                          **{c: found[c].astype(np.int64 if c == "pairs" else np.int32) for c in (*PER_TEXT, *LINKS)})

    kind = source.schema["key"].dataType.simpleString()
    arrays = ", ".join(f"{c} array<{'long' if c == 'pairs' else 'int'}>" for c in (*PER_TEXT, *LINKS))
    return source.mapInArrow(align, f"block long, keys array<{kind}>, groups_sha256 array<string>, {arrays}")


def same_counts(chunks: DataFrame, size: int) -> np.ndarray:
    """For each A id, how many documents have it linked to the B id of the same bytes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch["same_id"]:
                counts += np.bincount(ids, minlength=size)
        yield pd.DataFrame({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    return vector(chunks.select("same_id").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")), size)


def vector(counts: DataFrame, size: int) -> np.ndarray:
    """Counts by id as an array over the vocabulary."""
    out = np.zeros(size, np.int64)
    for row in counts.collect():
        out[row["id"]] = row["n"]
    return out


def pair_counts(chunks: DataFrame, groups: int, size_b: int) -> DataFrame:
    """In how many documents the corpus has each irregular pair linked.

    Pairs are dealt to groups by their remainder.  For each group and chunk there is a row that answers the chunk's
    pairs in their order (totals), and for each group one without a chunk: the A ids in it and their highest totals.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = first_row(batch, k)
                pairs = row["pairs"].to_numpy()
                documents = np.bincount(row["odd_pair"].to_numpy(), minlength=len(pairs))
                part = pairs % groups
                for g in np.unique(part).tolist():
                    yield one_row(part=g, block=batch["block"][k].as_py(), pairs=pairs[part == g], documents=documents[part == g].astype(np.int64))

    def add_up(asked: pd.DataFrame) -> pd.DataFrame:
        cuts = np.cumsum(asked["pairs"].map(len))[:-1]
        pairs, place = np.unique(np.concatenate(asked.pop("pairs")), return_inverse=True)
        sums = np.bincount(place, weights=np.concatenate(asked.pop("documents"))).astype(np.int64)
        ids, starts = np.unique(pairs // size_b, return_index=True)
        answers = asked.assign(totals=np.split(sums[place], cuts), ids=None).astype({"block": "Int64"})
        highest = pd.DataFrame({"part": asked["part"][:1], "block": pd.array([pd.NA], "Int64"), "totals": [np.maximum.reduceat(sums, starts)], "ids": [ids]})
        return pd.concat([answers, highest], ignore_index=True)[["part", "block", "totals", "ids"]]

    asked = chunks.select("block", "pairs", "odd_pair").mapInArrow(ask, "part long, block long, pairs array<long>, documents array<long>")
    return asked.groupBy("part").applyInPandas(add_up, "part long, block long, totals array<long>, ids array<long>")


def align_documents(df: DataFrame, tokenizer_json: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each row: key, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    A link's count says in how many documents its two ids are linked.  n_best counts the links whose count is the
    highest of their A id, count_sum adds up the counts of all links.  groups_sha256 digests the groups as text
    (`a1,a2|b1;a3|b2`).  Null and empty texts, and those that a tokenizer doesn't keep byte for byte, have zeros and
    an empty digest.  Rows that repeat count as documents of their own.
    """
    aligner = aligner_for(tokenizer_json, model)
    size_a, size_b = aligner.size_a, aligner.size_b
    chunks = stored(aligned_chunks(df, tokenizer_json, model, key, text), "aligned-chunks", large_rows=True)
    same = same_counts(chunks, size_a)
    groups = (chunks.agg(F.coalesce(F.sum(F.size("pairs")), F.lit(0))).first()[0]) // GROUP_PAIRS + 1
    counts = stored(pair_counts(chunks, groups, size_b), "pair-counts")
    highest = counts.where("block is null").select(F.explode(F.arrays_zip("ids", "totals")).alias("x"))
    best = np.maximum(same, vector(highest.groupBy(F.col("x.ids").alias("id")).agg(F.max("x.totals").alias("n")), size_a))
    # Two numbers for each entry of the vocabulary.
    shared = df.sparkSession.sparkContext.broadcast((same, best))
    kind = chunks.schema["keys"].dataType.elementType.simpleString()

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        row, (same, best) = first_row(left), shared.value
        part = {c: row[c].to_numpy() for c in LINKS}
        totals = np.zeros(len(part["pairs"]), np.int64)
        for g, answer in zip(right["part"].to_pylist(), right["totals"]):
            totals[part["pairs"] % groups == g] = answer.values.to_numpy()
        texts = np.concatenate([part["same_text"], part["odd_text"]])
        times = np.concatenate([part["same_times"], part["odd_times"]]).astype(np.int64)
        count = np.concatenate([same[part["same_id"]], totals[part["odd_pair"]]])
        is_best = count == best[np.concatenate([part["same_id"], part["pairs"][part["odd_pair"]] // size_b])]
        n_best, count_sum = np.zeros((2, len(row["keys"])), np.int64)
        np.add.at(n_best, texts, times * is_best)
        np.add.at(count_sum, texts, times * count)
        return pa.table({"key": row["keys"], **{c: row[c].cast(pa.int64()) for c in PER_TEXT},
                         "n_best": n_best, "count_sum": count_sum, "groups_sha256": row["groups_sha256"]})

    answers = counts.where("block is not null").select("block", "part", "totals")
    found = chunks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        finish, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
    return found.withColumnRenamed("key", key)
