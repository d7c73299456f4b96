"""Byte-level BPE without replaying merges: longest matches, checked pairwise, with backtracking.

A token sequence is what BPE gives exactly when every adjacent pair of tokens
is what BPE would give for those two tokens alone.  So the encoder walks the
text with the longest token at each position (found by one Aho-Corasick pass
over the reversed piece) and steps to a shorter token, or back, when a pair is
incompatible.  Positions that led nowhere are remembered, which keeps the work
linear in the text.  Decoding gathers bytes through a table of token offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.text import slices

# The split pattern of byte-level BPE vocabularies, with white space as Unicode defines it.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
DOUBLE_SPACE = regex.compile(r"\p{White_Space}\p{White_Space}")
REMEMBERED_PIECES = 700_000
# In pieces of up to so many bytes, looking up parts where a token begins takes less than one pass for all positions.
SHORT_PIECE = 24


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, mapped back to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder for one tokenizer file (its JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_split = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")"
        ) if self.special else None
        # Tokens are numbered by merge rank here: single bytes first, then the results of merges in order.
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [tuple(bytes(letters[c] for c in part) for part in m) for m in merges]
        singles = sorted(t for t in vocab if len(t) == 1)
        self.tokens = singles + [a + b for a, b in merges]
        self.ids = [vocab[t] for t in self.tokens]
        self.sizes = [len(t) for t in self.tokens]
        self.rank = rank = {t: r for r, t in enumerate(self.tokens)}
        self.parts = [(r, r) for r in range(len(singles))] + [(rank[a], rank[b]) for a, b in merges]
        self.merged = {self.parts[r]: r for r in range(len(singles), len(self.tokens))}
        self.shorter = [next((rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in rank), -1) for t in self.tokens]
        self.matcher = ahocorasick.Automaton()
        for r, t in enumerate(self.tokens):
            self.matcher.add_word(t[::-1].decode("latin-1"), r)
        self.matcher.make_automaton()
        # Decoding: one blob of all tokens' bytes, and where each id starts in it.
        by_id = {vocab[t]: t for t in vocab} | {i: t.encode() for t, i in self.special.items()}
        pieces = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.blob = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, str] = {}

    def fits(self, left: int, right: int) -> bool:
        """Whether BPE keeps these two tokens apart when they stand side by side."""
        if len(self.compatible) > REMEMBERED_PIECES:
            self.compatible.clear()
        self.compatible[left, right] = apart = self._kept_apart(left, right)
        return apart

    def _kept_apart(self, left: int, right: int) -> bool:
        # Undo the later of the two tokens' last merges, step by step.  If the parts that touch could have
        # merged with each other before the merge just undone, BPE would have crossed the border.
        undone = len(self.tokens)
        while True:
            if self.merged.get((left, right), undone) < undone:
                return False
            whole_left, whole_right = self.parts[left][0] == left, self.parts[right][0] == right
            if whole_left and whole_right:
                return True
            if whole_right or (not whole_left and left > right):
                undone, left = left, self.parts[left][1]
            else:
                # Merges go left to right, so an equal merge that begins further left comes first.
                undone, right = right + 1, self.parts[right][0]

    def longest_at(self, piece: bytes, at: int) -> int:
        """The longest token at one position of a short piece."""
        for end in range(len(piece), at, -1):
            if (r := self.rank.get(piece[at:end])) is not None:
                return r
        return -1

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text between split points."""
        size, longest = len(piece), []
        if (whole := self.rank.get(piece)) is not None:
            return [self.ids[whole]]
        if size > SHORT_PIECE:
            longest = [-1] * size
            for end, r in self.matcher.iter(piece[::-1].decode("latin-1")):
                if longest[size - 1 - end] < 0:  # matches that end here come longest first
                    longest[size - 1 - end] = r
        sizes, compatible, fits = self.sizes, self.compatible, self.fits
        dead = bytearray(size + 1)
        taken: list[int] = []
        at, token = 0, longest[0] if longest else self.longest_at(piece, 0)
        while at < size:
            end = at + sizes[token]
            if not dead[end] and (
                not taken or (fits(*pair) if (known := compatible.get(pair := (taken[-1], token))) is None else known)
            ):
                taken.append(token)
                at = end
                token = -1 if at == size else longest[at] if longest else self.longest_at(piece, at)
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                # Nothing fits here: drop the last token, whose end is now known to lead nowhere, and shorten it.
                dead[at] = 1
                token = taken.pop()
                at -= sizes[token]
        return [self.ids[r] for r in taken]

    def _joined(self, run: str) -> str:
        """Token ids of a run of text that can be split on its own, joined by commas."""
        pieces = SPLIT.findall(run)
        if len(pieces) > 1:
            return self._remembered(run, ",".join([self.pieces.get(piece) or self._piece_joined(piece) for piece in pieces]))
        return self._piece_joined(run)

    def _piece_joined(self, piece: str) -> str:
        return self._remembered(piece, ",".join(map(str, self.encode_piece(piece.encode("utf-8", "replace")))))

    def _remembered(self, run: str, joined: str) -> str:
        if len(run) < 64:
            if len(self.pieces) > REMEMBERED_PIECES:
                self.pieces.clear()
            self.pieces[run] = joined
        return joined

    def encode_joined(self, text: str) -> str:
        """Token ids of a whole text as decimals joined by commas (empty text: an empty string)."""
        out: list[str] = []
        known = self.pieces
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                out.append(str(self.special[part]))
            elif part:
                # A single space always joins the piece after it, so runs between single spaces are independent.
                alone = not DOUBLE_SPACE.search(part) and "\0" not in part
                runs = part.replace(" ", "\0 ").split("\0") if alone else SPLIT.findall(part)
                out += [known.get(run) or self._joined(run) for run in runs if run]
        return ",".join(out)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        joined = self.encode_joined(text)
        return [int(i) for i in joined.split(",")] if joined else []

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes of a token sequence, gathered through the offset table."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        where = np.arange(ends[-1]) + np.repeat(self.offsets[ids] - (ends - lengths), lengths)
        return self.blob[where].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of a token sequence; bytes that are no valid UTF-8 become replacement characters."""
        return self.decode_bytes(np.asarray(ids, np.int64)).decode("utf-8", "replace")


_CODECS: dict[str, BytePairCodec] = {}


def codec_for(tokenizer_json: str) -> BytePairCodec:
    """One codec per tokenizer and process, so that tasks share its tables and remembered pieces."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = BytePairCodec(tokenizer_json)
    return _CODECS[key]


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file's text; the default file lies in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(df: DataFrame, tokenizer_json: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Tokens of every text: the kept columns, `token_ids` (decimals joined by commas), `n_tokens`, `decoded`.

    Null and empty texts have no tokens and decode to an empty text.  Repeated
    rows are encoded each on their own.  Other columns are not read, so their
    names can't clash.  The vocabulary (a few MB) is broadcast.
    """
    spark: SparkSession = df.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    source = df.select(*keep, df[text].alias("__text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_for(shared.value)
        for batch in batches:
            texts = batch.pop("__text").tolist()
            for start, stop in slices(texts, 1_000_000):
                out = batch.iloc[start:stop].copy()
                joined = [codec.encode_joined(t) if t else "" for t in texts[start:stop]]
                ids = [np.fromstring(j, np.int64, sep=",") if j else np.empty(0, np.int64) for j in joined]
                out["token_ids"] = joined
                out["n_tokens"] = [len(i) for i in ids]
                out["decoded"] = [codec.decode(i) for i in ids]
                yield out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "__text")
    return source.mapInPandas(encode, f"{schema}, token_ids string, n_tokens bigint, decoded string")
