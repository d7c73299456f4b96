"""Token alignment against a plain version built on the tokenizer libraries, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from spendlens.llm import alignment, bpe


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """n_a, n_b, n_groups, n_links, n_best, count_sum and digest of each text, from pairs of single tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = bpe.byte_letters()

    def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
        ends = [sum(map(len, tokens[: k + 1])) for k in range(len(tokens))]
        return list(zip([0, *ends], ends))

    documents, rows = Counter(), []
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            rows.append(([], [], "", []))
            continue
        spans_a, spans_b = spans(bytes_a), spans(bytes_b)
        links = [(i, j) for i, (s, e) in zip(a, spans_a) for j, (t, f) in zip(b, spans_b) if s < f and t < e]
        cuts = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        inside = lambda ids, where, low, high: ",".join(str(i) for i, (s, e) in zip(ids, where) if low <= s and e <= high)
        groups = [f"{inside(a, spans_a, low, high)}|{inside(b, spans_b, low, high)}" for low, high in zip([0, *cuts], cuts)]
        rows.append((a, b, ";".join(groups), links))
        documents.update(set(links))
    best: dict[int, int] = {}
    for (i, _), n in documents.items():
        best[i] = max(best.get(i, 0), n)
    return [(len(a), len(b), groups.count(";") + bool(groups), len(links), sum(documents[x] == best[x[0]] for x in links),
             sum(documents[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "") for a, b, groups, links in rows]


def test_alignment_matches_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "GROUP_PAIRS", 50)
    pick = random.Random(11)
    words = ["the", "unbelievable", "Straße", "naïve", "日本語", "😀", "▁", "<|endoftext|>", "<0x41>", "\0", "\n\n", "  ", "1234", "'s", "tokenization", "é", "\t", "<s>"]
    texts = ["".join(pick.choices(words, k=12)) if k % 3 else " ".join(pick.choices(words[:5], k=15)) for k in range(80)]
    texts += [None, "", " ", "a", "ab" * 300, texts[0], texts[0]]
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, n_a int").repartition(4)
    found = alignment.align_documents(docs, bpe.tokenizer_text(), alignment.piece_model())
    got = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert [got[k] for k in range(len(texts))] == plain_alignment(texts)
    assert alignment.align_documents(docs.where("false"), bpe.tokenizer_text(), alignment.piece_model()).count() == 0
    blank = alignment.align_documents(docs.where("text is null or text = ''"), bpe.tokenizer_text(), alignment.piece_model())
    assert {tuple(r)[1:] for r in blank.collect()} == {(0, 0, 0, 0, 0, 0, "")}


def test_repeated_words_are_tokenised_once(monkeypatch):
    aligner, asked = alignment.Aligner(bpe.tokenizer_text(), alignment.piece_model()), []
    encode = aligner.encode
    monkeypatch.setattr(aligner, "encode", lambda words: asked.extend(words) or encode(words))
    found = aligner.align(["one two one", "two  one two", None, "two one"])
    assert sorted(asked) == ["one", "two", "two  one"]
    assert found["n_groups"].tolist() == [3, 4, 0, 2]


def test_known_words_are_not_split_again(monkeypatch):
    aligner, asked = alignment.Aligner(bpe.tokenizer_text(), alignment.piece_model()), []
    encode = aligner.codec.encode_joined
    monkeypatch.setattr(aligner.codec, "encode_joined", lambda text: asked.append(text) or encode(text))
    first = aligner.align(["zebra crossings, qwxyz"])
    asked.clear()
    again = aligner.align(["zebra crossings, qwxyz"])
    assert not asked
    assert again["groups_sha256"] == first["groups_sha256"]


def test_short_pieces_get_the_tokens_of_long_ones(monkeypatch):
    codec, pick = bpe.codec_for(bpe.tokenizer_text()), random.Random(5)
    pieces = ["".join(pick.choices("aehinorstéß日", k=pick.randint(1, 14))).encode() for _ in range(2000)]
    short = [codec.encode_piece(p) for p in pieces]
    monkeypatch.setattr(bpe, "SHORT_PIECE", 0)
    assert short == [codec.encode_piece(p) for p in pieces]


def test_words_that_a_tokenizer_changes_are_left_out():
    aligner = alignment.Aligner(bpe.tokenizer_text(), alignment.piece_model())
    words = ["plain", "ﬁne", "x" * 40, "日本語", "a\0b", "½", "end"]
    a, word_a, b, word_b = aligner.encode(words)
    kept = [k for k, w in enumerate(words) if b"".join(aligner.bytes_b[i] for i in aligner.pieces.encode(w)) == (" " + w).encode()]
    assert sorted(set(word_a.tolist())) == sorted(set(word_b.tolist())) == kept
    assert aligner.codec.decode_bytes(a) == b"".join(aligner.bytes_b[i] for i in b.tolist()) == "".join(" " + words[k] for k in kept).encode()
