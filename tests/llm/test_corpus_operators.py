"""The corpus operators on small rows, odd ones included; every text is made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import (backoff_model, bpe, decontamination, language, near_duplicates, personal_data, queries, repeated_lines,
                           toxicity, url_lists, vector_search)

WORDS = [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in "lmnrst"]


def prose(seed: int, size: int) -> str:
    """Random words in lines of random length."""
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice([" ", " ", " ", ". ", "\n"]) for _ in range(size)).strip()


def table(spark, texts: list[str | None]):
    """Documents with columns whose names an operator might use itself."""
    rows = [(k, t, "x", 1, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n long, row_key long")


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, [None, "", " \n\t ", "word", "é" * 30_000, "a b " * 20_000, prose(1, 300), prose(1, 300)])


@pytest.fixture(scope="module")
def nothing(odd):
    return odd.where("false")


def test_tokens_match_the_tokenizers_library(spark, odd, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pick = random.Random(5)
    strange = ["".join(pick.choices(["a", "the", " ", "  ", "\n", "'s", "1", "é", "😀", "\0", "<|endoftext|>", "\x1f", "!"], k=30)) for _ in range(300)]
    docs = odd.unionByName(table(spark, strange))
    for row in bpe.encode_documents(docs, bpe.tokenizer_text(path), keep=("text",)).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ",".join(map(str, ids)) and row["n_tokens"] == len(ids)
        assert row["decoded"] == (row["text"] or "")
    assert bpe.encode_documents(nothing, bpe.tokenizer_text(path)).count() == 0


def test_near_duplicates_match_a_comparison_of_all_pairs(spark, odd, nothing):
    texts = []
    for family in range(6):
        base = prose(100 + family, 120).split()
        for copy in range(12):
            pick, words = random.Random(family * 50 + copy), list(base)
            for _ in range(copy // 3):
                words[pick.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    docs = table(spark, texts + [r["text"] for r in odd.collect()])
    sets = {}
    for row in docs.collect():
        words = (row["text"] or "").encode().lower().split()
        sets[row["doc_id"]] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[k]] == component[k] for k in component):
            break
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs, percent=85).collect()}
    assert {k: r["component_id"] for k, r in found.items()} == component
    assert all(r["n_shingles"] == len(sets[k]) and r["kept"] == (k == component[k]) for k, r in found.items())
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_links_between_components_are_found_inside_blocks():
    sets = [np.arange(k, k + 100, dtype=np.uint64) * np.uint64(977) for k in (0, 2, 4, 500)]
    bits = near_duplicates.packed_bits(near_duplicates.minima(sets))
    members = [{"doc_id": k, "component": k, "block": k % 2, "bits": b, "shingles": s.tobytes()} for k, (b, s) in enumerate(zip(bits, sets))]
    least = near_duplicates.least_estimate(0.85)
    assert sorted(near_duplicates.links_in_block(members, False, least, 85)) == [(0, 1), (0, 2)]
    assert sorted(near_duplicates.links_in_block(members, True, least, 85)) == [(0, 1), (1, 2)]


def test_repeated_passages_stay_only_where_they_first_occur(spark, odd, nothing):
    passage = " ".join(prose(7, 60).split())
    texts = [prose(11, 80) + " " + passage + " " + prose(12, 40), prose(13, 30) + " " + passage + " " + prose(14, 70), prose(15, 200), passage, None, ""]
    docs = table(spark, texts)
    left = {r["doc_id"]: r["text"] for r in repeated_lines.without_repeats(docs).collect()}
    assert left == {0: texts[0], 1: prose(13, 30) + " " + prose(14, 70), 2: texts[2], 4: None, 5: ""}
    assert repeated_lines.without_repeats(docs).columns == docs.columns
    assert repeated_lines.without_repeats(odd).where("doc_id < 5").count() == 5
    assert repeated_lines.repeated_passages(nothing).count() == 0


def test_all_repeated_runs_are_cut_also_around_a_frequent_line(spark):
    line, size = " ".join(prose(40, 20).split()), repeated_lines.PASSAGE
    texts = [f"{prose(41, 60)} {line} {prose(42, 60)}"]
    for k in range(12):
        passage = f"{prose(50 + k, 2 * k + 4)} {line} {prose(70 + k, 26 - 2 * k)}"
        texts += [f"{prose(100 + 3 * k + copy, 45)} {passage} {prose(200 + 3 * k + copy, 45)}" for copy in range(3)]
    texts += [" ".join([" ".join(prose(43, period).split())] * 6) for period in (30, 60)] + [" ".join([prose(43, 30)] * 3) + " " + prose(44, 9)]
    one, other = (prose(seed, 50).split() for seed in (45, 46))
    texts += [" ".join(t) for t in (one, other, one + other, prose(47, 60).split() + one[25:] + other[:25] + prose(48, 60).split())]
    seen, expected = {}, {}
    for doc, text in enumerate(texts):
        words, cut = text.split(), set()
        for at in range(len(words) - size + 1):
            first = seen.setdefault(tuple(words[at : at + size]), (doc, at))
            if first[0] != doc or at - first[1] >= size:
                cut.update(range(at, at + size))
        expected[doc] = [w for k, w in enumerate(words) if k not in cut]
    left = {r["doc_id"]: r["text"].split() for r in repeated_lines.without_repeats(table(spark, texts)).collect()}
    assert left == {doc: words for doc, words in expected.items() if words}
    assert all(len(left[k]) == 90 for k in range(2, 37) if k % 3 != 1)


def test_benchmark_items_are_found_exact_and_slightly_changed(spark, odd, nothing):
    items = [" ".join(prose(20 + k, 30 + k).split()) for k in range(5)]
    changed = items[4].rsplit(" ", 2)[0] + " other ending"
    docs = table(spark, [prose(31, 50) + " " + items[0].upper() + " " + prose(32, 50), prose(33, 200), "x " + changed, items[2], None])
    listed = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.contaminated(docs, listed).collect()}
    assert set(found) == {(0, 0), (2, 4), (3, 2)} and found[0, 0] == found[3, 2] == 1 and 0.8 <= found[2, 4] < 1
    assert decontamination.contaminated(odd, listed).count() == decontamination.contaminated(nothing, listed).count() == 0
    assert decontamination.contaminated(docs, listed.where("false")).count() == 0


def test_close_fingerprints_always_share_a_block():
    pick = np.random.default_rng(1)
    one = pick.integers(0, 2, (40, decontamination.BITS)).astype(np.uint8)
    other = one.copy()
    for k, row in enumerate(other):
        row[pick.choice(decontamination.BITS, k % (decontamination.RADIUS + 1), replace=False)] ^= 1
    pairs = {tuple(p) for p in decontamination.near_fingerprints(one, other).tolist()}
    assert pairs == {(a, b) for a in range(40) for b in range(40) if (one[a] != other[b]).sum() <= decontamination.RADIUS}


def test_top_inner_products_match_a_full_scan(spark):
    pick = np.random.default_rng(3)
    vectors = [(k, v.tolist()) for k, v in enumerate(pick.normal(size=(300, 8)))] + [(k, [0.5] * 8) for k in range(300, 340)]
    broken = [(400, None), (500, [float("nan")] * 8), (600, [None] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(vectors + broken, "vec_id long, embedding array<double>")
    whole = {k: [math.floor(1024 * x) for x in v] for k, v in vectors}
    expected = []
    for query in range(0, 340, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), k) for k, v in whole.items() if k != query)
        expected += [(query, rank, k, -s) for rank, (s, k) in enumerate(scores[:10], start=1)]
    found = vector_search.top_inner_products(df, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == expected
    assert vector_search.top_inner_products(df.where("false"), F.lit(True)).count() == 0


def test_languages_of_held_out_texts(spark, odd, nothing):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    rows = []
    for k in range(60):
        lang, pick = ("aa", "bb")[k % 2], random.Random(k)
        rows.append((k, " ".join("".join(pick.choices(letters[lang] + "nmo", k=5)) for _ in range(50)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.learn_languages(docs.where("doc_id < 40"))
    found = {r["doc_id"]: r for r in language.predict_languages(docs.where("doc_id >= 40"), samples).collect()}
    assert all(r["lang_pred"] == ("aa", "bb")[k % 2] and 0 <= r["score"] <= 1 for k, r in found.items())
    unclear = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(odd, samples).collect()}
    assert [unclear[k] for k in range(3)] == ["und"] * 3
    assert {r["lang_pred"] for r in language.predict_languages(odd, language.learn_languages(docs.where("false"))).collect()} == {"und"}
    assert language.predict_languages(nothing, samples).count() == 0


def test_toxicity_of_misspelled_and_quoted_words(spark, odd, nothing):
    abuse = ["blockhead", "nincompoop", "scoundrel"]
    rows = [(k, prose(k, 60) + (f" you {abuse[k % 3]} and {abuse[(k + 1) % 3]}" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(labelled, labelled)
    assert set(abuse) <= {t.text for t in model.terms}
    texts = [prose(900, 60), prose(901, 60) + " you blockhaed and nincompop", prose(902, 60) + ' they said "you blockhead" once', None]
    clean, misspelled, quoted, empty = (r["score"] for r in toxicity.score_toxicity(table(spark, texts), model).orderBy("doc_id").collect())
    assert clean < 0.5 < misspelled and quoted < misspelled and empty < 0.5
    assert toxicity.score_toxicity(odd, model).count() == odd.count() and toxicity.score_toxicity(nothing, model).count() == 0
    assert toxicity.learn_toxicity(labelled.where("false"), labelled.where("false")).terms == []


def test_misspelled_words_of_a_learned_stem_are_found():
    # The abusive word family is made up for the test.
    family = ["grumbolt" + ending for ending in ("a", "em", "in", "os", "ur", "yx")]
    texts = [prose(k, 40) + (f" you {family[k // 2 % 6]}" if k % 2 else "") for k in range(120)]
    terms, ordinary = toxicity.learn_lexicon(texts, np.arange(120) % 2 == 1)
    assert any(t.stem and family[0].startswith(t.text) for t in terms)
    lexicon = toxicity.FuzzyLexicon(terms)
    for word in family:
        assert not lexicon.find(word)[1] and lexicon.find(word.replace("um", "mu"))[1] and lexicon.find(word.replace("r", "", 1))[1]


def test_learning_sample_takes_the_first_hashes_of_each_label(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_TEXTS", 5)
    texts = [prose(k // 2, 20) for k in range(60)]  # each text twice
    docs = table(spark, texts).repartition(4)
    labels = spark.createDataFrame([(k, k // 2 % 3) for k in range(60)], "doc_id long, toxic int")
    sample = toxicity.learning_sample(docs, labels, "doc_id", "text", "toxic").collect()
    hashes = {r["doc_id"]: (r["pick"], r["text"]) for r in docs.select("doc_id", "text", F.xxhash64("text").alias("pick")).collect()}
    expected = {(label, *found) for label in (0, 1) for found in sorted({hashes[k] for k in range(60) if k // 2 % 3 == label})[:5]}
    assert {tuple(r) for r in sample} == expected and len(sample) == 10


def test_personal_data_spans(spark, odd, nothing):
    text = "é mail a.b@c.example.com, host 10.0.0.300 or 10.0.0.30, card 4111 1111 1111 1111, call +1 (555) 010-9999 now"
    docs = table(spark, [text, None, "phone 555-010-9999 today"])
    found = personal_data.candidates(docs)
    kept = personal_data.accepted_spans(found, personal_data.learn_span_scores(found)).withColumn("s", personal_data.joined(F.col("spans")))
    spans = {r["doc_id"]: r["s"] for r in kept.collect()}
    expected = [("email", "a.b@c.example.com"), ("ip", "10.0.0.30,"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert spans[0] == ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v.rstrip(','))}" for k, v in expected)
    assert spans[1] == "" and personal_data.candidates(odd).count() == odd.count()
    assert personal_data.candidates(nothing).count() == 0 and personal_data.learn_span_scores(personal_data.candidates(nothing))


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up addresses and numbers, in another order than the kinds are listed in.
    texts = ["call +1 555 010 9999 or +1 555 010 8888, card 4111 1111 1111 1111", "8.8.8.8 and a@b.com and 9.9.9.9 and 1.1.1.1", None]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.document_personal_data(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in rows} == {0: (0, 0, 1, 2), 1: (1, 3, 0, 0), 2: (0, 0, 0, 0)}


def test_votes_decide_on_spans_that_no_strict_pattern_finds(spark):
    # Made-up secrets, numbers and long names; the strict finds around them show the labelers' worth.
    secret, name = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567", "section_12_of_the_long_manual_part"
    certain = [f"{cue} {what} end" for cue in ("mail", "so") for what in ("a@b.com", "x.y@c.zz", "8.8.8.8", "+1 555 010 9999")] * 5
    texts = [f'token = "{secret}"', f"see {name} there", "call (555) 210-9999 now", "rows 155-010 9999 of", *certain, *(f"see {name}{k}" for k in range(9))]
    found = personal_data.candidates(table(spark, texts))
    assert found.where("doc_id < 4 and size(spans) = 1").count() == 4
    kept = personal_data.accepted_spans(found, personal_data.learn_span_scores(found)).withColumn("s", personal_data.joined(F.col("spans")))
    spans = {r["doc_id"]: r["s"] for r in kept.collect()}
    assert [spans[k] for k in range(4)] == [f"secret:9:{9 + len(secret)}", "", "phone:5:19", ""]
    assert all(spans[k] for k in range(4, 4 + len(certain))) and not any(spans[k] for k in range(4 + len(certain), len(texts)))


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    events = spark.createDataFrame(
        [("spam", "bad.example", "2025-01-01", "add"), ("spam", "bad.example", "2025-02-01", "remove"), ("spam", "bad.example", "2025-03-01", "add"),
         ("adult", "ok.example/x", "2025-01-01", "add"), ("adult", None, "2025-01-01", "add"), ("adult", "t.example", "2025-01-01", "what")],
        "list_name string, entry string, event_at string, action string")
    captures = spark.createDataFrame(
        [(1, "http://www.BAD.example:80/a", "2025-01-15", 0), (2, "http://www.bad.example/", "2025-02-15", 0), (3, "https://bad.example", "2025-04-01", 0),
         (4, "http://ok.example/x/y", "2025-01-02", 0), (5, "http://ok.example/z", "2025-01-02", 0), (6, None, "2025-01-02", 0), (7, "no url", None, 0),
         (7, "no url", None, 0)], "page_id long, url string, fetched_at string, entry int")
    found = {r["page_id"]: r["lists"] for r in url_lists.judge_captures(captures, events).collect()}
    assert found == {1: ["spam"], 2: [], 3: ["spam"], 4: ["adult"], 5: [], 6: [], 7: []}
    assert url_lists.judge_captures(captures, events.where("false")).where("blocked").count() == 0


def test_list_entries_of_any_depth_cover_captures(spark):
    entries = ["h.example/a/b/c", "h.example/1/2/3/4/5/6/7"]
    events = spark.createDataFrame([("spam", e, "2025-01-01", "add") for e in entries], "list_name string, entry string, event_at string, action string")
    urls = ["http://h.example/a/b/c", "http://h.example/A/b/c/d?q", "http://h.example/a/b", "http://h.example/1/2/3/4/5/6/7/8", "http://h.example/1/2/3/4/5/6"]
    captures = spark.createDataFrame([(k, u, "2025-01-02") for k, u in enumerate(urls)], "page_id long, url string, fetched_at string")
    assert [r["blocked"] for r in url_lists.judge_captures(captures, events).orderBy("page_id").collect()] == [True, True, False, True, False]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_backoff_scores_match_a_plain_model_that_sums_to_one(spark, odd, nothing, order):
    learned = ["a b a c", "a b b", "C a b", None, "a b a b a b a b a b a b a b", prose(3, 400), prose(4, 400)]
    texts = [*learned, "b zzz", "zzz yyy a", "c a b b a", prose(3, 50), " \n"]
    tokens = [["<s>", *(t or "").lower().split(), "</s>"] for t in texts]
    counts = {n: Counter(tuple(t[k : k + n]) for t in tokens[: len(learned)] for k in range(n == 1, len(t) - n + 1)) for n in range(1, order + 1)}
    words = counts[1]
    total = words.total()
    seen = Counter(e[:-1] for n in range(2, order + 1) for e in counts[n].elements())

    def kept(counts):
        how_many = Counter(counts.values())
        factors = backoff_model.discounts([how_many[r] for r in range(backoff_model.RELIABLE + 2)])
        return {e: n * factors[min(n, backoff_model.RELIABLE + 1)] for e, n in counts.items()}

    mass = sum(kept(words).values())
    unknown = max(1 - mass / total, 0.5 / (total + 0.5))
    p_seen = {e: n * (1 - unknown) / mass for e, n in kept(words).items()}
    assert math.isclose(sum(p_seen.values()) + unknown, 1)
    for n in range(2, order + 1):
        p_seen |= {e: c / (seen[e[:-1]] + 0.5) for e, c in kept(counts[n]).items()}
    after = {}
    for event in p_seen:
        after.setdefault(event[:-1], []).append(event)
    weight = {h: (1 - sum(p_seen[e] for e in after[h])) / (1 - sum(p_seen[e[1:]] for e in after[h])) for h in seen}
    assert min(weight.values()) > 0

    def p(event):
        return p_seen.get(event) or (weight.get(event[:-1], 1) * p(event[1:]) if len(event) > 1 else unknown)

    for context in [("a",), ("a", "b"), ("<s>", "a"), ("b", "a", "b")]:
        assert math.isclose(sum(p((*context[-order + 1 :], *w)) for w in words) + p((*context[-order + 1 :], "zzz")), 1)

    docs = table(spark, texts)
    scored = backoff_model.score_texts(docs, F.col("doc_id") < len(learned), order=order)
    later = backoff_model.score_with(backoff_model.learn_model(docs.where(F.col("doc_id") < len(learned)), order=order), docs)
    for rows in ({r["doc_id"]: r for r in found.collect()} for found in (scored, later)):
        assert len(rows) == len(texts)
        for k, t in enumerate(tokens):
            score = sum(math.log10(p(tuple(t[max(0, i - order + 1) : i + 1]))) for i in range(1, len(t)))
            base = sum(math.log10((words[w,] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in t[1:])
            assert (rows[k]["n_tokens"], rows[k]["n_known"]) == (len(t) - 1, sum((w,) in words for w in t[1:]))
            assert rows[k]["train_tokens"] == total
            assert math.isclose(rows[k]["score"], score, rel_tol=1e-9) and math.isclose(rows[k]["base_score"], base, rel_tol=1e-9)

    assert backoff_model.score_texts(odd, F.lit(False), order=order).where("score <= 0 and n_known = 0").count() == odd.count()
    assert backoff_model.score_texts(nothing, F.lit(True), order=order).count() == 0


def test_backoff_results_are_made_for_half_of_the_blocks_at_a_time(spark, monkeypatch):
    tables, keep = [], backoff_model.stored

    def stored(df, name, **options):
        tables.append((name, keep(df, name, **options)))
        return tables[-1][1]

    monkeypatch.setattr(backoff_model, "stored", stored)
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('one two ', id) AS text").repartition(20)
    assert backoff_model.score_texts(docs, F.lit(True)).count() == 40
    blocks = {name: [{r["block"] for r in t.select("block").where("block >= 0").collect()} for n, t in tables if n == name] for name in ("token-blocks", "block-results")}
    low, high = blocks["block-results"]
    assert low | high == blocks["token-blocks"][0] and all(b < 2**62 for b in low) and all(b >= 2**62 for b in high)
