"""Every stage of the corpus pipeline on small documents with null and repeated ids; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, size: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(size))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, prose(k) + " you blockhead and nincompoop" * (k % 2), int(k % 2)) for k in range(1000, 1080)]
    spark.createDataFrame([(k, toxic) for k, _, toxic in rows], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(77, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t, _ in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in rows], SCHEMA)


def test_every_text_keeps_a_copy(spark, folder):
    one, other = prose(1), prose(2)
    docs = documents(spark, [(3, one), (5, one), (5, other), (7, other), (None, one), (8, None), (9, ""), (9, "")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted([one, other, "", "", ""]) and kept.columns == docs.columns


def test_leaks_go_whatever_their_ids(spark, folder):
    leak = prose(3) + " " + prose(77, 40) + " " + prose(4)
    docs = documents(spark, [(None, leak), (None, prose(5)), (1, leak), (1, prose(6)), (2, None)])
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert {r["text"] for r in kept.collect()} == {prose(5), prose(6), None} and kept.columns == docs.columns


def test_repeated_passages_stay_once(spark, folder):
    docs = documents(spark, [(1, prose(7)), (2, prose(8, 60) + " " + prose(7)), (3, None), (None, prose(9))])
    kept = {r["doc_id"]: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, folder).collect()}
    assert kept[1]["text"] == prose(7) and kept[2]["text"].strip() == prose(8, 60) and kept[None]["text"] == prose(9) and len(kept) == 4
    assert kept[2]["n_chars"] == len(kept[2]["text"])


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs.unionByName(documents(spark, [(None, None), (1, "")])), folder)
    assert {r["doc_id"] for r in kept.collect()} == {None, 1, *range(1000, 1080, 2)}


def test_stages_without_documents(spark, folder):
    nothing = documents(spark, [(1, "")]).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0


def test_whole_pipeline_decodes_what_it_keeps(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(range(1000, 1080, 2)) and all(r["decodes_exactly"] and r["n_tokens"] for r in rows)
