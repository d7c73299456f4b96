"""Terms are counted by document, without grouping every document's terms."""

import math
import re

from spendlens.operators import text

DDL = "doc_id long, text string"
ROWS = [(1, "b A a"), (1, "a c"), (2, None), (3, "C c"), (4, " ")]


def test_document_frequencies_count_rows_of_one_document_once(spark):
    docs = spark.createDataFrame(ROWS, DDL)
    assert [tuple(r) for r in text.vocabulary_index(docs).orderBy("term_id").collect()] == [("a", 0, 1), ("b", 1, 1), ("c", 2, 2)]
    plan = text.document_frequencies(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[doc_id#\w+, term", plan)


def test_hashed_weights_join_a_small_table_of_frequencies(spark):
    docs = spark.createDataFrame(ROWS, DDL)
    hashed = text.tfidf_hashed(docs, 100000)
    found = {r["doc_id"]: sorted(e["value"] for e in r["entries"]) for r in hashed.collect()}
    once, twice = math.log(6 / 2), math.log(6 / 3)
    assert {k: [round(v, 9) for v in vs] for k, vs in found.items()} == {
        1: [round(v, 9) for v in sorted([3 * once, once, twice])], 2: [], 3: [round(2 * twice, 9)], 4: []}
    assert "ResolvedHint" in hashed._jdf.queryExecution().analyzed().toString()


def test_exact_weights_neither_group_nor_sort_the_terms_of_documents(spark):
    found = text.tfidf_exact(spark.createDataFrame(ROWS, DDL))
    rows = sorted((r["doc_id"], r["term"], r["tf"], r["df"], round(r["tfidf"], 9)) for r in found.collect())
    once, twice = math.log(5 / 2), math.log(5 / 3)
    assert rows == [(1, "a", 3, 1, round(3 * once, 9)), (1, "b", 1, 1, round(once, 9)), (1, "c", 1, 2, round(twice, 9)), (3, "c", 2, 2, round(2 * twice, 9))]
    plan = found._jdf.queryExecution()
    assert not re.search(r"Aggregate \[doc_id#\w+, term", plan.optimizedPlan().toString())
    assert "SortMergeJoin" not in plan.sparkPlan().toString()
