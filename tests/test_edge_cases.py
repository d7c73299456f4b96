"""Inputs at the edge of what the jobs accept; all rows are made up for the tests."""

from __future__ import annotations

import pytest

from spendlens.functions.columns import parse_number
from spendlens.operators import text


def test_numbers_may_stand_in_any_white_space(spark):
    rows = spark.createDataFrame([("\t12.5\n",), (" 3 ",), ("1 2",)], "v string").select(parse_number("v").alias("n")).collect()
    assert [r["n"] for r in rows] == [12.5, 3.0, None]


def test_blank_phrases_have_no_first_word(spark):
    docs = spark.createDataFrame([("red blue red",)], "text string")
    phrases = spark.createDataFrame([("",), ("   ",), ("red car",)], "text string")
    assert [(r["word"], r["occurrences"]) for r in text.top_phrase_heads(docs, phrases).collect()] == [("red", 2)]
