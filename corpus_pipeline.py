"""Prepares the documents table for language-model training, stage by stage.

Toxic documents go, passages that repeat across documents stay only where they
first occur, one document of each group of near duplicates stays, documents
that hold benchmark items go, and the rest is tokenised.  Every stage reads what
the one before kept, written as Parquet in the shared checkpoint folder, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import bpe, decontamination, near_duplicates, repeated_lines, toxicity
from spendlens.llm.text import read_documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones does not reject; null and empty texts stay."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, model, keep=tuple(docs.columns), name="__toxicity")
    return scored.where(F.col("__toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those that consist of nothing else go."""
    return repeated_lines.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own (`__row`), stored so that it never changes.

    Ids may be null or repeat with different texts, so they can't tell which row a decision is about.
    """
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; a text goes only if a near copy of it stays.

    Null texts and those without words all stay, as do documents with null ids unless a near copy comes before them.
    """
    rows = numbered(docs)
    groups = near_duplicates.near_duplicate_groups(rows, percent=80, key="__row")
    others = groups.where(~F.col("kept")).select(F.col("doc_id").alias("__row"))
    return rows.join(others, "__row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, whatever their ids; null and empty texts hold none."""
    rows = numbered(docs)
    found = decontamination.contaminated(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="__row")
    return rows.join(stored(found.select("__row").distinct(), "contaminated"), "__row", "left_anti").select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row, and whether they decode to its text again; null and empty texts have none."""
    coded = bpe.encode_documents(docs, bpe.tokenizer_text(), keep=("doc_id", "lang", "source", "text"))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids", exact.alias("decodes_exactly"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
