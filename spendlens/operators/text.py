"""Text operators: terms, word counts, exact TF-IDF and a dense vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators import sequence as seq


def terms(text: Column | str) -> Column:
    """Lower-cased text split on runs of white space, empty pieces dropped."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(t), r"\s+"), lambda w: w != "")


def space_words(text: Column | str) -> Column:
    """Pieces between single spaces, empty pieces dropped (case kept)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(t, " ", -1), lambda w: w != "")


def tfidf_exact(docs: DataFrame) -> DataFrame:
    """tf * ln(N / (1 + df)) per (document, term); N counts every document row.

    Each document counts its own terms, and only the vocabulary is grouped.
    Its frequencies are hashed for the join, so the documents' terms are dealt
    out once and never sorted; adaptive execution splits very common terms.
    """
    n_docs = docs.agg(F.count(F.lit(1)).alias("_n"))
    tf = item_counts(document_terms(docs), F.col("terms"), "term")
    df = document_frequencies(docs).hint("shuffle_hash")
    return tf.join(df, "term").crossJoin(F.broadcast(n_docs)).select(
        "doc_id", "term", "tf", "df", (F.col("tf") * F.log(F.col("_n") / (F.col("df") + 1))).alias("tfidf"))


def document_terms(docs: DataFrame) -> DataFrame:
    """(doc_id, terms) with all terms of a document in one row; rows with the same id are one document."""
    texts = docs.select("doc_id", "text").repartition("doc_id").groupBy("doc_id").agg(F.collect_list("text").alias("_texts"))
    return texts.select("doc_id", F.flatten(F.transform("_texts", terms)).alias("terms"))


def item_counts(docs: DataFrame, items: Column, name: str) -> DataFrame:
    """(doc_id, item, tf) for every different item of rows of a document each, counted as runs of the sorted items."""
    rows = docs.select("doc_id", F.sort_array(items).alias("_all"))
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size("_all"), F.lit(1))), lambda i: (i <= F.size("_all")) & (
        (i == 1) | (F.get("_all", i - 1) != F.get("_all", i - 2))))
    runs = F.transform("_starts", lambda s, i: F.struct(
        F.get("_all", s - 1).alias(name), (F.coalesce(F.get("_starts", i + 1), F.size("_all") + 1) - s).cast("long").alias("tf")))
    return rows.select("doc_id", "_all", starts.alias("_starts")).select("doc_id", F.inline(runs))


def document_frequencies(docs: DataFrame) -> DataFrame:
    """(term, df): in how many documents each term occurs.

    Each document names its own terms once, so only the vocabulary is grouped.
    """
    return (document_terms(docs).select(F.explode(F.array_distinct("terms")).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("df")))


def vocabulary_index(docs: DataFrame) -> DataFrame:
    """Dense 0-based term ids in code-point order, with document frequencies.

    The ids come from range-partitioned segments with per-segment offsets,
    not from one window over the whole vocabulary.
    """
    df = document_frequencies(docs).withColumnRenamed("df", "doc_freq")
    indexed = seq.with_global_position(df, [F.col("term").asc()])
    return indexed.select("term", F.col(seq.POS).alias("term_id"), "doc_freq")


def distinct_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    return docs.select(text).where(F.col(text).isNotNull() & (F.col(text) != "")).distinct()


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Space-separated words over the distinct non-empty texts, with their counts."""
    return (distinct_texts(docs, text).select(F.explode(space_words(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("word_count")))


def top_phrase_heads(docs: DataFrame, phrases: DataFrame, n: int = 10) -> DataFrame:
    """Occurrences of each phrase's first word among document words; the top ``n``."""
    heads = phrases.select(F.get(space_words("text"), 0).alias("word")).where(
        F.col("word").isNotNull()).distinct()
    words = distinct_texts(docs).select(F.explode(space_words("text")).alias("word"))
    counts = words.join(heads, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(n)
    # At most n rows remain, so the ranking window is bounded by n.
    rank = F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "occurrences")


def token_counts_by_key(df: DataFrame, key: str, text: str, sep: str = " ") -> DataFrame:
    """Per key, the (token, count) records of its text, sorted by token."""
    tokens = df.select(key, F.explode(F.filter(F.split(text, sep, -1), lambda w: w != "")).alias("token"))
    counts = tokens.groupBy(key, "token").agg(F.count(F.lit(1)).alias("count"))
    return counts.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("token", "count"))).alias("token_counts"))


def tfidf_hashed(docs: DataFrame, num_features: int = 100000) -> DataFrame:
    """Per document, sorted (index, value) entries of hashed TF times ln((N + 1) / (df + 1)).

    Each document counts its own buckets; there are at most ``num_features``
    document frequencies, so every task gets them all.
    """
    n_docs = docs.agg(F.count(F.lit(1)).alias("_n"))
    buckets = F.transform("terms", lambda w: F.pmod(F.hash(w), F.lit(num_features)))
    tf = item_counts(document_terms(docs), buckets, "index")
    df = tf.groupBy("index").agg(F.count(F.lit(1)).alias("df"))
    weighted = tf.join(F.broadcast(df), "index").crossJoin(F.broadcast(n_docs)).select(
        "doc_id", "index", (F.col("tf") * F.log((F.col("_n") + 1) / (F.col("df") + 1))).alias("value"))
    entries = weighted.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("index", "value"))).alias("entries"))
    return docs.select("doc_id").join(entries, "doc_id", "left").select(
        "doc_id", F.coalesce("entries", F.array().cast("array<struct<index:int,value:double>>")).alias("entries"))
