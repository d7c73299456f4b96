"""The corpus jobs: each reads whole tables below a folder and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import alignment, backoff_model, bpe, decontamination, fingerprints, language, near_duplicates, personal_data, repeated_lines, resampling, toxicity, vector_search
from spendlens.llm.text import fold, read_documents, stored


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to."""
    coded = bpe.encode_documents(read_documents(spark, root), bpe.tokenizer_text())
    return coded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, learned from two thirds of the labelled documents."""
    docs = read_documents(spark, root)
    held_out = fold(F.col("doc_id"), 3) == 1
    samples = language.learn_languages(docs.where(~held_out))
    return language.predict_languages(docs, samples, keep=("doc_id", held_out.alias("held_out")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labelled documents."""
    docs, labels = read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    model = toxicity.learn_toxicity(docs.where(fold(F.col("doc_id"), 3) != 1), labels)
    held_out = (fold(F.col("doc_id"), 3) == 1).alias("held_out")
    scored = toxicity.score_toxicity(docs, model, keep=("doc_id", held_out))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts of personal data by kind, with the spans of the strict patterns and all spans."""
    # Stored, as the classifier learns from all candidates before it judges them.
    found = stored(personal_data.candidates(read_documents(spark, root)), "personal-data")
    found = personal_data.accepted_spans(found, personal_data.learn_span_scores(found))
    strict = F.filter("spans", lambda x: x["strict"])
    of_kind = lambda k: lambda x: x["kind"] == k  # a second parameter would get the position in the array
    counts = [F.size(F.filter("strict", of_kind(k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS[:4])]
    return found.withColumn("strict", strict).select(
        "doc_id", *counts, F.sha2(personal_data.joined(F.col("strict")), 256).alias("base_sha256"),
        personal_data.joined(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth embedding, against all others."""
    return vector_search.top_inner_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates (85 % of shingles in common), and whether it stays."""
    return near_duplicates.near_duplicate_groups(read_documents(spark, root), percent=85)


def document_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats a passage of an earlier one, with the stretches to cut."""
    found = repeated_lines.repeated_passages(read_documents(spark, root))
    letters = F.aggregate("cuts", F.lit(0), lambda n, c: n + c["end"] - c["start"])
    return found.select("doc_id", F.size("cuts").alias("n_cuts"), letters.alias("n_letters"), "cuts")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item found in it, with the best matching window."""
    return decontamination.contaminated(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a backoff model learned from nine tenths of the documents."""
    learn = fold(F.col("doc_id"), 10) != 0
    scored = backoff_model.score_texts(read_documents(spark, root), learn)
    return scored.select(
        "doc_id", (~learn).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint beside that of its edited text, and how like they and the next document's are.

    n_recognised says how many documents lie within a few bits of the edited text.
    """
    texts = fingerprints.edited_texts(read_documents(spark, root))
    kept = ["doc_id", "next_id", "next_key", "n_chars", "edited_sha256"]
    rows = texts.select(
        "doc_id", "next_id", "next_key", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.xxhash64("text").alias("own_key"), F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    signed = stored(fingerprints.fingerprints(rows, keep=(*kept, "own_key", "version")), "fingerprints")
    own, edited = (signed.where(F.col("version") == v) for v in (0, 1))
    found = stored(fingerprints.count_within(edited, own), "recognised").select(F.col("fingerprint").alias("edited"), F.col("n_within").alias("n_recognised"))
    versions = signed.groupBy(*kept, "own_key").agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("own"), F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited"),
        F.sum(1 - F.col("version")).cast("int").alias("copies"),
    )
    following = own.select(F.col("doc_id").alias("next_id"), F.col("text_key").alias("next_key"), F.col("fingerprint").alias("next")).distinct()
    compared = versions.join(following, versions["next_id"].eqNullSafe(following["next_id"]) & (versions["next_key"] == following["next_key"])).join(found, "edited")
    return compared.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "n_chars", "edited_sha256", F.lower(F.lpad(F.hex("own"), 16, "0")).alias("fingerprint"),
        F.lower(F.lpad(F.hex("edited"), 16, "0")).alias("edited_fingerprint"), fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"), "n_recognised",
    )


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight and score towards the benchmark texts, and its rank where it is drawn."""
    return resampling.resample(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document's groups and links between the tokens of two tokenizers."""
    return alignment.align_documents(read_documents(spark, root), bpe.tokenizer_text(), alignment.piece_model())
