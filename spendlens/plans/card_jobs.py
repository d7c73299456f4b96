"""Batch jobs over card history, card holders and card messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.messages import (MESSAGE_SCHEMA, decode_messages, encode_messages, encode_payload,
                                          is_json_object)
from spendlens.operators import cards, evaluation
from spendlens.session import cut_lineage, job_folder
from spendlens.sources.sinks import read_keyed, upsert_keyed, write_lookup, write_text_lines
from spendlens.sources.tables import read_table

# Card categories and their fixed codes (position in this list), used where
# a model must not depend on learned category frequencies.
CATEGORY_DICTIONARY = [
    "beauty_care", "dining_out", "family_pets", "fuel_transit", "grocery_online", "grocery_store",
    "household", "leisure", "misc_online", "misc_store", "retail_online", "retail_store", "travel",
    "wellness",
]

AS_OF = "2026-04-01"
RULE_LIMIT = 300.0
KEYED_SPLIT_TIME = "2026-02-15 00:00:00"


def _txns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_txns")


def _holders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_holders")


def merchant_txn_counts(spark: SparkSession, root: str) -> DataFrame:
    return cards.count_by_key(_txns(spark, root), ["merchant"], "txn_count")


def daily_distinct_merchants(spark: SparkSession, root: str) -> DataFrame:
    return cards.distinct_count_per_key(_txns(spark, root), "trans_date", "merchant", "distinct_merchants")


def card_amount_summary(spark: SparkSession, root: str) -> DataFrame:
    return _txns(spark, root).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("amt").alias("amount_count"),
        F.sum("amt").alias("amount_sum"),
        F.avg("amt").alias("amount_mean"),
        F.max("amt").alias("amount_max"),
    )


def first_txn_per_card(spark: SparkSession, root: str) -> DataFrame:
    return cards.first_per_group(
        _txns(spark, root), "cc_num", ["unix_time", "trans_num"],
        {"first_unix_time": "unix_time", "first_trans_num": "trans_num", "first_amount": "amt"},
    )


def top_merchants_by_amount(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return cards.top_k_by_sum(_txns(spark, root), "merchant", "amt", k, "total_amount").select(
        F.col("rank").cast("int"), "merchant", "total_amount"
    )


def card_category_sets(spark: SparkSession, root: str) -> DataFrame:
    return cards.category_sets(_txns(spark, root))


def card_history_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return _txns(spark, root).distinct()


def category_index(spark: SparkSession, root: str) -> DataFrame:
    return cards.frequency_index(_txns(spark, root), "category", "category_index")


def fixed_category_codes(spark: SparkSession, root: str) -> DataFrame:
    return cards.dictionary_codes(_txns(spark, root), "category", CATEGORY_DICTIONARY, "code")


def card_holder_normalize(spark: SparkSession, root: str) -> DataFrame:
    return cards.normalize_holders(_holders(spark, root))


def card_holder_filter(spark: SparkSession, root: str, word: str = "engineer",
                       states: tuple[str, ...] = ("CA", "NY", "TX")) -> DataFrame:
    return cards.filter_holders(_holders(spark, root), word, states)


def enriched_history(spark: SparkSession, root: str) -> DataFrame:
    tx = cards.with_trans_time(_txns(spark, root))
    return cards.enrich(tx, _holders(spark, root), AS_OF)


def fraud_enrich(spark: SparkSession, root: str) -> DataFrame:
    return enriched_history(spark, root).select(
        "cc_num", "trans_num", "trans_time", "category", "merchant", "amt", "merch_lat", "merch_long",
        "distance", "age", "is_fraud",
    )


def fraud_import(spark: SparkSession, root: str) -> DataFrame:
    """Store holders, then split enriched history into fraud and non-fraud keyed tables."""
    folder = job_folder(spark, "fraud_import")
    upsert_keyed(_holders(spark, root), f"{folder}/card_holders", ["cc_num"], mode="overwrite")
    scored = cut_lineage(enriched_history(spark, root).select(*cards.SCORED_COLUMNS))
    keys = ["cc_num", "trans_time"]
    upsert_keyed(scored.where(F.col("is_fraud") == 1), f"{folder}/fraud", keys, day_key="trans_time")
    upsert_keyed(scored.where(~(F.col("is_fraud") == 1)), f"{folder}/non_fraud", keys, day_key="trans_time")
    both = read_keyed(spark, f"{folder}/fraud").unionByName(read_keyed(spark, f"{folder}/non_fraud"))
    return both.select(*cards.SCORED_COLUMNS)


def card_txns_keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Two keyed writes of card history: an early batch (overwrite), then everything (append)."""
    folder = job_folder(spark, "card_txns_keyed")
    tx = cards.with_trans_time(_txns(spark, root)).select(
        "cc_num", "trans_time", "trans_num", "category", "merchant", "amt", "is_fraud", "unix_time"
    )
    cut = F.unix_timestamp(F.lit(KEYED_SPLIT_TIME))
    keys = ["cc_num", "trans_time"]
    target = f"{folder}/card_txns"
    upsert_keyed(tx.where(F.col("unix_time") < cut).drop("unix_time"), target, keys, mode="overwrite",
                 day_key="trans_time")
    upsert_keyed(tx.drop("unix_time"), target, keys, mode="append", day_key="trans_time")
    return read_keyed(spark, target)


def _rule_scored(spark: SparkSession, root: str) -> DataFrame:
    return cards.rule_predictions(_txns(spark, root), RULE_LIMIT)


def fraud_rule_confusion(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.binary_confusion_stats(_rule_scored(spark, root), "is_fraud", "prediction")


def fraud_misclassified_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows the fixed rule gets wrong; the counts of right and wrong rows are written beside them."""
    scored = _rule_scored(spark, root)
    folder = job_folder(spark, "fraud_misclassified_rows")
    evaluation.right_wrong_counts(scored, "is_fraud", "prediction").write.mode("overwrite").parquet(
        f"{folder}/right_wrong_counts")
    return evaluation.misclassified(scored, "is_fraud", "prediction").select(
        "trans_num", "cc_num", "amt", "is_fraud", "prediction"
    )


def rule_right_wrong(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.right_wrong_counts(_rule_scored(spark, root), "is_fraud", "prediction")


def _amount_scores(spark: SparkSession, root: str) -> DataFrame:
    return _txns(spark, root).where(F.col("amt").isNotNull()).select(
        F.col("amt").alias("score"), F.col("is_fraud").alias("label")
    )


def fraud_threshold_curves(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.threshold_curves(_amount_scores(spark, root), "score", "label", (1.0, 0.5))


def fraud_area_under_curves(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.area_under_curves(_amount_scores(spark, root), "score", "label")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_messages")


def card_message_decode(spark: SparkSession, root: str) -> DataFrame:
    return decode_messages(_messages(spark, root))


def card_message_encode(spark: SparkSession, root: str) -> DataFrame:
    return encode_messages(_txns(spark, root))


def parse_payloads(values: DataFrame, mode: str = "keep") -> DataFrame:
    """Read payloads with the declared ten-field schema under a malformed-record policy.

    ``keep``: every row, malformed ones with null fields and the raw text in
    ``corrupt_record``; ``drop``: well-formed rows only; ``fail``: raise if
    any record is malformed.
    """
    good = is_json_object("value")
    fields = F.when(good, F.from_json("value", MESSAGE_SCHEMA))
    parsed = values.select(
        *[fields[f].alias(f) for f in MESSAGE_SCHEMA.fieldNames()],
        F.when(~good, F.col("value")).alias("corrupt_record"),
        good.alias("_good"),
    )
    if mode == "keep":
        return parsed.drop("_good")
    if mode == "fail":
        parsed = parsed.withColumn(
            "_good", F.when(F.col("_good"), F.lit(True)).otherwise(
                F.raise_error(F.lit("malformed record in FAILFAST mode")))
        )
    elif mode != "drop":
        raise ValueError(f"unknown parse mode {mode!r}")
    return parsed.where(F.col("_good")).drop("_good")


def message_parse_modes(spark: SparkSession, root: str, mode: str = "keep") -> DataFrame:
    return parse_payloads(_messages(spark, root).select("value"), mode)


def quarantine_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Write each undecodable payload (one per partition and offset) as a raw text line."""
    bad = messages.dropDuplicates(["partition", "offset"]).where(~is_json_object("value")).select(
        "partition", "offset", "value"
    )
    bad = cut_lineage(bad)
    write_text_lines(bad.select(F.coalesce("value", F.lit("")).alias("value")), folder)
    return bad


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "message_quarantine")
    return quarantine_messages(_messages(spark, root), f"{folder}/quarantine")


def registered_udf_apply(spark: SparkSession, root: str) -> DataFrame:
    """Register two scalar functions and apply them by name, from SQL and from DataFrame code."""
    from spendlens.functions.udfs import amount_band, call_registered, mask_card, register_scalar

    register_scalar(spark, "mask_card", mask_card, "string")
    register_scalar(spark, "amount_band", amount_band, "string")
    view = "card_txns_for_udfs"
    _txns(spark, root).createOrReplaceTempView(view)
    from_sql = spark.sql(
        f"SELECT trans_num, cc_num, amt, mask_card(cc_num) AS masked_sql, amount_band(amt, CAST({RULE_LIMIT} AS DOUBLE)) AS band "
        f"FROM {view}")
    return from_sql.withColumn("masked_df", call_registered("mask_card", "cc_num"))


def publish_card_messages(spark: SparkSession, root: str, topic: str = "card-txns", partitions: int = 8,
                          servers: str | None = None) -> DataFrame:
    """Publish encoded card history as topic messages (a replay source for scoring).

    With ``servers`` the rows go to a message broker through Spark's topic
    writer; otherwise the topic is a folder of message rows with partition
    and offset assigned the way a broker would: partition by key hash,
    offsets rising with transaction time inside each partition.
    """
    from spendlens.operators import sequence as seq

    tx = _txns(spark, root)
    encoded = tx.select(F.col("cc_num").alias("key"), encode_payload(tx).alias("value"), "unix_time", "trans_num")
    keyed = encoded.withColumn(
        "partition", F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int"))
    if servers:
        (keyed.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return keyed.select("key", "value")
    indexed = seq.with_global_position(keyed, ["partition", "unix_time", "trans_num"])
    starts = indexed.groupBy("partition").agg(F.min(seq.POS).alias("_first"))
    messages = indexed.join(F.broadcast(starts), "partition").select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        (F.col(seq.POS) - F.col("_first")).alias("offset"),
        F.timestamp_seconds("unix_time").alias("timestamp"), F.lit(0).alias("timestampType"))
    folder = job_folder(spark, "publish_card_messages")
    messages.write.mode("overwrite").parquet(f"{folder}/{topic}")
    return spark.read.parquet(f"{folder}/{topic}")


def card_velocity_windows(spark: SparkSession, root: str, width_seconds: int = 3600) -> DataFrame:
    """Per transaction, the card's transaction count and amount total over the trailing hour.

    The hour is (t - 1 h, t] of transaction time, this transaction and
    same-second ones included; exact repeated rows are removed first.  A
    common velocity feature for fraud scoring, computed without a window
    partitioned by card.
    """
    from spendlens.operators.sequence import trailing_range_totals

    tx = _txns(spark, root).distinct().select("cc_num", "trans_num", "unix_time", "amt")
    out = trailing_range_totals(tx, "cc_num", "unix_time", "trans_num", width_seconds, "amt")
    return out.select("cc_num", "trans_num", "unix_time", "amt",
                      F.col("trailing_count").cast("long").alias("txn_count_1h"),
                      F.col("trailing_sum").alias("amount_sum_1h"))


def compromised_merchants(spark: SparkSession, root: str) -> DataFrame:
    """How many of each merchant's cards suffered fraud soon after being used there."""
    return cards.exposed_cards(_txns(spark, root))


def merchant_distance_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Card transactions much farther from home than the card's own median distance."""
    return cards.distance_outliers(_txns(spark, root), _holders(spark, root))


def card_alert_history(spark: SparkSession, root: str) -> DataFrame:
    """For every card message above the alert limit, the card's five latest transactions before it.

    The history is stored by card, so that an analyst can ask for one card as well (``look_up``).
    """
    table = f"{job_folder(spark, 'card_alert_history')}/history"
    history = _txns(spark, root).dropDuplicates(["trans_num"]).select("cc_num", "unix_time", "trans_num", "merchant", "amt", "is_fraud")
    write_lookup(history, table, "cc_num", ["unix_time", "trans_num"])
    alerts = decode_messages(_messages(spark, root)).where(F.col("amt") > RULE_LIMIT).select(
        "partition", "offset", "cc_num", F.col("amt").alias("alert_amt"), F.unix_timestamp("trans_time").alias("at"))
    return cards.history_before(alerts, read_keyed(spark, table))
